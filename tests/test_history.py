import os
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest

from tallyard.batch import DEFAULT_BATCH
from tallyard.plans.history.adjustments import (
    CurrentAdjustments,
    superseded_adjustments,
)
from tallyard.plans.history.crm_versions import RecordHistory
from tallyard.plans.history.incremental import IncrementalLoad
from tallyard.plans.history.runs import run_history_backfill, staging_snapshot_diff
from tallyard.plans.staging.live import ITEMS_TABLE, LazyStaging
from tallyard.sources.files import read_table
from tests.builders import adjustment, item, active_crm_payload, write_warehouse
from tests.support import make_crm_rows, collect_multiset, write_rows, write_tables

WATERMARK = datetime(2025, 6, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
JULY = datetime(2025, 7, 2)


def write_timestamped_sources(data_dir, *timestamps):
    items = [
        item(item_id, date_added=timestamp)
        for item_id, timestamp in enumerate(timestamps)
    ]
    return write_warehouse(data_dir, commission_items=items)


def test_incremental_load_interrupted_before_watermark_commit_creates_no_duplicates(
    spark, tmp_path
):
    output_dir = str(tmp_path / "loaded")
    initial_dir = write_timestamped_sources(
        tmp_path / "early", None, WATERMARK, WATERMARK + ONE_MICROSECOND
    )
    updated_dir = write_timestamped_sources(
        tmp_path / "later",
        None,
        WATERMARK,
        WATERMARK + ONE_MICROSECOND,
        WATERMARK + 2 * ONE_MICROSECOND,
    )
    loader = IncrementalLoad(spark, output_dir, WATERMARK)
    with patch.object(loader.marks, "replace", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            loader.load(initial_dir, 1)

    resumed_loader = IncrementalLoad(spark, output_dir, datetime.min)
    for load_no, data_dir in enumerate((initial_dir, updated_dir, updated_dir), 1):
        resumed_loader.load(data_dir, load_no)
    assert collect_multiset(resumed_loader.loaded_rows(), "source_id", "load_no") == {
        (2, 1): 1,
        (3, 2): 1,
    }
    watermarks = dict(resumed_loader.marks.read().collect())
    assert watermarks == {
        "commission_items": WATERMARK + 2 * ONE_MICROSECOND,
        "commission_adjustments": WATERMARK,
    }


def test_incremental_load_reads_only_new_and_changed_files(spark, tmp_path):
    def write_items_file(name, *items):
        path = tmp_path / "data" / "commission_items.parquet" / f"{name}.parquet"
        write_rows(path, "commission_items", items)
        return path

    data_dir = str(tmp_path / "data")
    write_rows(
        tmp_path / "data/commission_adjustments.parquet", "commission_adjustments", []
    )
    loader = IncrementalLoad(spark, str(tmp_path / "loaded"), WATERMARK)
    processed_file = write_items_file(
        "a known", item(1, date_added=WATERMARK + ONE_MICROSECOND)
    )
    write_items_file(
        "b", item(2, date_added=WATERMARK + ONE_MICROSECOND), item(3, date_added=JULY)
    )
    loader.load(data_dir, 1, before=JULY)

    # Corrupt the file but preserve its size and mtime, so any attempt to reread it fails.
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    loader.load(data_dir, 2)
    loader.load(data_dir, 3)
    write_items_file(
        "b", item(3, date_added=JULY), item(4, date_added=JULY + ONE_MICROSECOND)
    )
    loader.load(data_dir, 4)
    actual = collect_multiset(loader.loaded_rows(), "source_id", "load_no")
    assert actual == {(1, 1): 1, (2, 1): 1, (3, 2): 1, (4, 4): 1}


def test_only_staged_adjustment_versions_count_as_superseded(spark, tmp_path):
    def make_versions(adjustment_id, old_amount, new_amount="5", **old_overrides):
        return [
            adjustment(
                adjustment_id,
                run_key=adjustment_id,
                sales_commission=old_amount,
                last_modified=WATERMARK,
                **old_overrides,
            ),
            adjustment(
                adjustment_id,
                run_key=adjustment_id,
                sales_commission=new_amount,
                last_modified=WATERMARK + ONE_MICROSECOND,
            ),
        ]

    rows = [
        *make_versions(1, "70"),
        *make_versions(2, "70", net_billed="tbd"),
        *make_versions(3, "inf"),
        *make_versions(4, "70", supplier_key=9),
        *make_versions(5, "70", new_amount="tbd"),
        *make_versions(6, "70") * 2,
    ]
    runs = [{"run_key": key, "run_is_closed": True} for key in range(1, 7)]
    data_dir = write_warehouse(
        tmp_path, commission_runs=runs, commission_adjustments=rows
    )
    actual = collect_multiset(superseded_adjustments(spark, data_dir))
    assert sorted(actual.elements()) == [
        (1, 1, 1, 70),
        (3, 1, 1, 0),
        (5, 1, 1, 70),
        (6, 1, 3, 145),
    ]


@pytest.mark.parametrize(
    "loads", [["true"], ["record_seq % 2 = 1", "record_seq > 1", "true"]]
)
def test_record_history_is_independent_of_load_batching(spark, tmp_path, loads):
    def make_version(day, **fields):
        return "agency", active_crm_payload(
            "a", SystemModstamp=day and f"2025-01-0{day}T00:00:00Z", **fields
        )

    records = make_crm_rows(
        make_version(5, Name="new", b=None, IsDeleted=True),
        make_version(2, Name="replaced"),
        make_version(7, Name="new", CreatedDate="2020-01-01"),
        make_version(None, Name="old"),
        make_version(8, Name="new"),
        make_version(2, Name="new", b=1, Z={"records": []}),
        ("agency", active_crm_payload(7)),
        ("company", active_crm_payload("a")),
    )
    records_df = read_table(
        spark, write_tables(tmp_path / "data", crm_records=records), "crm_records"
    )
    history = RecordHistory(spark, str(tmp_path / "history"))
    for condition in loads:
        history.merge(records_df.filter(condition))
    select_exprs = (
        "object_name version_no record_seq day(valid_from) day(valid_to) changed_fields"
    )
    result_df = history.read().selectExpr(*select_exprs.split())
    assert sorted(result_df.collect()) == [
        ("agency", 1, 4, None, 2, None),
        ("agency", 2, 6, 2, 5, "Name,Z,b"),
        ("agency", 3, 1, 5, 7, "IsDeleted,Z,b"),
        ("agency", 4, 3, 7, 8, "IsDeleted"),
        ("agency", 5, 5, 8, None, ""),
        ("company", 1, 8, None, None, None),
    ]
    assert history.read().filter("is_deleted").first().payload == records[0]["payload"]
    assert collect_multiset(
        history.quarantine.read(), "record_seq", "reject_reason"
    ) == {(7, "null_key"): 1}


def test_merge_keeps_latest_adjustment_regardless_of_batch_order(spark, tmp_path):
    batches = [
        [
            adjustment(
                1,
                last_modified=WATERMARK + ONE_MICROSECOND,
                sales_commission="tbd",
                note="newest",
            ),
            adjustment(2, sales_commission="9", note="z"),
        ],
        [
            adjustment(1, last_modified=WATERMARK, sales_commission="5"),
            adjustment(1, sales_commission="7"),
            adjustment(2, sales_commission="10", note="a"),
        ],
    ]
    batch_dfs = []
    for batch_index, rows in enumerate(batches):
        data_dir = write_warehouse(
            tmp_path / str(batch_index), commission_adjustments=rows
        )
        batch_dfs.append(read_table(spark, data_dir, "commission_adjustments"))
    for order in ("01", "101"):
        current_adjustments = CurrentAdjustments(
            spark, str(tmp_path / f"merged-{order}")
        )
        for step, batch_index in enumerate(order):
            current_adjustments.merge(batch_dfs[int(batch_index)], str(step))
        actual = collect_multiset(
            current_adjustments.read(), "sales_commission", "note"
        )
        assert actual == {(None, "newest"): 1, (Decimal(10), "a"): 1}


def test_history_backfill_overwrites_only_current_runs(spark, tmp_path):
    runs = [{"run_key": key, "run_is_closed": key == 3} for key in (1, 2, 3)]
    items = [
        item(1, run_key=run_key, date_added=timestamp)
        for run_key in (1, 3)
        for timestamp in (None, JULY)
    ]
    output_dir = str(tmp_path / "out")
    removed_item = item(2, run_key=2)
    initial_dir = write_warehouse(
        tmp_path / "a", commission_runs=runs, commission_items=[*items, removed_item]
    )
    assert run_history_backfill(spark, initial_dir, output_dir=output_dir).count() == 3

    updated_dir = write_warehouse(
        tmp_path / "b", commission_runs=runs, commission_items=items
    )
    history_df = run_history_backfill(spark, updated_dir, output_dir=output_dir)
    actual = collect_multiset(history_df, "run_key", "etl_batch_id", "item_rows")
    assert set(actual) == {("1", "20250707050000", 2), ("3", "20250630050000", 1)}


@pytest.mark.parametrize("copies", [0, 1, 6])
def test_backfill_matches_nightly_load_for_edge_case_join_keys(spark, tmp_path, copies):
    keys = (1, 2, 3, 9, None)
    items = [
        item(1, account_key=account_key, rep_key=rep_key)
        for account_key in keys
        for rep_key in keys
    ]
    items += [item(2, product_key=None), item(3, run_key=None), item(4, run_key=9)]
    # Account 2 and agency G2 are duplicated, and account 3 has a synthetic ID that is too long.
    accounts = [(1, None), (2, "A"), (2, "B"), (3, "x" * 51), (None, "C")]
    data_dir = write_warehouse(
        tmp_path,
        commission_items=items * copies,
        accounts=[
            {"account_key": key, "account_id": account_id}
            for key, account_id in accounts
        ],
        reps=[
            {"rep_key": key, "rep_agency_id": f"G{key or 1}"} for key in (1, 2, 3, None)
        ],
        agencies=[{"agency_id": agency_id} for agency_id in ("G1", "G2", "G2", None)],
    )
    backfill_batch = replace(DEFAULT_BATCH, all_runs=True)
    backfilled_rows = collect_multiset(
        LazyStaging(spark, data_dir, backfill_batch).read(ITEMS_TABLE)
    )
    assert backfilled_rows == collect_multiset(
        LazyStaging(spark, data_dir).read(ITEMS_TABLE)
    )
    assert backfilled_rows.total() == 9 * copies


def test_snapshot_diff_reports_added_removed_and_changed_items(spark, tmp_path):
    runs = [
        {"run_key": 1, "run_is_closed": False},
        {"run_key": 2, "run_is_closed": True, "run_date_closed": datetime(2025, 6, 26)},
    ]
    items = [item(1), item(2, run_key=2), item(4)]
    items += [item(3, date_added=JULY), item(4, date_added=JULY)]
    data_dir = write_warehouse(tmp_path, commission_runs=runs, commission_items=items)
    actual = collect_multiset(
        staging_snapshot_diff(spark, data_dir), "commission_item_id", "change_type"
    )
    assert set(actual) == {("2", "removed"), ("3", "added"), ("4", "changed")}
