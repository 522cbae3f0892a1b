"""Test the staging area's state after a successful, failed or interrupted full refresh."""

import json
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tallyard.batch import Batch
from tallyard.catalog import CRM, WAREHOUSE, Catalog, Definition, Layout
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.extract import create_file_sources, run_extract
from tallyard.plans.staging.loads import (
    summarize_load_counts,
    nightly_full_refresh,
    stage_crm_supplier,
)
from tallyard.plans.staging.refresh import RefreshError, refresh
from tallyard.plans.staging.status import get_table_status
from tallyard.session import settings_applied
from tallyard.sources.crm import CrmExport
from tests.builders import adjustment, active_crm_payload, write_warehouse
from tests.support import make_crm_rows, collect_multiset

FIRST, SECOND = (Batch.starting(datetime(2025, 7, day, 5)) for day in (6, 7))
TABLES = ("stg_adjustment_items", "stg_sf_company", "stg_sf_supplier")
ENTRIES = [Catalog.read().entry(table) for table in TABLES]


@pytest.fixture
def sources(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path / "data",
        commission_adjustments=[
            adjustment(1, net_billed="inf"),
            adjustment(2, net_billed="tbd"),
        ],
        crm_records=make_crm_rows(
            ("company", active_crm_payload("c")),
            ("company", None),
            ("supplier", active_crm_payload("s")),
        ),
    )
    return create_file_sources(spark, data_dir)


@pytest.fixture
def area(spark, tmp_path, sources):
    """Return a staging area with the first batch loaded."""
    area = StagingArea(spark, str(tmp_path / "staging"))
    refresh(ENTRIES, sources, area, FIRST)
    return area


def read_stored_batch_ids(area):
    return [
        [row.etl_batch_id for row in area.read(table).collect()] for table in TABLES
    ]


def read_execution_log(area):
    return {row.execution_id: row for row in area.read_log().collect()}


def test_load_records_counts_and_rejects(area):
    metrics = json.loads(area.read_metrics().first().metrics_json)
    assert metrics["summary"] == {"total_queried": 4, "total_inserted": 3}
    assert metrics["sources"]["redshift"] == {
        "adjustment_items": {"rows_queried": 2, "rows_inserted": 1, "capped_values": 1}
    }
    log_entry = read_execution_log(area)[FIRST.batch_id]
    assert (log_entry.status, log_entry.records_processed, log_entry.error_message) == (
        "succeeded",
        3,
        None,
    )
    assert log_entry.end_time >= log_entry.start_time == FIRST.loaded_at
    reasons = [
        collect_multiset(area.quarantine_of(table).read(), "reject_reason")
        for table in TABLES
    ]
    assert reasons == [{("not_a_number",): 1}, {("unreadable",): 1}, {}]


def test_source_failure_leaves_tables_unchanged(spark, area, sources, tmp_path):
    failing_sources = {**sources, CRM: CrmExport(spark, str(tmp_path / "nowhere"))}
    with pytest.raises(RefreshError):
        refresh(ENTRIES, failing_sources, area, SECOND)
    assert read_stored_batch_ids(area) == [[FIRST.batch_id]] * 3
    log_entry = read_execution_log(area)[SECOND.batch_id]
    assert log_entry.status == "failed" and "nowhere" in log_entry.error_message
    assert collect_multiset(area.read_metrics(), "execution_id") == {
        (FIRST.batch_id,): 1
    }


def test_restart_reuses_completed_extracts_and_is_idempotent(area, sources):
    def interrupt_on_crm_table(table, extract):
        if table != TABLES[0]:
            raise KeyboardInterrupt
        area.replace(table, extract)

    with pytest.raises(KeyboardInterrupt):
        refresh(ENTRIES, sources, area, SECOND, Mock(replace=interrupt_on_crm_table))
    assert read_stored_batch_ids(area) == [
        [SECOND.batch_id],
        [FIRST.batch_id],
        [FIRST.batch_id],
    ]
    status_df = get_table_status(area, ENTRIES)
    assert collect_multiset(status_df, "stale_rows", "last_status") == {
        (0, "running"): 1,
        (1, "running"): 2,
    }
    (replaced_folder,) = area.unused_folders()
    assert (
        f"/{FIRST.batch_id}/{TABLES[0]}-" in replaced_folder
        and replaced_folder.endswith("=accepted")
    )

    mock_source = Mock()
    refresh(ENTRIES, {WAREHOUSE: mock_source, CRM: mock_source}, area, SECOND)
    mock_source.extract.assert_not_called()
    assert read_stored_batch_ids(area) == [[SECOND.batch_id]] * 3
    expected_batch_counts = {(FIRST.batch_id,): 1, (SECOND.batch_id,): 1}
    assert (
        collect_multiset(area.quarantine_of(TABLES[0]).read(), "etl_batch_id")
        == expected_batch_counts
    )
    assert (
        collect_multiset(area.read_metrics(), "execution_id") == expected_batch_counts
    )
    assert collect_multiset(area.read_log(), "status") == {("succeeded",): 2}


def test_temp_folder_from_aborted_write_is_listed_as_unused(area, tmp_path):
    temp_folder = f"extracts/{FIRST.batch_id}/killed/_temporary"
    (tmp_path / "staging" / temp_folder).mkdir(parents=True)
    assert area.unused_folders() == [f"{area.root}/{temp_folder}"]


def test_invalid_entries_leave_empty_tables_without_blocking_others(
    spark, area, sources, tmp_path
):
    extended_definition_file = tmp_path / "wider.toml"
    extended_definition_file.write_text(
        ENTRIES[2].definition_file.read_text() + 'Name = "text"\n'
    )
    entries = [
        ENTRIES[0],
        replace(ENTRIES[1], definition_file=tmp_path / "missing.toml"),
        replace(ENTRIES[2], definition_file=extended_definition_file),
    ]
    outcomes = refresh(entries, sources, area, SECOND)
    assert [
        (outcome.status, outcome.rows_queried, outcome.rows_inserted)
        for outcome in outcomes
    ] == [
        ("loaded", 2, 1),
        ("skipped", None, None),
        ("failed", 1, 0),
    ]
    assert read_stored_batch_ids(area) == [[SECOND.batch_id], [], []]
    assert read_execution_log(area)[SECOND.batch_id].status == "failed"

    refresh(
        entries[2:], sources, StagingArea(spark, area.root, new_layouts=True), SECOND
    )
    assert collect_multiset(area.read(TABLES[2]), "id", "name") == {("s", None): 1}


def test_single_table_load_updates_its_nightly_run_but_never_creates_one(
    spark, area, tmp_path
):
    suppliers = make_crm_rows(
        ("supplier", active_crm_payload("s")), ("supplier", active_crm_payload("t"))
    )
    data_dir = write_warehouse(tmp_path / "later", crm_records=suppliers)
    initial_log = read_execution_log(area)
    for batch in (FIRST, SECOND):
        stage_crm_supplier(spark, data_dir, batch, area.root)
    with pytest.raises(RefreshError):
        stage_crm_supplier(spark, str(tmp_path / "nowhere"), FIRST, area.root)

    (metrics_row,) = area.read_metrics().collect()
    metrics = json.loads(metrics_row.metrics_json)
    assert metrics["summary"] == {"total_queried": 5, "total_inserted": 4}
    assert list(metrics["sources"]["salesforce"]) == ["company", "supplier"]
    (log_entry,) = read_execution_log(area).values()
    assert log_entry.asDict() == {
        **initial_log[FIRST.batch_id].asDict(),
        "records_processed": 4,
    }
    assert area.partial_loads.read_log().count() == 2


def test_nightly_job_fails_on_skipped_table_and_reload_clears_error(
    spark, area, tmp_path
):
    data_dir = str(tmp_path / "data")
    catalog = Catalog(
        (*ENTRIES[:2], replace(ENTRIES[2], definition_file=tmp_path / "missing"))
    )
    with pytest.raises(RefreshError, match="stg_sf_supplier") as exc_info:
        nightly_full_refresh(
            spark, data_dir, batch=SECOND, output_dir=area.root, catalog=catalog
        )
    counts_df = summarize_load_counts(spark, exc_info.value.outcomes, SECOND)
    assert [row.rows_inserted for row in counts_df.collect()] == [1, 1, 0]
    assert read_stored_batch_ids(area) == [[SECOND.batch_id], [SECOND.batch_id], []]

    stage_crm_supplier(spark, data_dir, SECOND, area.root)
    log_entry = read_execution_log(area)[SECOND.batch_id]
    assert (log_entry.status, log_entry.records_processed, log_entry.error_message) == (
        "succeeded",
        3,
        None,
    )


def test_empty_extract_truncates_table(spark, area, tmp_path):
    original_dtypes = [area.read(table).dtypes for table in TABLES]
    outcomes = refresh(
        ENTRIES,
        create_file_sources(spark, write_warehouse(tmp_path / "bare")),
        area,
        SECOND,
    )
    assert {outcome.status for outcome in outcomes} == {"empty"}
    assert read_stored_batch_ids(area) == [[], [], []]
    assert [area.read(table).dtypes for table in TABLES] == original_dtypes


def test_task_retries_do_not_duplicate_counts_or_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(100_000).mapInArrow(fail_first_attempt, "id bigint")
    definition = Definition("", Layout.parse({"id": "text(4)"}))
    extract = run_extract(
        Mock(extract=lambda *_: df), definition, FIRST, str(tmp_path / "landed")
    )
    assert (extract.rows_queried, extract.rows_accepted) == (100_000, 10_000)
    assert (
        spark.read.parquet(extract.rejected_folder).count()
        == extract.rows_quarantined
        == 90_000
    )


def test_untuned_session_extracts_without_sort_and_restores_settings(spark, sources):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_limits = []

    def spy_extract(*args):
        observed_limits.append(int(spark.conf.get(max_writers_key)))
        return sources[WAREHOUSE].extract(*args)

    with settings_applied(spark, {max_writers_key: "0"}):
        spark.conf.unset(max_writers_key)
        refresh(
            ENTRIES[:1],
            {WAREHOUSE: Mock(extract=spy_extract)},
            StagingArea(spark),
            FIRST,
        )
        assert spark.conf.get(max_writers_key) == "0"
    assert observed_limits[0] > len(["accepted", "rejected", "aside"])


def test_extract_limits_parquet_dictionary_size_and_disables_statistics(
    spark, tmp_path
):
    df = spark.range(100_000, numPartitions=1).selectExpr("md5(string(id div 5)) AS id")
    definition = Definition("", Layout.parse({"id": "text(50)"}))
    extract = run_extract(
        Mock(extract=lambda *_: df), definition, FIRST, str(tmp_path / "landed")
    )
    (parquet_file,) = tmp_path.glob("landed/verdict=accepted/*.parquet")
    column_metadata = pq.read_metadata(parquet_file).row_group(0).column(0)
    assert (
        column_metadata.data_page_offset < 100_000 and not column_metadata.is_stats_set
    )
    assert collect_multiset(
        spark.read.parquet(extract.accepted_folder), "id"
    ) == collect_multiset(df)
