"""Streaming tests that deliver one file at a time and simulate a crash before each commit."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.live import ITEMS_TABLE
from tallyard.sinks.table import Table
from tallyard.sources.files import read_stream, read_table
from tallyard.streaming.crm_copy import start_crm_replication
from tallyard.streaming.intake import watch_daily_intake, watch_import_sessions
from tallyard.streaming.referral_match import BLOCK_BITS, start_referral_matching
from tallyard.streaming.rep_totals import start_rep_totals
from tallyard.streaming.staging import start_item_staging
from tests.builders import item, active_crm_payload, payment, write_warehouse
from tests.support import make_crm_rows, collect_multiset, write_rows

START = datetime(2025, 3, 9, 1, 55)


class StreamHarness:
    """Deliver files to a streaming job, replaying the previous batch to simulate crash recovery."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._deliveries = 0
        self.output = str(base_dir / "output")
        self.data_dir = write_warehouse(base_dir / "data")
        self.products = read_table(spark, self.data_dir, "products")

    def stream(self, table_name="commission_items"):
        (self._folder / table_name).mkdir(exist_ok=True)
        return read_stream(self._spark, str(self._folder / table_name), table_name)

    def deliver(self, start_job, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            write_rows(
                self._folder / table_name / f"{self._deliveries}.parquet",
                table_name,
                rows,
            )
        # Delete the previous batch's commit marker so Spark replays a batch it already wrote.
        for marker in (self._folder / "output/checkpoint/commits").glob(
            f"*{self._deliveries - 1}*"
        ):
            marker.unlink()
        self._deliveries += 1
        return start_job().result()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.table.BUNDLE_SIZE", 1)
    return StreamHarness(spark, tmp_path)


def time_after_start(minutes, microseconds=0):
    return START + timedelta(minutes=minutes, microseconds=microseconds)


def test_items_are_staged_quarantined_and_counted_exactly_once(spark, feed):
    def start_job():
        return start_item_staging(feed.stream(), feed.data_dir, feed.output)

    feed.deliver(
        start_job, commission_items=[item(1), item(2, created_from_item_name="x" * 256)]
    )
    staged_df = feed.deliver(start_job, commission_items=[item(1), item(3, run_key=9)])
    assert collect_multiset(staged_df, "commission_item_id") == {("1",): 2}
    staging_area = StagingArea(spark, feed.output)
    assert collect_multiset(
        staging_area.quarantine_of(ITEMS_TABLE).read(), "reject_reason"
    ) == {("too_long",): 1}
    assert collect_multiset(
        staging_area.read_metrics(), "execution_id"
    ) == collect_multiset(staged_df, "etl_batch_id")


def test_only_newer_record_overrides_tombstone(spark, feed):
    def start_job():
        return start_crm_replication(feed.stream("crm_records"), feed.output)

    def make_record(record_id, day, is_deleted=False):
        return "agency", active_crm_payload(
            record_id, SystemModstamp=f"2025-01-0{day}", IsDeleted=is_deleted
        )

    first_batch = [
        make_record("a", 5, True),
        make_record("b", 5, True),
        make_record("c", 5),
        make_record(7, 5),
    ]
    feed.deliver(start_job, crm_records=make_crm_rows(*first_batch))
    second_batch = [
        make_record("a", 4),
        make_record("b", 6),
        make_record("c", 5),
        make_record("d", 5, "false"),
    ]
    replica_df = feed.deliver(
        start_job, crm_records=make_crm_rows(*second_batch, first_seq=11)
    )
    assert collect_multiset(replica_df, "id", "record_seq") == {
        ("b", 12): 1,
        ("c", 13): 1,
    }
    quarantine_df = Table(spark, f"{feed.output}/quarantine").read()
    assert collect_multiset(quarantine_df, "reject_reason") == {
        ("null_key",): 1,
        ("no_delete_flag",): 1,
    }


def test_rep_totals_deduplicate_redelivered_items(feed):
    def start_job():
        return start_rep_totals(feed.stream(), feed.output)

    feed.deliver(
        start_job,
        commission_items=[item(1, net_billed=1.004), item(2, rep_key=None)] * 2,
    )
    restated_item = item(1, net_billed=2.0)
    redelivered_items = [
        item(1, net_billed=0.995),
        restated_item,
        item(2, rep_key=None, net_billed=nan),
    ]
    feed.deliver(start_job, commission_items=redelivered_items)
    totals_df = feed.deliver(start_job, commission_items=redelivered_items)
    assert collect_multiset(totals_df, "rep_key", "item_count", "net_billed") == {
        (1, 2, 3): 1,
        (None, 1, 0): 1,
    }


def test_late_items_are_aggregated_by_event_date(feed):
    def start_job():
        return watch_daily_intake(feed.stream(), feed.products, feed.output)

    feed.deliver(
        start_job,
        commission_items=[item(1, date_added=datetime(2025, 7, 1), product_key=9)],
    )
    late_items = [
        item(2, date_added=START, gross_commission=value)
        for value in (2.675, nan, -inf, None)
    ]
    assert set(
        collect_multiset(
            feed.deliver(start_job, commission_items=[*late_items, item(3)])
        )
    ) == {
        (date(2025, 7, 1), None, 1, 1, 0, 0),
        (START.date(), "S1", 4, 2, 1, Decimal("2.68")),
    }


def test_batch_writes_only_changed_days(spark, feed, monkeypatch):
    def start_job():
        return watch_daily_intake(
            feed.stream(), feed.products, feed.output, state_partitions=2
        )

    monkeypatch.setattr("tallyard.sinks.keyed.REWRITE_SHARE", inf)
    daily_items = [
        item(day, date_added=START + timedelta(day), gross_commission=1)
        for day in range(30)
    ]
    feed.deliver(start_job, commission_items=daily_items)
    daily_df = feed.deliver(
        start_job, commission_items=[item(30, date_added=START, gross_commission=-3)]
    )
    assert collect_multiset(daily_df, "item_rows", "gross_commission") == {
        (1, 1): 29,
        (2, -2): 1,
    }
    intake_table = Table(spark, f"{feed.output}/daily_intake")
    assert [
        intake_table.read([name]).count() for name in intake_table.current().parts
    ] == [30, 1]


def test_late_item_merges_sessions_and_exact_ten_minute_gap_does_not_split(feed):
    def start_job():
        return watch_import_sessions(feed.stream(), feed.products, feed.output)

    def make_items(*event_times):
        return [item(1, date_added=event_time) for event_time in event_times]

    assert (
        feed.deliver(
            start_job,
            commission_items=make_items(
                START, time_after_start(20), time_after_start(30)
            ),
        ).count()
        == 2
    )
    sessions_df = feed.deliver(
        start_job,
        commission_items=make_items(
            time_after_start(10), time_after_start(40, 1), None
        ),
    )
    last_event_time = time_after_start(40, microseconds=1)
    assert set(collect_multiset(sessions_df)) == {
        ("S1", START, time_after_start(30), 4),
        ("S1", last_event_time, last_event_time, 1),
    }


def test_payments_and_items_match_regardless_of_arrival_order(feed):
    def start_job():
        return start_referral_matching(
            feed.stream("referral_payments"), feed.stream(), feed.output
        )

    feed.deliver(
        start_job,
        commission_items=[item(1), item(3)],
        referral_payments=map(payment, (2, 3, None)),
    )
    feed.deliver(start_job, commission_items=[item(2), item(2), item(3), item(4)])
    matched_df = feed.deliver(start_job, referral_payments=[payment(1), payment(5)])
    assert collect_multiset(matched_df, "commission_item_id") == {
        (1,): 1,
        (2,): 2,
        (3,): 2,
    }


def test_batch_prunes_unrelated_id_blocks(feed, tmp_path):
    def start_job():
        return start_referral_matching(
            feed.stream("referral_payments"), feed.stream(), feed.output
        )

    low_id, middle_id, high_id = (block << BLOCK_BITS for block in (0, 1, 2))
    feed.deliver(start_job, commission_items=map(item, (low_id, middle_id, high_id)))
    feed.deliver(start_job, commission_items=[])
    # Corrupt the middle block so that any attempt to read it fails.
    block_files = list(tmp_path.glob("output/arrivals/data/*/*=item_1_0/*.parquet"))
    for file in block_files:
        file.write_bytes(bytes(file.stat().st_size))
    matched_df = feed.deliver(
        start_job, referral_payments=map(payment, (low_id, high_id))
    )
    assert block_files and collect_multiset(matched_df, "commission_item_id") == {
        (low_id,): 1,
        (high_id,): 1,
    }
