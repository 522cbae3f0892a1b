"""Test query plan properties that matter at cluster scale but are not visible in query results."""

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH
from tallyard.catalog import Layout
from tallyard.jobs import JOBS
from tallyard.operators import conform
from tallyard.operators.graph import with_component
from tallyard.operators.joins import skew_join
from tallyard.plans.staging.live import ITEMS_TABLE, REFERRALS_TABLE, LazyStaging
from tallyard.scratch import get_shared_folder
from tallyard.session import apply_recommended_settings, settings_applied
from tallyard.sources.files import read_table
from tests.builders import DIMENSIONS, item, payment, write_warehouse
from tests.support import sample_dir, collect_multiset, write_rows

ROW_COUNT = 120_000
BACKFILL_BATCH = replace(DEFAULT_BATCH, all_runs=True)

# Simulate terabyte-scale plans on a few megabytes: disable auto-broadcast and lower the skew thresholds.
MINI_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 1."""
    with settings_applied(spark, MINI_CLUSTER_SETTINGS):
        key_expr = "if(id % 3 = 0, 1, id % 1000) AS key"
        yield spark.range(ROW_COUNT, numPartitions=8).selectExpr(
            "id", key_expr, "xxhash64(id) AS noise"
        )


def largest_partition_fraction(df):
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [
        row.size
        for row in by_partition.agg(
            F.count("*").alias("size"), F.max("noise")
        ).collect()
    ]
    assert sum(sizes) == ROW_COUNT
    return max(sizes) / ROW_COUNT


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def capture_job_plans(spark, job_name, capsys, monkeypatch):
    """Return the concatenated query plans of a job's intermediate writes and its result."""
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def spy_write(writer, *args):
        written_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    result_df = JOBS[job_name](spark, sample_dir("sf0.001"))
    return "".join(capture_plan(df, capsys) for df in (*written_dfs, result_df))


def get_shuffled_columns(plan):
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_fraction(skewed.join(counts_df, "key")) > 0.33
    assert largest_partition_fraction(skew_join(skewed, counts_df, "key")) < 0.12


def test_validation_spreads_duplicate_keys_across_partitions(skewed):
    layout = Layout.parse({"key": "text(18)", "noise": "bigint"}, key="key")
    validated_df = conform.screen(skewed.withColumnRenamed("id", "record_seq"), layout)
    assert (
        largest_partition_fraction(
            validated_df.withColumn("noise", F.col("repeats_seq"))
        )
        < 0.12
    )


@pytest.mark.parametrize(
    "batch", [DEFAULT_BATCH, BACKFILL_BATCH], ids=["nightly", "backfill"]
)
def test_extract_spreads_hot_account_key_across_partitions(
    spark, skewed, tmp_path, batch
):
    keys = range(1000)
    data_dir = write_warehouse(
        tmp_path,
        accounts=[{"account_key": key} for key in keys],
        reps=[{"rep_key": key, "rep_agency_id": "G1"} for key in keys],
    )
    columns = ["noise AS commission_item_id", "key AS account_key", "key AS rep_key"]
    items_df = spark.read.parquet(f"{data_dir}/commission_items.parquet").unionByName(
        skewed.selectExpr(*columns, "1L AS run_key", "1L AS product_key"),
        allowMissingColumns=True,
    )
    staged_df = LazyStaging(spark, data_dir, batch, commission_items=items_df).read(
        ITEMS_TABLE
    )
    assert (
        largest_partition_fraction(
            staged_df.withColumnRenamed("commission_item_id", "noise")
        )
        < 0.12
    )


def test_backfill_shuffles_recurring_items_only_once(spark, capsys, tmp_path):
    def capture_backfill_plan(name, items):
        data_dir = write_warehouse(tmp_path / name, commission_items=items)
        with settings_applied(spark, MINI_CLUSTER_SETTINGS):
            small_tables = ("products", "commission_runs")
            broadcast_dfs = {
                table: F.broadcast(read_table(spark, data_dir, table))
                for table in small_tables
            }
            return capture_plan(
                LazyStaging(spark, data_dir, BACKFILL_BATCH, **broadcast_dfs).read(
                    ITEMS_TABLE
                ),
                capsys,
            )

    recurring_plan = capture_backfill_plan("recurring", map(item, range(20)))
    assert get_shuffled_columns(recurring_plan).count("note_for_staff") == 1
    one_off_plan = capture_backfill_plan(
        "one_off", (item(key, account_key=key) for key in range(20))
    )
    assert one_off_plan.count("commission_items.parquet]") == 1


def test_item_scan_pushes_down_run_filter_and_prunes_columns(spark, capsys):
    staged_df = LazyStaging(spark, sample_dir("sf0.001")).read(ITEMS_TABLE)
    plan = capture_plan(staged_df.select("commission_item_id"), capsys)
    scan_match = re.search(
        r"commission_items.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert "In(run_key" in scan_match[1]
    assert "note_for_staff" not in scan_match[2] and "net_billed" not in scan_match[2]


def test_run_filter_is_pushed_down_regardless_of_run_count(spark, capsys, tmp_path):
    runs = [{"run_key": key, "run_is_closed": False} for key in range(1001)]
    data_dir = write_warehouse(
        tmp_path, commission_runs=runs, commission_items=[item(1, run_key=1000)]
    )
    staged_df = LazyStaging(spark, data_dir).read(ITEMS_TABLE)
    assert re.search(
        r"items.parquet\]\nPushedFilters: \[In\(run_key",
        capture_plan(staged_df, capsys),
    )
    assert staged_df.count() == 1


def test_payment_on_oldest_item_does_not_scan_intermediate_runs(spark, tmp_path):
    for table, rows in {
        **DIMENSIONS,
        "referral_payments": map(payment, (10, 50, 60)),
    }.items():
        write_rows(tmp_path / f"{table}.parquet", table, rows)
    run_key_by_item = {10: 5, 20: 4, 30: 3, 40: 2, 50: 1, 60: None}
    items = [
        item(item_id, run_key=run_key) for item_id, run_key in run_key_by_item.items()
    ]
    unpartitioned_dir = write_warehouse(
        tmp_path / "unpartitioned", commission_items=items
    )
    items_df = read_table(spark, unpartitioned_dir, "commission_items")
    items_df.write.partitionBy("run_key").parquet(
        f"{tmp_path}/commission_items.parquet"
    )

    staged_df = LazyStaging(spark, str(tmp_path)).read(REFERRALS_TABLE)
    # Corrupt the intermediate run partitions so that any later read of them fails.
    for file in tmp_path.glob("commission_items.parquet/run_key=[234]/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert collect_multiset(staged_df, "commission_item_id") == {
        ("10",): 1,
        ("50",): 1,
        ("60",): 1,
    }


def test_paid_item_filter_does_not_grow_with_unknown_run_keys(spark, capsys, tmp_path):
    def count_range_predicates(unknown_run_count):
        run_keys = [1, None, -1, *range(100, 100 + unknown_run_count)]
        data_dir = write_warehouse(
            tmp_path / str(unknown_run_count),
            commission_items=[
                item(item_id, run_key=run_key)
                for item_id, run_key in enumerate(run_keys)
            ],
            referral_payments=map(payment, range(len(run_keys))),
        )
        staged_df = LazyStaging(spark, data_dir).read(REFERRALS_TABLE)
        assert staged_df.count() == len(run_keys)
        return len(
            re.findall(r"commission_item_id#\d+L >=", capture_plan(staged_df, capsys))
        )

    assert 0 < count_range_predicates(2) == count_range_predicates(40)


def test_paid_item_lookup_pushes_down_id_range(spark, capsys, tmp_path, monkeypatch):
    items = map(item, range(100))
    payments = map(payment, (50, 60))
    data_dir = write_warehouse(
        tmp_path, commission_items=items, referral_payments=payments
    )
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    plans = []

    def spy_collect(df):
        plans.append(capture_plan(df, capsys))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    assert LazyStaging(spark, data_dir).read(REFERRALS_TABLE).count() == 2
    (pushed_filters,) = re.findall(r"items.parquet\]\n(.*)", "".join(plans))
    assert "GreaterThanOrEqual(commission_item_id,50)" in pushed_filters
    assert "LessThanOrEqual(commission_item_id,60)" in pushed_filters


@pytest.mark.parametrize(
    "name", ["enriched_items_view", "enriched_items_corrected", "approx_heavy_keys"]
)
def test_items_are_scanned_once(spark, capsys, monkeypatch, name):
    assert (
        capture_job_plans(spark, name, capsys, monkeypatch).count(
            "commission_items.parquet]"
        )
        == 1
    )


def test_row_reconciliation_reads_account_keys_for_current_runs_only(spark, capsys):
    plan = capture_plan(
        JOBS["extract_row_conservation"](spark, sample_dir("sf0.001")), capsys
    )
    scan_pattern = (
        r"(?:items|payments).parquet\]\n(PushedFilters: .*\n)?ReadSchema: (.*)"
    )
    pushed_filters = [
        filters
        for filters, columns in re.findall(scan_pattern, plan)
        if "account_key" in columns
    ]
    assert len(pushed_filters) >= 4
    assert all(
        re.search(r"(In|EqualTo)\(run_key", filters) for filters in pushed_filters
    )


def test_duplicate_detection_does_not_shuffle_payloads_or_notes(spark, capsys):
    validated_df = LazyStaging(spark, sample_dir("sf0.001")).screened("stg_sf_company")
    plan = capture_plan(validated_df, capsys)
    # Only the derived payload column (null for valid records) may be shuffled, not the raw one.
    raw_payload_column = re.search(
        r"CASE WHEN isnotnull\(reject_reason#\d+\) THEN (payload#\d+)", plan
    )[1]
    assert "record_seq" in get_shuffled_columns(
        plan
    ) and raw_payload_column not in get_shuffled_columns(plan)
    duplicates_df = JOBS["warehouse_repeated_ids"](spark, sample_dir("sf0.001"))
    shuffled_columns = get_shuffled_columns(capture_plan(duplicates_df, capsys))
    assert "commission_item_id" in shuffled_columns and "note" not in shuffled_columns


def test_partition_pruning_preserves_results(spark, capsys, tmp_path):
    partition_columns = {
        "commission_items": ["run_key"],
        "crm_records": ["object_name"],
    }
    for table in (*DIMENSIONS, *partition_columns):
        df = read_table(spark, sample_dir("sf0.001"), table)
        df.write.partitionBy(partition_columns.get(table, [])).parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for table in (ITEMS_TABLE, "stg_sf_agency"):
        staged_df = LazyStaging(spark, str(tmp_path)).read(table)
        assert re.search(
            r"PartitionFilters: \[.*(run_key|object_name)",
            capture_plan(staged_df, capsys),
        )
        assert collect_multiset(staged_df) == collect_multiset(
            LazyStaging(spark, sample_dir("sf0.001")).read(table)
        )


@pytest.mark.parametrize(
    "name",
    ["enriched_items_view", "account_match_suggestions", "crm_normalize_by_name"],
)
def test_plans_avoid_python_udfs_cartesian_products_and_nested_loop_joins(
    spark, capsys, monkeypatch, name
):
    plan = capture_job_plans(spark, name, capsys, monkeypatch)
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_each_payload_is_parsed_once(spark, capsys):
    validated_df = LazyStaging(spark, sample_dir("sf0.001")).screened(
        "stg_sf_commission_account"
    )
    assert capture_plan(validated_df, capsys).count("regexp_replace(payload") == 1


def test_long_chain_converges_to_one_connected_component(spark):
    nodes_df = spark.range(ROW_COUNT)
    components_df = with_component(
        nodes_df, "id", nodes_df.selectExpr("id AS one", "id + 1 AS other")
    )
    assert components_df.select("component").distinct().count() == 1


def test_skew_settings_can_be_applied_to_running_session(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(skew_factor_key, "5")
    unapplied_settings = apply_recommended_settings(session)
    assert (
        float(session.conf.get(skew_factor_key)) == 2
        and "spark.ui.enabled" in unapplied_settings
    )


def test_cluster_requires_configured_shared_folder():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
