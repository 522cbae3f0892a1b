"""Staged item history for all runs, beyond the nightly window, and diffs between snapshots."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH, LINEAGE_COLUMNS, Batch
from tallyard.functions import money
from tallyard.functions.digests import row_digest
from tallyard.operators.joins import union_by_name
from tallyard.plans.staging.live import ITEMS_TABLE, LazyStaging
from tallyard.sinks.table import Table, get_output_table
from tallyard.sources.files import read_table

COMMISSION = "commission_item_sales_commission"


def run_history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    backfill: Batch | None = None,
    batch: Batch = DEFAULT_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the item history of all runs and return row counts and commission totals per run.

    If the history table doesn't exist, it is first backfilled with the items as of the start of
    ``backfill`` (default: a week before ``batch``). ``batch`` then overwrites the partitions of the
    current runs, leaving other partitions untouched.
    """
    history = get_output_table(spark, output_dir, "commission_item_history")
    if not history.exists():
        backfill = replace(backfill or batch.days_before(7), all_runs=True)
        history.put_by(
            "run_key",
            LazyStaging.as_it_was(spark, data_dir, backfill).read(ITEMS_TABLE),
        )
    current_items = LazyStaging(spark, data_dir, batch).read(ITEMS_TABLE)
    history.put_by(
        "run_key",
        current_items,
        replacing=_stored_current_runs(history, data_dir, batch),
    )
    return (
        history.read()
        .groupBy("run_key", "etl_batch_id")
        .agg(
            F.count("*").alias("item_rows"),
            money.total(COMMISSION).alias("sales_commission"),
        )
    )


def _stored_current_runs(history: Table, data_dir: str, batch: Batch) -> list[str]:
    """Return the stored run keys the batch covers, so runs with no items left are cleared too."""
    run_key = F.col("run_key").cast("string")
    runs = read_table(history.spark, data_dir, "commission_runs").filter(
        batch.run_condition
    )
    stored_runs = runs.filter(run_key.isin(list(history.current().parts))).select(
        run_key
    )
    return [key for (key,) in stored_runs.collect()]


def staging_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: Batch | None = None,
    batch: Batch = DEFAULT_BATCH,
) -> DataFrame:
    """Return the staged items that were added, removed or changed between two full refreshes.

    ``earlier`` defaults to a week before ``batch``.
    """
    old_df = LazyStaging.as_it_was(
        spark, data_dir, earlier or batch.days_before(7)
    ).read(ITEMS_TABLE)
    return find_changed_items(
        old_df, LazyStaging(spark, data_dir, batch).read(ITEMS_TABLE)
    )


def find_changed_items(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two snapshots by item id, counting duplicate rows and ignoring lineage columns."""
    row_hash = row_digest(new_df.drop(*LINEAGE_COLUMNS))
    combined = union_by_name(
        [
            old_df.withColumn("is_new", F.lit(False)),
            new_df.withColumn("is_new", F.lit(True)),
        ]
    )
    versions = combined.groupBy("commission_item_id", COMMISSION, row_hash).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )
    old_count = F.col("old_rows")
    new_count = F.col("new_rows")
    items = versions.groupBy("commission_item_id").agg(
        F.bool_or(old_count != new_count).alias("differs"),
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        money.total(F.col(COMMISSION) * old_count).alias("old_commission"),
        money.total(F.col(COMMISSION) * new_count).alias("new_commission"),
    )
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return items.filter("differs").select(
        "commission_item_id",
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        "old_commission",
        "new_commission",
    )
