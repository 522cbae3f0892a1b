"""Running commission totals per run and rep, with redelivered items deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.money import round_to_cents, total
from tallyard.sinks.keyed import UpsertTable
from tallyard.sinks.table import Table
from tallyard.streaming.runner import RunningStream, start

AMOUNT_COLUMNS = ("net_billed", "sales_commission")

# Items can be redelivered at any time, so state never expires. Keep it on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_rep_totals(
    items: DataFrame, folder: str, *, every: str | None = None
) -> RunningStream:
    """Add each micro-batch's previously unseen items to the totals table.

    The deduplication key is the item id, run, rep and both rounded amounts. The number of state
    partitions is fixed by ``spark.sql.shuffle.partitions`` when the job first starts.
    """
    totals = UpsertTable(
        Table(items.sparkSession, f"{folder}/totals"), _aggregate_rep_totals
    )
    amounts = (
        round_to_cents(f"commission_item_{name}").alias(name) for name in AMOUNT_COLUMNS
    )
    rounded_df = items.select("commission_item_id", "run_key", "rep_key", *amounts)
    # ``dropDuplicates`` would shuffle every duplicate of an item to one task; counting aggregates
    # map-side first. An item is new if its count in this micro-batch equals its cumulative count.
    running_counts_df = rounded_df.groupBy(*rounded_df.columns).count()
    signed_counts_df = running_counts_df.union(
        rounded_df.withColumn("count", F.lit(-1))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts_df = batch_df.groupBy(*rounded_df.columns).agg(
            F.sum("count").alias("earlier")
        )
        totals.merge(
            prior_counts_df.filter("earlier = 0").withColumn("item_count", F.lit(1)),
            str(batch_id),
        )

    query = start(
        signed_counts_df, write_batch, folder, every, "update", _ROCKSDB_STATE_SETTINGS
    )
    return RunningStream(query, totals.read)


def _aggregate_rep_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_key", "rep_key").agg(
        F.sum("item_count").alias("item_count"),
        *(total(name).alias(name) for name in AMOUNT_COLUMNS),
    )
