"""Report the status of the staging tables, for verification after a failed or restarted load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.catalog import Entry
from tallyard.operators.joins import union_by_name
from tallyard.plans.staging.area import StagingArea
from tallyard.sources import metrics
from tallyard.sources.inline import create_local_df


def get_table_status(area: StagingArea, entries: Sequence[Entry]) -> DataFrame:
    """Reconcile each staging table's rows against the latest load in the execution log.

    ``stale_rows`` counts rows from any other batch. ``metrics_entries`` counts the latest load's
    metrics entries for the table, and ``logged_rows`` is the inserted row count they report.
    """
    latest_load = area.read_log().orderBy(F.desc("execution_id")).first()
    if latest_load is None:
        raise FileNotFoundError(f"no load has run in {area.root}")
    table_mapping = create_local_df(
        area.spark,
        [(entry.source, entry.name, entry.table, None) for entry in entries],
        "source string, query_name string, target_table string, etl_batch_id string",
    )
    staged_dfs = (
        area.read(entry.table).select(
            F.lit(entry.table).alias("target_table"), "etl_batch_id"
        )
        for entry in entries
        if area.table(entry.table).exists()
    )
    latest_metrics = area.read_metrics().filter(
        F.col("execution_id") == latest_load.execution_id
    )
    counts = metrics.explode_query_counts(metrics.parse_documents(latest_metrics))
    return (
        union_by_name(
            [table_mapping.join(counts, ["source", "query_name"], "left"), *staged_dfs]
        )
        .groupBy("target_table")
        .agg(
            F.count("etl_batch_id").alias("row_count"),
            F.max("etl_batch_id").alias("etl_batch_id"),
            F.count_if(F.col("etl_batch_id") != latest_load.execution_id).alias(
                "stale_rows"
            ),
            F.count("rows_inserted").alias("metrics_entries"),
            F.sum("rows_inserted").alias("logged_rows"),
            F.lit(latest_load.status).alias("last_status"),
        )
    )
