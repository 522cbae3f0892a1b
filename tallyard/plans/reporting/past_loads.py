"""Historical reports across all loads: row counts per query and execution reliability."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.ratios import percent_of_rows
from tallyard.functions.times import seconds_between
from tallyard.operators.joins import union_by_name
from tallyard.operators.ordered import MAX, with_preceding
from tallyard.scratch import materialize, new_scratch_path
from tallyard.sinks.table import get_output_table
from tallyard.sources import metrics
from tallyard.sources.files import read_table

log = logging.getLogger(__name__)


def load_metrics_history(
    spark: SparkSession,
    data_dir: str,
    *,
    history: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new batches to the metrics history table and return the full history.

    Unreadable documents produce no rows. They are recorded in the ``unreadable_metrics`` table
    and retried on the next run.
    """
    history = history or read_table(spark, data_dir, "load_history")
    output_dir = output_dir or new_scratch_path(spark, "metrics")
    history_table = get_output_table(spark, output_dir, "metrics_history")
    if history_table.exists():
        loaded_ids = (
            history_table.read()
            .select(F.col("batch_id").alias("execution_id"))
            .distinct()
        )
        history = history.join(loaded_ids, "execution_id", "left_anti")
    documents = metrics.parse_documents(history)
    query_counts = metrics.explode_query_counts(documents).withColumns(
        {
            "rows_lost": F.col("rows_queried") - F.col("rows_inserted"),
            "success_rate": percent_of_rows("rows_inserted", "rows_queried"),
        }
    )
    history_table.append(query_counts)

    unreadable_table = get_output_table(spark, output_dir, "unreadable_metrics")
    unreadable_table.replace(
        documents.filter("document IS NULL").select("batch_id", "metrics_json")
    )
    if count := unreadable_table.read().count():
        log.warning(
            "%d metrics documents can't be read; see %s", count, unreadable_table.path
        )
    return history_table.read()


def load_volume_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    history: DataFrame | None = None,
    drop_pct: float = 50,
) -> DataFrame:
    """Find queries whose row count fell at least ``drop_pct``% since their last non-empty load.

    A truncated extract loads without errors and with a 100% success rate, so it can only be
    detected by its row count. A query missing from a load's metrics counts as zero rows.
    """
    history = history or read_table(spark, data_dir, "load_history")
    query_keys = ["source", "query_name"]
    rows_queried = F.col("rows_queried")
    documents = metrics.parse_documents(history).filter("document IS NOT NULL")
    documents = materialize(documents.drop("metrics_json"))
    reported = metrics.explode_query_counts(documents)
    # The collected set is bounded by the number of entries the catalog has ever had.
    all_queries = (
        reported.agg(F.collect_set(F.struct(*query_keys))).scalar().alias("names")
    )
    expected = documents.select("batch_id", all_queries).select(
        "batch_id", F.inline("names")
    )
    counts = (
        union_by_name([reported, expected])
        .groupBy("batch_id", *query_keys)
        .agg(F.zeroifnull(F.max(rows_queried)).alias("rows_queried"))
    )
    non_empty_load = F.when(rows_queried > 0, F.struct("batch_id", "rows_queried"))
    volumes = materialize(counts.withColumn("load", non_empty_load))
    with_previous = with_preceding(
        volumes,
        ["load"],
        MAX,
        keys=query_keys,
        order=["batch_id"],
        buckets=[metrics.batch_day()],
    )
    previous_rows = F.col("preceding_load.rows_queried")
    return with_previous.select(
        "batch_id",
        *query_keys,
        rows_queried,
        F.col("preceding_load.batch_id").alias("previous_batch_id"),
        previous_rows.alias("previous_rows"),
        ((previous_rows - rows_queried) * 100.0 / previous_rows).alias("drop_pct"),
    ).filter(F.col("drop_pct") >= drop_pct)


def execution_log_summary(
    spark: SparkSession, data_dir: str, *, history: DataFrame | None = None
) -> DataFrame:
    """Summarise loads by month: counts by status, durations and longest gap between successes."""
    history = history or read_table(spark, data_dir, "load_history")
    start = F.col("start_time")
    status = F.col("status")
    duration = F.when(status == "succeeded", seconds_between(start, F.col("end_time")))
    executions = history.select(start, status, duration.alias("seconds"))

    successes = history.filter(status == "succeeded").select(start, "execution_id")
    refresh_gaps = with_preceding(
        successes,
        ["start_time"],
        MAX,
        order=successes.columns,
        buckets=[start.cast("date")],
    ).select(start, seconds_between(F.col("preceding_start_time"), start).alias("wait"))

    return (
        union_by_name([executions, refresh_gaps])
        .groupBy(F.trunc(start.cast("date"), "month").alias("month_start"))
        .agg(
            F.count(status).alias("executions"),
            F.count_if(status == "succeeded").alias("succeeded"),
            F.count_if(status == "failed").alias("failed"),
            F.count_if(~status.isin("succeeded", "failed")).alias("unfinished"),
            F.try_divide(F.sum("seconds").cast("double"), F.count("seconds")).alias(
                "mean_seconds"
            ),
            F.max("seconds").cast("double").alias("max_seconds"),
            F.max("wait").cast("double").alias("longest_wait_seconds"),
        )
    )
