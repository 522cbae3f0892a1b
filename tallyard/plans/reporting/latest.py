"""Reports on the latest load. They run independently of the load and need only its metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.ratios import percent_of_rows
from tallyard.operators.groups import rollup_level
from tallyard.operators.joins import union_by_name
from tallyard.plans.reporting import render
from tallyard.plans.reporting.kpis import compute_kpis
from tallyard.sinks.table import get_output_table
from tallyard.sources import metrics
from tallyard.sources.files import read_table

log = logging.getLogger(__name__)

NO_METRICS_MESSAGE = "The metrics of the latest load are missing or unreadable."


class UnreadableMetricsError(Exception):
    """The latest load's metrics can't be read. Reports never fall back to an older load."""


def latest_load_report(
    spark: SparkSession,
    data_dir: str,
    *,
    history: DataFrame | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the latest load's row counts and success rate per query, per source and overall.

    Writes ``load_report.html``. If the metrics can't be read, logs an error and returns an empty
    DataFrame, or raises :class:`UnreadableMetricsError` if ``strict`` is set.
    """
    latest_metrics = get_latest_metrics(
        history or read_table(spark, data_dir, "load_history")
    )
    # A zero-count row ensures the report has a total even when the metrics list no queries.
    zero_counts = latest_metrics.selectExpr(
        "batch_id", "0L AS rows_queried", "0L AS rows_inserted"
    )
    group_cols = ["batch_id", "source", "query_name"]
    totals = (
        union_by_name([metrics.explode_query_counts(latest_metrics), zero_counts])
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            rollup_level("query", "source", "total").alias("level"),
            F.sum("rows_queried").alias("rows_queried"),
            F.sum("rows_inserted").alias("rows_inserted"),
        )
        .filter("source IS NOT NULL OR level = 'total'")
    )
    report = totals.select(
        "batch_id",
        "level",
        "source",
        "query_name",
        "rows_queried",
        "rows_inserted",
        percent_of_rows("rows_inserted", "rows_queried").alias("success_rate"),
    ).orderBy(F.asc_nulls_last("source"), F.asc_nulls_last("query_name"))
    return _publish_report(report, "load_report", output_dir, strict)


def latest_load_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    history: DataFrame | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the latest load's executive summary: volume, quality, health and the two ratios.

    Writes ``load_summary.html``. Unreadable metrics are handled as in :func:`latest_load_report`.
    """
    latest_metrics = get_latest_metrics(
        history or read_table(spark, data_dir, "load_history")
    )
    return _publish_report(
        compute_kpis(latest_metrics), "load_summary", output_dir, strict
    )


def get_latest_metrics(history: DataFrame) -> DataFrame:
    """Return the latest load's parsed metrics, or an empty DataFrame if they can't be read."""
    return metrics.parse_documents(
        metrics.get_latest_load_with_metrics(history)
    ).filter("document IS NOT NULL")


def _publish_report(
    report: DataFrame, name: str, output_dir: str | None, strict: bool
) -> DataFrame:
    """Write the report as a table and an HTML page.

    Collecting it is safe: apart from totals, it has at most one row per query of a single load.
    """
    table = get_output_table(report.sparkSession, output_dir, name)
    table.replace(report)
    saved_report = table.read()
    rows = saved_report.collect()
    table.files.write_text(
        f"{table.path}.html", render.html_page(name, rows, NO_METRICS_MESSAGE)
    )
    if not rows:
        log.error(NO_METRICS_MESSAGE)
        if strict:
            raise UnreadableMetricsError(NO_METRICS_MESSAGE)
    return saved_report
