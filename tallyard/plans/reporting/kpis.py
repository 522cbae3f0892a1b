"""Load KPIs and volume trends relative to earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.ratios import health, percent_of_rows
from tallyard.operators.ordered import SUM, with_preceding
from tallyard.scratch import materialize
from tallyard.sources import metrics
from tallyard.sources.files import read_table

WAREHOUSE_SOURCE = "redshift"


def compute_kpis(documents: DataFrame) -> DataFrame:
    """Compute the KPIs for each readable metrics document.

    These are item volume, percentage staged, referral and adjustment ratios, and health.
    """
    counts = documents.filter(F.col("document").isNotNull()).select(
        "batch_id",
        F.col("document.timestamp").alias("metrics_timestamp"),
        *(
            metrics.get_query_count(WAREHOUSE_SOURCE, query_name, count_field).alias(
                name
            )
            for name, query_name, count_field in (
                ("current_volume", "commission_items", "rows_queried"),
                ("staged", "commission_items", "rows_inserted"),
                ("referrals", "referral_payments", "rows_queried"),
                ("adjustments", "adjustment_items", "rows_queried"),
            )
        ),
    )
    return counts.select(
        "batch_id",
        "metrics_timestamp",
        "current_volume",
        percent_of_rows("staged", "current_volume").alias("quality_score"),
        percent_of_rows("referrals", "current_volume").alias("referral_ratio"),
        percent_of_rows("adjustments", "current_volume").alias("adjustment_ratio"),
        health("staged", "current_volume").alias("health"),
    )


def load_kpi_trend(
    spark: SparkSession, data_dir: str, *, history: DataFrame | None = None
) -> DataFrame:
    """Return each load's KPIs and compare its volume with the mean of all earlier loads."""
    history = history or read_table(spark, data_dir, "load_history")
    kpis = materialize(
        compute_kpis(metrics.parse_documents(history)).drop("metrics_timestamp")
    )
    volume = F.col("current_volume")
    load_volumes = kpis.withColumns(
        {"volume": volume.cast("decimal(28,0)"), "loads": F.lit(1)}
    )
    running_totals = with_preceding(
        load_volumes,
        ["volume", "loads"],
        SUM,
        order=["batch_id"],
        buckets=[metrics.batch_day()],
    )

    average = F.col("preceding_volume").cast("double") / F.col("preceding_loads")
    is_above_average = F.col("volume") * F.col("preceding_loads") > F.col(
        "preceding_volume"
    )
    return running_totals.select(
        *kpis.columns,
        average.alias("average_volume"),
        F.when(is_above_average, "increasing")
        .when(~is_above_average, "decreasing")
        .alias("volume_trend"),
        F.try_divide((volume - average) * 100, average).alias("volume_change_pct"),
    )
