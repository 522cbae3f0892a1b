"""Streaming jobs that monitor incoming items per supplier.

The state of both jobs is bounded by the number of suppliers and the time range, not by the number
of items, and items are pre-aggregated before the shuffle to the state store. The number of state
partitions is fixed by ``state_partitions`` when a job first starts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions import money
from tallyard.plans.analytics.dimensions import with_supplier
from tallyard.sinks.keyed import UpsertTable
from tallyard.sinks.table import Table
from tallyard.streaming.runner import RunningStream, start

DATE_ADDED_COLUMN = "commission_item_date_added"
GROSS_COMMISSION_COLUMN = "commission_item_gross_commission"
STATE_PARTITIONS = 8

# Without this, all items of a supplier would be shuffled to the one task that holds its sessions.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def watch_daily_intake(
    items: DataFrame,
    products: DataFrame,
    folder: str,
    *,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> RunningStream:
    """Start a stream that aggregates intake metrics per event date and supplier.

    The metrics are counts of items, missing values and out-of-range values, plus total gross
    commission. Each micro-batch upserts only the daily totals that changed.
    """
    is_missing = F.col(GROSS_COMMISSION_COLUMN).isNull() | F.isnan(
        GROSS_COMMISSION_COLUMN
    )
    daily_totals = (
        with_supplier(items.filter(F.col(DATE_ADDED_COLUMN).isNotNull()), products)
        .groupBy(
            F.col(DATE_ADDED_COLUMN).cast("date").alias("added_day"), "supplier_id"
        )
        .agg(
            F.count("*").alias("item_rows"),
            F.count_if(is_missing).alias("missing_values"),
            F.count_if(
                ~is_missing & ~money.is_plausible(GROSS_COMMISSION_COLUMN)
            ).alias("oversized_values"),
            money.total(money.round_to_cents(GROSS_COMMISSION_COLUMN)).alias(
                "gross_commission"
            ),
        )
    )
    table = UpsertTable(
        Table(items.sparkSession, f"{folder}/daily_intake"), _get_latest_daily_totals
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, str(batch_id))

    query = start(
        daily_totals,
        upsert_batch,
        folder,
        every,
        "update",
        _shuffle_partition_settings(state_partitions),
    )
    return RunningStream(query, table.read)


def watch_import_sessions(
    items: DataFrame,
    products: DataFrame,
    folder: str,
    *,
    pause: timedelta = timedelta(minutes=10),
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> RunningStream:
    """Start a stream that groups each supplier's items into statement import sessions.

    A session contains no gap longer than ``pause``. A late-arriving item can merge two sessions,
    removing a row from the result, so each micro-batch overwrites the result table.
    """
    session_window = F.session_window(
        DATE_ADDED_COLUMN, f"{pause.total_seconds()} seconds"
    )
    sessions = (
        with_supplier(items, products)
        .dropna(subset=["supplier_id", DATE_ADDED_COLUMN])
        .groupBy("supplier_id", session_window)
        .agg(
            F.min(DATE_ADDED_COLUMN).alias("first_added"),
            F.max(DATE_ADDED_COLUMN).alias("last_added"),
            F.count("*").alias("item_rows"),
        )
        .drop("session_window")
    )
    table = Table(items.sparkSession, f"{folder}/import_sessions")
    spark_settings = {
        **_shuffle_partition_settings(state_partitions),
        **_LOCAL_SESSION_MERGE_SETTINGS,
    }
    query = start(
        sessions,
        lambda batch_df, _: table.replace(batch_df),
        folder,
        every,
        "complete",
        spark_settings,
    )
    return RunningStream(query, table.read)


def _shuffle_partition_settings(num_partitions: int) -> dict[str, str]:
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def _get_latest_daily_totals(days: DataFrame) -> DataFrame:
    """Return the latest totals for each day and supplier.

    Items are append-only, so the row with the highest item count is the latest.
    """
    latest = F.max_by(F.struct(*days.columns), "item_rows").alias("latest")
    return days.groupBy("added_day", "supplier_id").agg(latest).select("latest.*")
