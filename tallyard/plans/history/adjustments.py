"""Track the latest version of each adjustment. Edited adjustments are re-sent with the same id."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import DEFAULT_BATCH
from tallyard.functions import money
from tallyard.operators.groups import max_row_per_key
from tallyard.operators.joins import union_by_name
from tallyard.plans.staging.live import ADJUSTMENTS_TABLE, LazyStaging
from tallyard.sinks.keyed import UpsertTable
from tallyard.sinks.table import Table
from tallyard.sources.files import read_table

# Order by modification time. The other columns are tie-breakers, so arrival order has no effect.
VERSION_ORDER = (
    "last_modified",
    "sales_commission",
    "run_key",
    "agency_key",
    "supplier_key",
    "note",
)


class CurrentAdjustments:
    """A table persisted in ``folder`` with one row per adjustment id."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(Table(spark, folder), _get_latest_versions)

    def merge(self, adjustments: DataFrame, batch_id: str) -> None:
        """Upsert ``commission_adjustments`` rows, ignoring older versions and duplicates."""
        self._table.merge(_versions(adjustments), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def superseded_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the commission from duplicate and outdated adjustment versions per run and agency.

    Staging keeps every valid version of an adjustment, so a run's statements are off by this amount.
    Only paid commission is included: versions rejected by staging and withheld amounts are excluded.
    """
    all_runs_batch = replace(DEFAULT_BATCH, all_runs=True)

    def stage_with_sign(df: DataFrame, sign: int) -> DataFrame:
        staging = LazyStaging(
            spark, data_dir, all_runs_batch, commission_adjustments=df
        )
        return staging.read(ADJUSTMENTS_TABLE).withColumn("sign", F.lit(sign))

    adjustments = read_table(spark, data_dir, "commission_adjustments")
    columns = _version_columns()
    sort_key = F.struct(F.struct(*(columns[name] for name in VERSION_ORDER)), "*")
    latest = max_row_per_key(adjustments, ["commission_adjustment_id"], sort_key)
    commission = F.col("commission_adjustment_sales_commission")
    paid_commission = F.when(~money.needs_review(commission), commission)
    # Subtract the latest version of each id from all rows to get superseded totals without a join.
    return (
        union_by_name([stage_with_sign(adjustments, 1), stage_with_sign(latest, -1)])
        .groupBy(
            *(F.col(key).cast("bigint").alias(key) for key in ("run_key", "agency_key"))
        )
        .agg(
            F.sum("sign").alias("superseded_rows"),
            money.total(paid_commission * F.col("sign")).alias("superseded_commission"),
        )
        .filter("superseded_rows > 0")
    )


def _version_columns() -> dict[str, Column]:
    keys = ("commission_adjustment_id", "run_key", "agency_key", "supplier_key")
    return {
        **{key: F.col(key) for key in keys},
        "sales_commission": money.parse_number(
            F.col("commission_adjustment_sales_commission")
        ),
        "note": F.col("commission_adjustment_note"),
        "last_modified": F.col("commission_adjustment_last_modified"),
    }


def _versions(adjustments: DataFrame) -> DataFrame:
    return adjustments.select(
        *(column.alias(name) for name, column in _version_columns().items())
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return max_row_per_key(
        versions, ["commission_adjustment_id"], F.struct(*VERSION_ORDER)
    )
