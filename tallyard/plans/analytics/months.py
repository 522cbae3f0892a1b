"""Monthly commission analytics. Items are aggregated by month first, so that downstream windows
process one row per month regardless of how many items an account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.money import round_to_cents, total
from tallyard.functions.times import month_start, parse_month_number
from tallyard.plans.analytics.dimensions import with_month
from tallyard.sources.files import read_table

GROSS = "commission_item_gross_commission"


def read_items_with_month(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Read items with their run's ``month``, dropping rows where it or any of ``keys`` is null."""
    items = read_table(spark, data_dir, "commission_items").dropna(subset=keys)
    return with_month(items, read_table(spark, data_dir, "commission_runs"))


def monthly_commission(items: DataFrame, *keys: str) -> DataFrame:
    """Sum gross ``commission`` by ``keys`` and ``month``. Months without items are omitted."""
    return items.groupBy(*keys, "month").agg(
        total(round_to_cents(GROSS)).alias("commission")
    )


def account_month_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's commission month over month and add its year-to-date total.

    ``movement`` marks accounts that are ``new``, ``lost`` or ``returned``. Otherwise it shows
    whether commission went ``up``, ``down`` or stayed ``flat``.
    """
    items = read_items_with_month(spark, data_dir, "account_key")
    latest_month = items.agg(F.max("month")).scalar()
    month = F.col("month")
    commission = F.col("commission")
    account_window = Window.partitionBy("account_key").orderBy("month")
    ytd_window = Window.partitionBy("account_key", F.floor(month / 12)).orderBy("month")

    # Insert a null-commission row for the first inactive month after an active one.
    inactive_next_month = ~F.lead(month).over(account_window).eqNullSafe(month + 1)
    offset = F.col("step")
    monthly_df = (
        monthly_commission(items, "account_key")
        .withColumn("last_step", inactive_next_month.cast("int"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "last_step")))
        .withColumns(
            {"month": month + offset, "commission": F.when(offset == 0, commission)}
        )
        .filter(month <= latest_month)
    )
    previous_commission = F.lag(commission).over(account_window)
    movement = (
        F.when(commission.isNull(), "lost")
        .when(F.lag(month).over(account_window).isNull(), "new")
        .when(previous_commission.isNull(), "returned")
        .when(commission > previous_commission, "up")
        .when(commission < previous_commission, "down")
        .otherwise("flat")
    )
    return monthly_df.select(
        "account_key",
        month_start(month).alias("month_start"),
        F.zeroifnull(commission).alias("gross_commission"),
        F.zeroifnull(previous_commission).alias("previous_commission"),
        F.zeroifnull(F.sum(commission).over(ytd_window)).alias("year_to_date"),
        movement.alias("movement"),
    )


def missing_commission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of months in which a recurring commission was skipped and later resumed."""
    keys = ["account_key", "product_key"]
    monthly_df = monthly_commission(
        read_items_with_month(spark, data_dir, *keys), *keys
    )
    month = F.col("month")
    next_paid_month = F.col("resumed")
    return (
        monthly_df.withColumn(
            "resumed", F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
        )
        .filter(next_paid_month > month + 1)
        .select(
            *keys,
            month_start(month + 1).alias("gap_start"),
            month_start(next_paid_month - 1).alias("gap_end"),
            (next_paid_month - month - 1).alias("months_missing"),
            F.col("commission").alias("last_commission"),
        )
    )


def supplier_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item counts and commission by supplier and months from billing to payment."""
    items = read_table(spark, data_dir, "commission_items")
    bill_month = parse_month_number(F.col("commission_item_variable_2471_bill_month"))
    account_totals = (
        with_month(items, read_table(spark, data_dir, "commission_runs"), "left")
        .groupBy("account_key", (F.col("month") - bill_month).alias("lag_months"))
        .agg(
            F.count("*").alias("item_rows"),
            total(round_to_cents(GROSS)).alias("commission"),
        )
    )
    return (
        account_totals.join(
            read_table(spark, data_dir, "accounts"), "account_key", "left"
        )
        .groupBy(F.col("account_supplier_id").alias("supplier_id"), "lag_months")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            total("commission").alias("gross_commission"),
        )
    )
