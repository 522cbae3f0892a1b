"""Cast warehouse amounts and rates to their staging types and report rounding and capping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tallyard.functions import money, names
from tallyard.operators.joins import union_by_name
from tallyard.operators.normalize import normalize_columns
from tallyard.sources.files import read_table

ITEM_VALUE_COLUMNS = (
    "net_billed",
    "gross_commission",
    "sales_commission",
    "referral_override",
    "referral_deduction",
    "gross_profit",
    "raw_sales_commission",
    "split_rate",
    "sales_commission_rate",
    "date_added",
)
ADJUSTMENT_AMOUNT_COLUMNS = ("net_billed", "gross_commission", "sales_commission")
MONITORED_TABLES = ("commission_items", "referral_payments")
MONITORED_COLUMN_KEYWORDS = (*names.KIND_KEYWORDS["money"], "rate")


def normalize_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each item's amounts, rates and timestamp to staging types and report capped values."""
    value_exprs = (f"commission_item_{name} AS {name}" for name in ITEM_VALUE_COLUMNS)
    items = read_table(spark, data_dir, "commission_items")
    return normalize_columns(items.selectExpr("commission_item_id", *value_exprs))


def normalize_referral_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum normalized referral amounts per run and report the effects of rounding and capping."""
    amount = F.col("referral_payment_amount")
    payments = read_table(spark, data_dir, "referral_payments").withColumns(
        {"narrowed": money.narrow(amount), "is_oversized": money.is_oversized(amount)}
    )
    # Cast first: at the source's full precision, the subtraction would lose a decimal place.
    rounding_diff = F.when(
        ~F.col("is_oversized"), F.col("narrowed") - amount.try_cast("decimal(26,10)")
    )
    return payments.groupBy("run_key").agg(
        F.count("*").alias("payments"),
        F.count_if(amount.isNull()).alias("null_amounts"),
        F.count_if("is_oversized").alias("oversized"),
        money.total("narrowed").alias("normalized_total"),
        F.coalesce(F.sum(rounding_diff), F.lit(0))
        .cast("decimal(38,10)")
        .alias("rounding_difference"),
    )


def parse_adjustment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manually entered adjustment amount as money and record the outcome.

    Non-numeric text is marked ``invalid`` and gets a null amount, since zero would hide the error.
    """
    amount_exprs = (
        f"commission_adjustment_{name} AS {name}" for name in ADJUSTMENT_AMOUNT_COLUMNS
    )
    raw_text = F.col("raw_text")
    outcome = (
        F.when(money.is_missing_text(raw_text), "missing")
        .when(money.is_invalid_text(raw_text), "invalid")
        .when(money.is_oversized_numeral(raw_text), "capped")
        .otherwise("ok")
    )
    return (
        read_table(spark, data_dir, "commission_adjustments")
        .selectExpr("commission_adjustment_id", *amount_exprs)
        .unpivot("commission_adjustment_id", None, "field", "raw_text")
        .withColumns({"amount": money.parse_number(raw_text), "outcome": outcome})
    )


def capped_value_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each money and rate column, count the values that don't fit its staging type."""
    return union_by_name(
        _profile_monitored_columns(read_table(spark, data_dir, name), name)
        for name in MONITORED_TABLES
    )


def _profile_monitored_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile all monitored columns of a table in a single scan."""
    profile_exprs = [
        _value_profile_expr(field.name)
        for field in df.schema
        if isinstance(field.dataType, FractionalType)
        and names.contains_keyword(field.name, MONITORED_COLUMN_KEYWORDS)
    ]
    profiles = df.agg(F.array(*profile_exprs).alias("columns"))
    return profiles.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def _value_profile_expr(column: str) -> Column:
    value = F.col(column)
    number_format = names.infer_number_format(column)
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(F.isnan(value)).alias("nan_values"),
        F.count_if(money.is_oversized(value, number_format)).alias("oversized"),
        F.count_if(money.is_capped(value, number_format)).alias("capped"),
    )
