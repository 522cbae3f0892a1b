"""Commission item audits: chargebacks, duplicate payments, rate outliers and balance mismatches."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.money import TOTAL_TYPE, round_to_cents
from tallyard.operators.columns import with_column_once
from tallyard.operators.joins import skew_join
from tallyard.operators.ordered import as_of_join, lower_median
from tallyard.sources.files import read_table

# Breakdown of an item's amounts: each must equal the sum of its components.
AMOUNT_COMPONENTS = {
    "raw_sales_commission": ("sales_commission", "referral_deduction"),
    "gross_commission": (
        "sales_commission",
        "referral_deduction",
        "referral_override",
        "gross_profit",
    ),
}


def chargeback_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie each negative item to the latest earlier item of its account and product that it undoes.

    The original has exactly the opposite net billed amount, and may serve several chargebacks.
    """
    items = read_table(spark, data_dir, "commission_items")
    join_keys = ["account_key", "product_key", "size"]

    def filter_by_sign(comparison: str) -> DataFrame:
        # Filter on the unrounded value first so that the predicate is pushed down to the scan.
        filtered_df = items.filter(f"commission_item_net_billed {comparison} 0").select(
            "commission_item_id",
            "account_key",
            "product_key",
            F.abs(round_to_cents("commission_item_net_billed")).alias("size"),
            F.col("commission_item_date_added").alias("added"),
        )
        return filtered_df.filter("size > 0")

    chargebacks = filter_by_sign("<")
    originals = skew_join(
        filter_by_sign(">"),
        chargebacks.select(*join_keys).distinct(),
        join_keys,
        "semi",
    )
    added_date = F.col("added").cast("date")
    matched_df = as_of_join(
        chargebacks,
        originals,
        keys=join_keys,
        time="added",
        value="commission_item_id",
        buckets=[added_date, F.hour("added") * 60 + F.minute("added")],
    )
    return matched_df.select(
        F.col("commission_item_id").alias("chargeback_id"),
        "account_key",
        (-F.col("size")).alias("net_billed"),
        F.col("match.commission_item_id").alias("original_id"),
        F.datediff(added_date, F.col("match.added").cast("date")).alias("days_later"),
    )


def duplicate_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges with the same account, product, bill month and amount but different item ids."""
    charge_keys = ["account_key", "product_key", "bill_month", "net_billed"]
    items = read_table(spark, data_dir, "commission_items").select(
        "account_key",
        "product_key",
        F.trim("commission_item_variable_2471_bill_month").alias("bill_month"),
        round_to_cents("commission_item_net_billed").alias("net_billed"),
        "commission_item_id",
        "run_key",
    )
    # Prefilter on min and max id so that exact distinct counts run only on the few suspects.
    suspects = (
        items.groupBy(*charge_keys)
        .agg(
            F.min("commission_item_id").alias("first_item_id"),
            F.max("commission_item_id").alias("last_item_id"),
        )
        .filter("first_item_id < last_item_id AND bill_month <> '' AND net_billed > 0")
    )
    return (
        skew_join(items, suspects, charge_keys)
        .groupBy(*suspects.columns)
        .agg(
            F.count_distinct("commission_item_id").alias("id_count"),
            F.count_distinct("run_key").alias("run_count"),
        )
        .select(*charge_keys, "id_count", "first_item_id", "last_item_id", "run_count")
    )


def commission_rate_outliers(
    spark: SparkSession, data_dir: str, *, threshold: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find items whose paid rate is more than ``threshold`` from their product's exact median."""
    rate = F.try_divide(
        round_to_cents("commission_item_gross_commission"),
        round_to_cents("commission_item_net_billed"),
    )
    items = read_table(spark, data_dir, "commission_items").filter(
        "commission_item_net_billed > 0 AND product_key IS NOT NULL"
    )
    items_with_rate = with_column_once(items, "paid_rate", rate.cast("decimal(22,4)"))
    valid_df = items_with_rate.dropna(subset="paid_rate")
    # Rates have four decimal places, so a bucket of width 1 holds at most 10,000 distinct values.
    medians = lower_median(
        valid_df, ["product_key"], "paid_rate", buckets=[F.floor("paid_rate")]
    )
    deviation = F.col("paid_rate") - F.col("median")
    return (
        skew_join(valid_df, medians, "product_key")
        .filter(F.abs(deviation) > threshold)
        .select(
            "commission_item_id",
            "product_key",
            "paid_rate",
            F.col("median").alias("median_rate"),
            F.when(deviation < 0, "under").otherwise("over").alias("direction"),
        )
    )


def item_balance_audit(
    spark: SparkSession, data_dir: str, *, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find item amounts that differ from the sum of their components by more than ``tolerance``.

    The tolerance allows for rounding. Missing or implausible amounts count as 0, as in all totals.
    """

    def build_balance(amount: str, components: tuple[str, ...]) -> Column:
        component_sum = (
            reduce(add, map(F.col, components)).cast(TOTAL_TYPE).alias("shared")
        )
        stated_amount = F.col(amount).cast(TOTAL_TYPE).alias("stated")
        return F.struct(F.lit(amount).alias("amount"), stated_amount, component_sum)

    amount_cols = {
        name
        for amount, components in AMOUNT_COMPONENTS.items()
        for name in (amount, *components)
    }
    balances = F.array(
        *(
            build_balance(amount, components)
            for amount, components in AMOUNT_COMPONENTS.items()
        )
    )
    return (
        read_table(spark, data_dir, "commission_items")
        .withColumns(
            {
                name: F.zeroifnull(round_to_cents(f"commission_item_{name}"))
                for name in amount_cols
            }
        )
        .select("commission_item_id", "run_key", F.inline(balances))
        .withColumn("difference", F.col("stated") - F.col("shared"))
        .filter(F.abs("difference") > tolerance)
    )
