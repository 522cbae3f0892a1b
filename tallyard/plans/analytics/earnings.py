"""Commission earnings by run, supplier, product and rep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.money import round_to_cents, total
from tallyard.functions.ratios import percent
from tallyard.operators.groups import rollup_level
from tallyard.operators.joins import skew_join
from tallyard.operators.ordered import top_ranks
from tallyard.plans.analytics.dimensions import with_supplier
from tallyard.scratch import materialize
from tallyard.sources.files import read_table

ROLLUP_AMOUNTS = ("net_billed", "gross_commission", "gross_profit")


def supplier_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up billing, commission and margin by run, supplier and product, with all subtotals."""
    product_totals = (
        read_table(spark, data_dir, "commission_items")
        .groupBy("run_key", "product_key")
        .agg(
            F.count("*").alias("item_rows"),
            *(
                total(round_to_cents(f"commission_item_{name}")).alias(name)
                for name in ROLLUP_AMOUNTS
            ),
        )
    )
    rollup_keys = ["run_key", "supplier_id", "product_key"]
    totals = (
        with_supplier(product_totals, read_table(spark, data_dir, "products"))
        .rollup(*rollup_keys)
        .agg(
            rollup_level("product", "supplier", "run", "total").alias("level"),
            F.sum("item_rows").alias("item_rows"),
            *(total(name).alias(name) for name in ROLLUP_AMOUNTS),
        )
    )
    margin = percent("gross_profit", "gross_commission").alias("margin_pct")
    return totals.select("level", *rollup_keys, "item_rows", *ROLLUP_AMOUNTS, margin)


def top_reps_per_run(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each run's top-earning reps and their share of its total. Tied reps share a rank."""
    reps = read_table(spark, data_dir, "reps").select("rep_key", "rep_name")
    rep_totals = materialize(
        read_table(spark, data_dir, "commission_items")
        .dropna(subset="run_key")
        .groupBy("run_key", "rep_key")
        .agg(
            total(round_to_cents("commission_item_sales_commission")).alias(
                "sales_commission"
            )
        )
        .join(reps, "rep_key")
    )
    run_totals = rep_totals.groupBy("run_key").agg(
        total("sales_commission").alias("run_commission")
    )
    top_reps = top_ranks(rep_totals, ["run_key"], "sales_commission", places)
    return skew_join(top_reps, run_totals, "run_key").select(
        "run_key",
        "rep_key",
        "rep_name",
        "sales_commission",
        F.col("rank").alias("rep_rank"),
        percent("sales_commission", "run_commission").alias("share_pct"),
    )
