"""Approximate aggregates using mergeable sketches, whose size doesn't grow with the item count."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import money
from tallyard.operators.groups import rollup_level
from tallyard.plans.analytics.dimensions import with_supplier
from tallyard.scratch import materialize
from tallyard.sources.files import read_table

# 2**14 retained hashes give a standard error of 0.8%, and exact counts below that size.
SKETCH_SIZE_LOG2 = 14
# A group's per-partition sketches are merged in this many salt buckets before the final merge.
MERGE_SALT_BUCKETS = 256
ACTIVE_KEYS = {"active_accounts": "account_key", "active_reps": "rep_key"}

# At this size, a quantile's rank error is below 0.03% with 99% confidence.
QUANTILE_SKETCH_SIZE = 12_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_KEY_COLUMNS = ["account_key", "rep_key", "product_key"]


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and rep counts per run, per year and overall.

    Items are sketched once, and runs, years and the total are unions of those sketches. A theta
    sketch depends only on the set of keys, so duplicates and row order don't affect the estimate.
    """
    run_sketches = (
        read_table(spark, data_dir, "commission_items")
        .withColumn("lane", F.spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy("run_key", "lane")
        .agg(
            F.count("*").alias("item_rows"),
            *(
                F.theta_sketch_agg(key, SKETCH_SIZE_LOG2).alias(key)
                for key in ACTIVE_KEYS.values()
            ),
        )
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(key, SKETCH_SIZE_LOG2)).alias(name)
        for name, key in ACTIVE_KEYS.items()
    )
    level = rollup_level("run", "year", "total").alias("level")
    return (
        run_sketches.join(read_table(spark, data_dir, "commission_runs"), "run_key")
        .rollup("run_year", "run_key")
        .agg(level, F.sum("item_rows").alias("item_rows"), *estimates)
        .select("level", "run_year", "run_key", "item_rows", *ACTIVE_KEYS)
    )


def approx_commission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate item commission quantiles per supplier, for use as plausibility thresholds.

    Rounding preserves order, so only the three quantiles are rounded rather than every item.
    """
    gross_col = "commission_item_gross_commission"
    items = read_table(spark, data_dir, "commission_items").filter(
        money.is_plausible(gross_col)
    )
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(QUANTILES.values()))
    )
    supplier_quantiles = (
        with_supplier(items, read_table(spark, data_dir, "products"))
        .withColumn("lane", F.spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy("supplier_id", "lane")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_double(gross_col, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("supplier_id")
        .agg(F.sum("value_count").alias("value_count"), quantiles.alias("found"))
    )
    rounded_cols = (
        money.narrow(F.col("found")[i]).alias(name) for i, name in enumerate(QUANTILES)
    )
    return supplier_quantiles.select("supplier_id", "value_count", *rounded_cols)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Find heavy hitters: accounts, reps and products with at least ``share`` of all items.

    No sketch is needed: a single scan pre-aggregates counts per key before the shuffle, and the
    total is derived from those counts. The result is therefore exact.
    """
    group_cols = ["column_name", "key_value"]
    items = read_table(spark, data_dir, "commission_items")
    unpivoted_df = items.unpivot([], HEAVY_KEY_COLUMNS, *group_cols)
    counts = materialize(
        unpivoted_df.groupBy(*group_cols).agg(F.count("*").alias("estimated_rows"))
    )
    first_column_counts = counts.filter(F.col("column_name") == HEAVY_KEY_COLUMNS[0])
    total_rows = first_column_counts.agg(F.sum("estimated_rows")).scalar()
    return counts.dropna().filter(F.col("estimated_rows") >= total_rows * share)
