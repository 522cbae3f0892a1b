"""Order-dependent operations for groups of any size: running totals, as-of joins and medians.

A plain window sorts each group in one task. To avoid that, each group is first split into range
buckets. One window runs within each bucket, another over the per-bucket aggregates, and the two
results are combined. Buckets can be nested to any depth, such as hours within months.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.joins import skew_join, union_by_name
from tallyard.scratch import materialize


class Accumulation(NamedTuple):
    """An aggregate function and a combiner that merges two nullable partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Accumulation(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MAX = Accumulation(F.max, F.greatest)


def with_preceding(
    df: DataFrame,
    value_cols: Sequence[str],
    accumulation: Accumulation,
    *,
    order: Sequence[str],
    buckets: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``preceding_<value>``: the aggregate over the group's preceding rows, or null if none.

    ``buckets`` go from coarse to fine, and each must be non-decreasing in ``order``. They affect
    only how evenly work is distributed, not the result. Keys and buckets must not be null. Without
    keys, the only unpartitioned window processes just one row per top-level bucket.
    """
    bucket_exprs = {f"bucket_{depth}": bucket for depth, bucket in enumerate(buckets)}

    def accumulate(
        level_df: DataFrame, bucket_cols: list[str], order_cols: Sequence[str]
    ) -> DataFrame:
        group_cols = [*keys, *bucket_cols]
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_df = level_df.withColumns(
            {
                f"preceding_{name}": accumulation.aggregate(name).over(window)
                for name in value_cols
            }
        )
        if not bucket_cols:
            return partial_df
        bucket_aggregates = level_df.groupBy(*group_cols).agg(
            *(accumulation.aggregate(name).alias(name) for name in value_cols)
        )
        prefix_df = accumulate(
            bucket_aggregates, bucket_cols[:-1], bucket_cols[-1:]
        ).select(
            *group_cols,
            F.struct(*(f"preceding_{name}" for name in value_cols)).alias("carried"),
        )
        combined_exprs = {
            column: accumulation.combine(F.col(f"carried.{column}"), F.col(column))
            for column in (f"preceding_{name}" for name in value_cols)
        }
        return (
            partial_df.join(prefix_df, group_cols)
            .withColumns(combined_exprs)
            .drop("carried")
        )

    return accumulate(df.withColumns(bucket_exprs), list(bucket_exprs), order).drop(
        *bucket_exprs
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value: str, buckets: Sequence[Column]
) -> DataFrame:
    """Return the exact lower median of a non-null ``value`` per key, as column ``median``.

    Uses a histogram of distinct values, so only counts are shuffled.
    """
    histogram = materialize(df.groupBy(*keys, value).agg(F.count("*").alias("copies")))
    group_sizes = histogram.groupBy(*keys).agg(F.sum("copies").alias("size"))
    cumulative_df = with_preceding(
        histogram, ["copies"], SUM, keys=keys, order=[value], buckets=buckets
    )
    starts_in_lower_half = F.coalesce("preceding_copies", F.lit(0)) * 2 < F.col("size")
    return (
        skew_join(cumulative_df, group_sizes, keys)
        .filter(starts_in_lower_half)
        .groupBy(*keys)
        .agg(F.max(value).alias("median"))
    )


def top_ranks(df: DataFrame, keys: Sequence[str], value: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per key by ``value``, with their ``rank``, including all ties.

    Tied rows share a rank. Only distinct values are ranked, and each task emits just its ``top_n``
    per key, so neither a large group nor a large tie ends up in one task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        df.groupBy(*keys, value)
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*keys, value, rank.alias("rank"))
        .filter(F.col("rank") <= top_n)
    )
    return skew_join(
        df, ranks.withColumn("rank", F.col("rank").cast("int")), [*keys, value]
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    value: str,
    buckets: Sequence[Column],
) -> DataFrame:
    """Add ``match``: the ``time`` and ``value`` of each left row's latest right match, or null.

    A right row matches if it has the same keys and a time at or before the left row's. Ties are
    broken by the greatest value. Null keys and times never match. Both sides are merged into one
    timeline with a row per distinct key and time, which avoids a many-to-many range join.
    """
    join_keys = [*keys, time]
    candidates = right.select(*join_keys, F.struct(time, value).alias("offer"))
    lookups = left.select(*join_keys, F.lit(True).alias("asked"))
    timeline = materialize(
        union_by_name([candidates, lookups])
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("offer").alias("offer"), F.max("asked").alias("asked"))
    )
    matches = (
        with_preceding(
            timeline, ["offer"], MAX, keys=keys, order=[time], buckets=buckets
        )
        .filter("asked")
        .select(*join_keys, F.coalesce("offer", "preceding_offer").alias("match"))
    )
    return skew_join(left, matches, join_keys, "left")
