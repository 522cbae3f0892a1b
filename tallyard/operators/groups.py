"""Per-group operations that use partial aggregation before the shuffle to handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import skew_join


def max_row_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the maximum ``order`` for each key.

    To break ties, order by a struct; its fields are compared left to right, with nulls lowest.
    """
    return _one_per_key(df, keys, F.max_by, order)


def min_row_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the minimum ``order`` for each key."""
    return _one_per_key(df, keys, F.min_by, order)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable, order: Column
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), order).alias("winner")
    )
    return deduplicated_df.select(*keys, "winner.*")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. They are null for rows with a null key.

    Reads ``df`` twice to avoid a window, which would move a whole group into one task.
    """
    return skew_join(df, df.groupBy(*keys).agg(*agg_exprs), keys, "left")


def rollup_level(*level_names: str) -> Column:
    """Return a ``rollup`` row's level name, given the names from finest grain to grand total."""
    return F.array(*map(F.lit, level_names))[F.bit_count(F.grouping_id())]
