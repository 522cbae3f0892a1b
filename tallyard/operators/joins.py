"""Join and union helpers for large tables with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join partition only if both sides were shuffled for that specific join
    and no downstream operator relies on its partitioning. An input just grouped by the join key,
    or a second join on the same key, silently disables the optimisation. Wrapping the keys in a
    no-op expression before and after the join forces dedicated shuffles.

    No broadcast hint is set: Spark broadcasts a side when its runtime size allows.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    noop_exprs = {key: F.greatest(key, key) for key in join_keys}
    joined_df = left.withColumns(noop_exprs).join(
        right.withColumns(noop_exprs), join_keys, how
    )
    return joined_df.withColumns(noop_exprs)


def rebalance(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` into even partitions, up to Spark's advisory partition size.

    AQE splits skewed partitions and coalesces small ones. This is a no-op if AQE is disabled.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", key) if aqe_enabled else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
