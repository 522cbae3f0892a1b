"""Fuzzy matching of strings within an edit distance of 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NOTHING_DELETED = 0


def pairs_within_one_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return distinct pairs from the two string columns with an edit ``distance`` of 0 or 1.

    Two strings differ by one substitution if they match after deleting the same position from
    both, and by one insertion if they match after deleting a position from one. Each distinct
    string is expanded into these deletion variants, which serve as the join key. The number of
    strings sharing a variant is bounded by its single-character insertions, not by table size.
    """
    left_pos = F.col(f"{left_col}_position")
    right_pos = F.col(f"{right_col}_position")
    within_one_edit = (left_pos == right_pos) | (
        F.least(left_pos, right_pos) == _NOTHING_DELETED
    )
    differs = F.col(left_col) != F.col(right_col)
    return (
        _deletion_variants(left, left_col)
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
        .join(_deletion_variants(right, right_col).hint("merge"), "variant")
        .filter(within_one_edit & (differs | (left_pos == _NOTHING_DELETED)))
        .select(left_col, right_col, differs.cast("int").alias("distance"))
        .distinct()
    )


def _deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Expand each distinct string into itself and all of its single-character deletions."""
    position_col = f"{column}_position"
    pos = F.col(position_col)
    return (
        df.select(column)
        .distinct()
        .withColumn(
            position_col,
            F.explode(F.sequence(F.lit(_NOTHING_DELETED), F.length(column))),
        )
        .withColumn(
            "variant", F.concat(F.left(column, pos - 1), F.substr(column, pos + 1))
        )
    )
