"""Shuffle helpers: salted joins for skewed keys, and materialization with shuffle file cleanup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import skew_join
from tallyard.scratch import materialize
from tallyard.session import settings_applied
from tallyard.sinks.table import Table

SALTED_KEYS = 1000
ROWS_PER_SALT = 200
MAX_SALTS = 2000

_MATERIALIZE_SETTINGS = {
    # Once the table is written, its upstream shuffle files are not needed for recomputation.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed table in the shared directory; free its shuffle files."""
    with settings_applied(df.sparkSession, _MATERIALIZE_SETTINGS):
        return materialize(df)


def materialize_to_table(table: Table, df: DataFrame) -> None:
    """Like :func:`store`, but overwrite a table that persists after the application ends."""
    with settings_applied(df.sparkSession, _MATERIALIZE_SETTINGS):
        table.replace(df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    salt_by: Column | str,
    *,
    both_large: bool = False,
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df`` (many-to-one), salting hot keys to reduce skew.

    ``key_counts`` has two columns: the join key and its approximate row count in ``df``. Rows with
    the most frequent keys are salted by a hash of ``salt_by``, and the matching lookup row is
    replicated for each salt. Only those top ``SALTED_KEYS`` keys are broadcast. Any other key has
    at most ``1 / SALTED_KEYS`` of the rows, and adaptive query execution may still split it. If
    ``both_large``, neither side is ever broadcast, however small its compressed files are.
    """
    key, count_col = key_counts.columns
    salts_needed = F.least(F.ceil(F.col(count_col) / ROWS_PER_SALT), F.lit(MAX_SALTS))
    top_keys = (
        key_counts.filter(salts_needed > 1)
        .orderBy(F.desc(count_col), key)
        .limit(SALTED_KEYS)
    )
    hot_keys = F.broadcast(top_keys.select(key, salts_needed.alias("salts")))
    n_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated = lookup_df.join(hot_keys, key, "left").withColumn("salt", all_salts)
    if both_large:
        replicated = replicated.hint("merge")
    return skew_join(
        salted.drop("salts"), replicated.drop("salts"), [key, "salt"]
    ).drop("salt")
