"""Normalise a table that has no staging layout, based on each column's type and name."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, TimestampNTZType

from tallyard.functions import money, names, times


def normalize_columns(df: DataFrame) -> DataFrame:
    """Convert every column to a staging-compatible format and add ``capped_values``.

    Fractional columns become money or rates, depending on their name. Timestamps, and ISO 8601
    strings in columns with date-like names, become ``yyyy-MM-dd HH:mm:ss`` strings. Integers and
    other strings are unchanged, so ``commission_item_id`` is not mistaken for an amount.
    """
    capped_flags = (
        F.when(
            money.is_capped(F.col(field.name), names.infer_number_format(field.name)), 1
        ).otherwise(0)
        for field in df.schema
        if isinstance(field.dataType, FractionalType)
    )
    return df.select(
        *(_normalize_column(field).alias(field.name) for field in df.schema),
        reduce(add, capped_flags, F.lit(0)).alias("capped_values"),
    )


def _normalize_column(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        return money.narrow(value, names.infer_number_format(field.name))
    if isinstance(field.dataType, TimestampNTZType):
        return times.whole_seconds(value).cast("string")
    if (
        isinstance(field.dataType, StringType)
        and names.infer_column_kind(field.name) == "date"
    ):
        return times.wall_clock_text(value)
    return value
