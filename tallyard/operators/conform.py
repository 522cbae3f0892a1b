"""Conform extracted rows to a staging layout and separate valid rows from rejected ones.

Columns are matched by name. Numbers are rounded and capped, never rejected. A row is rejected for
one of these reasons; if several values are invalid, the first invalid column sets the reason:

``unreadable``     the source record could not be parsed
``null_key``       the layout has a key and the row's key is null
``too_long``       a string exceeds its column width
``not_a_number``   a string in a money or rate column is not numeric
``wrong_type``     any other value can't be cast to its column's type
``duplicate_key``  an earlier valid record has the same key

Rows for a keyed layout must include ``record_seq``, their arrival order.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.catalog.layout import Field, Layout
from tallyard.functions import money, times
from tallyard.operators.groups import min_row_per_key

# Record metadata columns added by the source.
SEQUENCE = "record_seq"
PAYLOAD = "payload"
UNREADABLE = "unreadable"
DUPLICATE = "duplicate_key"

_PROBLEMS_TYPE = "array<struct<column_name:string,reason:string,bad_value:string>>"
_WIDEST_INTEGER = 20
_SALT_BUCKETS = 4096


class _Conversion(NamedTuple):
    """Expressions that convert one source column to its staging type and validate it."""

    value: Column
    fits: Column | None = None
    problem: Column | None = None
    capped: Column | None = None


def accepted(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid rows in the layout's schema, deduplicated by key if it has one."""
    conversions = _build_conversions(rows, layout)
    # Use one predicate per column so that each is pushed down to that column's source table.
    valid_df = rows.filter(_all_valid(conversions))
    converted_cols = [conversion.value for conversion in conversions]
    if layout.key is None:
        return valid_df.select(*converted_cols)
    keyed_df = valid_df.select(*converted_cols, SEQUENCE).filter(
        F.col(layout.key).isNotNull()
    )
    return min_row_per_key(keyed_df, [layout.key], F.col(SEQUENCE)).select(
        *layout.names
    )


def filter_on_converted(rows: DataFrame, layout: Layout, condition: str) -> DataFrame:
    """Return the original rows that satisfy ``condition`` once converted to the layout's types."""
    converted_cols = (
        conversion.value for conversion in _build_conversions(rows, layout)
    )
    extra_cols = (name for name in rows.columns if name not in layout.names)
    converted_df = rows.select(
        *converted_cols, *extra_cols, F.struct("*").alias("unconverted")
    )
    return converted_df.filter(condition).select("unconverted.*")


def has_invalid_value(rows: DataFrame, layout: Layout) -> Column:
    """Return a predicate that is true if any layout column present in ``rows`` fails validation."""
    column_names = set(rows.columns)
    partial_layout = Layout(
        tuple(field for field in layout.fields if field.name in column_names)
    )
    return ~_all_valid(_build_conversions(rows, partial_layout))


def screen(rows: DataFrame, layout: Layout) -> DataFrame:
    """Convert every row to the layout's schema and add its validation result.

    Adds ``reject_reason`` (null if the row is accepted), ``problems`` (the raw invalid values) and
    ``capped_values``. Keyed rows also keep ``record_seq``, and ``repeats_seq`` points a duplicate
    to an earlier record with its key. Only invalid records keep their ``payload``. It is nulled on
    valid records before the deduplication shuffle, so a duplicate's payload must be read again.
    """
    conversions = _build_conversions(rows, layout)
    metadata_cols = [
        name for name in (SEQUENCE, PAYLOAD, UNREADABLE) if name in rows.columns
    ]
    problem_exprs = [conv.problem for conv in conversions if conv.problem is not None]
    problems = F.array_compact(F.array(*problem_exprs)).cast(_PROBLEMS_TYPE)
    capped = (conv.capped for conv in conversions if conv.capped is not None)
    validated_df = rows.select(
        *(conversion.value for conversion in conversions),
        *metadata_cols,
        F.when(~_all_valid(conversions), problems).alias("problems"),
        reduce(add, capped, F.lit(0)).alias("capped_values"),
    )
    reasons = [F.get("problems", 0)["reason"]]
    if layout.key:
        reasons.insert(0, F.when(F.col(layout.key).isNull(), "null_key"))
    if UNREADABLE in metadata_cols:
        reasons.insert(0, F.when(F.col(UNREADABLE), "unreadable"))
    validated_df = validated_df.withColumn("reject_reason", F.coalesce(*reasons)).drop(
        UNREADABLE
    )
    if PAYLOAD in metadata_cols:
        is_rejected = F.col("reject_reason").isNotNull()
        validated_df = validated_df.withColumn(
            PAYLOAD, F.when(is_rejected, F.col(PAYLOAD))
        )
    return (
        _reject_duplicate_keys(validated_df, layout.key) if layout.key else validated_df
    )


def _reject_duplicate_keys(validated_df: DataFrame, key: str) -> DataFrame:
    """Flag all but the first valid record per key as duplicates, using salting to avoid skew.

    The first stage finds the earliest valid record in each salt bucket. The second compares only
    those candidates, while all other records stay distributed across their salt buckets.
    """
    sequence = F.col(SEQUENCE)
    earlier_seq = F.col("repeats_seq")
    is_valid = F.col("reject_reason").isNull()
    salt = F.pmod(F.hash(sequence), _SALT_BUCKETS)

    def find_earlier_seq(bucket: Column) -> Column:
        first_seq = F.min(F.when(is_valid, sequence)).over(
            Window.partitionBy(key, bucket)
        )
        return F.when(is_valid & (first_seq < sequence), first_seq)

    final_salt = F.when(is_valid & earlier_seq.isNull(), _SALT_BUCKETS).otherwise(salt)
    reason = F.when(earlier_seq.isNotNull(), DUPLICATE).otherwise(
        F.col("reject_reason")
    )
    return (
        validated_df.withColumn("repeats_seq", find_earlier_seq(salt))
        .withColumn(
            "repeats_seq", F.coalesce(earlier_seq, find_earlier_seq(final_salt))
        )
        .withColumn("reject_reason", reason)
    )


def _all_valid(conversions: list[_Conversion]) -> Column:
    return reduce(
        and_, (conv.fits for conv in conversions if conv.fits is not None), F.lit(True)
    )


def _build_conversions(rows: DataFrame, layout: Layout) -> list[_Conversion]:
    source_types = dict(rows.dtypes)
    missing = [name for name in layout.names if name not in source_types]
    if missing:
        raise ValueError(f"the extract lacks the staging columns {', '.join(missing)}")
    return [
        _build_conversion(field, source_types[field.name]) for field in layout.fields
    ]


@cache
def _build_conversion(field: Field, source_type: str) -> _Conversion:
    """Build the conversion and validation expressions for one field.

    Cached because building the expressions for a wide table takes as long as planning them.
    """
    name = field.name
    number_format = field.number_format
    source = F.col(name)
    is_string = source_type == "string"
    if number_format:
        number = source.try_cast("double") if is_string else source
        capped = F.when(money.is_capped(number, number_format), 1).otherwise(0)
        if not is_string:
            return _Conversion(
                money.narrow(source, number_format).alias(name), capped=capped
            )
        value = money.parse_number(source, number_format).alias(name)
        return _checked_conversion(
            name, value, "not_a_number", money.is_invalid_text(source), capped
        )
    if field.kind == "timestamp" and is_string:
        return _Conversion(times.parse_wall_clock(source).alias(name))
    if field.kind == "timestamp":
        return _Conversion(
            times.whole_seconds(source.cast(field.spark_type)).alias(name)
        )

    needs_cast = source_type != field.spark_type
    value = source.try_cast(field.spark_type).alias(name) if needs_cast else source
    always_fits_width = (
        source_type in ("int", "bigint") and (field.width or 0) >= _WIDEST_INTEGER
    )
    if field.width and not always_fits_width:
        return _checked_conversion(
            name, value, "too_long", F.length(value) > field.width
        )
    if needs_cast and field.kind != "text":
        return _checked_conversion(
            name, value, "wrong_type", source.isNotNull() & value.isNull()
        )
    return _Conversion(value)


def _checked_conversion(
    name: str, value: Column, reason: str, invalid: Column, capped: Column | None = None
) -> _Conversion:
    problem = F.expr(f"struct('{name}', '{reason}', cast(`{name}` AS string))")
    return _Conversion(
        value, ~F.coalesce(invalid, F.lit(False)), F.when(invalid, problem), capped
    )
