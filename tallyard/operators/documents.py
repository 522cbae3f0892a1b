"""Strict parsing of JSON objects stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tallyard.operators.columns import with_column_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of document"


def with_json_object(
    df: DataFrame, name: str, json_col: Column, schema: StructType | MapType
) -> DataFrame:
    """Add ``json_col`` parsed as ``schema``, or null unless it is exactly one valid JSON object.

    ``from_json`` returns partial results for truncated documents and ignores trailing content.
    To detect both, the input is parsed as the first element of an array and accepted only if the
    parser reaches the sentinel in the second element.
    """
    element_type = schema
    if isinstance(schema, StructType):
        element_type = StructType(
            [*schema.fields, StructField(_END_SENTINEL, StringType())]
        )
    wrapped = F.concat(F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed_df = with_column_once(
        df, name, F.from_json(wrapped, ArrayType(element_type), _STRICT_JSON_OPTIONS)
    )
    document, sentinel = (F.get(name, index) for index in (0, 1))
    return parsed_df.withColumn(
        name, F.when(sentinel[_END_SENTINEL].isNotNull(), document)
    )


def deduplicate_entries(map_col: Column) -> Column:
    """Return a map's (key, value) entries, keeping the last occurrence of each key."""
    keys = F.map_keys(map_col)
    entries = F.map_entries(map_col)
    key_count = F.size(keys)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == key_count - index

    return F.when(F.size(F.array_distinct(keys)) == key_count, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
