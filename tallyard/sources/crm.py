"""Read the CRM's paginated export: one JSON payload per ingested record, including soft deletes.

A record is *readable* if its payload is a well-formed JSON object, and *live* if it is readable and
``IsDeleted`` is the boolean false. Parsed fields use the tagged value encoding from
:mod:`tallyard.functions.json_values`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from tallyard.batch import Batch
from tallyard.catalog import Definition, Field, Layout
from tallyard.functions import json_values, money
from tallyard.functions.times import parse_wall_clock
from tallyard.operators.columns import with_column_once
from tallyard.operators.conform import (
    PAYLOAD,
    SEQUENCE,
    UNREADABLE,
    filter_on_converted,
)
from tallyard.operators.documents import deduplicate_entries, with_json_object
from tallyard.operators.groups import max_row_per_key
from tallyard.sources.files import read_table

ID = "Id"
DELETED = "IsDeleted"
CREATED = "CreatedDate"
MODIFIED = "SystemModstamp"


class CrmExport:
    """Extracts CRM objects from the ``crm_records`` table, or from ``records`` if provided."""

    def __init__(
        self, spark: SparkSession, data_dir: str, records: DataFrame | None = None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._records = records

    def extract(self, definition: Definition, batch: Batch) -> DataFrame:
        """Return live records matching the query, with fields as strings, plus unreadable records."""
        fields = (*definition.layout.fields, *definition.filter_fields)
        parsed = parse_payloads(
            self._records_of(definition), [field.path[0] for field in fields]
        )
        values = F.array(*map(_field_value, fields))
        candidates = parsed.filter(is_not_deleted() | ~is_readable()).withColumn(
            "values", values
        )
        extracted = with_column_once(
            candidates, "texts", _flattened_values()
        ).selectExpr(
            *(
                f"texts[{index}] AS `{field.name}`"
                for index, field in enumerate(fields)
            ),
            SEQUENCE,
            PAYLOAD,
            f"record IS NULL AS {UNREADABLE}",
        )
        if definition.where:
            return filter_on_converted(
                extracted, Layout(fields), f"{UNREADABLE} OR ({definition.where})"
            )
        return extracted

    def with_payloads(self, df: DataFrame, definition: Definition) -> DataFrame:
        """Join the raw ``payload`` back onto a subset of a query's rows without reparsing."""
        payloads = self._records_of(definition).select(SEQUENCE, PAYLOAD)
        return df.drop(PAYLOAD).join(payloads, SEQUENCE).select(*df.columns)

    def _records_of(self, definition: Definition) -> DataFrame:
        records = self._records or read_table(
            self._spark, self._data_dir, "crm_records"
        )
        return records.filter(F.col("object_name") == definition.query)


def _field_value(field: Field) -> Column:
    value = reduce(json_values.member_of, field.path[1:], member(field.path[0]))
    if not field.number_format:
        return value
    # A JSON number can exceed the length limit for numeric strings, so round it here.
    rounded = money.narrow_numeral(
        json_values.scalar_to_string(value), field.number_format
    )
    is_long = (
        F.length(json_values.scalar_to_string(value)) > money.MAX_NUMERIC_TEXT_LENGTH
    )
    is_long_number = is_long & (json_values.json_type(value) == "number")
    return F.when(
        is_long_number, json_values.from_text(rounded.cast("string"))
    ).otherwise(value)


@cache
def _flattened_values() -> Column:
    return F.transform("values", json_values.flattened)


def parse_payloads(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each payload once, with an explicit schema of ``field_names`` and the delete flag."""
    tagged_names = dict.fromkeys(
        json_values.tagged_name(name) for name in (*field_names, DELETED)
    )
    schema = StructType([StructField(name, StringType()) for name in tagged_names])
    return with_json_object(records, "record", json_values.tag(F.col(PAYLOAD)), schema)


def member(name: str) -> Column:
    """Return the column for a field parsed by :func:`parse_payloads`."""
    return F.col(f"record.`{json_values.tagged_name(name)}`")


def is_readable() -> Column:
    return F.col("record").isNotNull()


def is_not_deleted() -> Column:
    return member(DELETED) == json_values.FALSE


def parse_record_versions(records: DataFrame) -> DataFrame:
    """Parse each record into a version with its id, modification time and delete flag.

    ``reject_reason`` is set unless the record has a string id and a boolean delete flag.
    """
    record_id = json_values.as_text(member(ID))
    is_deleted = json_values.as_boolean(member(DELETED))
    reject_reason = (
        F.when(~is_readable(), "unreadable")
        .when(record_id.isNull(), "null_key")
        .when(is_deleted.isNull(), "no_delete_flag")
    )
    return parse_payloads(records, [ID, MODIFIED]).select(
        "object_name",
        record_id.alias("id"),
        SEQUENCE,
        parse_wall_clock(json_values.as_text(member(MODIFIED))).alias("modified_at"),
        PAYLOAD,
        is_deleted.alias("is_deleted"),
        reject_reason.alias("reject_reason"),
    )


def newest(record_versions: DataFrame) -> DataFrame:
    """Return the latest version per id. Null timestamps rank oldest; the last ingested wins ties."""
    recency = F.struct("modified_at", SEQUENCE)
    return max_row_per_key(record_versions, ["object_name", "id"], recency)


def parse_all_fields(records: DataFrame) -> DataFrame:
    """Return readable records of any layout, with tagged (key, value) entries in ``members``."""
    schema = MapType(StringType(), StringType())
    parsed = with_json_object(
        records, "record", json_values.tag(F.col(PAYLOAD)), schema
    )
    return with_column_once(
        parsed.filter(is_readable()), "members", deduplicate_entries(F.col("record"))
    )


def explode_fields(records: DataFrame, live_only: bool = False) -> DataFrame:
    """Explode readable records of any layout into one (``field``, ``value``) row per field."""
    parsed = parse_all_fields(records)
    if live_only:
        deleted_key = F.lit(json_values.tagged_name(DELETED))
        false_value = F.lit(json_values.FALSE)
        not_deleted_entry = F.struct(
            deleted_key.alias("key"), false_value.alias("value")
        )
        parsed = parsed.filter(F.array_contains("members", not_deleted_entry))
    exploded = parsed.select(SEQUENCE, "object_name", F.inline("members"))
    field = json_values.as_text(F.col("key")).alias("field")
    return exploded.select(SEQUENCE, "object_name", field, "value")
