"""Extract field values from CRM records of any layout, including deleted and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import json_values, money, names, times
from tallyard.sources import crm
from tallyard.sources.files import read_table


def crm_flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and non-metadata field, with nested values rendered as strings."""
    return (
        _read_crm_fields(spark, data_dir)
        .filter(F.col("field") != json_values.METADATA_MEMBER)
        .withColumn("value", json_values.flattened(F.col("value")))
    )


def crm_normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's created and modified times as wall-clock strings and timestamps."""
    timestamp_fields = [crm.CREATED, crm.MODIFIED]
    records = crm.parse_payloads(
        read_table(spark, data_dir, "crm_records"), timestamp_fields
    )
    created, modified = (
        json_values.as_text(crm.member(name)) for name in timestamp_fields
    )
    return records.filter(crm.is_readable()).select(
        "record_seq",
        "object_name",
        times.wall_clock_text(created).alias("created_text"),
        times.wall_clock_text(modified).alias("modified_text"),
        times.parse_wall_clock(created).alias("created_at"),
        times.parse_wall_clock(modified).alias("modified_at"),
    )


def crm_normalize_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize string and number fields by name, without a declared layout.

    JSON numbers, and numeric strings in money and rate fields, populate ``number_value``. All other
    values populate ``text_value``, with timestamps in date fields formatted as wall-clock strings.
    """
    field = F.col("field")
    kind = F.col("kind")
    text = F.col("text")
    scalars = (
        _read_crm_fields(spark, data_dir)
        .filter(json_values.json_type(F.col("value")).isin("text", "number"))
        .select(
            "record_seq",
            "field",
            names.field_kind(field).alias("kind"),
            json_values.is_text(F.col("value")).alias("is_string"),
            json_values.scalar_to_string(F.col("value")).alias("text"),
        )
    )
    is_string = F.col("is_string")
    is_numeric = F.col("is_numeric")
    is_numeric_expr = F.when(
        is_string, kind.isin("money", "rate") & ~money.is_invalid_text(text)
    ).otherwise(kind != "date")
    number_value = (
        F.when(money.is_missing_text(text), None)
        .when(
            names.field_matches_kind(field, "rate"),
            money.narrow_numeral(text, money.RATE),
        )
        .otherwise(money.narrow_numeral(text, money.MONEY))
    )
    text_value = F.when(
        is_string & (kind == "date"), times.wall_clock_text(text)
    ).otherwise(text)
    return scalars.withColumn("is_numeric", is_numeric_expr).select(
        "record_seq",
        "field",
        "kind",
        F.when(is_numeric, number_value).cast("decimal(19,4)").alias("number_value"),
        F.when(~is_numeric, text_value).alias("text_value"),
    )


def _read_crm_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.explode_fields(read_table(spark, data_dir, "crm_records"))
