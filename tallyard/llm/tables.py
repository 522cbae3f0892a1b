"""Text tables stored as ``<table>.parquet`` in a data directory, and shared column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def row_key() -> Column:
    """Build a join key that identifies a document even if its id is null or not unique."""
    return F.struct(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, computing or copying ``value`` once even if a lambda reuses it."""
    return F.transform(F.array(value), body)[0]
