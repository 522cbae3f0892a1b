"""Read metrics documents: each load's queried and inserted row counts, per source and query.

These functions take a DataFrame with ``execution_id`` and ``metrics_json`` columns: either the
``load_history`` table or the documents written by a staging area's own loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions.json_values import quote_number
from tallyard.operators.columns import with_column_once
from tallyard.operators.documents import deduplicate_entries, with_json_object

# Parse one level at a time: with a single nested schema, one malformed source would null the rest.
DOCUMENT_SCHEMA = "sources map<string,string>, timestamp string"
SOURCE_SCHEMA = "map<string,string>"
QUERY_SCHEMA = "rows_queried bigint, rows_inserted bigint"

FILE_NAME_TEMPLATE = "etl_metrics_{batch_id}.json"


def read_metrics_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read one row per metrics file in ``folders``, taking the batch id from the file name."""
    file_glob = FILE_NAME_TEMPLATE.format(batch_id="*")
    files = spark.read.text(list(folders), wholetext=True, pathGlobFilter=file_glob)
    batch_id = F.regexp_extract(
        "_metadata.file_name", FILE_NAME_TEMPLATE.format(batch_id="(.*)"), 1
    )
    return files.select(
        batch_id.alias("execution_id"), F.col("value").alias("metrics_json")
    )


def get_latest_load_with_metrics(history: DataFrame) -> DataFrame:
    """Return the load with the highest id that has a metrics document, even a malformed one."""
    return (
        history.filter(F.col("metrics_json").isNotNull())
        .orderBy(F.desc("execution_id"))
        .limit(1)
    )


def parse_documents(history: DataFrame) -> DataFrame:
    """Parse non-null metrics into ``batch_id``, ``metrics_json``, ``document`` and ``sources``.

    ``document`` is null if the JSON can't be parsed. ``sources`` maps source and query to counts.
    """
    raw_metrics = history.select(
        F.col("execution_id").alias("batch_id"), "metrics_json"
    )
    schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    json_text = quote_number(F.col("metrics_json"), "timestamp")
    parsed = with_json_object(
        raw_metrics.dropna(subset="metrics_json"), "document", json_text, schema
    )

    def parse_queries(_: Column, source: Column) -> Column:
        queries = F.from_json(source, SOURCE_SCHEMA)
        return F.transform_values(
            queries, lambda _, query: F.from_json(query, QUERY_SCHEMA)
        )

    return with_column_once(
        parsed, "sources", F.transform_values("document.sources", parse_queries)
    )


def explode_query_counts(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per batch, source and query. Counts default to 0."""
    sources = documents.select(
        "batch_id",
        F.col("document.timestamp").alias("metrics_timestamp"),
        F.inline(deduplicate_entries(F.col("sources"))).alias("source", "queries"),
    )
    queries = sources.select(
        "*", F.inline(deduplicate_entries(F.col("queries"))).alias("name", "counts")
    )
    return queries.select(
        "batch_id",
        "source",
        F.col("name").alias("query_name"),
        "metrics_timestamp",
        F.coalesce("counts.rows_queried", F.lit(0)).alias("rows_queried"),
        F.coalesce("counts.rows_inserted", F.lit(0)).alias("rows_inserted"),
    )


def get_query_count(source: str, query: str, metric: str) -> Column:
    """Return a count from a parsed document, or 0 if the source, query or metric is missing."""
    return F.coalesce(F.col("sources")[source][query][metric], F.lit(0))


def batch_day() -> Column:
    """Extract the date from ``batch_id``. Ids are unique per second, so at most 86,400 per day."""
    return F.substring("batch_id", 1, len("yyyyMMdd"))
