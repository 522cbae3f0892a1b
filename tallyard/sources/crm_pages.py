"""Import saved responses from the CRM's paginated API into the ``crm_records`` table.

A response contains ``totalSize``, ``done`` and ``records``. It is saved as
``<object name>/<request number>/<page number>.json``, or as the only file in the partition folder
``object_name=<object name>/cursor_id=<request number>/page_no=<page number>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.filesystem import FileSystem
from tallyard.functions import json_values
from tallyard.operators.conform import PAYLOAD, SEQUENCE
from tallyard.operators.documents import with_json_object
from tallyard.operators.groups import min_row_per_key
from tallyard.operators.joins import skew_join
from tallyard.operators.ordered import SUM, with_preceding
from tallyard.scratch import materialize
from tallyard.session import settings_applied
from tallyard.sources import crm
from tallyard.sources.files import read_table
from tallyard.sources.schemas import SCHEMAS

PAGE_KEY = ["cursor_id", "page_no", "object_name"]

_PAGE_PATH_PATTERN = (
    r"/(?=object_name=|[^/]+/[^/]+/[^/]+\.json$)"
    r"(?:object_name=)?([^/]+)/(?:cursor_id=)?(-?\d+)/(?:page_no=)?(-?\d+)(?:\.json|/[^/]+)$"
)
_RESPONSE_SCHEMA = "`:totalSize` string, `:done` string, `:records` array<string>"
_PAGES_PER_BUCKET = 4096
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}


class InvalidPagesError(Exception):
    """Raised when a batch of responses fails validation. Nothing from the batch is imported."""


def import_pages(
    spark: SparkSession, pages_dir: str, data_dir: str, *, filtered: bool = False
) -> None:
    """Append pages that aren't yet in the ``crm_records`` table under ``data_dir``.

    Sequence numbers continue from the existing records. Set ``filtered`` if the CRM already
    excluded deleted records; all imported records are then marked as live. Raises
    :class:`InvalidPagesError` if a file is unreadable, or if no record has a delete flag and
    ``filtered`` is false.
    """
    table_path = f"{data_dir}/crm_records.parquet"
    pages, last_seq = _read_pages(spark, pages_dir), 0
    if FileSystem(spark, table_path).exists(table_path):
        existing = read_table(spark, data_dir, "crm_records")
        pages = pages.join(existing.select(*PAGE_KEY).distinct(), PAGE_KEY, "left_anti")
        (last_seq,) = existing.agg(F.zeroifnull(F.max(SEQUENCE))).first()
    records = materialize(
        _records(min_row_per_key(pages, PAGE_KEY, F.col("file")), filtered)
    )
    if not filtered and not records.isEmpty():
        with_delete_flag = crm.parse_payloads(records, []).filter(
            crm.member(crm.DELETED).isNotNull()
        )
        if with_delete_flag.isEmpty():
            raise InvalidPagesError(
                f"no record has {crm.DELETED}; is the export already filtered?"
            )
    numbered = renumber_in_page_order(records).withColumn(
        SEQUENCE, F.col(SEQUENCE) + last_seq
    )
    # Keep each page in a single file so an interrupted import never leaves partial pages.
    repartitioned = numbered.repartition(*PAGE_KEY).to(
        StructType.fromDDL(SCHEMAS["crm_records"])
    )
    repartitioned.write.mode("append").partitionBy("object_name").parquet(table_path)


def renumber_in_page_order(records: DataFrame) -> DataFrame:
    """Assign sequence numbers from 1, ordered by cursor, page and position, at any scale."""
    page_sizes = records.groupBy(*PAGE_KEY).agg(
        F.max("page_pos").cast("bigint").alias("size")
    )
    cursor_id = F.col("cursor_id")
    page_no = F.col("page_no")
    buckets = [
        F.floor(cursor_id / _PAGES_PER_BUCKET),
        cursor_id,
        F.floor(page_no / _PAGES_PER_BUCKET),
    ]
    offsets = with_preceding(
        materialize(page_sizes), ["size"], SUM, order=PAGE_KEY, buckets=buckets
    )
    return (
        skew_join(records, offsets, PAGE_KEY)
        .withColumn(SEQUENCE, F.zeroifnull("preceding_size") + F.col("page_pos"))
        .drop("size", "preceding_size")
    )


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file, with the page key from its path and the parsed ``response``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    object_name, cursor_id, page_no = (
        F.regexp_extract(path, _PAGE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    raw_pages = files.select(
        "value",
        path.alias("file"),
        object_name.alias("object_name"),
        cursor_id.try_cast("bigint").alias("cursor_id"),
        page_no.try_cast("int").alias("page_no"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
    )
    tagged_json = json_values.tag(F.col("value"))
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    with settings_applied(spark, _SMALL_FILE_SETTINGS):
        pages = materialize(
            with_json_object(raw_pages, "response", tagged_json, schema).drop("value")
        )
    is_invalid = (
        F.isnull("response.`:records`") | F.isnull("cursor_id") | F.isnull("page_no")
    )
    valid_count, invalid_file = pages.agg(
        F.count_if(~is_invalid), F.min(F.when(is_invalid, F.col("file")))
    ).first()
    # Empty files appear in inputFiles() but produce no rows.
    if invalid_count := len(files.inputFiles()) - valid_count:
        raise InvalidPagesError(
            f"{invalid_count} responses can't be read: {invalid_file or 'an empty file'}"
        )
    return pages


def _records(pages: DataFrame, filtered: bool) -> DataFrame:
    total_size = json_values.scalar_to_string(F.col("response.`:totalSize`")).try_cast(
        "int"
    )
    is_last_page = json_values.as_boolean(F.col("response.`:done`"))
    exploded = pages.select(
        "*", F.posexplode("response.`:records`").alias("position", "tagged")
    )
    tagged = F.col("tagged")
    payload = json_values.untag(tagged)
    if filtered:
        # The last value wins for duplicate JSON keys, so append the flag at the end.
        payload_prefix = F.when(tagged == "{}", "{").otherwise(
            F.regexp_replace(payload, r"\}\z", ",")
        )
        flagged_payload = F.concat(payload_prefix, F.lit(f'"{crm.DELETED}":false}}'))
        payload = F.when(tagged.startswith("{"), flagged_payload).otherwise(payload)
    return exploded.select(
        *PAGE_KEY,
        (F.col("position") + 1).alias("page_pos"),
        F.zeroifnull(total_size).alias("total_size"),
        F.coalesce(is_last_page, F.lit(False)).alias("is_last_page"),
        "fetched_at",
        F.when(json_values.is_nested(tagged), payload).alias(PAYLOAD),
    )
