"""SCD Type 2 history of CRM records, preserving the versions that each full refresh overwrites."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import json_values
from tallyard.operators.groups import max_row_per_key
from tallyard.operators.joins import skew_join
from tallyard.operators.ordered import SUM, with_preceding
from tallyard.scratch import materialize
from tallyard.sinks.keyed import UpsertTable
from tallyard.sinks.table import Table
from tallyard.sources import crm

RECORD_KEY = ["object_name", "id"]
VERSION_KEY = [*RECORD_KEY, "valid_from"]
# Metadata fields, excluded from change detection.
IGNORED_FIELDS = (json_values.METADATA_MEMBER, crm.CREATED, crm.MODIFIED)


class RecordHistory:
    """A table persisted in ``folder`` with one row per record and modification timestamp.

    On timestamp ties the last ingested record is kept, and null timestamps sort first. Deletions
    are stored as regular versions. Records missing a string id or a boolean delete flag are
    quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._stored = Table(spark, f"{folder}/history")
        self._versions = UpsertTable(self._stored, _get_latest_revisions)
        self.quarantine = UpsertTable(
            Table(spark, f"{folder}/quarantine"), _deduplicate_records
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert ``crm_records`` rows. The merge is idempotent and independent of arrival order.

        A late-arriving version also affects adjacent versions, so the full history of each incoming
        id is recomputed. Other ids are left unchanged.
        """
        parsed = materialize(
            crm.parse_record_versions(records).withColumnRenamed(
                "modified_at", "valid_from"
            )
        )
        versions = parsed.filter("reject_reason IS NULL").drop("reject_reason")
        if revision := self._stored.current().number:
            incoming_keys = versions.select(*RECORD_KEY).distinct()
            existing_versions = skew_join(
                self._stored.read(), incoming_keys, RECORD_KEY, "left_semi"
            )
            versions = versions.union(existing_versions.select(*versions.columns))
        deduplicated = max_row_per_key(versions, VERSION_KEY, F.col("record_seq"))
        history = _with_adjacent_versions(materialize(deduplicated))
        self.quarantine.merge(parsed.dropna(subset="reject_reason"), uuid.uuid4().hex)
        self._versions.merge(
            history.withColumn("revision", F.lit(revision)), str(revision)
        )

    def read(self) -> DataFrame:
        """Return each version with its number, validity interval, changed fields and full payload.

        ``changed_fields`` lists the fields whose flattened value differs from the previous version.
        """
        return self._versions.read().select(
            *RECORD_KEY,
            "version_no",
            "record_seq",
            "valid_from",
            "valid_to",
            "is_deleted",
            "changed_fields",
            "payload",
        )


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    return max_row_per_key(versions, VERSION_KEY, F.col("revision"))


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.distinct()


def _with_adjacent_versions(versions: DataFrame) -> DataFrame:
    """Add version numbers, then derive ``changed_fields`` and ``valid_to`` from adjacent versions.

    Versions are numbered in daily buckets and self-joined on version number, so no single task
    receives all versions of an id.
    """
    day = F.coalesce(F.unix_date(F.col("valid_from").cast("date")), F.lit(-(2**31)))
    with_ones = versions.withColumn("one", F.lit(1))
    with_counts = with_preceding(
        with_ones, ["one"], SUM, keys=RECORD_KEY, order=["valid_from"], buckets=[day]
    )
    numbered = materialize(
        crm.parse_all_fields(with_counts).select(
            *versions.columns,
            (F.zeroifnull("preceding_one") + 1).cast("int").alias("version_no"),
            _comparable_entries(F.col("members")).alias("content"),
        )
    )
    join_keys = [*RECORD_KEY, "version_no"]
    previous_versions = numbered.selectExpr(
        *RECORD_KEY, "version_no + 1 AS version_no", "content AS before"
    )
    next_versions = numbered.selectExpr(
        *RECORD_KEY, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    changed_entries = F.concat(
        F.array_except("content", "before"), F.array_except("before", "content")
    )
    changed_fields = F.array_join(
        F.sort_array(F.array_distinct(changed_entries["field"])), ","
    )
    return (
        numbered.join(previous_versions, join_keys, "left")
        .join(next_versions.filter("version_no > 0"), join_keys, "left")
        .withColumn("changed_fields", changed_fields)
        .drop("content", "before")
    )


def _comparable_entries(members: Column) -> Column:
    """Return the (field, value) pairs used for change detection, treating nulls as missing."""

    def to_entry(member: Column) -> Column:
        field = json_values.as_text(member["key"]).alias("field")
        return F.struct(field, json_values.flattened(member["value"]).alias("value"))

    def is_comparable(entry: Column) -> Column:
        return entry["value"].isNotNull() & ~entry["field"].isin(*IGNORED_FIELDS)

    return F.filter(F.transform(members, to_entry), is_comparable)
