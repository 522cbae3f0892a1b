"""Exact deduplication as a stateful stream over Parquet files.

The RocksDB state has no TTL and holds one small row per digest: the row count, the id of the
retained row, and the *locator* (file and row index) of the first occurrence. A *hit* is a later
text with a known digest. Both texts are then fetched by locator and compared in full to rule out
hash collisions. No Python runs on the executors.
"""

from __future__ import annotations

import posixpath
import re
import string
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyard.filesystem import FileSystem
from tallyard.llm.shuffles import salted_join, store
from tallyard.llm.tables import null_to_empty
from tallyard.operators.joins import skew_join, union_by_name
from tallyard.scratch import new_scratch_path
from tallyard.sinks.table import Table
from tallyard.streaming.runner import start

BROADCAST_LOCATORS = 100_000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # An executor hosts many state stores, so share one memory budget and skip disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalize_text(text: Column | str) -> Column:
    """Lowercase ASCII letters only, and replace null with an empty string."""
    text = null_to_empty(text)
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class Deduplicator:
    """Deduplicates texts across the existing and incoming Parquet files at ``path``.

    Texts are duplicates if they are identical after lowercasing A-Z. The row with the largest
    ``doc_id`` in each group is retained. Input files must be immutable. With a ``state_dir``, later
    runs resume from the checkpoint; otherwise the state is deleted when the application exits.

    Null text is treated as empty, and texts of any length are compared in full. Null ids sort
    lowest. Duplicate rows and ties on id are resolved by the largest locator, so exactly one row
    is retained. Other columns are ignored, and empty input produces no decisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        state_dir: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        # The streaming file source only accepts a single file when it is given as a glob.
        parent_dir, name = posixpath.split(path.rstrip("/"))
        self._files = posixpath.join(parent_dir, f"{{{name}}}")
        self._schema = schema
        self._digest = digest
        self._is_temporary = state_dir is None
        self._state_dir = state_dir or new_scratch_path(spark, "dedup")
        self._log = Table(spark, f"{self._state_dir}/log")
        self._collisions = Table(spark, f"{self._state_dir}/collisions")

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the stream. Without a trigger ``interval``, it stops after the available files."""
        reader = self._spark.readStream.schema(self._schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        records = _with_file_metadata(reader.parquet(self._files)).select(
            self._digest(normalize_text("row.text")).alias("digest"),
            "row.doc_id",
            "locator",
            "landed",
        )
        state = records.groupBy("digest").agg(
            F.count("*").alias("group_size"),
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.min(F.struct("landed", "locator"))["locator"].alias("first"),
        )
        entries = union_by_name([records.drop("landed"), state])
        if not self._log.exists():
            self._collisions.publish(entries.select("digest").schema, {})
            self._log.publish(entries.schema, {})
        if self._is_temporary:
            self._log.files.remove_on_exit(self._state_dir)
        return start(
            entries, self._record, self._state_dir, interval, "update", _STATE_SETTINGS
        )

    def catch_up(self, files_per_batch: int | None = None) -> Deduplicator:
        """Process all available files and block until finished."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest and locator for every processed row."""
        records, states = _split_log_entries(self._log.read())
        groups = store(
            states.groupBy("digest").agg(
                F.max("group_size").alias("group_size"),
                F.max("keeper").alias("keeper"),
                # A backdated file can change a digest's first occurrence after hits were verified.
                (F.min("first") != F.max("first")).alias("first_moved"),
            )
        )
        group_sizes = groups.select("digest", "group_size")
        grouped = salted_join(
            records, groups.drop("first_moved"), group_sizes, "locator"
        )
        suspect_digests = (
            groups.filter("first_moved").select("digest").union(self._collisions.read())
        )
        if not suspect_digests.isEmpty():
            unverified = skew_join(records, suspect_digests, "digest", "left_semi")
            verified = skew_join(grouped, suspect_digests, "digest", "left_anti")
            grouped = verified.unionByName(self._group_by_bytes(unverified))
        return grouped.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all their columns."""
        retained_locators = self.decisions().filter("kept").select("locator")
        return (
            self._rows(self._files)
            .join(retained_locators, "locator", "left_semi")
            .select("row.*")
        )

    def _record(self, entries: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's input records and state updates after checking for collisions."""
        batch_dir = self._log.write_folder(entries)
        records, states = _split_log_entries(
            self._log.read_folders(entries.schema, [batch_dir])
        )
        self._collisions.put(str(batch_id), self._check_hits(records, states))
        self._log.attach(str(batch_id), entries.schema, batch_dir)
        for table in (self._collisions, self._log):
            table.bundle(but=str(batch_id))

    def _check_hits(self, records: DataFrame, states: DataFrame) -> DataFrame:
        """Return the colliding digests, where a hit's text differs from the first occurrence.

        Texts are deduplicated map-side, so each task shuffles only one copy of each.
        """
        first_occurrences = states.filter("group_size > 1").selectExpr(
            "digest", "first AS locator"
        )
        hits = skew_join(
            records.drop("doc_id"),
            first_occurrences.select("digest"),
            "digest",
            "left_semi",
        )
        distinct_texts = (
            self._fetch(hits.union(first_occurrences).distinct())
            .select("digest", "text")
            .distinct()
        )
        return (
            distinct_texts.groupBy("digest")
            .count()
            .filter("count > 1")
            .select("digest")
        )

    def _group_by_bytes(self, records: DataFrame) -> DataFrame:
        """Group rows by full text to resolve known or possible hash collisions."""
        texts = store(self._fetch(records))
        groups = texts.groupBy("digest", F.col("text").alias("group_text")).agg(
            F.count("*").alias("group_size"),
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
        )
        joined = salted_join(texts, groups, texts.groupBy("digest").count(), "locator")
        return joined.filter("text = group_text").drop("text", "group_text")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the normalised ``text`` for each ``locator``, reading only the referenced files.

        Up to ``BROADCAST_LOCATORS`` locators are broadcast to avoid shuffling the texts. Spark
        needs the join hint because locators are about 100 times larger in memory than when stored.
        """
        locators = store(locators)
        counts_by_file = dict(locators.groupBy("locator.file").count().collect())
        rows = self._rows(*(_escape_glob(unquote(file)) for file in counts_by_file))
        join_strategy = (
            "broadcast"
            if sum(counts_by_file.values()) <= BROADCAST_LOCATORS
            else "merge"
        )
        matched = rows.select("locator", "row.text").join(
            locators.hint(join_strategy), "locator"
        )
        return matched.withColumn("text", normalize_text("text"))

    def _rows(self, *files: str) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "ignoreMissingFiles", False
        )
        return _with_file_metadata(reader.parquet(*files))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Stage ``docs`` in shared scratch storage and deduplicate them with :class:`Deduplicator`."""
    spark = docs.sparkSession
    staging_dir = new_scratch_path(spark, "landed")
    docs.write.parquet(staging_dir, compression="zstd")
    FileSystem(spark, staging_dir).remove_on_exit(staging_dir)
    return Deduplicator(spark, staging_dir, docs.schema).catch_up().survivors()


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Wrap each row of a file scan in a struct; add its ``locator`` and file modification time."""
    metadata = df.metadataColumn("_metadata")
    locator = F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return df.select(
        F.struct("*").alias("row"),
        locator.alias("locator"),
        metadata["file_modification_time"].alias("landed"),
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _split_log_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log entries into input records and each batch's per-digest state updates."""
    records = entries.filter("group_size IS NULL").select("digest", "doc_id", "locator")
    return records, entries.filter("group_size IS NOT NULL").drop("doc_id", "locator")
