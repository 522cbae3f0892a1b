"""Incrementally load the rows that are newer than each source's watermark."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.times import timestamp_ntz_literal
from tallyard.operators.joins import union_by_name
from tallyard.parallel import run_in_parallel
from tallyard.sinks.table import Table
from tallyard.sources.files import read_table
from tallyard.sources.inline import create_local_df

# Source name -> (timestamp column, id column).
INCREMENTAL_SOURCES = {
    "commission_items": ("commission_item_date_added", "commission_item_id"),
    "commission_adjustments": (
        "commission_adjustment_last_modified",
        "commission_adjustment_id",
    ),
}
WATERMARKS_SCHEMA = "source_name string, last_extract_ts timestamp_ntz"
FILES_SCHEMA = "file string, greatest timestamp_ntz"

# File fingerprint: a rewritten file is treated as a new file.
_FILE_STATE = """concat_ws(
    ' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time)
)"""


class IncrementalLoad:
    """Maintain an incremental copy of each source, plus a watermark table, in ``folder``.

    ``start`` is the initial watermark (exclusive). Rows with a null timestamp are never loaded.
    """

    def __init__(self, spark: SparkSession, folder: str, start: datetime):
        self._spark = spark
        self._folder = folder
        self.marks = Table(spark, f"{folder}/marks")
        if not self.marks.exists():
            self._store_marks(dict.fromkeys(INCREMENTAL_SOURCES, start))

    def table(self, source_name: str) -> Table:
        return Table(self._spark, f"{self._folder}/{source_name}")

    def load(self, data_dir: str, load_no: int, before: datetime | None = None) -> None:
        """Append the rows newer than each source's watermark, then advance the watermarks.

        Rows at or after ``before`` are deferred to a later load, e.g. while they are still arriving.

        Each write is keyed by its starting watermark, so a load that fails before the watermarks
        advance is safe to retry: it overwrites its own rows instead of duplicating them.
        """
        watermarks = dict(self.marks.read().collect())
        max_timestamps = run_in_parallel(
            self._spark,
            lambda name: self._append(
                data_dir, name, watermarks[name], before, load_no
            ),
            INCREMENTAL_SOURCES,
        )
        new_watermarks = dict(zip(INCREMENTAL_SOURCES, max_timestamps, strict=True))
        if new_watermarks != watermarks:
            self._store_marks(new_watermarks)

    def loaded_rows(self) -> DataFrame:
        """Return every loaded row with its load number and its source's current watermark."""
        loaded_df = union_by_name(
            self.table(name)
            .read()
            .selectExpr(
                f"'{name}' AS source_name",
                f"{id_column} AS source_id",
                "run_key",
                f"{timestamp_column} AS changed_at",
                "load_no",
            )
            for name, (timestamp_column, id_column) in INCREMENTAL_SOURCES.items()
        )
        return loaded_df.join(F.broadcast(self.marks.read()), "source_name")

    def _append(
        self,
        data_dir: str,
        name: str,
        watermark: datetime,
        before: datetime | None,
        load_no: int,
    ) -> datetime:
        """Write the rows newer than ``watermark`` and return the source's new watermark.

        Spark can't prune Parquet row groups on ``timestamp_ntz``, so each file's max timestamp is
        tracked and known files with no rows past the watermark are skipped. For the remaining files,
        a narrow scan first finds the minimum new id, which the full scan uses for predicate pushdown.
        """
        changed_at, row_id = map(F.col, INCREMENTAL_SOURCES[name])
        is_new = changed_at > timestamp_ntz_literal(watermark)
        if before:
            is_new &= changed_at < timestamp_ntz_literal(before)

        paths = self._list_files(data_dir, name)
        stats_table = Table(self._spark, f"{self._folder}/file_times/{name}")
        file_max_ts = dict(stats_table.read().collect()) if stats_table.exists() else {}
        pending_files = [
            file
            for file in paths
            if file not in file_max_ts or (file_max_ts[file] or watermark) > watermark
        ]
        in_pending_file = F.col("_metadata.file_path").isin(
            [paths[file] for file in pending_files]
        )
        source_df = read_table(self._spark, data_dir, name).filter(in_pending_file)
        stats_df = source_df.groupBy(F.expr(_FILE_STATE).alias("file")).agg(
            F.max(changed_at).alias("greatest"),
            F.max(F.when(is_new, changed_at)).alias("latest"),
            F.min(F.when(is_new, row_id)).alias("lowest_id"),
        )
        file_stats = stats_df.collect()

        new_data_stats = [stats for stats in file_stats if stats.latest]
        min_new_id = min((stats.lowest_id for stats in new_data_stats), default=None)
        new_rows = source_df.filter(is_new & (row_id >= min_new_id)).withColumn(
            "load_no", F.lit(load_no)
        )
        table = self.table(name)
        folder = table.write_folder(new_rows) if new_data_stats else None
        table.attach(f"after {watermark}", new_rows.schema, folder)
        if pending_files:
            file_max_ts |= {stats.file: stats.greatest for stats in file_stats}
            stats_rows = [(file, file_max_ts.get(file)) for file in paths]
            stats_table.replace(create_local_df(self._spark, stats_rows, FILES_SCHEMA))
        return max((stats.latest for stats in new_data_stats), default=watermark)

    def _list_files(self, data_dir: str, name: str) -> dict[str, str]:
        """Map each source file's fingerprint to its path, without opening any files."""
        files = self._spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
        return dict(files.selectExpr(_FILE_STATE, "_metadata.file_path").collect())

    def _store_marks(self, watermarks: Mapping[str, datetime]) -> None:
        self.marks.replace(
            create_local_df(self._spark, watermarks.items(), WATERMARKS_SCHEMA)
        )
