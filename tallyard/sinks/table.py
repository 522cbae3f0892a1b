"""A versioned Parquet table with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is committed. Instead, each
write goes to a new folder, and a numbered manifest then lists the folders that make up the table.
A job that fails at any point leaves the previous version readable.

Each folder is registered as a part with a name, such as a batch id or a run key. Writing to an
existing name replaces that part, which makes reruns idempotent. Concurrent writers are unsupported.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.filesystem import FileSystem
from tallyard.operators.joins import rebalance
from tallyard.scratch import new_scratch_path

WHOLE_TABLE = "all"
BUNDLE_SIZE = 200
# A stream creates versions indefinitely, so manifests are sharded into folders of this size.
VERSIONS_PER_FOLDER = 1000
_BUNDLE_PREFIX = "bundle-"
# Wide rows are written faster if id and amount columns fall back from dictionary encoding early.
SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": 64 * 1024}


class SchemaMismatchError(Exception):
    """Raised when the incoming columns don't match the table's schema."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 means the table has never been written."""

    number: int = 0
    schema: StructType | None = None
    parts: Mapping[str, str] = field(default_factory=dict)
    change_id: str | None = None


class Table:
    """A table stored at ``path``. Schema changes are rejected unless ``evolving`` is set."""

    def __init__(self, spark: SparkSession, path: str, *, evolving: bool = False):
        self.spark = spark
        self._evolving = evolving
        self.files = FileSystem(spark, path)
        self.path = self.files.absolute(path)

    def current(self) -> TableVersion:
        # A killed writer can leave the latest folder without a manifest.
        for folder in sorted(self.files.paths(f"{self.path}/versions*"), reverse=True):
            if manifest_path := self.files.last_path(f"{folder}/*.json"):
                manifest = json.loads(self.files.read_text(manifest_path))
                return TableVersion(
                    **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
                )
        return TableVersion()

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self, part_names: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only of ``part_names``. Later commits aren't visible."""
        version = self.current()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        part_names = version.parts if part_names is None else part_names
        return self.read_folders(
            version.schema, [version.parts[name] for name in part_names]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.publish(df.schema, {WHOLE_TABLE: self.write_folder(df)})

    def append(self, df: DataFrame) -> None:
        self.put(uuid.uuid4().hex, df)

    def put(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the part ``name``, replacing any existing part with that name."""
        self.attach(name, df.schema, self.write_folder(df))

    def attach(self, name: str, schema: StructType, folder: str | None) -> None:
        """Like :meth:`put`, but for an already written folder. ``None`` removes the part."""
        parts = {**self.current().parts, name: folder}
        self.publish(schema, {name: part for name, part in parts.items() if part})

    def put_by(self, column: str, df: DataFrame, replacing: Iterable[str] = ()) -> None:
        """:meth:`put` one part per value of ``column``, in a single job and a single commit.

        Existing parts named in ``replacing`` are dropped even if ``df`` has no rows for them. Each
        task sorts everything it writes, so the data is first rebalanced to bound partition sizes.
        """
        folder = self._new_folder()
        partition_col = f"by_{column}"
        rebalanced = rebalance(df, column).withColumn(partition_col, F.col(column))
        rebalanced.write.options(**SMALL_DICTIONARY_OPTIONS).partitionBy(
            partition_col
        ).parquet(folder)
        partition_folders = self.files.paths(f"{folder}/{partition_col}=*")
        new_parts = {
            unquote(part.rpartition("=")[2]): part for part in partition_folders
        }
        dropped_names = set(replacing)
        retained_parts = {
            name: part
            for name, part in self.current().parts.items()
            if name not in dropped_names
        }
        self.publish(df.schema, {**retained_parts, **new_parts})

    def bundle(self, but: str, prefixes: Iterable[str] = ("",)) -> None:
        """Compact micro-batch parts into one bundle once there are at least ``BUNDLE_SIZE``.

        Compacted parts lose their names, so use ``but`` to exclude the batch that may be replayed.
        Existing bundles are skipped, so no row is compacted twice. If part names consist of one of
        ``prefixes`` followed by the batch id, each prefix is compacted separately.
        """
        current = self.current()
        for prefix in prefixes:
            matching_names = (name for name in current.parts if name.startswith(prefix))
            to_compact = {
                name
                for name in matching_names
                if not name.startswith(prefix + _BUNDLE_PREFIX)
            } - {prefix + but}
            if len(to_compact) >= BUNDLE_SIZE:
                parts = {
                    name: part
                    for name, part in current.parts.items()
                    if name not in to_compact
                }
                parts[f"{prefix}{_BUNDLE_PREFIX}{current.number}"] = self.write_folder(
                    self.read(to_compact)
                )
                self.publish(current.schema, parts)
                current = self.current()

    def unused_folders(self) -> list[str]:
        """List data folders the current version doesn't reference. Don't call during a write."""
        # A part is either a data folder or a direct child of one.
        parts = self.current().parts.values()
        referenced = {*parts, *map(posixpath.dirname, parts)}
        return [
            path
            for path in self.files.paths(f"{self.path}/data/*")
            if path not in referenced
        ]

    def clear(self) -> None:
        """Truncate the table, keeping its schema. No-op if the table doesn't exist."""
        if schema := self.current().schema:
            self.publish(schema, {})

    def write_folder(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, which isn't visible to readers until it is published."""
        folder = self._new_folder()
        df.write.parquet(folder)
        return folder

    def read_folders(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def publish(
        self, schema: StructType, parts: Mapping[str, str], change_id: str | None = None
    ) -> None:
        """Commit a new table version consisting of exactly ``parts``."""
        current = self.current()
        if current.schema and not self._evolving:
            expected = _column_signatures(current.schema)
            actual = _column_signatures(schema)
            if expected != actual:
                raise SchemaMismatchError(
                    f"{self.path} differs in {', '.join(sorted(expected ^ actual))}"
                )
        next_version = current.number + 1
        manifest = dict(
            number=next_version,
            schema=schema.jsonValue(),
            parts=parts,
            change_id=change_id,
        )
        shard = next_version // VERSIONS_PER_FOLDER
        folder = f"versions-{shard:09d}" if shard else "versions"
        manifest_path = f"{self.path}/{folder}/{next_version:012d}.json"
        self.files.write_text(manifest_path, json.dumps(manifest), overwrite=False)

    def _new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"


def get_output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    """Return a job's output table in ``output_dir``, defaulting to a new scratch folder."""
    return Table(spark, f"{output_dir or new_scratch_path(spark, 'output')}/{name}")


def list_tables(spark: SparkSession, folder: str) -> list[Table]:
    """List the tables in a job's output folder, including the folder itself if it is a table."""
    fs = FileSystem(spark, folder)
    version_folders = (
        path
        for depth in range(3)
        for path in fs.paths(f"{folder}{'/*' * depth}/versions")
    )
    return [Table(spark, posixpath.dirname(path)) for path in version_folders]


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}
