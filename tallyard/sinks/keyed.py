"""A table with one row per key that supports batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tallyard.sinks.table import WHOLE_TABLE, Table

# A merge compacts the table once pending deltas exceed this fraction of its size or hit this count.
REWRITE_SHARE = 0.1
MAX_PENDING_CHANGES = 200


class UpsertTable:
    """A merge-on-read table that inserts new keys and updates existing ones.

    ``combine`` reduces its input to one row per key and must give the same result regardless of
    batching, for example by keeping the latest version or by summing.

    Rewriting a large table for a few changes would make every batch as expensive as the initial
    load. Small batches are therefore stored as deltas, which are immediately visible to readers,
    until enough accumulate to justify compaction.
    """

    def __init__(self, table: Table, combine: Callable[[DataFrame], DataFrame]):
        self._table = table
        self._combine = combine

    def merge(self, changes: DataFrame, change_id: str) -> None:
        """Upsert one batch atomically. Replaying the last batch after a restart is idempotent."""
        changes = self._combine(changes)
        # Write even on a replay: a stateful stream requires each batch to be fully consumed.
        folder = self._table.write_folder(changes)
        current = self._table.current()
        if current.change_id == change_id:
            return
        part_name = f"change-{current.number}" if current.parts else WHOLE_TABLE
        parts = {**current.parts, part_name: folder}
        if self._is_worth_rewriting(parts):
            merged = self._combine(
                self._table.read_folders(changes.schema, parts.values())
            )
            parts = {WHOLE_TABLE: self._table.write_folder(merged)}
        self._table.publish(changes.schema, parts, change_id)

    def read(self) -> DataFrame:
        version = self._table.current()
        if version.schema is None:
            raise FileNotFoundError(f"nothing was merged into {self._table.path} yet")
        df = self._table.read_folders(version.schema, version.parts.values())
        return self._combine(df) if len(version.parts) > 1 else df

    def _is_worth_rewriting(self, parts: Mapping[str, str]) -> bool:
        delta_folders = [
            folder for name, folder in parts.items() if name != WHOLE_TABLE
        ]
        get_size = self._table.files.size
        exceeds_threshold = sum(
            map(get_size, delta_folders)
        ) > REWRITE_SHARE * get_size(parts[WHOLE_TABLE])
        return exceeds_threshold or len(delta_folders) >= MAX_PENDING_CHANGES
