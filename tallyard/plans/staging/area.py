"""The staging area: a directory containing the staging tables and all load artifacts.

======================  ===========================================================
``responses/``          saved CRM responses imported by each batch, if any
``extracts/``           accepted and rejected rows extracted by each batch
``tables/``             staging tables, which reference the accepted rows
``quarantine/``         rejected rows from every batch, per staging table
``metrics/``            one metrics document per batch
``execution_log/``      one log row per batch
``partial/``            metrics and execution log for partial loads
======================  ===========================================================
"""

from __future__ import annotations

import json
import uuid
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.batch import Batch
from tallyard.filesystem import FileSystem
from tallyard.plans.staging.extract import ExtractResult
from tallyard.scratch import new_scratch_path
from tallyard.sinks.table import WHOLE_TABLE, Table
from tallyard.sources import metrics

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
LOG_SCHEMA = """
    execution_id string, start_time timestamp_ntz, end_time timestamp_ntz, status string,
    records_processed bigint, error_message string
"""


class StagingArea:
    """A staging area at ``root``, which defaults to a new path in the shared scratch directory.

    Staging tables reject writes with a different schema unless ``new_layouts`` is set.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, new_layouts: bool = False
    ):
        self.spark = spark
        self._new_layouts = new_layouts
        root = root or new_scratch_path(spark, "staging")
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)

    @property
    def partial_loads(self) -> StagingArea:
        """A separate area for recording partial loads, so they aren't mistaken for full loads."""
        return StagingArea(self.spark, f"{self.root}/partial")

    def table(self, table: str) -> Table:
        return Table(
            self.spark, f"{self.root}/tables/{table}", evolving=self._new_layouts
        )

    def read(self, table: str) -> DataFrame:
        return self.table(table).read()

    def replace(self, table: str, extract: ExtractResult) -> None:
        """Replace a table's contents with an extract's accepted rows, without copying data."""
        parts = (
            {WHOLE_TABLE: extract.accepted_folder} if extract.accepted_folder else {}
        )
        self.table(table).publish(extract.staged_schema, parts)

    def append(self, table: str, batch: Batch, extract: ExtractResult) -> None:
        """Append an extract's accepted rows to a table. Idempotent per batch."""
        self.table(table).attach(
            batch.batch_id, extract.staged_schema, extract.accepted_folder
        )

    def clear(self, table: str) -> None:
        self.table(table).clear()

    def quarantine(self, table: str, batch: Batch, extract: ExtractResult) -> None:
        """Quarantine the full rejected rows with their reject reasons. Idempotent per batch."""
        self.quarantine_of(table).attach(
            batch.batch_id, extract.schema, extract.rejected_folder
        )

    def quarantine_of(self, table: str) -> Table:
        return Table(self.spark, f"{self.root}/quarantine/{table}", evolving=True)

    def new_extract_folder(self, table: str, batch: Batch) -> str:
        return f"{self.root}/extracts/{batch.batch_id}/{table}-{uuid.uuid4().hex}"

    def remember(self, batch: Batch, key: str, extract: ExtractResult) -> None:
        """Checkpoint a completed extract so that a restarted batch can reuse it."""
        self._files.write_text(self._note_file(batch, key), extract.to_json())

    def recall(self, batch: Batch, key: str) -> ExtractResult | None:
        path = self._note_file(batch, key)
        return (
            ExtractResult.from_json(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def write_metrics(
        self,
        batch: Batch,
        source_counts: dict[str, dict[str, dict[str, int]]],
        errors: dict[str, str] | None = None,
    ) -> dict:
        """Write and return the batch's metrics: counts per source and query, errors per table."""
        query_counts = [
            counts for queries in source_counts.values() for counts in queries.values()
        ]
        document = {
            "sources": source_counts,
            "summary": {
                "total_queried": sum(counts["rows_queried"] for counts in query_counts),
                "total_inserted": sum(
                    counts["rows_inserted"] for counts in query_counts
                ),
            },
            "faults": errors or {},
            "timestamp": batch.loaded_at.isoformat(sep=" "),
            "batch_id": batch.batch_id,
        }
        self._files.write_text(
            self._metrics_file(batch), json.dumps(document, indent=2)
        )
        return document

    def metrics_of(self, batch: Batch) -> dict:
        """Return the batch's metrics document, or an empty dict if it is missing or unreadable."""
        return self._read_json(self._metrics_file(batch))

    def read_metrics(self) -> DataFrame:
        """Read the metrics documents of all batches in the format the load reports expect."""
        return metrics.read_metrics_files(self.spark, *self._existing("metrics"))

    def log(
        self,
        batch: Batch,
        status: str,
        end_time: datetime | None = None,
        records_processed: int | None = None,
        error: str | None = None,
    ) -> None:
        """Upsert the batch's row in the execution log."""
        row = {
            "execution_id": batch.batch_id,
            "start_time": batch.loaded_at.isoformat(),
            "end_time": end_time and end_time.isoformat(),
            "status": status,
            "records_processed": records_processed,
            "error_message": error,
        }
        self._files.write_text(self._log_file(batch), json.dumps(row))

    def logged_status(self, batch: Batch) -> str | None:
        return self._read_json(self._log_file(batch)).get("status")

    def logged_end(self, batch: Batch) -> datetime | None:
        end_time = self._read_json(self._log_file(batch)).get("end_time")
        return end_time and datetime.fromisoformat(end_time)

    def read_log(self) -> DataFrame:
        return self.spark.read.json(self._existing("execution_log"), LOG_SCHEMA)

    def read_history(self) -> DataFrame:
        """Join each load's log row to its metrics document, as in the ``load_history`` table."""
        return self.read_log().join(self.read_metrics(), "execution_id", "left")

    def unused_folders(self) -> list[str]:
        """List data directories that no table references and no restarted batch can reuse.

        Call this only when no writes are in progress.
        """
        table_paths = self._files.paths(f"{self.root}/{{tables,quarantine}}/*")
        tables = [Table(self.spark, path) for path in table_paths]
        in_use = {
            folder for table in tables for folder in table.current().parts.values()
        }
        loads = self.read_log().union(self.partial_loads.read_log())
        running_loads = loads.filter(F.col("status") == RUNNING).collect()
        resumable = tuple(
            f"{self.root}/extracts/{load.execution_id}/" for load in running_loads
        )
        # A killed write leaves its data in Spark's _temporary directory.
        subdirs = "verdict=accepted,verdict=rejected,_temporary"
        paths = self._files.paths(f"{self.root}/extracts/*/*/{{{subdirs}}}")
        orphaned = [
            path
            for path in paths
            if path not in in_use and not path.startswith(resumable)
        ]
        return orphaned + [
            folder for table in tables for folder in table.unused_folders()
        ]

    def _read_json(self, path: str) -> dict:
        with suppress(ValueError):
            if self._files.exists(path):
                return json.loads(self._files.read_text(path))
        return {}

    def _existing(self, name: str) -> list[str]:
        """Return the subdirectory's path in a list, or an empty list if no load has created it."""
        folder = f"{self.root}/{name}"
        return [folder] if self._files.exists(folder) else []

    def _note_file(self, batch: Batch, key: str) -> str:
        return f"{self.root}/extracts/{batch.batch_id}/{key}.json"

    def _metrics_file(self, batch: Batch) -> str:
        return f"{self.root}/metrics/{metrics.FILE_NAME_TEMPLATE.format(batch_id=batch.batch_id)}"

    def _log_file(self, batch: Batch) -> str:
        return f"{self.root}/execution_log/{batch.batch_id}.json"
