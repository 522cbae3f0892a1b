"""Stage commission items as they arrive instead of in a nightly batch."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyard.batch import Batch
from tallyard.catalog import Catalog
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.extract import run_extract
from tallyard.plans.staging.live import ITEMS_TABLE
from tallyard.sources.warehouse import FileWarehouse
from tallyard.streaming.runner import RunningStream, start


def start_item_staging(
    items: DataFrame,
    data_dir: str,
    folder: str,
    *,
    as_of: date | None = None,
    every: str | None = None,
) -> RunningStream:
    """Run the nightly item extract on each micro-batch, and append to a staging area in ``folder``.

    Dimension tables are reloaded from ``data_dir`` for every batch. Rejected rows are quarantined,
    and metrics are written for each batch. ``as_of`` defaults to the batch's processing date.
    """
    entry = Catalog.read().entry(ITEMS_TABLE)
    definition = entry.read_definition()
    staging = StagingArea(items.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Use the micro-batch id rather than a timestamp so a replay overwrites its own rows.
        batch = replace(
            Batch.starting(datetime.now(), as_of), batch_id=f"stream-{batch_id:012d}"
        )
        warehouse = FileWarehouse(
            batch_df.sparkSession, data_dir, {"commission_items": batch_df}
        )
        extract = run_extract(
            warehouse, definition, batch, staging.new_extract_folder(ITEMS_TABLE, batch)
        )
        staging.quarantine(ITEMS_TABLE, batch, extract)
        staging.append(ITEMS_TABLE, batch, extract)
        counts = {
            "rows_queried": extract.rows_queried,
            "rows_inserted": extract.rows_accepted,
        }
        staging.write_metrics(batch, {entry.source: {entry.name: counts}})
        for table in (staging.table(ITEMS_TABLE), staging.quarantine_of(ITEMS_TABLE)):
            table.bundle(but=batch.batch_id)

    return RunningStream(
        start(items, write_batch, folder, every), lambda: staging.read(ITEMS_TABLE)
    )
