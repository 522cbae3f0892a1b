"""Catalog-driven full refresh of the staging tables.

All extracts finish before any staging table is modified, so a source failure leaves the previous
load intact. Each table is then loaded independently. To avoid stale rows, a table is truncated if
its query was skipped or its write fails.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from tallyard.batch import Batch
from tallyard.catalog import DefinitionError, Entry
from tallyard.parallel import run_in_parallel
from tallyard.plans.staging.area import FAILED, RUNNING, SUCCEEDED, StagingArea
from tallyard.plans.staging.extract import ExtractResult, Sources, run_extract
from tallyard.session import EXTRACT_SETTINGS, settings_applied

log = logging.getLogger(__name__)

LOADED = "loaded"
EMPTY = "empty"
SKIPPED = "skipped"


class RefreshError(Exception):
    """One or more tables failed to load.

    ``outcomes`` holds each entry's counts and error. It is empty if no table was modified.
    """

    def __init__(self, message: str, outcomes: Sequence[LoadResult] = ()):
        super().__init__(message)
        self.outcomes = outcomes


class StagingTarget(Protocol):
    """A destination that staging tables are written to."""

    def replace(self, table: str, extract: ExtractResult) -> None: ...

    def clear(self, table: str) -> None: ...


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one catalog entry. A skipped entry has no counts."""

    entry: Entry
    status: str
    rows_queried: int | None = None
    rows_inserted: int | None = None
    capped_values: int | None = None
    fault: str | None = None

    @property
    def message(self) -> str | None:
        """The reason no rows were loaded. An empty extract is reported but is not an error."""
        return self.fault or (
            "the query returned no rows" if self.status == EMPTY else None
        )


def refresh(
    entries: Sequence[Entry],
    sources: Sources,
    area: StagingArea,
    batch: Batch,
    target: StagingTarget | None = None,
    *,
    partial: bool = False,
) -> list[LoadResult]:
    """Replace the entries' staging tables in ``target``, which defaults to ``area``.

    Raises :class:`RefreshError` if a source fails. Errors in individual entries are reported in the
    results and the execution log. Rerunning a batch is safe, and an interrupted batch reuses its
    completed extracts.

    A ``partial`` load covers a subset of the tables. It is recorded separately and never counts as
    the latest load. If a full load of the same batch has finished, that load's metrics and log row
    are also updated.
    """
    start_time = time.monotonic()

    def now() -> datetime:
        return batch.loaded_at + timedelta(seconds=round(time.monotonic() - start_time))

    log_area = area.partial_loads if partial else area
    resuming = log_area.logged_status(batch) == RUNNING
    log_area.log(batch, RUNNING)
    session_conf = area.spark.conf.getAll
    defaults = {
        key: value for key, value in EXTRACT_SETTINGS.items() if key not in session_conf
    }
    try:
        with settings_applied(area.spark, defaults):
            extracts = run_in_parallel(
                area.spark,
                lambda entry: _extract(entry, sources, area, batch, resuming),
                entries,
            )
    except Exception as error:
        message = _format_error(error)
        log_area.log(batch, FAILED, now(), 0, message)
        raise RefreshError(
            f"batch {batch.batch_id} changed nothing: {message}"
        ) from error

    results = run_in_parallel(
        area.spark,
        lambda entry, extract: _load_entry(entry, extract, area, batch, target or area),
        entries,
        extracts,
    )
    if partial and area.metrics_of(batch) and (end_time := area.logged_end(batch)):
        _record(area, batch, results, end_time)
    _record(log_area, batch, results, now())
    return results


def raise_on_errors(results: Sequence[LoadResult]) -> None:
    """Raise :class:`RefreshError` with all results attached if any entry has an error."""
    if errors := {
        result.entry.table: result.fault for result in results if result.fault
    }:
        raise RefreshError(_format_table_errors(errors), results)


def _record(
    area: StagingArea, batch: Batch, results: Sequence[LoadResult], end: datetime
) -> None:
    """Merge the results into the batch's metrics and log row, preserving other entries' results."""
    existing_metrics = area.metrics_of(batch)
    source_counts, errors = existing_metrics.get("sources", {}), existing_metrics.get(
        "faults", {}
    )
    for result in results:
        entry = result.entry
        query_counts = source_counts.setdefault(result.entry.source, {})
        if result.status == SKIPPED:
            query_counts.pop(entry.name, None)
        else:
            query_counts[entry.name] = {
                "rows_queried": result.rows_queried,
                "rows_inserted": result.rows_inserted,
                "capped_values": result.capped_values,
            }
        errors[entry.table] = result.fault
    errors = {table: message for table, message in errors.items() if message}
    inserted = area.write_metrics(batch, source_counts, errors)["summary"][
        "total_inserted"
    ]
    area.log(
        batch,
        FAILED if errors else SUCCEEDED,
        end,
        inserted,
        _format_table_errors(errors) or None,
    )


def _format_table_errors(errors: dict[str, str]) -> str:
    return "; ".join(f"{table}: {message}" for table, message in errors.items())


def _extract(
    entry: Entry, sources: Sources, area: StagingArea, batch: Batch, resuming: bool
) -> ExtractResult | DefinitionError:
    try:
        definition = entry.read_definition()
    except DefinitionError as error:
        return error
    # Reuse an extract only if its definition and the batch parameters are unchanged.
    key = f"{entry.table}-{hashlib.sha256(repr((definition, batch)).encode()).hexdigest()}"
    if resuming and (checkpoint := area.recall(batch, key)):
        return checkpoint
    folder = area.new_extract_folder(entry.table, batch)
    extract = run_extract(sources[entry.kind], definition, batch, folder)
    area.remember(batch, key, extract)
    return extract


def _load_entry(
    entry: Entry,
    extract: ExtractResult | DefinitionError,
    area: StagingArea,
    batch: Batch,
    target: StagingTarget,
) -> LoadResult:
    if isinstance(extract, DefinitionError):
        return LoadResult(
            entry, SKIPPED, fault=_truncate_failed_table(entry, target, extract)
        )
    try:
        area.quarantine(entry.table, batch, extract)
        target.replace(entry.table, extract)
    except Exception as error:
        status, inserted, error_msg = (
            FAILED,
            0,
            _truncate_failed_table(entry, target, error),
        )
    else:
        status, inserted, error_msg = LOADED, extract.rows_accepted, None
        log.info(
            "%s: staged %d of %d rows", entry.table, inserted, extract.rows_queried
        )
    status = status if extract.rows_queried else EMPTY
    return LoadResult(
        entry, status, extract.rows_queried, inserted, extract.capped_values, error_msg
    )


def _truncate_failed_table(
    entry: Entry, target: StagingTarget, cause: Exception
) -> str:
    """Truncate the entry's table to prevent stale reads, and return the error message."""
    message = _format_error(cause)
    try:
        target.clear(entry.table)
    except Exception as error:
        message += f"; the table could not be emptied either: {_format_error(error)}"
    log.error("%s was not loaded: %s", entry.table, message)
    return message


def _format_error(error: Exception) -> str:
    """Format the error's type and message without the Java stack trace that Spark appends."""
    message = str(error).split("\n\tat ")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
