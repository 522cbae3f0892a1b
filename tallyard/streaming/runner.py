"""Start streaming queries that write their micro-batches through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyard.session import settings_applied


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming query. ``read`` returns its current result table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its result table."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``write_batch``.

    ``write_batch`` must be idempotent because the last batch may be replayed. Given a trigger
    interval in ``every``, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. ``settings`` apply to this query only.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with settings_applied(stream_df.sparkSession, settings or {}):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")
