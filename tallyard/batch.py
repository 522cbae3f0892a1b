"""Batch metadata that identifies a load and selects its commission runs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.times import timestamp_ntz_literal

BATCH_ID_FORMAT = "%Y%m%d%H%M%S"
LINEAGE_COLUMNS = ("etl_batch_id", "extracted_at")


@dataclass(frozen=True)
class Batch:
    """Parameters of one load. Jobs never read the system clock, so loads are reproducible.

    A load selects the *current* runs: open runs, plus runs closed at most ``grace_days`` before
    ``as_of`` to capture their final state. Backfills set ``all_runs`` instead.
    """

    batch_id: str
    loaded_at: datetime
    as_of: date
    grace_days: int = 4
    all_runs: bool = False

    @classmethod
    def starting(cls, start_time: datetime, as_of: date | None = None) -> Batch:
        """Create a batch whose id is ``start_time`` truncated to the second."""
        start_time = start_time.replace(microsecond=0)
        return cls(
            start_time.strftime(BATCH_ID_FORMAT), start_time, as_of or start_time.date()
        )

    def days_before(self, days: int) -> Batch:
        """Return a copy of this batch shifted back by ``days`` days."""
        offset = timedelta(days=days)
        shifted = Batch.starting(self.loaded_at - offset, self.as_of - offset)
        return replace(shifted, grace_days=self.grace_days, all_runs=self.all_runs)

    def month_start(self, months_back: int) -> date:
        """Return the first day of the month ``months_back`` months before the as-of date."""
        year, month = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - months_back, 12
        )
        return date(year, month + 1, 1)

    @property
    def run_condition(self) -> str:
        """The SQL predicate on ``commission_runs``, valid in both Spark and databases."""
        if self.all_runs:
            return "1 = 1"
        cutoff = self.as_of - timedelta(days=self.grace_days)
        recently_closed = (
            f"run_is_closed = TRUE AND run_date_closed >= '{cutoff} 00:00:00'"
        )
        return f"(run_is_closed = FALSE OR ({recently_closed}))"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this batch's lineage columns to every row."""
        values = (F.lit(self.batch_id), timestamp_ntz_literal(self.loaded_at))
        return df.withColumns(dict(zip(LINEAGE_COLUMNS, values)))


# Default for jobs called without a batch. The CLI passes the current time instead.
DEFAULT_BATCH = Batch.starting(datetime(2025, 7, 7, 5))
