"""Wall-clock timestamp helpers, independent of the session time zone and DST transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_FRACTION_AND_ZONE = r"(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?"
_TIMESTAMP_PATTERN = rf"\A{_DATE}(?: {_TIME}|T{_TIME}{_FRACTION_AND_ZONE})?\z"

_MONTH = "(?:0[1-9]|1[0-2])"


def timestamp_ntz_literal(moment: datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_seconds(moment: Column) -> Column:
    """Truncate fractional seconds. ``date_trunc`` would shift timestamps in a DST gap."""
    origin = timestamp_ntz_literal(datetime.min)
    return origin + (moment - origin).cast("bigint").cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(19,6)")


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, ``yyyy-MM-dd HH:mm:ss`` or a date; return null otherwise.

    Fractional seconds are truncated. The zone offset is dropped rather than applied, so staged
    timestamps match those displayed in the CRM.
    """
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def wall_clock_text(text: Column) -> Column:
    """Reformat ISO 8601 text as ``yyyy-MM-dd HH:mm:ss``. Text without a ``T`` is unchanged."""
    return F.when(text.contains("T"), parse_wall_clock(text).cast("string")).otherwise(
        text
    )


def month_number(date_col: Column | str) -> Column:
    """Return the calendar months since January of year 0, for month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number`."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def parse_month_number(text: Column) -> Column:
    """Parse ``yyyy-MM``, ``yyyyMM`` or ``MM/yyyy`` to a :func:`month_number`; null if invalid."""
    text = F.trim(text)

    def extract_month_number(year_pos: int, month_pos: int) -> Column:
        year = F.substring(text, year_pos, 4)
        month = F.substring(text, month_pos, 2)
        return year.try_cast("int") * 12 + month.try_cast("int") - 1

    year_first = text.rlike(rf"\A\d{{4}}-?{_MONTH}\z")
    month_first = text.rlike(rf"\A{_MONTH}/\d{{4}}\z")
    return F.when(year_first, extract_month_number(1, -2)).when(
        month_first, extract_month_number(4, 1)
    )
