from datetime import date, datetime

from tallyard.functions import times
from tests.support import evaluate_column_function

# This time doesn't exist in the session time zone: it falls in the spring-forward DST gap.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def test_timezone_offsets_are_dropped_without_conversion(spark):
    suffixes = ["", "Z", ".987Z", "+0000", "-05:00", ".123456789-0500"]
    inputs = [f"2025-03-09T02:30:00{suffix}" for suffix in suffixes]
    assert set(
        evaluate_column_function(spark, times.parse_wall_clock, "string", inputs)
    ) == {DST_GAP_TIME}
    assert set(
        evaluate_column_function(spark, times.wall_clock_text, "string", inputs)
    ) == {"2025-03-09 02:30:00"}


def test_invalid_timestamp_containing_t_returns_null(spark):
    inputs = [
        "Thursday",
        "2025-02-30T10:00:00Z",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "2025-01-01T10:00",
        "2025-01-01T10:00:00+05",
        "2025-01-01T10:00:00\n",
        None,
    ]
    assert set(
        evaluate_column_function(spark, times.wall_clock_text, "string", inputs)
    ) == {None}


def test_string_without_t_is_unchanged_and_parses_in_only_two_formats(spark):
    cases = {
        "2024-05-20": datetime(2024, 5, 20),
        "2024-05-20 01:02:03": datetime(2024, 5, 20, 1, 2, 3),
        "2024-05-20 01:02:03.5": None,
        "2024-5-2": None,
        "unknown": None,
    }
    assert evaluate_column_function(
        spark, times.wall_clock_text, "string", cases
    ) == list(cases)
    assert evaluate_column_function(
        spark, times.parse_wall_clock, "string", cases
    ) == list(cases.values())


def test_fractional_seconds_are_truncated(spark):
    expected = [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    inputs = [timestamp.replace(microsecond=999999) for timestamp in expected]
    assert evaluate_column_function(
        spark, times.whole_seconds, "timestamp_ntz", [*inputs, None]
    ) == [*expected, None]


def test_bill_month_parses_to_month_start_or_null(spark):
    def parse_month_start(column):
        return times.month_start(times.parse_month_number(column))

    valid = ["2025-03", " 03/2025 ", "202503"]
    invalid = ["2025-13", "3/2025", "202500", "March", "2025-03\n", "", None]
    assert set(evaluate_column_function(spark, parse_month_start, "string", valid)) == {
        date(2025, 3, 1)
    }
    assert set(
        evaluate_column_function(spark, parse_month_start, "string", invalid)
    ) == {None}
