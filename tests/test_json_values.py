"""Tests for serializing tagged JSON back to plain JSON. All records are synthetic."""

import json

from pyspark.sql import functions as F

from tallyard.functions import json_values
from tests.support import evaluate_column_function

PLAIN_VALUES = [
    "",
    ":",
    "a:",
    "1.5:",
    "[é]",
    "{,}",
    None,
    True,
    -1.5,
    {"in": [":", 2, None, {}]},
]
ESCAPED_VALUES = ['say ":"', "back\\", "line\n", "\x01", {"in": ["😀", '"', 1]}]


def assert_round_trip(spark, values):
    def round_trip(json_col):
        return json_values.untag(
            json_values.drop_member(json_values.tag(json_col), "gone")
        )

    records = [{"Id": "a", str(value): value} for value in values]
    payloads = [json.dumps({**record, "gone": 1}) for record in records]
    expected = [
        json.dumps(record, ensure_ascii=False, separators=(",", ":"))
        for record in records
    ]
    assert evaluate_column_function(
        spark, round_trip, "string", [*payloads, '{"gone": 1}']
    ) == [*expected, None]


def test_values_round_trip_with_and_without_escapes(spark):
    assert_round_trip(spark, [*PLAIN_VALUES, *ESCAPED_VALUES, "😀"])


def test_values_without_escapes_skip_to_json(spark, monkeypatch):
    monkeypatch.setattr(
        F, "to_json", lambda array_col: F.raise_error(array_col[0]).cast("string")
    )
    assert_round_trip(spark, PLAIN_VALUES)
