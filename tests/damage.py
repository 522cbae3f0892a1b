"""Generate a deliberately corrupted copy of the sample data. All edge-case values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from math import nan
from pathlib import Path

import pyarrow.parquet as pq

from tallyard.sources.schemas import SCHEMAS
from tests.support import write_rows

TABLES_WITH_DUPLICATES = (
    "commission_items",
    "referral_payments",
    "commission_adjustments",
)
NULLABLE_COLUMNS = {
    "crm_records": ["payload"],
    "load_history": ["end_time", "metrics_json"],
}
EDGE_CASE_VALUES = {
    str: [
        "",
        " ",
        "  x ",
        "😀" * 50,
        "é" * 101,
        "ORG1__",
        "null",
        "a'b\\c",
        "{}",
        "[]",
        "0",
    ],
    float: [
        -0.0,
        0.004,
        -0.005,
        1e-300,
        1e14,
        999999999999999.9,
        9999.99995,
        10000.0099,
        nan,
    ],
    Decimal: [Decimal("9" * 28), Decimal("-0.005"), Decimal("0.0049999999")],
    datetime: [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 6, 30, 5),
        datetime(2999, 1, 1),
    ],
}
EXTREME_KEYS = {1: 2**63 - 1, 2: -(2**63), 3: 0, 323: -323}


def write_corrupted_copy(data_dir: str, output_dir: Path) -> str:
    """Copy all tables, injecting nulls, edge cases, swapped values, duplicates and extreme keys."""
    rng = random.Random(1)
    for table in SCHEMAS:
        source_rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        rows = [
            _corrupt_row(row, table, rng.choice(source_rows), rng)
            for row in source_rows
        ]
        if table in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def _corrupt_row(row: dict, table: str, other_row: dict, rng: random.Random) -> dict:
    row = dict(row)
    _, *columns = row
    for name in columns:
        if rng.random() < 0.09:
            null_if_allowed = (
                None if name in NULLABLE_COLUMNS.get(table, columns) else row[name]
            )
            edge_case = rng.choice(EDGE_CASE_VALUES.get(type(row[name]), [row[name]]))
            row[name] = rng.choice([null_if_allowed, edge_case, other_row[name]])
    for name, value in row.items():
        if name.endswith(("_key", "_seq")):
            row[name] = EXTREME_KEYS.get(value, value)
    return row
