"""Helpers for building small source tables and for comparing results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.sources.inline import create_local_df
from tallyard.sources.schemas import SCHEMAS


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet using the source table's schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_crm_rows(*records: tuple[str, object], first_seq: int = 1) -> list[dict]:
    """Build ``crm_records`` rows from (object name, payload) pairs, serializing dicts as JSON."""
    return [
        {
            "record_seq": seq,
            "object_name": object_name,
            "cursor_id": 1,
            "page_no": 1,
            "page_pos": seq,
            "total_size": len(records),
            "is_last_page": True,
            "fetched_at": datetime(2025, 7, 7),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for seq, (object_name, payload) in enumerate(records, first_seq)
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def query_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB.

    Column order and duplicate counts must match. Only doubles are compared with a tolerance.
    """
    columns, expected_rows = query_duckdb(sql, data_dir)
    assert df.columns == columns
    actual = collect_multiset(df)
    expected = Counter(expected_rows)
    extra = sorted((actual - expected).elements(), key=_exact_values)
    missing = sorted((expected - actual).elements(), key=_exact_values)
    rows_match = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def _exact_values(row: tuple) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]


def _is_close(actual: tuple, expected: tuple) -> bool:
    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(actual_value, expected_value, rel_tol=1e-11)
        return actual_value == expected_value

    return all(map(values_match, actual, expected))


def evaluate_column_function(
    spark: SparkSession, function: Callable, data_type: str, values: Iterable
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]
