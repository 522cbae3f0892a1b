"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.tables import SCHEMAS
from tallyard.sources.inline import create_local_df
from tests.support import sample_dir

# Column names that the operators use internally, plus some that are awkward to reference.
CONFLICTING_COLUMN_NAMES = (
    *"key row rank score spans digest locator kept bytes fingerprint label salt count".split(),
    *("_metadata", "a.b"),
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no phrases."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


# Null ids and texts, blank and very long texts, a duplicate row, and an id with two texts.
EDGE_CASE_ROWS = [
    (None, generate_text(901, 90)),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, generate_text(904, 60_000)),
    (9005, "x" * 300_000),
    (9006, generate_text(906, 120)),
    (9006, generate_text(906, 120)),
    (9007, generate_text(907, 30)),
    (9007, "\x00 😀 İß 中文"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned (doc_id, text) DataFrame with extra columns to test name conflicts."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return add_conflicting_columns(df)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, label int")


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a data directory. Omitted tables are empty, and short rows are padded with nulls."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(table, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


def read_sample_rows(scale_factor: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir(scale_factor)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
