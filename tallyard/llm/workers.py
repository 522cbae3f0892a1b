"""Helpers for running Python on the executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyard.filesystem import FileSystem
from tallyard.llm.tables import encode_utf8
from tallyard.scratch import new_scratch_path

T = TypeVar("T")

# Intermediate NumPy arrays are dozens of times larger than the text; this size keeps them in cache.
BLOCK_BYTES = 1 << 18
_ROW_BYTES = 64
_OUTPUT_BYTES = 1 << 21

_PACKAGE = Path(__file__).parents[1]
_contexts_with_library: WeakSet = WeakSet()


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total size of ``limit``. Oversized items are yielded alone."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item) + _ROW_BYTES
        if batch and batch_size + item_size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[str]], Sequence],
    result_type: str,
    batch_chars: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps a batch of full texts to one result each.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        parts = [
            pa.array(func(batch), arrow_type)
            for batch in batch_by_size(decoded, len, batch_chars)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    text_udf = F.arrow_udf(process_texts, spark_type)
    return lambda text: text_udf(encode_utf8(text))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, buffering only a small batch at a time.

    In ``schema``, ``{name}`` is a placeholder for the type of that column in ``df``.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema.format(**dict(df.dtypes)))
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            func(_iter_tuples(batches)), _estimate_row_size, _OUTPUT_BYTES
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even where it isn't installed."""
    context = spark.sparkContext
    if context in _contexts_with_library or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in _PACKAGE.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE.parent))
    path = f"{new_scratch_path(spark, 'library')}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    fs.remove_on_exit(path)
    context.addPyFile(fs.absolute(path))
    _contexts_with_library.add(context)


def _iter_tuples(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            columns = batch.slice(start, chunk_size).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def _estimate_row_size(row: tuple) -> int:
    return sum([len(value) for value in row if hasattr(value, "__len__")])
