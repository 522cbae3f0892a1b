"""Read Parquet source tables. ``<data folder>/<table>.parquet`` can be a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
