"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyard.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyard-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files, kept until the application exits, and read them back.

    Like ``checkpoint()``, this truncates the lineage, but it also gives Spark accurate size
    statistics. A checkpoint inherits the plan's size estimate, which every join multiplies. In a
    loop, the estimate soon grows so large that it takes longer to compute than the data.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(folder)
    FileSystem(spark, folder).remove_on_exit(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
    )
    return materialized, observation.get["rows"]
