"""Spark session setup for the CLI. All jobs can also run in a user-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A refresh applies each of these during extraction, unless the session already sets it.
EXTRACT_SETTINGS = {
    # Rows with a hot key are similar and compress well, so their partition size is underestimated.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    # An extract writes accepted and rejected rows together; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The JVM interprets larger methods, which is far slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **EXTRACT_SETTINGS,
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide a hot
    # key from AQE skew detection. This records accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A single load generates more classes than the default cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


def apply_recommended_settings(spark: SparkSession) -> list[str]:
    """Configure an existing session and return the keys that can only be set before startup."""
    static_keys = []
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
        else:
            static_keys.append(key)
    return static_keys


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
