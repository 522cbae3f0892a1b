"""Add columns without letting the optimiser evaluate their expressions repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a regular column's expression into every filter on it. Wrapping the expression
    in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(value)))
