"""Supplier and month dimension lookups shared by the analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyard.functions.times import month_number


def with_supplier(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``supplier_id``, the supplier of the row's product; null for an unknown product."""
    suppliers = products.selectExpr("product_key", "product_supplier_id AS supplier_id")
    return df.join(suppliers, "product_key", "left")


def with_month(df: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``month``, the month number of the row's run. Two runs can share a month."""
    months = runs.select(
        "run_key", month_number("run_first_day_of_month").alias("month")
    )
    return df.join(months.dropna(), "run_key", how)
