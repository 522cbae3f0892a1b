"""Percentage calculations and the load health bands derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum quality percentage for each health band, ordered from best to worst.
HEALTH_BANDS = {"Excellent": 99, "Good": 95}
POOR_HEALTH = "Needs Attention"


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two columns as an unrounded percentage; null if the denominator is 0."""
    return F.try_divide(
        F.col(numerator).cast("double") * 100, F.col(denominator).cast("double")
    )


def percent_of_rows(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of the total row count, or 0 unless the total is positive."""
    return F.when(F.col(total_col) > 0, percent(count_col, total_col)).otherwise(0.0)


def health(inserted_col: str, queried_col: str) -> Column:
    """Return a load's health band, using exact arithmetic to avoid floating-point error."""
    inserted, queried = (
        F.col(name).cast("decimal(20,0)") for name in (inserted_col, queried_col)
    )
    band_matches = (
        F.when((queried > 0) & (inserted * 100 >= queried * min_percent), band)
        for band, min_percent in HEALTH_BANDS.items()
    )
    return F.coalesce(*band_matches, F.lit(POOR_HEALTH))
