"""Rounding, capping, parsing and exact summation of money and rate values.

All rounding is decimal, with ties rounded away from zero. Floats are rounded from their shortest
decimal representation, so 2.675 becomes 2.68 even though its binary value is slightly smaller.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


@dataclass(frozen=True)
class NumberFormat:
    """A staging decimal type and the maximum absolute value stored in it."""

    data_type: DecimalType
    limit: Decimal


# Number formats used by the staging tables.
MONEY = NumberFormat(DecimalType(18, 2), Decimal("999999999999999.99"))
RATE = NumberFormat(DecimalType(8, 4), Decimal("9999.9999"))

CENT = Decimal("0.01")
TOTAL_TYPE = "decimal(38,2)"
MAX_NUMERIC_TEXT_LENGTH = 25

_NUMERAL = r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)"
_ROUNDS_TO_ZERO = 1e-9
_ROUNDS_TO_1E15 = MONEY.limit + CENT / 2


def narrow(value: Column, number_format: NumberFormat = MONEY) -> Column:
    """Round a number to the format's decimal type, capping it at the limit. NaN becomes null."""
    limit = number_format.limit
    return (
        # Spark orders NaN above every other number, so only this branch needs a NaN check.
        F.when(value >= limit, F.when(~F.isnan(value), limit))
        .when(value <= -limit, -limit)
        .otherwise(value.cast(number_format.data_type.simpleString()))
    )


def is_oversized(value: Column, number_format: NumberFormat = MONEY) -> Column:
    """Check whether a number's absolute value exceeds the limit."""
    abs_value = F.abs(value)
    # As a double the money limit equals 1e15, which only the second comparison catches.
    exceeds_limit = (abs_value > number_format.limit) | (
        abs_value >= number_format.limit + CENT
    )
    return exceeds_limit & ~F.isnan(value)


def is_capped(value: Column, number_format: NumberFormat = MONEY) -> Column:
    """Check whether capping changes a number by more than the one-cent reporting threshold."""
    return (F.abs(value) > number_format.limit + CENT) & ~F.isnan(value)


def needs_review(staged_amount: Column) -> Column:
    """Check whether a staged amount is null or at the cap, and must be reviewed instead of paid."""
    return staged_amount.isNull() | (F.abs(staged_amount) == MONEY.limit)


def is_plausible(amount: Column | str) -> Column:
    """Check that an amount is not NaN and its absolute value rounds to less than 1e15."""
    return F.abs(amount) < _ROUNDS_TO_1E15


def round_to_cents(column: str) -> Column:
    """Round an amount to cents for analysis. Implausible values are nulled rather than capped."""
    return F.when(
        is_plausible(column), F.col(column).cast(MONEY.data_type.simpleString())
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(amount.cast(TOTAL_TYPE)), F.lit(0))


def is_numeric_text(text: Column) -> Column:
    """Check whether user input is a number in decimal or scientific notation, or infinity."""
    return _matches_numeric_pattern(text, _NUMERAL)


def is_missing_text(text: Column) -> Column:
    """Check whether user input represents a missing amount: null or a NaN string."""
    return text.isNull() | _matches_numeric_pattern(text, "nan")


def is_invalid_text(text: Column) -> Column:
    """Check whether user input is present but unparseable, such as ``$1,200.00`` or ``tbd``."""
    return text.isNotNull() & ~_matches_numeric_pattern(text, f"{_NUMERAL}|nan")


def parse_number(text: Column, number_format: NumberFormat = MONEY) -> Column:
    """Parse user input into the given format, returning null if it is missing or invalid."""
    return F.when(is_numeric_text(text), narrow_numeral(text, number_format))


def narrow_numeral(text: Column, number_format: NumberFormat = MONEY) -> Column:
    """Like :func:`narrow`, for a valid numeric string of any length, using its exact digits."""
    approx = text.try_cast("double")
    signed_limit = F.when(approx > 0, number_format.limit).otherwise(
        -number_format.limit
    )
    return (
        F.when(F.abs(approx) < _ROUNDS_TO_ZERO, Decimal(0))
        .when(is_oversized_numeral(text, number_format), signed_limit)
        .otherwise(text.try_cast(number_format.data_type.simpleString()))
    )


def is_oversized_numeral(text: Column, number_format: NumberFormat = MONEY) -> Column:
    """Check whether the exact absolute value of a valid numeric string exceeds the limit.

    Only values near the limit are cast to decimal, because casting ``1e-999999999`` would expand
    it to a billion decimal places.
    """
    approx = F.abs(text.try_cast("double"))
    limit = float(number_format.limit)
    exact = F.abs(text.try_cast("decimal(38,22)"))
    return F.when(
        approx.between(limit / 2, limit * 2), exact > number_format.limit
    ).otherwise(approx > limit)


def _matches_numeric_pattern(text: Column, pattern: str) -> Column:
    return (F.length(text) <= MAX_NUMERIC_TEXT_LENGTH) & text.rlike(
        rf"(?i)\A *(?:{pattern}) *\z"
    )
