"""Name-based type inference for fields that are not declared in a staging schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.money import MONEY, RATE, NumberFormat

# Keywords are matched as substrings of the lowercased field name. The first matching kind wins.
KIND_KEYWORDS = {
    "money": (
        "amount",
        "commission",
        "billed",
        "payment",
        "profit",
        "deduction",
        "override",
    ),
    "date": ("date", "time", "created", "modified", "opened", "closed"),
    "rate": ("rate", "split"),
}
OTHER = "other"


def contains_keyword(name: str, keywords: tuple[str, ...]) -> bool:
    return any(keyword in name.lower() for keyword in keywords)


def infer_column_kind(name: str) -> str:
    """Infer a column's kind from its name: ``money``, ``date``, ``rate`` or ``other``."""
    return next(
        (
            kind
            for kind, keywords in KIND_KEYWORDS.items()
            if contains_keyword(name, keywords)
        ),
        OTHER,
    )


def infer_number_format(name: str) -> NumberFormat:
    """Infer a column's number format. ``commission_rate`` has kind ``money`` but uses ``RATE``."""
    return RATE if contains_keyword(name, KIND_KEYWORDS["rate"]) else MONEY


def field_matches_kind(name: Column, kind: str) -> Column:
    """Check whether each field name in a column contains a keyword for ``kind``."""
    lowercase_name = F.lower(name)
    return F.greatest(
        *(lowercase_name.contains(keyword) for keyword in KIND_KEYWORDS[kind])
    )


def field_kind(name: Column) -> Column:
    """Like :func:`infer_column_kind`, for a column of field names."""
    matches = (F.when(field_matches_kind(name, kind), kind) for kind in KIND_KEYWORDS)
    return F.coalesce(*matches, F.lit(OTHER))
