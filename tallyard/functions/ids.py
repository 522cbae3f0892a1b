"""Business id normalization. Warehouse ids are unprefixed; some CRM objects add a prefix."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "ORG1__"
ID_WIDTH = 50


def display_id(unprefixed_id: Column | str, prefix: str) -> Column:
    """Format an id for the views: truncate to ``ID_WIDTH``, then add the prefix. Never null."""
    return F.concat_ws("", F.lit(prefix), F.substring(unprefixed_id, 1, ID_WIDTH))


def strip_prefix(crm_id: Column, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix`` from the id, if present."""
    unprefixed_id = F.substr(crm_id, F.lit(len(prefix) + 1))
    return F.when(crm_id.startswith(prefix), unprefixed_id).otherwise(crm_id)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collation_key(text: Column) -> Column:
    """Emulate a case-insensitive collation by lowercasing ASCII and trimming trailing spaces."""
    return ascii_lower(F.rtrim(text))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, uppercased, so manually re-entered numbers match."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))
