"""Row hashing, for comparing wide rows without shuffling all their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """Return the SHA-256 hash of all columns. Nested columns are not supported.

    As in ``groupBy``, null equals null, NaN equals NaN and negative zero equals zero.
    """
    string_columns = (
        (F.col(name) + 0.0 if data_type in ("float", "double") else F.col(name)).cast(
            "string"
        )
        for name, data_type in df.dtypes
    )
    return F.unhex(F.sha2(F.to_json(F.array(*string_columns)), 256))
