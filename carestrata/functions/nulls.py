"""Predicates for filtering null values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from carestrata.functions.quoting import identifier


def not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null.

    Unlike ``dropna``, it is transparent to the optimizer: it is pushed down to the Parquet scan, and it stops later
    joins from adding null checks to only some uses of a table, which would prevent shuffle reuse.
    """
    return expr(" AND ".join(f"{identifier(column)} IS NOT NULL" for column in columns))
