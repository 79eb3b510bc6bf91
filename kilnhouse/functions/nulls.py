"""Null handling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. Empty strings count as non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
