"""Predicates and aggregates with explicit null and NaN handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def nan_as_null(name: str) -> Column:
    """Replace NaN with null, since sources use both for missing numeric values."""
    return F.nanvl(name, F.lit(None))


def is_finite(name: str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(name) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sort_key_nulls_last(*names: str) -> Column:
    """Build a composite sort key that orders each column ascending with nulls last."""
    return F.struct(
        *(field for name in names for field in (F.isnull(name), F.col(name)))
    )
