"""Exact quantiles of high-cardinality columns, for groups of any size.

Spark's built-in exact percentile holds every distinct value of a group in one task's memory. This module
counts the values, accumulates the counts with a range-partitioned window, and computes each quantile
as a regular aggregate over the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.timeline import group_total, with_preceding_aggregates, total

ROWS = "rows"
VALUES = "values"
VALUES_BELOW = "values_below"
GROUP_VALUES = "group_values"


def value_counts(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the row count (`rows`) and non-null count (`values`) for each group and value, including null."""
    counts = df.groupBy(*keys, value_column).agg(F.count("*").alias(ROWS))
    return counts.withColumn(
        VALUES, F.when(F.col(value_column).isNull(), 0).otherwise(F.col(ROWS))
    )


def with_cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `values_below` and `group_values` to `value_counts` output. For `like`, see `with_preceding_aggregates`."""
    weight = F.col(VALUES)
    return with_preceding_aggregates(
        counts,
        keys,
        [value_column],
        like,
        **{VALUES_BELOW: total(weight), GROUP_VALUES: group_total(weight)}
    )


def quantile(value_column: str, fraction: float) -> Column:
    """Aggregate `with_cumulative_counts` output to the value at 1-based position ceil(n * fraction)."""
    return F.max(
        F.when(
            F.col(VALUES_BELOW) < F.col(GROUP_VALUES) * fraction, F.col(value_column)
        )
    )


def median(value_column: str) -> Column:
    """Aggregate `with_cumulative_counts` output to the median, averaging the two middle values if n is even."""
    upper_median = F.max(
        F.when(F.col(VALUES_BELOW) * 2 <= F.col(GROUP_VALUES), F.col(value_column))
    )
    return (quantile(value_column, 0.5) + upper_median) / 2


def interpolated_quantile(value_column: str, fraction: float) -> Column:
    """Aggregate `with_cumulative_counts` output to the interpolated value at 0-based position (n - 1) * fraction."""
    position = (F.col(GROUP_VALUES) - 1) * fraction
    low, high = (
        F.max(F.when(F.col(VALUES_BELOW) <= round_fn(position), F.col(value_column)))
        for round_fn in (F.floor, F.ceil)
    )
    return low + (high - low) * F.max(position - F.floor(position))
