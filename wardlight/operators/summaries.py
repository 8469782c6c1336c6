"""Grouped summaries and helpers that reshape them into small presentation tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.nulls import sum_or_zero
from wardlight.operators.joins import row_weight


def summarize_durations(
    df: DataFrame,
    keys: Sequence[str],
    days_column: str,
    *,
    sums: Mapping[str, str] | None = None,
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the exact `median_days` and `mean_days` of a duration per group, plus sums and distinct counts.

    `sums` and `distinct` map output names to input columns. Rows are weighted by `copies` if that
    column exists. `days_column` must already be rounded to two decimals: rows are first aggregated into
    a histogram, whose size depends on the range of durations rather than the row count. The mean sums
    whole hundredths, so it does not depend on row order, and is rounded half to even.
    """
    sums, distinct = sums or {}, distinct or {}
    weight = row_weight(df)
    dimensions = [days_column, *distinct.values()]
    is_histogram_row = F.grouping(days_column) == 0
    preaggregated = df.groupingSets(
        [[*keys, dimension] for dimension in dimensions], *keys, *dimensions
    ).agg(
        F.when(is_histogram_row, F.sum(weight)).alias("_rows"),
        *(
            F.when(is_histogram_row, F.sum(F.col(column) * weight)).alias(name)
            for name, column in sums.items()
        ),
    )
    hundredths = F.rint(F.col(days_column) * 100)
    duration_count = F.sum(F.when(hundredths.isNotNull(), F.col("_rows")))
    return preaggregated.groupBy(*keys).agg(
        *(F.count(column).alias(name) for name, column in distinct.items()),
        *(sum_or_zero(name).alias(name) for name in sums),
        F.percentile(days_column, 0.5, F.col("_rows")).alias("median_days"),
        (F.rint(F.sum(hundredths * F.col("_rows")) / duration_count) / 100).alias(
            "mean_days"
        ),
    )


def get_top_n(
    df: DataFrame, n: int, by: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top `n` rows, ordered by `by` descending then `tiebreakers` ascending, numbered in `position`."""
    order = [*map(F.desc, by), *map(F.asc_nulls_last, tiebreakers)]
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def sort_descending(
    df: DataFrame, by: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort by the `by` columns descending, then by `tiebreakers` to make the output deterministic."""
    return df.orderBy(*map(F.desc, by), *map(F.asc_nulls_last, tiebreakers))


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*map(F.asc_nulls_last, keys))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that expands each input row into one row per record. Values are columns or literals."""
    records = list(records)
    names = list(records[0])
    return F.stack(
        F.lit(len(records)),
        *(F.lit(record[name]) for record in records for name in names),
    ).alias(*names)
