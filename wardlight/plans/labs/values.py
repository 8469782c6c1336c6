"""Checks on numeric lab values: outlier detection, drift detection and delta checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.clinical import abnormal
from wardlight.functions.nulls import is_finite, all_not_null, sum_or_zero
from wardlight.functions.rounding import percent
from wardlight.functions.times import hours, hours_between, month_number, month_of
from wardlight.operators.ids import has_flood_of_copies
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.quantiles import (
    ROWS,
    VALUES,
    median,
    quantile,
    with_cumulative_counts,
    value_counts,
)
from wardlight.operators.timeline import with_preceding_aggregates, adjacent_value
from wardlight.plans.entities import (
    deduplicate_lab_results,
    identified,
    numeric_results,
)
from wardlight.sources.parquet import read_table


def count_outliers(labevents: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Compute exact quartiles per test and count values more than `iqr_multiplier` IQRs below Q1 or above Q3."""
    results = deduplicate_lab_results(
        numeric_results(labevents), "itemid", "valuenum", abnormal().alias("flagged")
    )
    # With the flag in the grouping key, both consumers of `counts` need the same columns and reuse one shuffle.
    counts = value_counts(results, ["itemid", "flagged"], "valuenum")
    quartiles = (
        with_cumulative_counts(counts, ["itemid"], "valuenum", like=labevents)
        .groupBy("itemid")
        .agg(
            *(
                quantile("valuenum", quartile / 4).alias(f"q{quartile}")
                for quartile in (1, 2, 3)
            )
        )
    )
    value, row_count, q1, q3 = map(F.col, ("valuenum", ROWS, "q1", "q3"))
    is_low = value < q1 - iqr_multiplier * (q3 - q1)
    is_high = value > q3 + iqr_multiplier * (q3 - q1)
    return (
        skew_safe_join(counts, quartiles, ["itemid"], nulls_match=True)
        .groupBy("itemid")
        .agg(
            F.sum(row_count).alias("numeric_results"),
            F.min(value).alias("min_value"),
            *(F.max(name).alias(name) for name in ("q1", "q2", "q3")),
            F.max(value).alias("max_value"),
            sum_or_zero(F.when(is_low, row_count)).alias("low_outliers"),
            sum_or_zero(F.when(is_high, row_count)).alias("high_outliers"),
            sum_or_zero(
                F.when((is_low | is_high) & ~F.col("flagged"), row_count)
            ).alias("unflagged_outliers"),
        )
    )


def detect_drift(
    labevents: DataFrame, min_results: int = 30, drift_threshold: float = 0.5
) -> DataFrame:
    """Summarize each test by month, flagging relative month-over-month changes in exact median above `drift_threshold`."""
    monthly_values = labevents.withColumns(
        {
            "month": month_of("charttime"),
            "value": F.when(is_finite("valuenum"), F.col("valuenum")),
        }
    )
    keys = ["itemid", "month"]
    results = deduplicate_lab_results(
        monthly_values.filter(all_not_null("itemid", "charttime")), *keys, "value"
    )
    monthly_stats = (
        with_cumulative_counts(
            value_counts(results, keys, "value"), keys, "value", like=monthly_values
        )
        .groupBy(*keys)
        .agg(
            F.sum(ROWS).alias("results"),
            F.sum(VALUES).alias("numeric_results"),
            percent(F.sum(ROWS) - F.sum(VALUES), F.sum(ROWS)).alias("missing_pct"),
            median("value").alias("median_value"),
        )
    )
    previous_month_window = (
        Window.partitionBy("itemid").orderBy(month_number("month")).rangeBetween(-1, -1)
    )
    previous_median, previous_count = (
        F.max(name).over(previous_month_window)
        for name in ("median_value", "numeric_results")
    )
    has_min_results = (F.col("numeric_results") >= min_results) & (
        previous_count >= min_results
    )
    exceeds_threshold = (
        F.abs(F.col("median_value") - previous_median)
        > F.abs(previous_median) * drift_threshold
    )
    return monthly_stats.withColumns(
        {
            "previous_median": previous_median,
            "shifted": (has_min_results & exceeds_threshold).eqNullSafe(True),
        }
    )


def find_delta_check_failures(
    labevents: DataFrame, within_hours: int = 72, min_ratio: float = 2.0
) -> DataFrame:
    """Return results that differ by a factor of at least `min_ratio` from the patient's previous one for that test.

    Both values must be positive and at most `within_hours` apart. Duplicates are adjacent after sorting and
    all but the first are skipped, so a separate deduplication shuffle is only needed if they would overload a task.
    """
    timed_results = numeric_results(identified(labevents)).filter(
        all_not_null("subject_id", "charttime")
    )
    timed_results = timed_results.select(
        "labevent_id", "subject_id", "itemid", "charttime", "valuenum"
    )
    results = with_preceding_aggregates(
        (
            timed_results.distinct()
            if has_flood_of_copies(labevents, "labevent_id")
            else timed_results
        ),
        ["subject_id", "itemid"],
        ["charttime", "labevent_id"],
        like=labevents,
        previous=adjacent_value(F.struct("labevent_id", "charttime", "valuenum")),
    ).filter("labevent_id <> previous.labevent_id")
    smaller = F.least("valuenum", "previous.valuenum")
    larger = F.greatest("valuenum", "previous.valuenum")
    is_recent = F.col("charttime") <= F.col("previous.charttime") + hours(within_hours)
    return results.filter(
        (smaller > 0) & (larger >= smaller * min_ratio) & is_recent
    ).select(
        "labevent_id",
        "subject_id",
        "itemid",
        "valuenum",
        F.col("previous.labevent_id").alias("previous_labevent_id"),
        F.col("previous.valuenum").alias("previous_value"),
        hours_between("previous.charttime", "charttime").alias("hours_between"),
    )


def lab_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles and outlier counts per lab test, highlighting outliers the source did not flag."""
    return count_outliers(read_table(spark, data_dir, "labevents"))


def lab_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lab test by month to detect level shifts and spikes in missing values."""
    return detect_drift(read_table(spark, data_dir, "labevents"))


def lab_delta_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that differ sharply from the patient's previous one, which may indicate specimen or unit errors."""
    return find_delta_check_failures(read_table(spark, data_dir, "labevents"))
