"""Approximate lab statistics from mergeable sketches. Each takes one scan and shuffles a few KB per test or day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.functions.times import day_of
from wardlight.operators.summaries import explode_records
from wardlight.plans.entities import numeric_results
from wardlight.sources.parquet import read_table

SKETCH_BITS = 14
"""HyperLogLog with 2^14 registers has a standard error of 0.8%, so a 5% tolerance is six standard errors."""

QUANTILE_ACCURACY = 2000
"""Limits the relative rank error of each test's quantiles to 1/2000."""


def estimate_distinct_counts(labevents: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct patient and admission counts per test."""
    return labevents.groupBy("itemid").agg(
        F.count("*").alias("lab_event_count"),
        F.hll_sketch_estimate(_hll_sketch("subject_id")).alias("approx_patients"),
        F.hll_sketch_estimate(_hll_sketch("hadm_id")).alias("approx_admissions"),
    )


def estimate_quantiles(
    labevents: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return one row per test and percentile, approximated by an observed value close to the target rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_by_test = (
        numeric_results(labevents)
        .groupBy("itemid")
        .agg(
            F.count("*").alias("numeric_results"),
            F.percentile_approx("valuenum", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    count = F.col("numeric_results")
    estimates = F.col("estimates")
    return quantiles_by_test.select(
        "itemid",
        explode_records(
            {
                "percentile": percentile,
                "numeric_results": count,
                "approx_value": estimates[index],
            }
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_rolling_patients(
    labevents: DataFrame, spans: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Estimate distinct patients over trailing windows of `spans` days, for each day with results.

    Builds one patient sketch per day and partitions the days into blocks of the window length, so every
    window is a suffix of one block plus a prefix of the next (van Herk, 1992). Prefix and suffix unions
    then compute each window with three merges instead of one per day.
    """
    daily_sketches = (
        labevents.filter(all_not_null("subject_id", "charttime"))
        .groupBy(F.unix_date(day_of("charttime")).alias("number"))
        .agg(
            F.count("*").alias("lab_events"),
            _hll_sketch("subject_id").alias("patients"),
        )
        .withColumn("span", F.explode(F.lit(list(spans))))
    )
    # Emit two rows per day and span: the day's sketch, and a marker at the start of its window.
    day_record = {"at": F.col("number"), "is_day": True, "sketch": F.col("patients")}
    start_marker = {
        "at": F.col("number") - F.col("span") + 1,
        "is_day": False,
        "sketch": F.lit(None).cast("binary"),
    }
    block_window = Window.partitionBy("span", F.floor(F.col("at") / F.col("span")))
    prefix_union, suffix_union = (
        F.hll_union_agg("sketch", True).over(
            block_window.orderBy(direction("at"), direction("is_day")).rowsBetween(
                Window.unboundedPreceding, 0
            )
        )
        for direction in (F.asc, F.desc)
    )
    partial_unions = daily_sketches.select(
        "number", "lab_events", "span", explode_records([day_record, start_marker])
    ).withColumn("half", F.when(F.col("is_day"), prefix_union).otherwise(suffix_union))

    def estimate_patients(span: int) -> Column:
        # Skip empty unions: they have Spark's default precision, which must not lower the merged sketch's.
        in_window = (F.col("span") == span) & (F.hll_sketch_estimate("half") > 0)
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(in_window, F.col("half")))
        ).alias(f"patients_{span}d")

    return partial_unions.groupBy(
        F.date_from_unix_date("number").alias("day"), "lab_events"
    ).agg(*map(estimate_patients, spans))


def approx_lab_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and admissions per test, the most expensive metrics in the lab report."""
    return estimate_distinct_counts(read_table(spark, data_dir, "labevents"))


def approx_lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's value distribution, to help assess whether its abnormal flags are plausible."""
    return estimate_quantiles(read_table(spark, data_dir, "labevents"))


def approx_rolling_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients with lab results per day and over trailing 30-day and 365-day windows."""
    return estimate_rolling_patients(read_table(spark, data_dir, "labevents"))


def _hll_sketch(column_name: str) -> Column:
    return F.hll_sketch_agg(column_name, SKETCH_BITS)
