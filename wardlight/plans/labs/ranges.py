"""Infer each lab test's normal range from its abnormal flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import abnormal
from wardlight.functions.rounding import percent
from wardlight.operators.lineage import materialize
from wardlight.operators.timeline import running_min, with_preceding_aggregates, total
from wardlight.plans.entities import deduplicate_lab_results, numeric_results
from wardlight.sources.parquet import read_table


def fit_normal_ranges(labevents: DataFrame) -> DataFrame:
    """Fit the value range that misclassifies the fewest results for each test. Ties go to the lowest range.

    A range scores +1 for each unflagged result it contains and -1 for each flagged one. The best fit is the
    maximum subarray over the sorted values, found by pairing each value with the minimum prefix sum before it.
    """
    value = (F.col("valuenum") + 0.0).alias("value")
    flag = abnormal().alias("flag")
    flag_counts = materialize(
        deduplicate_lab_results(numeric_results(labevents), "itemid", value, flag)
        .groupBy("itemid", "value")
        .agg(
            F.count_if("flag").alias("flagged"),
            F.count_if(~F.col("flag")).alias("unflagged"),
        )
    )
    prefix_sums = {
        f"{name}_below": total(F.col(name)) for name in ("flagged", "unflagged")
    }
    lower_bound = F.expr(
        "struct(unflagged_below - flagged_below AS balance, value, flagged_below, unflagged_below)"
    )
    cumulative_counts = with_preceding_aggregates(
        flag_counts, ["itemid"], ["value"], **prefix_sums
    )
    candidate_ranges = (
        with_preceding_aggregates(
            cumulative_counts,
            ["itemid"],
            ["value"],
            like=flag_counts,
            low=running_min(lower_bound),
        )
        .withColumn("low", F.least("low", lower_bound))
        .withColumn("misses", F.expr("flagged_below + flagged - low.flagged_below"))
        .withColumn("hits", F.expr("unflagged_below + unflagged - low.unflagged_below"))
    )
    best_ranges = candidate_ranges.groupBy("itemid").agg(
        F.expr("sum(flagged + unflagged) AS results"),
        F.sum("unflagged").alias("unflagged"),
        F.expr(
            "min(struct(misses - hits, low.value AS range_low, value AS range_high, misses, hits)) AS best"
        ),
    )
    return (
        best_ranges.filter("unflagged > 0")
        .selectExpr(
            "itemid",
            "results",
            "best.range_low",
            "best.range_high",
            "best.misses AS flagged_inside",
            "unflagged - best.hits AS unflagged_outside",
        )
        .withColumn(
            "agreement_pct",
            percent(F.expr("results - flagged_inside - unflagged_outside"), "results"),
        )
    )


def implied_lab_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate abnormal flags by fitting a normal range per test and counting the results that contradict it."""
    return fit_normal_ranges(read_table(spark, data_dir, "labevents"))
