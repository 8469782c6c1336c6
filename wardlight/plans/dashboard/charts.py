"""Queries for the dashboard's bar charts, histogram, rankings and search."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import semi_join, row_weight
from wardlight.operators.summaries import get_top_n
from wardlight.plans.reports.admissions import build_weighted_outcomes
from wardlight.plans.reports.coded_events import (
    DIAGNOSIS_DICTIONARY_COLUMNS,
    DIAGNOSIS_KEY,
    LAB_DICTIONARY_COLUMNS,
    diagnosis_profile,
    profile_diagnoses,
    summarize_labs,
)
from wardlight.sources.parquet import read_table, read_tables

DIMENSIONS = ("admission_type", "race", "insurance")
TOP_COUNT = 15
SEARCH_VERSION, SEARCH_TEXT = 10, "chronic"


def count_admissions_by_dimension(
    admissions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count distinct admissions for each value of each dimension."""
    return (
        admissions.unpivot("hadm_id", list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(F.count_distinct("hadm_id").alias("admissions"))
    )


def build_los_histogram(summary: DataFrame, bin_width_days: float = 1) -> DataFrame:
    """Count admission-level rows by length of stay, in bins [start, end). Null lengths go in a null bin."""
    if bin_width_days <= 0:
        raise ValueError("The bin width must be positive.")
    # Use decimals: with doubles, 0.3 / 0.1 is slightly less than 3 and would land in the wrong bin.
    bin_width = F.lit(Decimal(str(bin_width_days)))
    bin_index = F.floor(F.col("los_days").cast("decimal(12,2)") / bin_width).alias(
        "bin"
    )
    return (
        summary.groupBy(bin_index)
        .agg(F.sum(row_weight(summary)).alias("admissions"))
        .select(
            (F.col("bin") * bin_width).cast("double").alias("bin_start"),
            ((F.col("bin") + 1) * bin_width).cast("double").alias("bin_end"),
            "admissions",
        )
    )


def get_top_diagnoses(profile: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    return get_top_n(
        profile,
        count,
        ["distinct_admissions", "diagnosis_rows"],
        DIAGNOSIS_DICTIONARY_COLUMNS,
    )


def search_diagnoses(
    diagnoses: DataFrame, version: int = SEARCH_VERSION, text: str = SEARCH_TEXT
) -> DataFrame:
    """Filter to rows of one ICD version whose title contains `text` (case-insensitive literal match)."""
    return diagnoses.filter(
        (F.col("icd_version") == version)
        & F.lower("long_title").contains(F.lower(F.lit(text)))
    )


def get_top_labs_by_volume(labs: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    metrics = labs.select(
        *LAB_DICTIONARY_COLUMNS,
        "lab_event_count",
        "abnormal_rate_pct",
        "missing_numeric_value_rate_pct"
    )
    return get_top_n(metrics, count, ["lab_event_count"], LAB_DICTIONARY_COLUMNS)


def get_top_labs_by_abnormal_count(
    labs: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    metrics = labs.select(
        *LAB_DICTIONARY_COLUMNS,
        "abnormal_count",
        "lab_event_count",
        "abnormal_rate_pct"
    )
    return get_top_n(metrics, count, ["abnormal_count"], LAB_DICTIONARY_COLUMNS)


def lab_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the lab report metrics that the lab page displays."""
    tables = read_tables(spark, data_dir)
    return summarize_labs(tables["labevents"], tables["d_labitems"], with_reach=False)


def dash_admissions_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions by admission type, by race and by insurance for the overview page's bar charts."""
    return count_admissions_by_dimension(read_table(spark, data_dir, "admissions"))


def dash_los_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of hospital length of stay with one-day bins."""
    return build_los_histogram(build_weighted_outcomes(read_tables(spark, data_dir)))


def dash_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 diagnosis codes by admission count."""
    return get_top_diagnoses(diagnosis_profile(spark, data_dir))


def dash_diagnosis_search(
    spark: SparkSession,
    data_dir: str,
    version: int = SEARCH_VERSION,
    text: str = SEARCH_TEXT,
) -> DataFrame:
    """Build the diagnosis report for one ICD version and title search. Only matching codes are aggregated."""
    tables = read_tables(spark, data_dir)
    matches = search_diagnoses(tables["d_icd_diagnoses"], version, text)
    return profile_diagnoses(
        semi_join(tables["diagnoses_icd"], matches, DIAGNOSIS_KEY, nulls_match=True),
        matches,
    )


def dash_top_labs_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 lab tests by result count, with their abnormal and missing-value rates."""
    return get_top_labs_by_volume(lab_volumes(spark, data_dir))


def dash_top_labs_by_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 lab tests by abnormal result count."""
    return get_top_labs_by_abnormal_count(lab_volumes(spark, data_dir))
