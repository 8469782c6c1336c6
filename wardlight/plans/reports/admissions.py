"""The admission-level table and the main outcome report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import LONG_STAY_DAYS, long_stay_flag, mortality_flag
from wardlight.functions.rounding import rate, round_scaled
from wardlight.functions.times import days_between
from wardlight.operators.joins import left_join_with_counts, explode_copies
from wardlight.operators.summaries import (
    sort_by_keys,
    sort_descending,
    summarize_durations,
)
from wardlight.plans.entities import with_parsed_times
from wardlight.plans.reports.activity import with_all_activity
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import PATIENTS, Tables

# The published columns of the admission-level table, in order.
SUMMARY_COLUMNS = (
    "subject_id",
    "hadm_id",
    "gender",
    "anchor_age",
    "admittime",
    "dischtime",
    "los_days",
    "long_los_flag",
    "mortality_flag",
    "icu_flag",
    "icu_stay_count",
    "total_icu_los_days",
    "diagnosis_count",
    "lab_event_count",
    "abnormal_lab_count",
    "missing_lab_value_count",
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
    "language",
    "marital_status",
    "race",
    "anchor_year",
    "anchor_year_group",
    "first_icu_intime",
    "last_icu_outtime",
)

OUTCOME_SUMS = {
    "hospital_death_admissions": "mortality_flag",
    "long_los_admissions": "long_los_flag",
    "icu_admissions": "icu_flag",
}


def with_outcomes(
    admissions: DataFrame, long_stay_days: float = LONG_STAY_DAYS
) -> DataFrame:
    """Parse timestamps and add the length of stay and outcome flags. The long-stay flag uses the rounded length."""
    admissions_with_los = with_parsed_times(admissions).withColumn(
        "los_days", round_scaled(days_between("admittime", "dischtime"))
    )
    return admissions_with_los.withColumns(
        {
            "long_los_flag": long_stay_flag(F.col("los_days"), long_stay_days),
            "mortality_flag": mortality_flag(),
        }
    )


def build_weighted_outcomes(
    tables: Tables, *demographic_cols: str, long_stay_days: float = LONG_STAY_DAYS
) -> DataFrame:
    """Build the admission-level table for aggregation, with fan-out from duplicate patients as a `copies` weight."""
    patients = tables["patients"].select("subject_id", *demographic_cols)
    admissions = with_outcomes(tables["admissions"], long_stay_days)
    return left_join_with_counts(admissions, patients, ["subject_id"], nulls_match=True)


def summarize_admissions(
    tables: Tables,
    long_stay_days: float = LONG_STAY_DAYS,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Return each admission with patient demographics, outcomes, and diagnosis, lab and ICU totals.

    Pass a materialized `build_merged_rollups` result as `activity` to avoid rereading those three tables.
    """
    demographic_cols = (name for name in PATIENTS.columns if name != "subject_id")
    admissions = build_weighted_outcomes(
        tables, *demographic_cols, long_stay_days=long_stay_days
    )
    return explode_copies(with_all_activity(admissions, tables, activity)).select(
        *SUMMARY_COLUMNS
    )


def sort_admissions_summary(summary: DataFrame) -> DataFrame:
    """Sort by patient and admission. `admittime` breaks ties so that rows with skewed ids can span partitions."""
    return sort_by_keys(summary, "subject_id", "hadm_id", "admittime")


def summarize_outcomes(summary: DataFrame) -> DataFrame:
    """Aggregate the admission-level table into deaths, long stays, ICU use and length of stay by admission type."""
    totals = summarize_durations(
        summary,
        ["admission_type"],
        "los_days",
        distinct={"admissions": "hadm_id"},
        sums={
            **OUTCOME_SUMS,
            "diagnosis_rows": "diagnosis_count",
            "lab_events": "lab_event_count",
        },
    )
    report = totals.select(
        "admission_type",
        "admissions",
        *OUTCOME_SUMS,
        round_scaled(F.col("median_days")).alias("median_los_days"),
        F.col("mean_days").alias("average_los_days"),
        "diagnosis_rows",
        "lab_events",
        rate("hospital_death_admissions", "admissions").alias("mortality_rate_pct"),
        rate("long_los_admissions", "admissions").alias("long_los_rate_pct"),
        rate("icu_admissions", "admissions").alias("icu_admission_rate_pct"),
    )
    return sort_descending(report, ["admissions"], ["admission_type"])


def admissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core admission-level table: demographics, length of stay, outcome flags and activity totals."""
    return sort_admissions_summary(summarize_admissions(read_tables(spark, data_dir)))


def admission_outcomes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: mortality, long-stay and ICU rates and median and mean length of stay by admission type."""
    tables = read_tables(spark, data_dir)
    return summarize_outcomes(
        with_all_activity(build_weighted_outcomes(tables), tables)
    )
