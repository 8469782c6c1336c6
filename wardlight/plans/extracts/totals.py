"""Aggregate extracts: individual report metrics at a finer or different grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import nan_as_null, all_not_null, sum_or_zero
from wardlight.operators.joins import COPIES, merge_on_keys, union_by_name
from wardlight.operators.summaries import (
    explode_records,
    sort_descending,
    summarize_durations,
)
from wardlight.plans.quality.checks import count_rows_by_key
from wardlight.plans.quality.keys import INTENDED_KEYS
from wardlight.plans.reports.activity import (
    build_diagnosis_rollup,
    build_lab_rollup,
    with_activity,
)
from wardlight.plans.reports.admissions import with_outcomes
from wardlight.plans.reports.coded_events import (
    charttime_range_aggregates,
    lab_count_aggregates,
    distinct_count_aggregates,
    with_lab_rates,
)
from wardlight.plans.reports.kpis import count_volumes
from wardlight.sources.parquet import read_table, read_tables
from wardlight.sources.schemas import HOSPITAL_TABLES


def diagnoses_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnosis rows per admission ID, including orphaned and null IDs."""
    return build_diagnosis_rollup(read_table(spark, data_dir, "diagnoses_icd"))


def labs_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, abnormal and non-numeric lab results per admission ID, including orphaned IDs."""
    return build_lab_rollup(read_table(spark, data_dir, "labevents"))


def moves_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfer rows per patient and admission, reproducing the SQL views' fan-out on duplicate admissions."""
    tables = read_tables(spark, data_dir)
    admissions = (
        tables["admissions"]
        .groupBy("subject_id", "hadm_id")
        .agg(F.count("*").alias(COPIES))
    )
    transfer_counts = (
        tables["transfers"]
        .filter(all_not_null("hadm_id"))
        .groupBy("hadm_id")
        .agg(F.count("*").alias("moves"))
    )
    return (
        with_activity(admissions, transfer_counts)
        .withColumn("moves", F.col("moves") * F.col(COPIES))
        .drop(COPIES)
    )


def coding_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnosis rows and non-null codes, sequence numbers and admission IDs per ICD version."""
    return (
        read_table(spark, data_dir, "diagnoses_icd")
        .groupBy("icd_version")
        .agg(
            F.count("*").alias("diagnosis_rows"),
            *(
                F.count(name).alias(f"with_{name}")
                for name in ("icd_code", "seq_num", "hadm_id")
            ),
        )
    )


def care_unit_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct admissions and patients per care unit."""
    return (
        read_table(spark, data_dir, "transfers")
        .groupBy("careunit")
        .agg(*distinct_count_aggregates())
    )


def icu_days_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum recorded ICU days per care unit."""
    stays = read_table(spark, data_dir, "icustays")
    return stays.groupBy("first_careunit").agg(
        sum_or_zero(nan_as_null("los")).alias("total_icu_los_days")
    )


def lab_history_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest specimen times per patient."""
    return (
        read_table(spark, data_dir, "labevents")
        .groupBy("subject_id")
        .agg(*charttime_range_aggregates())
    )


def lab_rates_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the abnormal and missing-value rates of each patient's lab results."""
    labs_by_patient = read_table(spark, data_dir, "labevents").groupBy("subject_id")
    return with_lab_rates(
        labs_by_patient.agg(
            F.count("*").alias("lab_event_count"), *lab_count_aggregates()
        )
    )


def lab_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals of the lab feed as (metric, value) rows, before the dictionary can multiply them."""
    totals = read_table(spark, data_dir, "labevents").agg(
        F.count("*").alias("lab_event_count"), *lab_count_aggregates()
    )
    return totals.select(
        explode_records(
            {"metric": name, "value": F.col(name)} for name in totals.columns
        )
    )


def mean_stay_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of stay per insurance group."""
    stays = with_outcomes(read_table(spark, data_dir, "admissions"))
    return summarize_durations(stays, ["insurance"], "los_days").selectExpr(
        "insurance", "mean_days AS average_los_days"
    )


def median_stay_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median length of stay per discharge location."""
    los_stats = summarize_durations(
        with_outcomes(read_table(spark, data_dir, "admissions")),
        ["discharge_location"],
        "los_days",
    )
    return los_stats.selectExpr("discharge_location", "median_days AS median_los_days")


def admissions_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct admissions and patients per admission location, in descending order."""
    location_counts = (
        read_table(spark, data_dir, "admissions")
        .groupBy("admission_location")
        .agg(*distinct_count_aggregates())
    )
    return sort_descending(
        location_counts,
        ["distinct_admissions", "distinct_patients"],
        ["admission_location"],
    )


def record_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI report's five volume metrics in a single row."""
    return merge_on_keys(count_volumes(read_tables(spark, data_dir)))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the eight hospital tables."""
    tables = read_tables(spark, data_dir)
    return union_by_name(
        tables[spec.name].agg(
            F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for spec in HOSPITAL_TABLES
    )


def surplus_rows_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows (all but the first per key) in each table with an expected unique key."""
    return _aggregate_key_counts(
        spark, data_dir, "coalesce(sum(copies - 1), 0) AS surplus_rows"
    )


def repeated_keys_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated key values in each table with an expected unique key."""
    return _aggregate_key_counts(
        spark, data_dir, "count_if(copies > 1) AS repeated_keys"
    )


def _aggregate_key_counts(
    spark: SparkSession, data_dir: str, agg_expr: str
) -> DataFrame:
    tables = read_tables(spark, data_dir)
    return union_by_name(
        count_rows_by_key({COPIES: tables[table]}, key).agg(
            F.lit(table).alias("table_name"), F.expr(agg_expr)
        )
        for table, key in INTENDED_KEYS.items()
    )
