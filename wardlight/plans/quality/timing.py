"""Timestamp audits: events outside their stay, overlapping stays and inconsistent lengths of stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import nan_as_null, all_not_null, sum_or_zero
from wardlight.functions.times import days_between, hours_between
from wardlight.operators.intervals import find_overlapping_pairs
from wardlight.operators.joins import skew_safe_join, union_by_name
from wardlight.plans.entities import (
    select_admission_starts,
    distinct_admissions,
    hospital_stays,
)
from wardlight.sources.parquet import read_table, read_tables
from wardlight.sources.schemas import Tables

EVENT_TIMES = {"labevents": "charttime", "icustays": "intime"}


def list_events_outside_stays(tables: Tables) -> DataFrame:
    """Count events timestamped before the start or after the end of their stay, per table and stay."""
    # Results from one specimen share a timestamp, so pre-aggregating by timestamp shrinks the join's large side.
    event_counts = union_by_name(
        tables[table]
        .filter(all_not_null("hadm_id", time_col))
        .groupBy("hadm_id", F.col(time_col).alias("at"))
        .agg(F.count("*").alias("rows"), F.lit(table).alias("table_name"))
        for table, time_col in EVENT_TIMES.items()
    )
    stays = hospital_stays(tables["admissions"]).select("hadm_id", "start", "end")
    event_time, row_count = F.col("at"), F.col("rows")
    return (
        skew_safe_join(event_counts, stays, ["hadm_id"], "inner")
        .groupBy("table_name", "hadm_id", "start", "end")
        .agg(
            F.sum(row_count).alias("timed_rows"),
            sum_or_zero(F.when(event_time < F.col("start"), row_count)).alias(
                "rows_before"
            ),
            sum_or_zero(F.when(event_time > F.col("end"), row_count)).alias(
                "rows_after"
            ),
            F.greatest(
                hours_between(F.min(event_time), "start"),
                hours_between("end", F.max(event_time)),
            ).alias("max_hours_outside"),
        )
        .filter(F.col("rows_before") + F.col("rows_after") > 0)
        .drop("start", "end")
    )


def list_overlapping_stays(admissions: DataFrame) -> DataFrame:
    """Return pairs of stays for the same patient that overlap by a positive duration."""
    start_events = select_admission_starts(admissions, "at").withColumn(
        "opens", F.lit(1)
    )
    return find_overlapping_pairs(
        hospital_stays(admissions), ["subject_id"], "hadm_id", like=start_events
    ).select(
        "subject_id",
        F.least("earlier_id", "later_id").alias("hadm_id_a"),
        F.greatest("earlier_id", "later_id").alias("hadm_id_b"),
        hours_between("start", "end").alias("overlap_hours"),
    )


def list_stays_after_death(admissions: DataFrame) -> DataFrame:
    """Return stays that start after the patient's first recorded death, excluding the fatal stay itself.

    The fatal stay needs only a valid end time and a later stay only a valid start time, so open stays are included.
    """
    stays = distinct_admissions(admissions)
    fatal_stays = stays.filter(F.col("died") & all_not_null("end"))
    first_deaths = fatal_stays.groupBy("subject_id").agg(
        F.min(F.struct("end", "hadm_id")).alias("death")
    )
    is_after_death = (F.col("start") > F.col("death.end")) & (
        F.col("hadm_id") != F.col("death.hadm_id")
    )
    return (
        skew_safe_join(stays, first_deaths, ["subject_id"], "inner")
        .filter(is_after_death)
        .select(
            "subject_id",
            "hadm_id",
            F.col("start").alias("admitted_at"),
            F.col("death.hadm_id").alias("fatal_hadm_id"),
            days_between("death.end", "start").alias("days_after_death"),
        )
    )


def list_icu_length_issues(
    icustays: DataFrame, tolerance_days: float = 0.01
) -> DataFrame:
    """Return ICU rows whose `los` cannot be verified against their timestamps, with the first issue that applies."""
    recorded_days = F.col("recorded_days")
    elapsed_days = F.col("elapsed_days")
    issue = (
        F.when(elapsed_days.isNull(), "missing_time")
        .when(elapsed_days < 0, "negative_interval")
        .when(recorded_days.isNull(), "missing_los")
        .when(F.abs(recorded_days - elapsed_days) > tolerance_days, "los_differs")
    )
    durations = icustays.select(
        "stay_id",
        "hadm_id",
        nan_as_null("los").alias("recorded_days"),
        days_between("intime", "outtime").alias("elapsed_days"),
    )
    return durations.withColumn("issue", issue).filter(all_not_null("issue"))


def events_outside_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lab results and ICU entries timestamped before or after the admission they reference."""
    return list_events_outside_stays(read_tables(spark, data_dir))


def overlapping_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of overlapping admissions for the same patient."""
    return list_overlapping_stays(read_table(spark, data_dir, "admissions"))


def admissions_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report admissions after a patient's recorded death, which indicate an incorrect death flag or patient id."""
    return list_stays_after_death(read_table(spark, data_dir, "admissions"))


def icu_los_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the recorded ICU length of stay, which every ICU report uses without validation."""
    return list_icu_length_issues(read_table(spark, data_dir, "icustays"))
