"""Row-level extracts. These contain patient and admission IDs, so do not write them to a public folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import (
    abnormal,
    as_flag,
    long_stay_flag,
    mortality_flag,
    is_negative_stay,
)
from wardlight.functions.nulls import nan_as_null, all_not_null
from wardlight.functions.rounding import round_decimal_sql, round_exact, round_scaled
from wardlight.functions.times import days_between, valid_time
from wardlight.operators.joins import (
    skew_safe_join,
    left_join_with_counts,
    orphans,
    explode_copies,
    merge_on_keys,
)
from wardlight.operators.summaries import sort_by_keys
from wardlight.plans.entities import with_parsed_times
from wardlight.plans.reports.activity import (
    build_all_rollups,
    build_icu_rollup,
    with_activity,
    with_all_activity,
)
from wardlight.plans.reports.admissions import with_outcomes
from wardlight.plans.reports.coded_events import DIAGNOSIS_KEY
from wardlight.sources.parquet import read_table, read_tables

IDS = ("subject_id", "hadm_id")
RESULT_COLUMNS = ("labevent_id", *IDS, "itemid", "charttime")


def admission_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's patient, type and admission location, with readable column names."""
    return read_table(spark, data_dir, "admissions").select(
        F.col("hadm_id").alias("admission_id"),
        F.col("subject_id").alias("patient_id"),
        "admission_type",
        F.col("admission_location").alias("admitted_from"),
        F.lit("admissions").alias("source_table"),
    )


def parsed_admission_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw admission and discharge times alongside their parsed timestamps."""
    return read_table(spark, data_dir, "admissions").select(
        *IDS,
        "admittime",
        "dischtime",
        valid_time("admittime").alias("admitted_at"),
        valid_time("dischtime").alias("discharged_at"),
    )


def unrounded_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's signed, unrounded length of stay in days."""
    admissions = with_parsed_times(read_table(spark, data_dir, "admissions"))
    return admissions.select(
        *IDS, days_between("admittime", "dischtime").alias("elapsed_days")
    )


def long_stay_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag long stays by both rounded length of stay (as in the reports) and unrounded length of stay."""
    unrounded_flag = long_stay_flag(days_between("admittime", "dischtime")).alias(
        "unrounded_long_los_flag"
    )
    return with_outcomes(read_table(spark, data_dir, "admissions")).select(
        *IDS, "los_days", "long_los_flag", unrounded_flag
    )


def negative_stay_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag admissions whose discharge time precedes their admission time."""
    admissions = with_parsed_times(read_table(spark, data_dir, "admissions"))
    return admissions.select(
        *IDS, as_flag(is_negative_stay()).alias("negative_los_flag")
    )


def death_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's raw and derived mortality flags, with the discharge location for cross-checking."""
    return read_table(spark, data_dir, "admissions").select(
        *IDS,
        "discharge_location",
        "hospital_expire_flag",
        mortality_flag().alias("mortality_flag"),
    )


def icu_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag admissions that have an ICU stay."""
    tables = read_tables(spark, data_dir)
    return with_activity(
        tables["admissions"], build_icu_rollup(tables["icustays"])
    ).select(*IDS, "icu_flag")


def incomplete_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions with a null patient ID, admission ID, admission time or discharge time."""
    return read_table(spark, data_dir, "admissions").filter(
        ~all_not_null(*IDS, "admittime", "dischtime")
    )


def admissions_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join admissions to patients, exposing the fan-out caused by duplicate patient rows."""
    tables = read_tables(spark, data_dir)
    admissions = tables["admissions"].select(*IDS, "admission_type")
    return explode_copies(
        left_join_with_counts(
            admissions, tables["patients"], ["subject_id"], nulls_match=True
        )
    )


def recorded_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's diagnosis, lab and ICU totals, with null where a table has no matching rows."""
    tables = read_tables(spark, data_dir)
    activity = merge_on_keys(build_all_rollups(tables), ["hadm_id"])
    return skew_safe_join(
        tables["admissions"].select(*IDS), activity, ["hadm_id"], nulls_match=True
    )


def counted_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's diagnosis, lab and ICU totals, filling missing totals with 0 as the reports do."""
    tables = read_tables(spark, data_dir)
    return with_all_activity(tables["admissions"].select(*IDS), tables)


def abnormal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results classified as abnormal."""
    results = read_table(spark, data_dir, "labevents").filter(abnormal())
    return results.select(
        *RESULT_COLUMNS, nan_as_null("valuenum").alias("valuenum"), "flag"
    )


def labelled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each lab result with its test's label, fluid and category."""
    tables = read_tables(spark, data_dir)
    return skew_safe_join(
        tables["labevents"].select(*RESULT_COLUMNS), tables["d_labitems"], ["itemid"]
    )


def titled_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each diagnosis with its title, joining on ICD code and version."""
    tables = read_tables(spark, data_dir)
    return skew_safe_join(
        tables["diagnoses_icd"],
        tables["d_icd_diagnoses"],
        DIAGNOSIS_KEY,
        nulls_match=True,
    )


def inpatient_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers with an admission ID, excluding triage visits without one."""
    return read_table(spark, data_dir, "transfers").filter(all_not_null("hadm_id"))


def orphan_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses that the quality monitor counts as orphans. Null join keys match each other."""
    tables = read_tables(spark, data_dir)
    return orphans(
        tables["diagnoses_icd"], tables["admissions"], ["hadm_id"], nulls_match=True
    )


def orphan_icu_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICU stays that the quality view counts as orphans. Null join keys never match."""
    tables = read_tables(spark, data_dir)
    return orphans(tables["icustays"].drop("los"), tables["admissions"], ["hadm_id"])


def icu_stay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICU stays sorted by patient, admission and entry time, with nulls last."""
    return sort_by_keys(
        read_table(spark, data_dir, "icustays").drop("los"), *IDS, "intime", "stay_id"
    )


def rounded_icu_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three rounding methods to each recorded ICU length of stay to explain 0.01 differences between outputs."""
    days = F.col("days")
    return (
        read_table(spark, data_dir, "icustays")
        .withColumn("days", nan_as_null("los"))
        .select(
            "stay_id",
            days,
            round_scaled(days).alias("scaled"),
            round_exact(days).alias("exact"),
            F.when(days.isNotNull(), F.expr(round_decimal_sql("days"))).alias(
                "decimal"
            ),
        )
    )
