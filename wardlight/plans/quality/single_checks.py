"""One entry point per quality check, for schedulers that alert per check. Each reads only the tables it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.plans.quality.checks import CHECKS, run_checks
from wardlight.plans.views.frames import view_data_quality_checks
from wardlight.sources.parquet import read_tables


def _run_monitor_check(
    spark: SparkSession, data_dir: str, check_name: str
) -> DataFrame:
    return run_checks(read_tables(spark, data_dir), [CHECKS[check_name]])


def _run_view_check(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    """Filter the view to one check. The view is a union with one branch per check, so Spark prunes the others."""
    return view_data_quality_checks(spark, data_dir).filter(
        F.col("check_name") == check_name
    )


def check_duplicate_subject_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate patient rows, excluding the first row for each id."""
    return _run_monitor_check(spark, data_dir, "duplicate_subject_id")


def check_duplicate_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate admission rows, excluding the first row for each id."""
    return _run_monitor_check(spark, data_dir, "duplicate_hadm_id")


def check_missing_required_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions missing a patient id or an admission id."""
    return _run_monitor_check(spark, data_dir, "missing_required_ids")


def check_missing_admission_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions with a null admission or discharge time."""
    return _run_monitor_check(spark, data_dir, "missing_admission_dates")


def check_invalid_admission_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions with a null or invalid timestamp."""
    return _run_monitor_check(spark, data_dir, "invalid_admission_dates")


def check_impossible_negative_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions whose discharge time precedes their admission time."""
    return _run_monitor_check(spark, data_dir, "impossible_negative_los")


def check_orphan_admission_subject_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions with no matching patient."""
    return _run_monitor_check(spark, data_dir, "orphan_admission_subject_id")


def check_orphan_diagnosis_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses with no matching admission."""
    return _run_monitor_check(spark, data_dir, "orphan_diagnosis_hadm_id")


def check_orphan_lab_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results that reference an unknown admission."""
    return _run_monitor_check(spark, data_dir, "orphan_lab_hadm_id")


def check_orphan_lab_itemid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results whose `itemid` is not in the dictionary."""
    return _run_monitor_check(spark, data_dir, "orphan_lab_itemid")


def check_orphan_transfer_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers that reference an unknown admission."""
    return _run_monitor_check(spark, data_dir, "orphan_transfer_hadm_id")


def check_orphan_icu_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ICU stays with no matching admission."""
    return _run_monitor_check(spark, data_dir, "orphan_icu_hadm_id")


def check_missing_lab_numeric_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results without a numeric value."""
    return _run_monitor_check(spark, data_dir, "missing_lab_numeric_value")


def check_long_los_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long stays in the admission-level table."""
    return _run_monitor_check(spark, data_dir, "long_los_threshold_check")


def view_check_duplicate_subject_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient ids that occur more than once."""
    return _run_view_check(spark, data_dir, "duplicate_subject_id")


def view_check_duplicate_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admission ids that occur more than once."""
    return _run_view_check(spark, data_dir, "duplicate_hadm_id")


def view_check_invalid_or_missing_admission_dates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count admissions with missing, invalid or out-of-order admission and discharge times."""
    return _run_view_check(spark, data_dir, "invalid_or_missing_admission_dates")


def view_check_orphan_admission_subject_id(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count admissions whose patient id is null or unknown."""
    return _run_view_check(spark, data_dir, "orphan_admission_subject_id")


def view_check_orphan_diagnosis_hadm_id(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count diagnoses whose admission id is null or unknown."""
    return _run_view_check(spark, data_dir, "orphan_diagnosis_hadm_id")


def view_check_orphan_lab_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab results that reference an unknown admission."""
    return _run_view_check(spark, data_dir, "orphan_lab_hadm_id")


def view_check_orphan_icu_hadm_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ICU stays whose admission id is null or unknown."""
    return _run_view_check(spark, data_dir, "orphan_icu_hadm_id")
