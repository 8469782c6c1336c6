"""Deduplicated admissions, stays and lab results, from tables that may contain duplicate rows and keys.

The published reports count raw rows so that data quality issues stay visible. The analyses use these entities instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.clinical import died
from wardlight.functions.nulls import is_finite, all_not_null
from wardlight.functions.times import valid_time
from wardlight.sources.schemas import ADMISSION_TIME_COLUMNS


def with_parsed_times(admissions: DataFrame) -> DataFrame:
    """Parse admission and discharge times. Invalid strings become null; non-string columns are unchanged."""
    dtypes = dict(admissions.dtypes)
    return admissions.withColumns(
        {
            name: valid_time(name)
            for name in ADMISSION_TIME_COLUMNS
            if dtypes[name] == "string"
        }
    )


def distinct_admissions(admissions: DataFrame) -> DataFrame:
    """Deduplicate on non-null `hadm_id`, keeping the widest time range, any death flag and the minimum of other values."""
    categorical_columns = ("admission_type", "admission_location", "insurance")
    return (
        with_parsed_times(admissions)
        .filter(all_not_null("hadm_id"))
        .groupBy("hadm_id")
        .agg(
            F.min("subject_id").alias("subject_id"),
            F.min("admittime").alias("start"),
            F.max("dischtime").alias("end"),
            F.max(died()).alias("died"),
            *(F.min(name).alias(name) for name in categorical_columns),
        )
    )


def hospital_stays(admissions: DataFrame) -> DataFrame:
    """Return deduplicated admissions with a non-null patient ID and `start <= end`."""
    return distinct_admissions(admissions).filter(
        all_not_null("subject_id") & (F.col("start") <= F.col("end"))
    )


def select_admission_starts(admissions: DataFrame, time_alias: str) -> DataFrame:
    """Select patient ID, admission time (as `time_alias`) and admission ID as a shuffle-free approximation of stays."""
    return with_parsed_times(admissions).select(
        "subject_id", F.col("admittime").alias(time_alias), "hadm_id"
    )


def deduplicate_icu_stays(icustays: DataFrame) -> DataFrame:
    """Deduplicate on non-null `stay_id`, keeping the widest time range and the minimum of other values."""
    min_columns = ("subject_id", "hadm_id", "first_careunit", "intime")
    return (
        icustays.filter(all_not_null("stay_id"))
        .groupBy("stay_id")
        .agg(
            *(F.min(name).alias(name) for name in min_columns),
            F.max("outtime").alias("outtime"),
        )
    )


def get_patient_ages(patients: DataFrame) -> DataFrame:
    """Return the maximum recorded age for each patient."""
    return patients.groupBy("subject_id").agg(F.max("anchor_age").alias("anchor_age"))


def identified(labevents: DataFrame) -> DataFrame:
    """Require a non-null `labevent_id`. Raw files may omit it, and plans keyed on it should fail rather than miscount."""
    missing_id_error = F.raise_error(
        "This analysis needs labevent_id on every lab result."
    )
    return labevents.withColumn(
        "labevent_id", F.coalesce("labevent_id", missing_id_error)
    )


def deduplicate_lab_results(labevents: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the ID and given columns, then deduplicate. Resent results are exact duplicates, so any copy can be kept."""
    return identified(labevents).select("labevent_id", *columns).distinct()


def numeric_results(labevents: DataFrame) -> DataFrame:
    """Filter to lab rows with a non-null `itemid` and a finite value."""
    return labevents.filter(all_not_null("itemid") & is_finite("valuenum"))


def filter_coded_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Filter to diagnosis rows with a non-null admission ID, ICD code and ICD version."""
    return diagnoses.filter(all_not_null("hadm_id", "icd_code", "icd_version"))
