"""Diagnosis, lab and ICU activity, aggregated to one row per `hadm_id` before any join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.clinical import abnormal, as_flag, is_lab_value_missing
from wardlight.functions.nulls import nan_as_null, all_not_null
from wardlight.operators.joins import skew_safe_join, merge_on_keys
from wardlight.sources.schemas import Tables


def build_diagnosis_rollup(diagnoses: DataFrame) -> DataFrame:
    """Count diagnosis rows per admission. Null ids form one group, which joins to admissions with a null id."""
    return diagnoses.groupBy("hadm_id").agg(F.count("*").alias("diagnosis_count"))


def build_lab_rollup(labevents: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate lab results per admission. Outpatient results (a quarter of all rows) are filtered out at the scan."""
    return (
        labevents.filter(all_not_null("hadm_id"))
        .groupBy("hadm_id")
        .agg(
            F.count("*").alias("lab_event_count"),
            F.count_if(abnormal()).alias("abnormal_lab_count"),
            F.count_if(is_lab_value_missing()).alias("missing_lab_value_count"),
            *extra_aggregates,
        )
    )


def build_icu_rollup(icustays: DataFrame) -> DataFrame:
    """Aggregate ICU stays per admission. Rows with a null `stay_id` affect times and days but do not count as stays."""
    return (
        icustays.filter(all_not_null("hadm_id"))
        .groupBy("hadm_id")
        .agg(
            as_flag(F.count("stay_id") > 0).alias("icu_flag"),
            F.count_distinct("stay_id").alias("icu_stay_count"),
            F.sum(nan_as_null("los")).alias("total_icu_los_days"),
            F.min("intime").alias("first_icu_intime"),
            F.max("outtime").alias("last_icu_outtime"),
        )
    )


def build_all_rollups(tables: Tables) -> list[DataFrame]:
    return [
        build_diagnosis_rollup(tables["diagnoses_icd"]),
        build_lab_rollup(tables["labevents"]),
        build_icu_rollup(tables["icustays"]),
    ]


def build_merged_rollups(tables: Tables) -> DataFrame:
    """Merge the output of `build_all_rollups` into one row per `hadm_id`. Measures are null where a table lacks the id."""
    return merge_on_keys(build_all_rollups(tables), ["hadm_id"])


def with_activity(admissions: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Join the rollups to the admissions, defaulting numeric measures to 0 where there are no matching rows.

    The rollups are merged first so that the admissions, which may be skewed on `hadm_id`, are joined only once.
    """
    activity = merge_on_keys(rollups, ["hadm_id"])
    numeric_cols = [
        name
        for name, dtype in activity.dtypes
        if name != "hadm_id" and not dtype.startswith("timestamp")
    ]
    joined = skew_safe_join(admissions, activity, ["hadm_id"], nulls_match=True)
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in numeric_cols}
    )


def with_all_activity(
    admissions: DataFrame, tables: Tables, activity: DataFrame | None = None
) -> DataFrame:
    return with_activity(admissions, activity or build_merged_rollups(tables))
