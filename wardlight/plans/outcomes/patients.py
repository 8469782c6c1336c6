"""Hospital utilization per patient."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.clinical import died
from wardlight.functions.nulls import sum_or_zero
from wardlight.operators.ids import count_distinct_ids_per_block
from wardlight.operators.joins import skew_safe_join
from wardlight.plans.entities import identified, with_parsed_times
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables


def summarize_patient_utilization(tables: Tables) -> DataFrame:
    """Return one row per known patient with distinct counts of admissions, ICU stays, diagnoses and lab results.

    Each table is pre-aggregated to one row per patient, so the joins cannot be skewed.
    """
    icu_counts = (
        tables["icustays"]
        .groupBy("subject_id")
        .agg(F.count_distinct("stay_id").alias("icu_stays"))
    )
    diagnosis_counts = (
        tables["diagnoses_icd"]
        .groupBy("subject_id")
        .agg(F.count_distinct("icd_code", "icd_version").alias("distinct_diagnoses"))
    )
    is_unlinked = F.col("hadm_id").isNull().alias("unlinked")
    lab_counts = (
        count_distinct_ids_per_block(
            identified(tables["labevents"]), ["subject_id", is_unlinked], "labevent_id"
        )
        .groupBy("subject_id")
        .agg(
            F.sum("ids").alias("lab_results"),
            sum_or_zero(F.when(F.col("unlinked"), F.col("ids"))).alias(
                "unlinked_lab_results"
            ),
        )
    )
    utilization = _aggregate_patient_admissions(tables)
    for counts in (icu_counts, diagnosis_counts, lab_counts):
        utilization = utilization.join(counts, "subject_id", "left").fillna(
            0, counts.columns[1:]
        )
    return utilization


def rank_patient_utilization(tables: Tables) -> DataFrame:
    """Return `summarize_patient_utilization` with each patient's rank by admission count. Ties share a rank.

    Ranks are derived from a histogram of admission counts, which avoids a global sort of patients. The
    distinct counts sum to at most the n rows of admissions, so the histogram has at most sqrt(2n) + 1 rows.
    """
    histogram = (
        _aggregate_patient_admissions(tables)
        .groupBy("admissions")
        .agg(F.count("*").alias("patients"))
    )
    higher_counts_window = Window.orderBy(F.desc("admissions")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("patients").over(higher_counts_window), F.lit(0)) + 1
    ranks = histogram.select("admissions", rank.alias("admission_rank"))
    return skew_safe_join(summarize_patient_utilization(tables), ranks, ["admissions"])


def patient_utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report admission, ICU, diagnosis and lab counts per patient, ranked to identify high utilizers."""
    return rank_patient_utilization(read_tables(spark, data_dir))


def _aggregate_patient_admissions(tables: Tables) -> DataFrame:
    admission_stats = (
        with_parsed_times(tables["admissions"])
        .groupBy("subject_id")
        .agg(
            F.count_distinct("hadm_id").alias("admissions"),
            F.min("admittime").alias("first_admittime"),
            F.max("admittime").alias("last_admittime"),
            F.max(died()).alias("died"),
        )
    )
    patients = tables["patients"].select("subject_id").distinct()
    return patients.join(admission_stats, "subject_id", "left").fillna(
        {"admissions": 0, "died": False}
    )
