"""Small-cell check: public report rows with so few patients that they risk re-identification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import union_by_name
from wardlight.plans.reports.icu import build_weighted_icu_stays
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables


def list_small_groups(tables: Tables, min_patients: int = 11) -> DataFrame:
    """Return public report groups with fewer than `min_patients` patients. Other reports' grouping keys are null."""
    grouped_by_report = {
        "admission_outcomes_summary": tables["admissions"].groupBy("admission_type"),
        "icu_utilization_summary": build_weighted_icu_stays(tables).groupBy(
            "admission_type"
        ),
        "diagnosis_profile": tables["diagnoses_icd"].groupBy("icd_code", "icd_version"),
        "lab_summary": tables["labevents"].groupBy("itemid"),
    }
    patient_counts = union_by_name(
        grouped.agg(
            F.lit(report).alias("report"),
            F.count_distinct("subject_id").alias("patients"),
        )
        for report, grouped in grouped_by_report.items()
    )
    small_groups = patient_counts.filter(F.col("patients") < min_patients)
    return small_groups.select(
        "report", "admission_type", "icd_code", "icd_version", "itemid", "patients"
    )


def small_public_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report small groups to review before release, since aggregation alone does not guarantee anonymity."""
    return list_small_groups(read_tables(spark, data_dir))
