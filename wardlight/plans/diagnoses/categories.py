"""The most common diagnosis categories per admission type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.functions.rounding import percent
from wardlight.operators.joins import skew_safe_join
from wardlight.plans.entities import filter_coded_diagnoses
from wardlight.sources.parquet import read_tables

CATEGORY_LENGTH = 3


def rank_categories(
    admissions: DataFrame, diagnoses: DataFrame, count: int = 10
) -> DataFrame:
    """Return each admission type's top `count` categories by admissions, with their share of the type's admissions."""
    admission_types = (
        admissions.filter(all_not_null("hadm_id"))
        .select("hadm_id", "admission_type")
        .distinct()
    )
    categories = filter_coded_diagnoses(diagnoses).select(
        "hadm_id",
        "icd_version",
        F.substring("icd_code", 1, CATEGORY_LENGTH).alias("category"),
    )
    # Spark pushes the rank limit below the window's shuffle, so each task emits at most `count` rows per type.
    rank_window = Window.partitionBy("admission_type").orderBy(
        F.desc("admissions"), "icd_version", "category"
    )
    top_categories = (
        categories.distinct()
        .join(admission_types, "hadm_id")
        .groupBy("admission_type", "icd_version", "category")
        .agg(F.count("*").alias("admissions"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
    )
    type_totals = admission_types.groupBy("admission_type").agg(
        F.count("*").alias("type_admissions")
    )
    return skew_safe_join(
        top_categories, type_totals, ["admission_type"], nulls_match=True
    ).select(
        "admission_type",
        "position",
        "icd_version",
        "category",
        "admissions",
        percent("admissions", "type_admissions").alias("share_pct"),
    )


def top_diagnosis_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most common diagnosis categories for each admission type."""
    tables = read_tables(spark, data_dir)
    return rank_categories(tables["admissions"], tables["diagnoses_icd"])
