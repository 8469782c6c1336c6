"""Spelling variants of categorical values, which the reports group separately because they match strings exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import skew_safe_join
from wardlight.sources.parquet import read_table

ADMISSION_CATEGORIES = (
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
    "language",
    "marital_status",
    "race",
)


def list_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each variant that differs only in case or surrounding spaces to its most frequent spelling in the column."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", F.lower(F.trim("value")))
    )
    canonical_values = value_counts.groupBy("column_name", "folded").agg(
        F.min_by("value", F.struct(-F.col("row_count"), "value")).alias("usual_value"),
        F.max("row_count").alias("usual_row_count"),
    )
    return (
        skew_safe_join(value_counts, canonical_values, ["column_name", "folded"])
        .filter("value <> usual_value")
        .drop("folded")
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a mapping to normalize admission categories, whose variants split the groups in every report."""
    return list_spelling_variants(
        read_table(spark, data_dir, "admissions"), ADMISSION_CATEGORIES
    )
