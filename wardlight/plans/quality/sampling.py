"""Reproducible random sampling of admissions for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.timeline import group_total, with_preceding_aggregates, total
from wardlight.plans.entities import distinct_admissions
from wardlight.sources.parquet import read_table


def draw_stratified_sample(
    admissions: DataFrame, one_in: int = 50, seed: int = 42
) -> DataFrame:
    """Sample exactly one in `one_in` admissions of each admission type, rounded up.

    The ids with the lowest seeded hashes are selected, so row order and duplicates do not affect the sample.
    """
    id_hash = F.xxhash64(F.lit(seed), "hadm_id")
    ranked = with_preceding_aggregates(
        distinct_admissions(admissions).select(
            "admission_type", "hadm_id", id_hash.alias("ticket")
        ),
        ["admission_type"],
        ["ticket", "hadm_id"],
        like=admissions.withColumn("ticket", id_hash),
        earlier=total(F.lit(1)),
        stratum_size=group_total(F.lit(1)),
    )
    return ranked.filter(F.col("earlier") * one_in < F.col("stratum_size")).select(
        "admission_type",
        (F.col("earlier") + 1).alias("draw_number"),
        "stratum_size",
        "hadm_id",
    )


def sample_admissions_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 2% random sample of admissions, stratified by admission type."""
    return draw_stratified_sample(read_table(spark, data_dir, "admissions"))
