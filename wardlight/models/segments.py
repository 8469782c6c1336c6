"""Patient segmentation by hospital utilization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.clustering import k_means
from wardlight.operators.lineage import materialize
from wardlight.plans.outcomes.patients import summarize_patient_utilization
from wardlight.sources.parquet import read_tables

COUNT_FEATURES = ("admissions", "icu_stays", "distinct_diagnoses", "lab_results")


def segment_patients(
    utilization: DataFrame, num_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Run k-means on four standardized log counts from `summarize_patient_utilization`.

    Segment 0 has the lowest utilization.
    """
    patients = materialize(utilization.select("subject_id", *COUNT_FEATURES))
    log_counts = {f"scaled_{name}": F.log1p(name) for name in COUNT_FEATURES}
    # Round so that Spark's floating-point summation order does not affect the segments.
    stats = patients.agg(
        *(
            F.array(F.round(F.avg(x), 9), F.round(F.stddev_pop(x), 9))
            for x in log_counts.values()
        )
    ).first()
    features = {
        name: (log_count - mean) / stddev if stddev else F.lit(0.0)
        for (name, log_count), (mean, stddev) in zip(log_counts.items(), stats)
    }
    points = materialize(
        patients.groupBy(*COUNT_FEATURES)
        .agg(F.count("*").alias("patients"))
        .withColumns(features)
    )
    segment = k_means(points, list(features), "patients", num_segments, seed)
    return patients.withColumns(features).select(
        *patients.columns, segment.alias("segment")
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into six segments by their counts of admissions, ICU stays, diagnoses and lab results."""
    return segment_patients(summarize_patient_utilization(read_tables(spark, data_dir)))
