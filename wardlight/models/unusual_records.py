"""Multivariate anomaly detection for admissions.

Finds values that are plausible individually but not in combination, such as a month-long stay without labs.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.nulls import is_finite, all_not_null
from wardlight.functions.times import days_between
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize
from wardlight.operators.timeline import with_following_aggregates, total
from wardlight.plans.entities import distinct_admissions, get_patient_ages
from wardlight.plans.reports.activity import with_all_activity
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables

MEASURE_COLUMNS = (
    "los_days",
    "diagnosis_count",
    "lab_event_count",
    "total_icu_los_days",
    "icu_days_beyond_stay",
)

_TYPICAL_DISTANCE = 4.53
"""A five-dimensional normal distribution has 99.9% of its mass within this Mahalanobis distance."""

_VARIANCE_FLOOR = 0.01


def build_admission_features(tables: Tables) -> DataFrame:
    """Return age and `MEASURE_COLUMNS` for each admission with valid start and end times, including negative stays."""
    stays = distinct_admissions(tables["admissions"]).withColumn(
        "los_days", days_between("start", "end")
    )
    icu_days = F.when(
        is_finite("total_icu_los_days"), F.col("total_icu_los_days")
    ).otherwise(0.0)
    excess_icu_days = F.greatest(
        icu_days - F.greatest("los_days", F.lit(0.0)), F.lit(0.0)
    )
    return (
        skew_safe_join(
            with_all_activity(stays, tables),
            get_patient_ages(tables["patients"]),
            ["subject_id"],
        )
        .filter(all_not_null("los_days"))
        .withColumns(
            {"total_icu_los_days": icu_days, "icu_days_beyond_stay": excess_icu_days}
        )
        .select(
            "hadm_id", "subject_id", "admission_type", "anchor_age", *MEASURE_COLUMNS
        )
    )


def rank_anomalies(admissions: DataFrame) -> DataFrame:
    """Add each admission's anomaly `score`, `rank` (most anomalous first), `too_high` and `too_low`.

    `too_high` and `too_low` name the measures furthest above and below their expected values given the others.
    The score is the Mahalanobis distance of the signed log-transformed measures. The mean and covariance
    are refitted without outliers, so that data errors do not inflate the normal range.
    """
    log_cols = [f"log_{name}" for name in MEASURE_COLUMNS]
    transformed = materialize(
        admissions.withColumns(
            {
                log_col: F.signum(name) * F.log1p(F.abs(name))
                for log_col, name in zip(log_cols, MEASURE_COLUMNS)
            }
        )
    )
    distance, _ = _fit_gaussian(transformed, log_cols)
    distance, z_scores = _fit_gaussian(
        transformed.filter(f"{distance} <= {_TYPICAL_DISTANCE}"), log_cols
    )
    z_score_structs = ", ".join(
        f"({z_score} AS z, '{name}' AS measure)"
        for name, z_score in zip(MEASURE_COLUMNS, z_scores)
    )
    scored = transformed.selectExpr(
        "*", f"{distance} AS score", f"array({z_score_structs}) AS misfits"
    ).selectExpr(
        *admissions.columns,
        "score",
        "array_max(misfits).measure AS too_high",
        "array_min(misfits).measure AS too_low",
    )
    ranked = with_following_aggregates(
        scored, [], ["score", "hadm_id"], rank=total(F.lit(1))
    )
    return ranked.withColumn("rank", F.col("rank") + 1)


def unusual_admission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank admissions by how anomalous their combination of length of stay, diagnoses, labs and ICU use is."""
    return rank_anomalies(build_admission_features(read_tables(spark, data_dir)))


def _fit_gaussian(df: DataFrame, feature_cols: list[str]) -> tuple[str, list[str]]:
    """Fit a multivariate Gaussian and return SQL for the Mahalanobis distance and each feature's conditional z-score."""
    dim = len(feature_cols)
    index_pairs = list(combinations_with_replacement(range(dim), 2))
    moments = [f"avg({feature})" for feature in feature_cols]
    moments += [
        f"covar_pop({feature_cols[i]}, {feature_cols[j]})" for i, j in index_pairs
    ]
    # Round so that Spark's floating-point summation order does not affect the ranks.
    stats = df.selectExpr(
        *(f"coalesce(round({moment}, 9), 0)" for moment in moments)
    ).first()
    covariance = np.zeros((dim, dim))
    for (i, j), value in zip(index_pairs, stats[dim:]):
        covariance[i, j] = covariance[j, i] = value
    precision = np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(dim)).tolist()

    deltas = [
        f"({feature} - ({mean!r}D))" for feature, mean in zip(feature_cols, stats)
    ]
    weighted_deltas = [
        " + ".join(f"({weight!r}D) * {delta}" for weight, delta in zip(row, deltas))
        for row in precision
    ]
    squared_distance = " + ".join(
        f"{delta} * ({weighted})" for delta, weighted in zip(deltas, weighted_deltas)
    )
    return f"sqrt({squared_distance})", [
        f"({weighted}) / sqrt({precision[i][i]!r}D)"
        for i, weighted in enumerate(weighted_deltas)
    ]
