"""Logistic regression model of mortality risk per admission, using features available on the first day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import abnormal
from wardlight.models.logistic import fit_logistic
from wardlight.models.training import (
    TEST,
    TRAIN,
    LinearModel,
    age_feature,
    split_by_patient,
)
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize
from wardlight.operators.timeline import with_preceding_aggregates, total
from wardlight.plans.entities import distinct_admissions, get_patient_ages
from wardlight.plans.labs.stays import filter_early_results
from wardlight.sources.folders import create_output_folder
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables

NUMERIC_FEATURES = ("age", "abnormal_share", "untested")


def build_first_day_examples(tables: Tables) -> DataFrame:
    """Build one example per admission from age, admission type and early abnormal lab rate, with no discharge features."""
    specimens = (
        tables["labevents"]
        .groupBy("hadm_id", "charttime")
        .agg(F.count("*").alias("results"), F.count_if(abnormal()).alias("flagged"))
    )
    early_labs = (
        filter_early_results(specimens, tables["admissions"])
        .groupBy("hadm_id")
        .agg((F.sum("flagged") / F.sum("results")).alias("share"))
    )
    admissions = distinct_admissions(tables["admissions"]).join(
        early_labs, "hadm_id", "left"
    )
    return skew_safe_join(
        admissions, get_patient_ages(tables["patients"]), ["subject_id"]
    ).select(
        "hadm_id",
        split_by_patient().alias("split"),
        F.col("died").cast("double").alias("label"),
        "admission_type",
        age_feature().alias("age"),
        F.coalesce("share", F.lit(0.0)).alias("abnormal_share"),
        F.col("share").isNull().cast("double").alias("untested"),
    )


def score_risk(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Predict the probability of death for each row of `build_first_day_examples` with a fitted or loaded model."""
    scored = model.apply(examples)
    return scored.selectExpr(
        "hadm_id", "split", "int(label) AS died", "1 / (1 + exp(-predictor)) AS risk"
    )


def evaluate_risk_scores(scores: DataFrame) -> dict[str, float | None]:
    """Compute calibration, Brier score and exact ROC AUC, counting ties as half."""
    counts_by_risk = scores.groupBy("risk").agg(
        F.sum("died").alias("deaths"), F.sum(1 - F.col("died")).alias("survivors")
    )
    ranked = with_preceding_aggregates(
        counts_by_risk,
        [],
        ["risk"],
        like=scores,
        safer_survivors=total(F.col("survivors")),
    )
    return (
        ranked.selectExpr(
            "coalesce(sum(deaths + survivors), 0) AS admissions",
            "sum(deaths) / sum(deaths + survivors) AS death_rate",
            "sum(risk * (deaths + survivors)) / sum(deaths + survivors) AS mean_risk",
            "sum(deaths * pow(1 - risk, 2) + survivors * pow(risk, 2)) / sum(deaths + survivors) AS brier_score",
            "try_divide(sum(deaths * (safer_survivors + survivors / 2)), double(sum(deaths)) * sum(survivors)) AS roc_area",
        )
        .first()
        .asDict()
    )


def train_risk_model(tables: Tables, model_dir: str) -> DataFrame:
    """Fit on the training split, save the model and its test metrics to `model_dir`, and score all admissions."""
    examples = materialize(build_first_day_examples(tables))
    model = fit_logistic(
        examples.filter(F.col("split") == TRAIN), NUMERIC_FEATURES, "admission_type"
    )
    scores = score_risk(model, examples)
    model.save(model_dir, evaluate_risk_scores(scores.filter(F.col("split") == TEST)))
    return scores


def mortality_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on first-day features and score each admission's mortality risk, for use in risk-adjusted mortality."""
    return train_risk_model(
        read_tables(spark, data_dir),
        output_dir or create_output_folder(spark, "mortality-risk"),
    )
