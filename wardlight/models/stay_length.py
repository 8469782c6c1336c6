"""Length-of-stay prediction from features available at admission.

The median minimizes absolute error, so the baseline prediction is the exact training median for the
admission type. Other features add multiplicative adjustments, each kept only if it lowers validation error.
"""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import days_between
from wardlight.models.training import (
    TEST,
    TRAIN,
    LinearModel,
    as_effects,
    split_by_patient,
)
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize
from wardlight.operators.quantiles import median, with_cumulative_counts, value_counts
from wardlight.plans.entities import hospital_stays, get_patient_ages
from wardlight.sources.folders import create_output_folder
from wardlight.sources.parquet import read_tables
from wardlight.sources.schemas import Tables

OFFSET_DAYS = 0.1
"""Added before the log transform, since some stays have zero length."""

ADJUSTMENT_FEATURES = ("age_decade", "admission_location", "insurance")

SHRINKAGE_PRIOR_STAYS = 50
"""Number of stays at which a category's estimated adjustment is shrunk by half."""


def build_admission_examples(tables: Tables) -> DataFrame:
    """Build one example per stay with age, admission type, admission location, insurance and the target length."""
    return skew_safe_join(
        hospital_stays(tables["admissions"]),
        get_patient_ages(tables["patients"]),
        ["subject_id"],
    ).select(
        "hadm_id",
        split_by_patient().alias("split"),
        days_between("start", "end").alias("actual_days"),
        F.expr("string(anchor_age div 10)").alias("age_decade"),
        "admission_type",
        "admission_location",
        "insurance",
    )


def predict_days(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Predict length of stay for each row of `build_admission_examples`. Results are always finite and non-negative."""
    predicted_days = _as_days(F.col("predictor")).alias("predicted_days")
    return model.apply(examples).select(
        "hadm_id", "split", "actual_days", predicted_days
    )


def fit_stay_model(training: DataFrame) -> LinearModel:
    """Fit the median baseline, then fit each adjustment on 75% of stays and keep it if it lowers error on the rest."""

    def compute_medians(*keys: str) -> DataFrame:
        ranked = with_cumulative_counts(
            value_counts(training, keys, "actual_days"),
            keys,
            "actual_days",
            like=training,
        )
        return ranked.groupBy(*keys).agg(median("actual_days").alias("days"))

    intercept = log((compute_medians().first().days or 0) + OFFSET_DAYS)
    type_effects = as_effects(
        compute_medians("admission_type"),
        "admission_type",
        F.log(F.col("days") + OFFSET_DAYS) - intercept,
    )
    model = LinearModel(intercept, {}, ["admission_type"], materialize(type_effects))

    actual = F.col("actual_days")
    predictor = F.col("predictor")
    is_holdout = F.xxhash64("hadm_id") % 4 == 0
    # Rounding leaves at most a few thousand distinct values, which bounds the median's aggregation state.
    median_residual = F.median(F.round(F.log(actual + OFFSET_DAYS) - predictor, 2))
    shrunk_effect = (
        median_residual * F.count("*") / (F.count("*") + SHRINKAGE_PRIOR_STAYS)
    )
    error_reduction = F.abs(_as_days(predictor) - actual) - F.abs(
        _as_days(predictor + F.col("effect")) - actual
    )
    for feature in ADJUSTMENT_FEATURES:
        scored = model.apply(training)
        effects = materialize(
            scored.filter(~is_holdout)
            .groupBy(feature)
            .agg(shrunk_effect.alias("effect"))
        )
        (gain,) = (
            skew_safe_join(
                scored.filter(is_holdout), effects, [feature], "inner", nulls_match=True
            )
            .agg(F.sum(error_reduction))
            .first()
        )
        if (gain or 0) > 0:
            combined_effects = model.effects.union(
                as_effects(effects, feature, F.col("effect"))
            )
            model = LinearModel(
                intercept, {}, [*model.features, feature], combined_effects
            )
    return model


def train_stay_model(tables: Tables, model_dir: str) -> DataFrame:
    """Fit on the training split, save the model and its test metrics to `model_dir`, and predict all stays."""
    examples = materialize(build_admission_examples(tables))
    model = fit_stay_model(examples.filter(F.col("split") == TRAIN))
    predictions = predict_days(model, examples)
    test_metrics = predictions.filter(F.col("split") == TEST).selectExpr(
        "count(*) AS stays",
        "avg(abs(predicted_days - actual_days)) AS mean_absolute_error_days",
        "avg(int(predicted_days > actual_days)) AS share_overestimated",
    )
    model.save(model_dir, test_metrics.first().asDict())
    return predictions


def length_of_stay_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model and predict length of stay at admission, for bed planning and flagging likely long stays."""
    return train_stay_model(
        read_tables(spark, data_dir),
        output_dir or create_output_folder(spark, "stay-length"),
    )


def _as_days(predictor: Column) -> Column:
    return F.greatest(F.round(F.exp(predictor) - OFFSET_DAYS, 12), F.lit(0.0))
