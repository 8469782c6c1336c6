"""Shared code for the supervised models: the train/test split, features, and a linear model saved as coefficients."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import skew_safe_join
from wardlight.sources.folders import ManagedFolder, escape_glob
from wardlight.sources.literals import create_small_dataframe

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

TYPICAL_AGE, AGE_SCALE = 60, 20

EFFECTS_SCHEMA = "feature string, category string, effect double"
_MODEL_SCHEMA = "intercept double, numbers map<string, double>, features array<string>, effects string"


def split_by_patient() -> Column:
    """Assign every fifth patient ID to the test split, so no patient appears in both train and test."""
    return F.when(F.col("subject_id") % 5 == 0, TEST).otherwise(TRAIN)


def age_feature() -> Column:
    """Return centred and scaled age, imputing nulls with `TYPICAL_AGE`."""
    return F.coalesce(
        (F.col("anchor_age").cast("double") - TYPICAL_AGE) / AGE_SCALE, F.lit(0.0)
    )


@dataclass(frozen=True)
class LinearModel:
    """Linear model with numeric coefficients in `numbers` and an effect per category of `features` seen in training."""

    intercept: float
    numbers: Mapping[str, float]
    features: Sequence[str]
    effects: DataFrame
    """Stored as a DataFrame to support any cardinality. Null is its own category; unseen categories have no effect."""

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        *model_fields, effects_name = (
            spark.read.schema(_MODEL_SCHEMA)
            .json(escape_glob(f"{model_dir}/model"))
            .first()
        )
        return cls(
            *model_fields,
            spark.read.schema(EFFECTS_SCHEMA).parquet(
                escape_glob(f"{model_dir}/{effects_name}")
            ),
        )

    def save(self, model_dir: str, test_metrics: Mapping[str, float | None]) -> None:
        """Write the effects to a new Parquet table, and its name and the other fields to a JSON record under `model`."""
        spark = self.effects.sparkSession
        effects_folder = ManagedFolder(spark, model_dir, "effects")
        self.effects.write.mode("append").parquet(effects_folder.uri)
        record = (
            self.intercept,
            self.numbers,
            self.features,
            effects_folder.name,
            test_metrics,
        )
        metadata = create_small_dataframe(
            spark, [record], f"{_MODEL_SCHEMA}, test_metrics map<string, double>"
        )
        metadata.write.mode("overwrite").json(f"{model_dir}/model")
        log.info("Stored a model in %s; on the test split: %s", model_dir, test_metrics)

    def apply(self, examples: DataFrame) -> DataFrame:
        """Add each example's linear `predictor`."""
        base_predictor = sum(
            (F.col(name) * weight for name, weight in self.numbers.items()),
            F.lit(self.intercept),
        )
        scored = examples.withColumn("predictor", base_predictor)
        for feature in self.features:
            feature_effects = self.effects.filter(F.col("feature") == feature).select(
                F.col("category").alias(feature), "effect"
            )
            scored = skew_safe_join(
                scored, feature_effects, [feature], nulls_match=True
            )
            scored = scored.withColumn(
                "predictor", F.col("predictor") + F.zeroifnull("effect")
            ).drop("effect")
        return scored


def as_effects(categories: DataFrame, feature: str, effect: Column) -> DataFrame:
    return categories.select(
        F.lit(feature).alias("feature"),
        F.col(feature).alias("category"),
        effect.alias("effect"),
    )
