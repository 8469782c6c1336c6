"""Logistic regression on a few numbers and one feature with any number of categories, by Newton's method.

Each example has one category, so the categories' block of the Hessian is diagonal. It is eliminated in
a table, and only a system as small as the list of numbers is solved centrally.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.models.training import LinearModel, as_effects
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize

CATEGORY_PENALTY = 1.0
"""Shrinks the effects of rare categories towards zero, as a standard normal prior does."""

_NUMERIC_PENALTY = 0.01
_TOLERANCE, _MAX_PASSES = 1e-5, 100


def fit_logistic(
    training: DataFrame, numbers: Sequence[str], feature: str
) -> LinearModel:
    """Fit `label` until a step gains next to no likelihood. Even no rows, or a single label, give a model."""
    inputs = [F.lit(1.0), *map(F.col, numbers)]
    size, weights = len(inputs), np.zeros(len(inputs))
    pairs = list(product(range(size), repeat=2))
    effects = training.select(feature, F.lit(0.0).alias("effect")).filter(F.lit(False))
    slope, bend, pull, stiffness = (
        F.col(name) for name in ("slope", "bend", "pull", "stiffness")
    )
    for _ in range(_MAX_PASSES):
        predictor = sum(
            (value * weight for value, weight in zip(inputs, weights.tolist())),
            F.zeroifnull("effect"),
        )
        rows = skew_safe_join(
            training, effects, [feature], nulls_match=True
        ).withColumn("risk", 1 / (1 + F.exp(-predictor)))
        error, variance = F.expr("label - risk"), F.expr("risk * (1 - risk)")
        categories = materialize(
            rows.groupBy(feature).agg(
                F.count("*").alias("rows"),
                F.zeroifnull(F.max("effect")).alias("effect"),
                F.array(*(F.sum(error * value) for value in inputs)).alias("slope"),
                F.array(
                    *(F.sum(variance * inputs[i] * inputs[j]) for i, j in pairs)
                ).alias("bend"),
            )
        ).withColumns(
            {
                "pull": slope[0] - CATEGORY_PENALTY * F.col("effect"),
                "stiffness": bend[0] + CATEGORY_PENALTY,
            }
        )

        count, gain, *reduced = (
            total or 0.0
            for total in categories.agg(
                F.sum("rows"),
                F.sum(pull * pull / stiffness),
                *(F.sum(slope[i] - bend[i] * pull / stiffness) for i in range(size)),
                *(
                    F.sum(bend[i * size + j] - bend[i] * bend[j] / stiffness)
                    for i, j in pairs
                ),
            ).first()
        )
        gradient = reduced[:size] - _NUMERIC_PENALTY * weights
        step = np.linalg.solve(
            np.reshape(reduced[size:], (size, size)) + _NUMERIC_PENALTY * np.eye(size),
            gradient,
        )
        own_step = (
            pull - sum(bend[i] * change for i, change in enumerate(step.tolist()))
        ) / stiffness
        weights, effects = weights + step, categories.select(
            feature, (F.col("effect") + own_step).alias("effect")
        )
        if gain + gradient @ step <= _TOLERANCE * count:
            intercept, *slopes = weights.tolist()
            effects = as_effects(effects, feature, F.col("effect"))
            return LinearModel(
                intercept, dict(zip(numbers, slopes)), [feature], effects
            )
    raise RuntimeError("The logistic regression did not converge.")
