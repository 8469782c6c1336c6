import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import collect_checked, make_corpus, with_conflicting_columns
from wardlight.definitions import definition
from wardlight.llm.inputs import read_corpus_table
from wardlight.llm.quality_rules import Rule, fit_label_model, score_quality
from wardlight.llm.quality_signals import SIGNALS, measure_quality
from wardlight.llm.queries import quality_verdicts


def test_counts_match_reference_sql(spark, odd_folder):
    verdicts_df = quality_verdicts(spark, odd_folder)
    assert_matches_sql(
        verdicts_df.drop("kept", "quality"),
        definition("base_quality_counts"),
        odd_folder,
    )
    assert verdicts_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_signals_match_hand_computed_values(spark):
    texts = ["Go 4 it.\nGo 4 it.\n \n## été Go", None, "End."]
    signals_df = measure_quality(
        with_conflicting_columns(
            make_corpus(spark, texts), "n_words", "kept", "quality"
        )
    )
    scored_df = score_quality(signals_df, fit_label_model(signals_df))
    assert_same_rows(
        collect_checked(scored_df, "doc_id", *SIGNALS),
        [
            (0, 9, 19, 2, 1, 0, 3, 2, 5, 3, 6, 3, 2),
            (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            (2, 1, 4, 0, 0, 0, 1, 1, 1, 1, 1, 1, 0),
        ],
    )


def test_label_model_learns_accuracies_unsupervised_and_beats_all_rules_baseline(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.7, "coin": 0.5}
    is_good = rng.random(20_000) < 0.7
    votes_pdf = pd.DataFrame(
        {
            name: np.where(is_good == (rng.random(len(is_good)) < accuracy), 1, -1)
            * (rng.random(len(is_good)) < 0.8)
            for name, accuracy in accuracies.items()
        }
    )
    votes_df = spark.createDataFrame(votes_pdf.assign(good=is_good))
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    )
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)
    assert score_quality(votes_df, model).where("kept = good").count() > 0.94 * len(
        is_good
    )
    assert ((votes_pdf >= 0).all(axis=1) == is_good).mean() < 0.7


def test_verdicts_match_ground_truth_labels(spark, large):
    labels_df = read_corpus_table(spark, large, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    verdicts_pdf = (
        quality_verdicts(spark, large)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        verdicts_pdf[verdicts_pdf.good].kept.mean() > 0.99
        and verdicts_pdf[~verdicts_pdf.good].kept.mean() < 0.05
    )
