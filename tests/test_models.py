"""Model tests: baseline comparisons on held-out rows, recovery of synthetic patterns, and edge-case input."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.made_up import make_rows, write_tables
from wardlight.definitions import definition
from wardlight.models.forecast import backtest_admissions, forecast_daily_admissions
from wardlight.models.mortality_risk import (
    build_first_day_examples,
    mortality_risk_scores,
    score_risk,
    train_risk_model,
)
from wardlight.models.phenotypes import diagnosis_phenotypes, find_phenotypes
from wardlight.models.segments import COUNT_FEATURES, patient_segments, segment_patients
from wardlight.models.stay_length import (
    build_admission_examples,
    length_of_stay_prediction,
    predict_days,
    train_stay_model,
)
from wardlight.models.training import LinearModel
from wardlight.models.unusual_records import (
    build_admission_features,
    rank_anomalies,
    unusual_admission_records,
)
from wardlight.operators.topics import Corpus, fit_topics, infer_topic_mixtures
from wardlight.sources.literals import create_small_dataframe
from wardlight.sources.parquet import read_table, read_tables

SPLIT = "if(subject_id % 5 = 0, 'test', 'train') AS split"


@pytest.fixture(params=["awkward", "empty"])
def difficult(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(data_dir, sql):
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def read_test_metrics(model_dir):
    return json.loads(
        "".join(path.read_text() for path in model_dir.glob("model/part-*.json"))
    )["test_metrics"]


def with_test_rows_changed(spark, data_dir, **overrides):
    """Return the tables with the given columns overridden for held-out admissions only."""
    tables = read_tables(spark, data_dir)
    is_held_out = "min(subject_id) OVER (PARTITION BY hadm_id) % 5 = 0"
    tables["admissions"] = tables["admissions"].withColumns(
        {
            name: F.expr(f"if({is_held_out}, {value}, {name})")
            for name, value in overrides.items()
        }
    )
    return tables


def roc_area(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def make_stays_by_admission_type(data_dir, num_types, zero_los_fraction=0.0):
    """Write 32,000 synthetic admissions whose length of stay and mortality risk depend on admission type."""
    rng = np.random.default_rng(0)
    start = datetime(2150, 1, 1)
    type_ids = rng.integers(num_types, size=32_000)
    days = np.exp(
        rng.normal(1, 0.8, num_types)[type_ids] + rng.normal(0, 0.5, len(type_ids))
    )
    seconds = (86_400 * days * (rng.random(len(type_ids)) >= zero_los_fraction)).astype(
        int
    )
    died = rng.random(len(type_ids)) < 1 / (
        1 + np.exp(rng.normal(2, 1.5, num_types)[type_ids])
    )
    return write_tables(
        data_dir,
        admissions=make_rows(
            "subject_id hadm_id admittime dischtime admission_type admission_location hospital_expire_flag",
            *(
                (
                    n,
                    n,
                    str(start),
                    str(start + timedelta(0, int(seconds[n]))),
                    str(type_ids[n]),
                    str(n % 999),
                    int(died[n]),
                )
                for n in range(len(type_ids))
            ),
        ),
    )


@pytest.mark.parametrize("types", [800, 5000])
def test_risk_model_handles_high_cardinality_admission_types(spark, tmp_path, types):
    data_dir = make_stays_by_admission_type(tmp_path, types)
    pdf = (
        mortality_risk_scores(spark, data_dir)
        .toPandas()
        .merge(query_to_pandas(data_dir, "FROM admissions"))
    )
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    by_type = train.groupby("admission_type").died
    smoothed_rates = test.admission_type.map(
        (by_type.sum() + 4 * train.died.mean()) / (by_type.size() + 4)
    )
    assert (
        roc_area(test.died, test.risk)
        >= roc_area(test.died, smoothed_rates.fillna(train.died.mean())) - 0.01
    )
    assert train.risk.mean() == pytest.approx(train.died.mean(), rel=0.01)


@pytest.mark.parametrize(("types", "zero_share"), [(800, 0), (5000, 0), (2, 0.2)])
def test_stay_model_is_competitive_with_per_type_median_baseline(
    spark, tmp_path, types, zero_share
):
    data_dir = make_stays_by_admission_type(tmp_path, types, zero_share)
    predictions = length_of_stay_prediction(spark, data_dir, f"{tmp_path}/fitted")
    pdf = predictions.toPandas().merge(query_to_pandas(data_dir, "FROM admissions"))
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    medians = train.groupby("admission_type").actual_days.median()
    baseline = test.admission_type.map(medians).fillna(train.actual_days.median())
    assert (test.predicted_days - test.actual_days).abs().mean() <= 1.005 * (
        baseline - test.actual_days
    ).abs().mean()
    saved_effects = LinearModel.load(spark, f"{tmp_path}/fitted").effects
    assert saved_effects.where("feature = 'admission_type'").count() == len(medians)


def test_risk_model_is_calibrated_and_competitive_with_logistic_regression(
    spark, large, tmp_path
):
    scores = mortality_risk_scores(spark, large, str(tmp_path))
    pdf = scores.toPandas().merge(
        query_to_pandas(
            large,
            f"""
        SELECT hadm_id, admission_type, (SELECT max(anchor_age) FROM patients WHERE subject_id = a.subject_id) AS age,
               (SELECT avg(coalesce(lower(flag) = 'abnormal', false)::INT) FROM labevents
                WHERE hadm_id = a.hadm_id AND charttime < began + INTERVAL 24 HOURS) AS share
        FROM ({definition("distinct_admissions")}) a""",
        )
    )
    is_train = pdf.split == "train"
    is_test = pdf.split == "test"
    numeric_features = pdf[["age", "share"]].fillna(
        pdf[is_train][["age", "share"]].mean()
    )
    features = np.column_stack(
        [
            numeric_features,
            pd.get_dummies(pdf.admission_type, dummy_na=True),
            np.ones(len(pdf)),
        ]
    )
    x = features[is_train]
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        risk = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * risk * (1 - risk) @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, x.T @ (pdf.died[is_train] - risk) - 0.1 * weights
        )

    auc = roc_area(pdf.died[is_test], pdf.risk[is_test])
    assert (
        auc
        >= roc_area(pdf.died[is_test], pd.Series(features @ weights)[is_test]) - 0.03
    )
    assert pdf.risk[is_train].mean() == pytest.approx(
        pdf.died[is_train].mean(), rel=0.02
    )
    assert read_test_metrics(tmp_path)["roc_area"] == pytest.approx(auc)
    loaded_model = LinearModel.load(spark, tmp_path)
    assert_same_rows(
        score_risk(loaded_model, build_first_day_examples(read_tables(spark, large))),
        scores,
    )


def test_held_out_labels_do_not_leak_into_risk_scores(spark, typical, tmp_path):
    modified_tables = with_test_rows_changed(
        spark, typical, hospital_expire_flag="1", discharge_location="'Elsewhere'"
    )
    before = dict(
        mortality_risk_scores(spark, typical).select("hadm_id", "risk").collect()
    )
    assert dict(
        train_risk_model(modified_tables, str(tmp_path))
        .select("hadm_id", "risk")
        .collect()
    ) == pytest.approx(before)


def test_every_admission_has_valid_risk_score(spark, difficult):
    scores = mortality_risk_scores(spark, difficult)
    sql = f"SELECT hadm_id, {SPLIT}, died::INT AS died, true AS valid FROM ({definition('distinct_admissions')})"
    assert_matches_sql(
        scores.selectExpr("* EXCEPT (risk)", "risk BETWEEN 0 AND 1 AS valid"),
        sql,
        difficult,
    )


def test_stay_model_beats_per_type_median_baseline(spark, large, tmp_path):
    predictions = length_of_stay_prediction(spark, large, str(tmp_path))
    pdf = predictions.toPandas().merge(
        query_to_pandas(large, definition("hospital_stays"))
    )
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    medians = train.groupby("admission_type").actual_days.median()
    baseline = test.admission_type.map(medians).fillna(train.actual_days.median())

    mae = (test.predicted_days - test.actual_days).abs().mean()
    assert mae <= (baseline - test.actual_days).abs().mean()
    assert read_test_metrics(tmp_path)["mean_absolute_error_days"] == pytest.approx(mae)
    loaded_model = LinearModel.load(spark, tmp_path)
    assert_same_rows(
        predict_days(loaded_model, build_admission_examples(read_tables(spark, large))),
        predictions,
    )


def test_held_out_labels_do_not_leak_into_stay_predictions(spark, typical, tmp_path):
    modified_tables = with_test_rows_changed(
        spark, typical, dischtime="'2160-01-01 00:00:00'"
    )
    before = dict(
        length_of_stay_prediction(spark, typical)
        .select("hadm_id", "predicted_days")
        .collect()
    )
    after = dict(
        train_stay_model(modified_tables, str(tmp_path))
        .select("hadm_id", "predicted_days")
        .collect()
    )
    assert {hadm_id: after[hadm_id] for hadm_id in before} == pytest.approx(before)


def test_every_stay_has_valid_prediction(spark, difficult):
    predictions = length_of_stay_prediction(spark, difficult)
    assert_matches_sql(
        predictions.selectExpr(
            "* EXCEPT (predicted_days)", "predicted_days BETWEEN 0 AND 1e9 AS valid"
        ),
        f"""SELECT hadm_id, {SPLIT}, epoch(ended - began) / 86400 AS actual_days, true AS valid
            FROM ({definition("hospital_stays")})""",
        difficult,
    )


def test_segment_inertia_is_competitive_with_best_of_ten_kmeans_runs(spark, large):
    segments = patient_segments(spark, large)
    pdf = segments.toPandas()
    points = np.log1p(pdf[list(COUNT_FEATURES)].to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    squared_distances = compute_squared_distances(pdf.segment.to_numpy())
    assert set(pdf.segment) == set(range(6))
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert squared_distances[pdf.index, pdf.segment].sum() <= 1.02 * min(
        map(compute_kmeans_inertia, range(10))
    )
    assert_same_rows(segment_patients(segments.repartition(7)), segments)


def test_all_segments_are_used_despite_extreme_outlier(spark):
    utilization = spark.range(1000).selectExpr(
        "id AS subject_id",
        *(f"1L AS {name}" for name in COUNT_FEATURES[:3]),
        "if(id = 0, 0, 5000 + id div 10) AS lab_results",
    )
    sizes = sorted(
        row["count"]
        for row in segment_patients(utilization).groupBy("segment").count().collect()
    )
    assert sizes == pytest.approx([1, 200, 200, 200, 200, 200], rel=0.25)


def test_segmentation_raises_when_not_converged(spark, monkeypatch, awkward):
    monkeypatch.setattr("wardlight.operators.clustering._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        patient_segments(spark, awkward)


def test_every_patient_has_valid_segment(spark, difficult):
    segments = patient_segments(spark, difficult).selectExpr(
        "* EXCEPT (segment)", "segment BETWEEN 0 AND 5 AS valid"
    )
    sql = f"SELECT subject_id, {', '.join(COUNT_FEATURES)}, true AS valid FROM ({definition('patient_utilization_summary')})"
    assert_matches_sql(segments, sql, difficult)


def test_forecast_is_competitive_with_weekday_mean_baseline(spark, large):
    counts = Counter(
        query_to_pandas(large, definition("distinct_admissions")).began.dropna().dt.date
    )
    rows = sorted(forecast_daily_admissions(spark, large).collect())
    horizon = [max(counts) - timedelta(lag) for lag in reversed(range(28))]
    history = [horizon[0] - timedelta(lag) for lag in range(1, 57)]
    baseline = [
        np.mean([counts[past] for past in history if past.weekday() == day.weekday()])
        for day in horizon
    ]

    assert [row[:2] for row in rows] == [(day, counts[day]) for day in horizon]
    actual, forecast = np.array([row[1:] for row in rows]).T
    assert np.abs(forecast - actual).mean() <= 1.1 * np.abs(baseline - actual).mean()


def test_forecast_learns_weekly_seasonality_from_history_only(spark, tmp_path):
    monday = datetime(2150, 1, 5)
    daily_counts = [3, 1, 1, 1, 1, 0, 0] * 10 + [9] * 14
    admit_times = [
        str(monday + timedelta(day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    data_dir = write_tables(
        tmp_path, admissions=make_rows("hadm_id admittime", *enumerate(admit_times))
    )
    rows = sorted(
        backtest_admissions(
            read_table(spark, data_dir, "admissions"), horizon_days=14
        ).collect()
    )
    assert [row.forecast_admissions for row in rows] == pytest.approx(daily_counts[:14])


def test_forecast_covers_full_horizon_without_history(spark, tmp_path, empty):
    data_dir = write_tables(
        tmp_path,
        admissions=make_rows(
            "hadm_id admittime", (1, "2150-01-30 08:00:00"), (2, "soon")
        ),
    )
    expected = [
        (datetime(2150, 1, day).date(), int(day == 30), 0.0) for day in range(3, 31)
    ]
    assert_same_rows(forecast_daily_admissions(spark, data_dir), expected)
    assert forecast_daily_admissions(spark, empty).isEmpty()


def test_recovers_synthetic_phenotypes_across_icd_versions(spark, tmp_path):
    # Three synthetic conditions with disjoint codes per ICD version. A patient's condition is the same in both.
    rng = random.Random(0)
    codes = {
        (condition, version): [f"{'ABC'[condition]}{version}{i}" for i in range(8)]
        for condition in range(3)
        for version in (9, 10)
    }
    diagnoses = [
        (
            subject_id,
            subject_id * 100 + version,
            rng.choice([code, code, code.lower(), f"{code}."]),
            version,
        )
        for subject_id in range(240)
        for version in rng.choice([(9,), (10,), (9, 10)])
        for code in (
            rng.sample(codes[subject_id % 3, version], 4)
            + rng.sample(codes[rng.randrange(3), version], 1)
        )
    ]
    tables = read_tables(
        spark,
        write_tables(
            tmp_path,
            diagnoses_icd=make_rows(
                "subject_id hadm_id icd_code icd_version", *diagnoses
            ),
            d_icd_diagnoses=make_rows(
                "icd_code icd_version",
                *((code, key[1]) for key in codes for code in codes[key]),
            ),
        ),
    )
    rows = find_phenotypes(
        tables["diagnoses_icd"], tables["d_icd_diagnoses"], patterns=3
    ).collect()

    assert sorted(row.hadm_id for row in rows) == sorted({row[1] for row in diagnoses})
    assert (
        len({row.phenotype for row in rows})
        == len({(row.hadm_id // 100 % 3, row.phenotype) for row in rows})
        == 3
    )
    for row in rows:
        prefix = "ABC"[row.hadm_id // 100 % 3]
        assert (
            f"9:{prefix}9" in row.leading_diagnoses
            and f"10:{prefix}10" in row.leading_diagnoses
        )


def test_recovers_rare_phenotype_with_codes_missing_from_dictionary(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardlight.operators.topics._CANDIDATES_AT_ONCE", 100)
    # Synthetic data: two common conditions with 150 codes each, and a rare one with 20 patients and 5 codes.
    rng = random.Random(0)
    conditions = ["A", "B"] * 1000 + ["R"] * 20
    diagnoses = [
        (subject_id, subject_id, f"{condition}{code}", 10)
        for subject_id, condition in enumerate(conditions)
        for code in (
            rng.sample(range(5), 4) if condition == "R" else rng.sample(range(150), 10)
        )
    ]
    data_dir = write_tables(
        tmp_path,
        diagnoses_icd=make_rows("subject_id hadm_id icd_code icd_version", *diagnoses),
    )
    tables = read_tables(spark, data_dir)
    rows = find_phenotypes(
        tables["diagnoses_icd"], tables["d_icd_diagnoses"], patterns=3
    ).collect()
    assert sorted((row.hadm_id, row.leading_diagnoses[3]) for row in rows) == list(
        enumerate(conditions)
    )


def test_tighter_tolerance_improves_topic_model_likelihood(spark):
    rng = random.Random(0)
    vocabulary = [rng.getrandbits(60) * 4 for _ in range(30)]
    documents = [
        (key, rng.sample(vocabulary[10 * (key % 2) :][:20], 6)) for key in range(300)
    ]
    corpus = Corpus(
        create_small_dataframe(spark, documents, "key long, words array<long>")
    )

    def fit_and_score(tolerance):
        model = fit_topics(corpus, 2, tolerance)
        weights = dict(model.collect())
        mixtures = dict(infer_topic_mixtures(corpus, model).collect())
        return np.mean(
            [
                np.log(np.dot(weights[word], mixtures[key]))
                for key, words in documents
                for word in words
            ]
        )

    assert fit_and_score(0.002) > fit_and_score(1.0) + 0.002


def test_every_admission_has_valid_phenotype_mixture(spark, difficult):
    rows = diagnosis_phenotypes(spark, difficult).collect()
    assert len(rows) == len(
        query_to_pandas(
            difficult,
            "SELECT DISTINCT hadm_id FROM diagnoses_icd WHERE hadm_id IS NOT NULL",
        )
    )
    for _, phenotype, _, *weights in rows:
        assert sum(weights) == pytest.approx(1) and min(weights) > 0
        assert max(weights) == (
            min(weights) if phenotype is None else weights[phenotype]
        )


def test_injected_anomalies_rank_highest(spark, typical):
    features = build_admission_features(read_tables(spark, typical))
    # Synthetic multivariate outliers: each feature value is plausible on its own.
    injected = {
        -1: (40.0, 14, 0, 0.0, 0.0),
        -2: (2.0, 10, 60, 9.0, 7.0),
        -3: (0.1, 5, 500, 0.0, 0.0),
    }
    anomalies = spark.createDataFrame(
        [(key, 1, None, 50, *values) for key, values in injected.items()],
        features.schema,
    )
    ranked = {
        row.hadm_id: row for row in rank_anomalies(features.union(anomalies)).collect()
    }
    assert all(ranked[key].rank <= len(ranked) / 50 for key in injected)
    assert [ranked[key].too_high for key in injected] == [
        "los_days",
        "icu_days_beyond_stay",
        "lab_event_count",
    ]
    assert [ranked[key].too_low for key in (-1, -3)] == ["lab_event_count", "los_days"]


def test_anomalies_are_ranked_without_gaps(spark, difficult, sliced):
    rows = sorted(
        unusual_admission_records(spark, difficult).collect(), key=lambda row: row.rank
    )
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
