"""Check approximate and sampled results against exact values and their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import connect
from wardlight.definitions import definition
from wardlight.plans.diagnoses.comorbidity import diagnosis_centrality
from wardlight.plans.labs.estimates import (
    approx_lab_reach,
    approx_lab_value_quantiles,
    approx_rolling_patients,
    estimate_distinct_counts,
    estimate_rolling_patients,
)
from wardlight.plans.quality.sampling import (
    draw_stratified_sample,
    sample_admissions_for_review,
)
from wardlight.sources.parquet import read_table


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    with connect(data_dir) as connection:
        return {key: values for key, *values in connection.sql(sql).fetchall()}


def assert_close_counts(estimates, exact_counts):
    """Assert that each key's first count is exact and the rest are within 5% or 2, whichever is larger."""
    estimates = {key: values for key, *values in estimates.collect()}
    assert estimates.keys() == exact_counts.keys()
    for key, (row_count, *counts) in exact_counts.items():
        assert estimates[key] == [
            row_count,
            *(
                pytest.approx(count, rel=0.05, abs=2) if count else 0
                for count in counts
            ),
        ]


def test_approx_distinct_counts_per_lab_item(spark, data_dir):
    sql = "SELECT itemid, count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id) FROM labevents GROUP BY 1"
    assert_close_counts(
        approx_lab_reach(spark, data_dir), query_exact_values(data_dir, sql)
    )


def test_rolling_patients(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """
        WITH visits AS (
            SELECT charttime::DATE AS day, subject_id, count(*) AS results FROM labevents
            WHERE charttime IS NOT NULL AND subject_id IS NOT NULL GROUP BY ALL)
        SELECT today, sum(results) FILTER (day = today), count(*) FILTER (day = today),
               count(DISTINCT subject_id) FILTER (today - day < 30), count(DISTINCT subject_id)
        FROM (SELECT DISTINCT day AS today FROM visits) JOIN visits ON day BETWEEN today - 364 AND today
        GROUP BY today""",
    )
    assert_close_counts(approx_rolling_patients(spark, data_dir), exact_counts)


def test_sketch_estimates_stay_within_tolerance_at_high_cardinality(spark):
    # Synthetic data: 2,000 new patients per day for 400 days.
    labs = spark.range(800_000).selectExpr(
        "id AS subject_id",
        "id div 2 AS hadm_id",
        "id div 80000 AS itemid",
        "CAST(DATE '2150-01-01' + int(id div 2000) AS TIMESTAMP_NTZ) AS charttime",
    )
    assert_close_counts(
        estimate_distinct_counts(labs),
        {itemid: [80_000, 80_000, 40_000] for itemid in range(10)},
    )
    rolling_df = estimate_rolling_patients(labs).selectExpr(
        "datediff(day, '2149-12-31')", "* EXCEPT (day)"
    )
    assert_close_counts(
        rolling_df,
        {
            day: [2000 * min(day, window_days) for window_days in (1, 1, 30, 365)]
            for day in range(1, 401)
        },
    )


def test_value_quantiles(spark, data_dir):
    values_by_item = query_exact_values(
        data_dir,
        """
        SELECT itemid, list(valuenum) FROM labevents WHERE itemid IS NOT NULL AND isfinite(valuenum) GROUP BY 1""",
    )
    rows = sorted(approx_lab_value_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (itemid, percentile)
        for itemid in sorted(values_by_item)
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert rows == sorted(rows, key=lambda row: (row.itemid, row.approx_value))
    for itemid, percentile, count, estimate in rows:
        values = np.array(*values_by_item[itemid])
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.005) * count - 1


def test_diagnosis_centrality(spark, data_dir):
    sql = f"SELECT hadm_id, list(diagnosis) FROM ({definition('admission_diagnoses')}) GROUP BY 1"
    baskets = [
        basket
        for (basket,) in query_exact_values(data_dir, sql).values()
        if len(basket) > 1
    ]
    node_ids = {
        diagnosis: i
        for i, diagnosis in enumerate(
            sorted({diagnosis for basket in baskets for diagnosis in basket})
        )
    }
    weights = np.zeros((len(node_ids), len(node_ids)))
    for basket in baskets:
        indices = [node_ids[diagnosis] for diagnosis in basket]
        weights[np.ix_(indices, indices)] += 1 - np.eye(len(indices))
    weighted_degree = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(node_ids)) - 0.85 * weights / weighted_degree,
        np.full(len(node_ids), 0.15) / len(node_ids),
    )

    rows = sorted(diagnosis_centrality(spark, data_dir).collect())
    assert [row[:3] for row in rows] == list(
        zip(node_ids, (weights > 0).sum(axis=0), weighted_degree)
    )
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-4)
    assert sum(row.score for row in rows) == pytest.approx(float(bool(rows)), rel=1e-9)


def test_sample_has_exact_size_per_stratum(spark, data_dir):
    sql = f"SELECT admission_type, list(hadm_id) FROM ({definition('distinct_admissions')}) GROUP BY 1"
    strata = query_exact_values(data_dir, sql)
    sample_ranks = defaultdict(dict)
    for stratum, rank, size, hadm_id in sample_admissions_for_review(
        spark, data_dir
    ).collect():
        assert (
            size == len(*strata[stratum])
            and hadm_id in strata[stratum][0]
            and hadm_id not in sample_ranks[stratum]
        )
        sample_ranks[stratum][hadm_id] = rank
    for stratum, (ids,) in strata.items():
        assert sorted(sample_ranks[stratum].values()) == list(
            range(1, -(-len(ids) // 50) + 1)
        )


def test_sample_is_unbiased_and_deterministic_for_a_seed(spark, large, request):
    admissions = read_table(spark, large, "admissions")
    sample = set(draw_stratified_sample(admissions, one_in=10).collect())
    median_id = admissions.approxQuantile("hadm_id", [0.5], 0.001)[0]
    assert Counter(row.hadm_id < median_id for row in sample)[True] / len(
        sample
    ) == pytest.approx(0.5, abs=0.05)
    assert (
        len(
            sample
            & set(draw_stratified_sample(admissions, one_in=10, seed=7).collect())
        )
        < len(sample) / 10
    )
    request.getfixturevalue("sliced")
    assert (
        set(
            draw_stratified_sample(
                admissions.union(admissions).repartition(5), one_in=10
            ).collect()
        )
        == sample
    )
