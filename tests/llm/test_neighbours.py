from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from wardlight.llm.kd_tree import KdTree
from wardlight.llm.neighbours import chi_square_quantile, nearest_neighbours
from wardlight.llm.queries import nearest_embeddings
from wardlight.sources.literals import create_small_dataframe

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(neighbours: list, data_dir: str) -> float:
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    hits = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        query_neighbours = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in query_neighbours] == list(range(1, 11))
        assert [row.score for row in query_neighbours] == pytest.approx(
            sorted(distances[row.vec_id] for row in query_neighbours), rel=1e-12
        )
        hits += [row.vec_id in distances.argsort()[1:11] for row in query_neighbours]
    return np.mean(hits)


@pytest.mark.parametrize("size", [1, 5, 9, 1000])
def test_kd_tree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(0).integers(0, 6, (size, 3)).astype(float)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points, leaf_size=4).nearest_first(np.ones(3)))
    )
    assert sorted(indices) == list(range(size))
    assert (
        distances.tolist()
        == ((points[indices] - 1) ** 2).sum(axis=1).tolist()
        == sorted(distances)
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.99, 6, 16.812), (0.5, 12, 11.340)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_recall_against_brute_force(spark, large):
    assert compute_recall(nearest_embeddings(spark, large).collect(), large) >= 0.95


def test_lower_confidence_reduces_recall(spark, large):
    vectors_df = spark.read.parquet(f"{large}/embeddings.parquet")
    neighbours = nearest_neighbours(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, confidence=0.3
    ).collect()
    assert 0.3 <= compute_recall(neighbours, large) < 0.9


def test_handles_invalid_and_duplicate_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [4.0, 4.0]),
        (3, [4.0, -4.0]),
        (None, [1.0, 1.0]),
        (100, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(
            spark, rows + list(zip(range(200, 900, 100), invalid_vectors)), SCHEMA
        ),
        "score",
    )
    assert_same_rows(
        nearest_neighbours(vectors_df.filter("vec_id % 100 = 0"), vectors_df),
        [(0, 1, 3, 5.0), (0, 2, 7, 5.0)],
    )


def test_breaks_ties_by_smallest_id_across_shards_and_blocks(spark):
    vectors_df = create_small_dataframe(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(2000)], SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id >= 1700"), vectors_df, k=2, shard_values=600
    )
    assert_same_rows(
        neighbours_df,
        [
            (query_id, rank, rank - 1, 0.0)
            for query_id in range(1700, 2000)
            for rank in (1, 2)
        ],
    )
