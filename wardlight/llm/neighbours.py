"""Approximate Euclidean nearest neighbour search with a small random projection index (SRS; Sun et al., 2014).

Under m Gaussian projections, the squared ratio of projected to true distance is chi-square with m
degrees of freedom. A query retrieves candidates from a kd-tree in order of projected distance and computes
their exact distances from the original vectors. It terminates early once any point as close as its k-th
best would, with the chosen confidence, already have been visited.

All vectors are indexed in shards of bounded size, and each block of queries is run against every shard.
"""

from functools import cache
from itertools import count
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.kd_tree import KdTree
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize_and_clean_shuffle

_SCHEMA = "query_id long, vec_id long, score double"
_MIN_SHARD_ROWS, _MAX_BLOCK_QUERIES = 1024, 16_384


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    projections: int = 12,
    confidence: float = 0.97,
    shard_values: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Return up to `k` nearest vectors per query as `query_id`, `rank`, `vec_id` and `score` (the distance).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each true neighbour is found
    with probability at least `confidence`, regardless of the data distribution. Scores are exact, in double
    precision, and ties are broken by the smaller id. Each task holds about `shard_values` vector components
    from each input.

    A row is dropped if its id is null, or its vector is null, empty, all zeros, or has a null or non-finite
    component. A query is only compared with vectors that have the same dimension and a different id.
    Duplicate vectors are separate candidates, while queries are deduplicated by id, keeping the
    lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and the confidence between 0 and 1."
        )
    vectors = _with_length(_filter_valid_vectors(vectors))
    queries = materialize_and_clean_shuffle(
        _with_length(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
    )
    grid = materialize_and_clean_shuffle(
        _plan_partition_grid(queries, vectors, shard_values)
    )

    def assign_to_grid(
        df: DataFrame, hash_axis: str, replicated_axis: str
    ) -> DataFrame:
        assigned = skew_safe_join(df, grid, ["length"], "inner")
        assigned = assigned.withColumn(
            hash_axis, F.pmod(F.xxhash64("vec_id", "embedding"), f"{hash_axis}s")
        )
        return assigned.withColumn(
            replicated_axis, F.expr(f"explode(sequence(0, {replicated_axis}s - 1))")
        ).drop("blocks", "shards")

    chi2_threshold = chi_square_quantile(confidence, projections)

    def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_shard(
            query_table, vector_table, k, projections, chi2_threshold, seed
        )

    group_keys = ("length", "block", "shard")
    query_blocks = assign_to_grid(queries, "block", "shard")
    vector_shards = assign_to_grid(vectors, "shard", "block")
    candidates = (
        query_blocks.groupBy(*group_keys)
        .cogroup(vector_shards.groupBy(*group_keys))
        .applyInArrow(search, _SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@cache
def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection, using the series for the lower incomplete gamma function."""

    def cdf(value: float) -> float:
        total = 0.0
        for shape in count(degrees / 2):
            total += (
                term := exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1))
            )
            if shape > value and term < 1e-17:
                return total

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _with_length(df: DataFrame) -> DataFrame:
    return df.withColumn("length", F.size("embedding"))


def _plan_partition_grid(
    queries: DataFrame, vectors: DataFrame, shard_values: int
) -> DataFrame:
    """Compute the number of query `blocks` and vector `shards` for each vector length."""
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    min_partitions = F.ceil(F.sum("length") / shard_values)
    n_blocks = F.greatest(min_partitions, F.ceil(F.count("*") / _MAX_BLOCK_QUERIES))
    n_shards = F.greatest(
        min_partitions,
        F.least(F.lit(parallelism), F.ceil(F.count("*") / _MIN_SHARD_ROWS)),
    )
    return (
        queries.groupBy("length")
        .agg(n_blocks.alias("blocks"))
        .join(vectors.groupBy("length").agg(n_shards.alias("shards")), "length")
    )


def _search_shard(
    query_table: pa.Table,
    vector_table: pa.Table,
    k: int,
    projections: int,
    chi2_threshold: float,
    seed: int,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_table) and len(vector_table):
        (query_ids, queries), (ids, vectors) = _as_matrix(query_table), _as_matrix(
            vector_table
        )
        projection_matrix = np.random.default_rng(seed).standard_normal(
            (projections, vectors.shape[1])
        )
        # Unlike a BLAS matrix product, einsum gives identical projections for identical vectors.
        projected_vectors, projected_queries = (
            np.einsum("ij,kj->ik", rows, projection_matrix)
            for rows in (vectors, queries)
        )
        tree = KdTree(projected_vectors)
        for query_id, query, projected_query in zip(
            query_ids, queries, projected_queries
        ):
            neighbour_ids, scores = _search_tree(
                tree, ids, vectors, query_id, query, projected_query, k, chi2_threshold
            )
            results.append(
                (np.full(len(neighbour_ids), query_id), neighbour_ids, scores)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1).astype(np.float64)


def _search_tree(
    tree: KdTree,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_id: int,
    query: np.ndarray,
    projected_query: np.ndarray,
    k: int,
    chi2_threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of the top `k` candidates found before the early termination condition is met."""
    best_ids = ids[:0]
    scores = np.empty(0)
    kth_distance = np.inf
    batch_size = 4 * k
    for indices, projected_sq_dists in tree.nearest_first(projected_query):
        while len(indices):
            if projected_sq_dists[0] > chi2_threshold * kth_distance**2:
                return best_ids, scores
            diffs = vectors[indices[:batch_size]] - query
            candidate_ids = ids[indices[:batch_size]]
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            indices = indices[batch_size:]
            projected_sq_dists = projected_sq_dists[batch_size:]
            batch_size = min(2 * batch_size, 512)
            if (
                is_eligible := (distances <= kth_distance) & (candidate_ids != query_id)
            ).any():
                best_ids = np.append(best_ids, candidate_ids[is_eligible])
                scores = np.append(scores, distances[is_eligible])
                top_k = np.lexsort((best_ids, scores))[:k]
                best_ids, scores = best_ids[top_k], scores[top_k]
                kth_distance = scores[-1] if len(scores) == k else np.inf
    return best_ids, scores
