"""K-means for low-dimensional data, with centroids initialized to reduce the number of full table scans."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GRID_CELLS = 65_536
"""Maximum size of the grid summary used to initialize centroids, regardless of row count."""

_MAX_GRID_RESOLUTION = 2**20
_NUM_RESTARTS = 12
_MAX_PASSES = 1000
_CONVERGENCE_TOLERANCE = 0.002


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    num_clusters: int,
    seed: int,
) -> Column:
    """Fit up to `num_clusters` centroids to weighted points and return the cluster assignment expression.

    A single k-means run often ends in a poor local optimum, and restarts on a large table are expensive.
    Spark therefore aggregates the points into a coarse grid, and the restarts run on that bounded summary.
    Lloyd's algorithm then refines the best centroids on all points until almost no assignments change.
    Raises `RuntimeError` if the centroids do not converge.
    Clusters are numbered from 0, ordered by the sum of their initial centroid's coordinates.
    """
    cells, cell_weights = _aggregate_to_grid(points, feature_cols, weight_col)
    if not len(cells):
        return F.lit(0)
    centroids = _fit_centroids(
        cells, cell_weights, min(num_clusters, len(cells)), np.random.default_rng(seed)
    )
    assignment = F.lit(-1)
    for _ in range(_MAX_PASSES):
        previous_assignment = assignment
        assignment = _nearest_centroid(feature_cols, centroids)
        reassigned_weight = F.sum(
            F.when(assignment != previous_assignment, F.col(weight_col)).otherwise(0)
        )
        stats = (
            points.groupBy(assignment)
            .agg(
                F.sum(weight_col),
                reassigned_weight,
                *_weighted_means(feature_cols, weight_col),
            )
            .collect()
        )
        for cluster, _, _, *mean in stats:
            centroids[cluster] = mean
        if sum(row[2] for row in stats) <= _CONVERGENCE_TOLERANCE * sum(
            row[1] for row in stats
        ):
            return previous_assignment
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes.")


def _aggregate_to_grid(
    points: DataFrame, feature_cols: Sequence[str], weight_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and total weight of each non-empty grid cell, in deterministic order.

    If outliers compress the other points into a few cells, the grid is refined as far as the size limit allows.
    """
    row_count, lows, highs = points.agg(
        F.count("*"),
        *(F.array(*map(agg_fn, feature_cols)) for agg_fn in (F.min, F.max)),
    ).first()
    resolution, cells = 1, []
    while len(cells) < row_count and resolution < _MAX_GRID_RESOLUTION:
        refinement_factor = int(
            (MAX_GRID_CELLS / max(len(cells), 1)) ** (1 / len(feature_cols))
        )
        if cells and refinement_factor < 4:
            break
        resolution *= refinement_factor
        cell_coords = [
            F.least(
                F.floor((F.col(name) - low) / ((high - low) or 1.0) * resolution),
                F.lit(resolution - 1),
            )
            for name, low, high in zip(feature_cols, lows, highs)
        ]
        cells = sorted(
            points.groupBy(F.array(*cell_coords))
            .agg(F.sum(weight_col), *_weighted_means(feature_cols, weight_col))
            .collect()
        )
    return np.array([row[2:] for row in cells]), np.array(
        [row[1] for row in cells], dtype=float
    )


def _fit_centroids(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs on the grid summary."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        for _ in range(num_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_PASSES):
            membership_weights = (
                np.eye(num_clusters)[squared_distances(centroids).argmin(axis=1)].T
                * weights
            )
            cluster_weights = membership_weights.sum(axis=1, keepdims=True)
            means = np.divide(
                membership_weights @ cells,
                cluster_weights,
                out=centroids.copy(),
                where=cluster_weights > 0,
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        return centroids

    best = min(
        (fit_once() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return best[np.argsort(best.sum(axis=1), kind="stable")]


def _weighted_means(feature_cols: Sequence[str], weight_col: str) -> list[Column]:
    """Return weighted mean expressions, rounded so that Spark's summation order does not affect the clusters."""
    return [
        F.round(F.sum(F.col(name) * F.col(weight_col)) / F.sum(weight_col), 9)
        for name in feature_cols
    ]


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    squared_distances = ", ".join(
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(
        f"CAST(array_position(array({squared_distances}), array_min(array({squared_distances}))) - 1 AS INT)"
    )
