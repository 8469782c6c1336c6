"""A kd-tree with batched incremental nearest neighbor search (Hjaltason and Samet, 1999)."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np


class KdTree:
    """Array-backed kd-tree. Node n is split at the median of its widest dimension into children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, leaf_size: int = 256):
        self._first_leaf = 1 << (max(len(points) - 1, 0) // leaf_size).bit_length()
        self._low, self._high = (
            np.zeros((2 * self._first_leaf, points.shape[1])) for _ in range(2)
        )
        self._ranges = [(0, 0), (0, len(points))]
        self._order = np.arange(len(points))
        for node in range(1, 2 * self._first_leaf):
            start, stop = self._ranges[node]
            node_points = points[self._order[start:stop]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                mid = len(node_points) // 2
                axis = np.argmax(self._high[node] - self._low[node])
                self._order[start:stop] = self._order[start:stop][
                    node_points[:, axis].argpartition(mid)
                ]
                self._ranges += (start, start + mid), (start + mid, stop)
        self._points = points[self._order]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lazily yield batches of point indices and squared distances, in ascending distance across all batches."""
        axis_distances = np.maximum(
            np.maximum(self._low - query, query - self._high), 0
        )
        box_distances = np.einsum("ij,ij->i", axis_distances, axis_distances).tolist()
        frontier = [(box_distances[1], 1)]
        leaves_per_batch = 1
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        while frontier:
            leaf_slices = []
            while frontier and len(leaf_slices) < leaves_per_batch:
                _, node = heappop(frontier)
                if node >= self._first_leaf:
                    leaf_slices.append(slice(*self._ranges[node]))
                else:
                    heappush(frontier, (box_distances[2 * node], 2 * node))
                    heappush(frontier, (box_distances[2 * node + 1], 2 * node + 1))
            leaves_per_batch *= 2
            deltas = (
                np.concatenate([self._points[leaf] for leaf in leaf_slices]) - query
            )
            candidates = np.concatenate(
                [candidates, *(self._order[leaf] for leaf in leaf_slices)]
            )
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            # Emit a candidate only once no unvisited bounding box can contain a closer point.
            can_emit = distances <= (frontier[0][0] if frontier else np.inf)
            sorted_indices = np.flatnonzero(can_emit)[distances[can_emit].argsort()]
            yield candidates[sorted_indices], distances[sorted_indices]
            candidates = candidates[~can_emit]
            distances = distances[~can_emit]
