"""A vantage-point tree over 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator

import numpy as np


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


class VantagePointTree:
    """Recursively bisects distinct points by distance from a vantage point, down to ``leaf_size``.

    A node is either a leaf index or ``(vantage_point, radius, inner, outer)``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(self, points: np.ndarray, point_idx: np.ndarray, leaf_size: int):
        if len(point_idx) <= max(1, leaf_size):
            self.leaves.append(point_idx)
            return len(self.leaves) - 1
        vantage_point = points[point_idx[len(point_idx) // 2]]
        distances = hamming_distance(points[point_idx], vantage_point)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(point_idx)).argmin())
        inner = self._grow(points, point_idx[distances <= radius], leaf_size)
        outer = self._grow(points, point_idx[distances > radius], leaf_size)
        return vantage_point, radius, inner, outer

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indexes of the queries that may have a neighbour in it.

        By the triangle inequality, a neighbour's distance from a vantage point is within
        ``max_distance`` of the query's own, which prunes one side of most splits. At distance 0,
        every query maps to exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            if len(query_idx) == 0:
                continue
            if isinstance(node, int):
                yield node, query_idx
                continue
            vantage_point, radius, inner, outer = node
            distances = hamming_distance(queries[query_idx], vantage_point).astype(
                np.int16
            )
            stack.append((inner, query_idx[distances - max_distance <= radius]))
            stack.append((outer, query_idx[distances + max_distance > radius]))
