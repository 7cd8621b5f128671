"""A k-d tree for low-dimensional points, with batched nearest-leaf-first traversal."""

import dataclasses
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from assaylake.llm.arrays import run_starts

# Each traversal step multiplies the number of visited leaves by this factor.
_GROWTH_FACTOR = 4


@dataclasses.dataclass(frozen=True)
class Splits:
    """The split axis and value of each internal node. Node n has children 2n and 2n + 1."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> "Splits":
        """Split at the median of the highest-variance axis to get at least `min_leaves` leaves."""
        n_leaves = 1 << math.ceil(math.log2(max(min_leaves, 1)))
        splits = cls(np.zeros(n_leaves, int), np.zeros(n_leaves))
        points_by_node = {1: points}
        for node in range(1, n_leaves):
            subset = points_by_node.pop(node)
            if len(subset):
                splits.axes[node] = subset.var(axis=0).argmax()
                splits.values[node] = np.median(subset[:, splits.axes[node]])
            above = subset[:, splits.axes[node]] > splits.values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~above],
                subset[above],
            )
        return splits

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.values[nodes])
        return nodes - len(self.axes)


def box_distances(point: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return the squared distance from `point` to each bounding box."""
    return np.square(point - point.clip(lows, highs)).sum(axis=-1)


class LeafVisit(NamedTuple):
    """The `queries` visiting a leaf, its `rows`, and a mask of rows within each query's radius."""

    queries: np.ndarray
    rows: np.ndarray
    in_reach: np.ndarray


class KdTree:
    """A non-empty point set partitioned into leaves of about `leaf_size`, with bounding boxes."""

    def __init__(self, points: np.ndarray, leaf_size: int = 256):
        leaf_ids = Splits.fit(points, len(points) / leaf_size).leaves(points)
        order = np.argsort(leaf_ids, kind="stable")
        points = points[order]
        starts = run_starts(leaf_ids[order])
        self.rows = np.split(order, starts[1:])
        self.points = np.split(points, starts[1:])
        self.lows = np.minimum.reduceat(points, starts)
        self.highs = np.maximum.reduceat(points, starts)


class TreeTraversal:
    """Traversal state for a batch of `queries`, each visiting leaves in order of distance."""

    def __init__(self, tree: KdTree, queries: np.ndarray):
        self._tree = tree
        self._queries = queries
        self._opened = 0
        self._gaps = box_distances(queries[:, None], tree.lows, tree.highs)
        self._turns = self._gaps.argsort(axis=1, kind="stable").argsort(axis=1)

    def is_over(self, squared_radii: np.ndarray) -> bool:
        """Return whether every query has visited all points within its search radius."""
        return not self._waiting(squared_radii).any()

    def step(self, squared_radii: np.ndarray) -> list[LeafVisit]:
        """Visit each query's next leaves within its radius, which must not grow between steps."""
        limit = max(_GROWTH_FACTOR * self._opened, 1)
        to_visit = self._waiting(squared_radii) & (self._turns < limit)
        self._opened = limit
        thresholds = squared_radii - np.square(self._queries).sum(axis=1)
        visits = []
        for leaf in np.flatnonzero(to_visit.any(axis=0)):
            queries = np.flatnonzero(to_visit[:, leaf])
            points = self._tree.points[leaf]
            partial_distances = self._queries[queries] @ (-2 * points.T)
            partial_distances += np.square(points).sum(axis=1)
            visits.append(
                LeafVisit(
                    queries,
                    self._tree.rows[leaf],
                    partial_distances <= thresholds[queries, None],
                )
            )
        return visits

    def _waiting(self, squared_radii: np.ndarray) -> np.ndarray:
        return (self._turns >= self._opened) & (self._gaps <= squared_radii[:, None])
