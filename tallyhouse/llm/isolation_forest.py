"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

The forest is trained on normal points only, so an anomaly may fall where no tree has a split.
Scoring therefore treats each split as drawn from the node's range extended to include the point.
The split isolates the point immediately with probability equal to the fraction of the extended
range that lies outside the original one. The path length is the expected value over these draws,
and equals the standard path length for points inside every range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype(
    [
        ("feature", np.intp),
        ("low", float),
        ("split", float),
        ("high", float),
        ("is_leaf", bool),
        ("rest", float),
    ]
)


def average_path_length(n_points: int) -> float:
    """Return the expected depth at which random splits isolate one of `n_points` points."""
    return 2 * sum(1 / i for i in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as one row of `_NODE_DTYPE` records per tree.

    The root is at index 1, and the children of node i are at 2i and 2i + 1.
    """

    trees: np.ndarray
    points_per_tree: int

    @staticmethod
    def grow(
        points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of `points`. Requires at least two points."""
        rng = np.random.default_rng(seed)
        points_per_tree = min(points_per_tree, len(points))
        trees = np.zeros(
            (n_trees, 2 << math.ceil(math.log2(points_per_tree))), _NODE_DTYPE
        )
        for tree in trees:
            stack = [(1, rng.choice(points, points_per_tree, replace=False))]
            while stack:
                node, samples = stack.pop()
                if len(samples) <= 1 or 2 * node >= len(tree):
                    tree[node] = (0, 0, 0, 0, True, average_path_length(len(samples)))
                    continue
                feature = rng.integers(points.shape[1])
                values = samples[:, feature]
                low, high = values.min(), values.max()
                split = rng.uniform(low, high)
                tree[node] = (feature, low, split, high, False, 0)
                stack += [
                    (2 * node, samples[values <= split]),
                    (2 * node + 1, samples[values > split]),
                ]
        return IsolationForest(trees, points_per_tree)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's score in (0, 1]: about 0.5 or less is normal, near 1 is anomalous."""
        mean_length = sum(_path_lengths(tree, points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / average_path_length(self.points_per_tree))


def _path_lengths(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    row_indices, node_indices = np.arange(len(points)), np.ones(len(points), np.intp)
    lengths = np.zeros(len(points))
    reach_prob = np.ones(len(points))
    while reach_prob.any():
        feature, low, split, high, is_leaf, remaining_depth = (
            tree[name][node_indices] for name in _NODE_DTYPE.names
        )
        values = points[row_indices, feature]
        lengths += reach_prob * np.where(is_leaf, remaining_depth, 1)
        extended_range = np.maximum(values, high) - np.minimum(values, low)
        descend_prob = np.divide(
            high - low,
            extended_range,
            out=np.ones(len(points)),
            where=extended_range > 0,
        )
        reach_prob *= np.where(is_leaf, 0, descend_prob)
        node_indices = 2 * node_indices + (values > split)
    return lengths
