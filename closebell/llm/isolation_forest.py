"""An isolation forest (Liu, Ting and Zhou, 2008) over points in the unit cube.

Each tree randomly splits a small sample until every point is isolated or the depth limit is
reached. Outliers are isolated in fewer splits. Split thresholds are drawn from a node's full
bounding box rather than the range of its points, so a point can also be isolated on a feature that
is constant in the sample, such as symbols when no sampled text contains any.
"""

import math

import numpy as np


class IsolationForest:
    """Isolation trees stored as arrays in heap order: node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(
        self,
        points: np.ndarray,
        n_trees: int = 200,
        max_samples: int = 256,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        self.sample_size = min(max_samples, len(points))
        self.depth = math.ceil(math.log2(max_samples))
        self.measures = np.zeros((n_trees, 2**self.depth), np.int64)
        # Leaves above the last level keep an infinite threshold, which routes all points left.
        self.cuts = np.full((n_trees, 2**self.depth), np.inf)
        self.path_lengths = np.zeros((n_trees, 2 ** (self.depth + 1)))
        for tree_idx in range(n_trees):
            self._grow(
                tree_idx, points[rng.permutation(len(points))[:max_samples]], rng
            )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1], where shorter mean paths score higher.

        All scores are 0 if the training sample has fewer than two points.
        """
        if self.sample_size < 2:
            return np.zeros(len(points))
        tree_indices = np.arange(len(self.cuts))
        row_indices = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), len(tree_indices)), np.int64)
        for _ in range(self.depth):
            values = points[row_indices, self.measures[tree_indices, nodes]]
            nodes = 2 * nodes + (values >= self.cuts[tree_indices, nodes])
        mean_path_length = self.path_lengths[tree_indices, nodes].mean(axis=1)
        return 2 ** (-mean_path_length / _average_path_length(self.sample_size))

    def _grow(
        self, tree_idx: int, sample: np.ndarray, rng: np.random.Generator
    ) -> None:
        unit_cube = np.array([np.zeros(sample.shape[1]), np.ones(sample.shape[1])])
        stack = [(1, sample, unit_cube)]
        while stack:
            node, points, bounds = stack.pop()
            depth = node.bit_length() - 1
            if len(points) <= 1 or depth == self.depth:
                leaf = node << (self.depth - depth)
                self.path_lengths[tree_idx, leaf] = depth + _average_path_length(
                    len(points)
                )
                continue
            feature = self.measures[tree_idx, node] = rng.integers(sample.shape[1])
            threshold = self.cuts[tree_idx, node] = rng.uniform(*bounds[:, feature])
            for side in (0, 1):
                child_bounds = bounds.copy()
                child_bounds[1 - side, feature] = threshold
                stack.append(
                    (
                        2 * node + side,
                        points[(points[:, feature] >= threshold) == side],
                        child_bounds,
                    )
                )


def _average_path_length(count: int) -> float:
    """Return the expected depth at which random splits isolate one of ``count`` points."""
    if count <= 2:
        return max(count - 1, 0)
    return 2 * (math.log(count - 1) + np.euler_gamma) - 2 * (count - 1) / count
