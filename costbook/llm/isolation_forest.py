"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _expected_depth(num_rows: int) -> float:
    """Return the average path length in a random binary tree over `num_rows` rows."""
    if num_rows < 2:
        return 0.0
    return 2 * float(np.sum(1 / np.arange(1, num_rows))) - 2 * (num_rows - 1) / num_rows


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """Equal-height isolation trees, stored one per array row. Node n has children 2n and 2n + 1.

    Unsplit nodes and their descendants have an infinite threshold, so every point follows the left
    branch down to the last level.
    """

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray
    """Path length of each last-level node, normalised by the expected path length."""

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_rows: int, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on an independent subsample of `tree_rows` points."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(points))
        height = max(tree_rows - 1, 1).bit_length()
        shape = (trees, 2**height)
        avg_depth = _expected_depth(tree_rows)
        forest = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape))

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if depth == height or not len(splittable_features):
                leaf = (node << (height - depth)) - 2**height
                forest.lengths[tree, leaf] = (
                    depth + _expected_depth(len(samples))
                ) / avg_depth
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            right_mask = samples[:, feature] > threshold
            build_subtree(tree, 2 * node, depth + 1, samples[~right_mask])
            build_subtree(tree, 2 * node + 1, depth + 1, samples[right_mask])

        for tree in range(trees if avg_depth else 0):
            build_subtree(
                tree, 1, 0, points[rng.choice(len(points), tree_rows, replace=False)]
            )
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers and at most about 0.5 for inliers."""
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        num_leaves = self.lengths.shape[1]
        for features, thresholds, lengths in zip(
            self.features, self.cuts, self.lengths
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (points[rows, features[node]] > thresholds[node])
            total_length += lengths[node - num_leaves]
        return 2 ** (-total_length / len(self.lengths))
