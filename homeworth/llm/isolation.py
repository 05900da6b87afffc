"""Isolation forest (Liu, Ting and Zhou 2008), which detects outliers as points isolated by few random splits.

Each node samples its split feature with probability proportional to the feature's range (Guha, Mishra, Roy and
Schrijvers 2016). Features must therefore use the same unit, and few splits are wasted on features that are only noise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(num_points: int) -> float:
    """Return the average number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


@dataclass(frozen=True)
class IsolationForest:
    """Stores one tree per row in heap layout: the root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    A leaf above the last level has an infinite split threshold, so its points are routed to its leftmost descendant.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_path: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        height = max(sample_size - 1, 1).bit_length()
        shape = (trees, 1 << height)
        features = np.zeros(shape, np.intp)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, samples = stack.pop()
                if depth == height or (samples == samples[:1]).all():
                    path_lengths[tree, (node << (height - depth)) - (1 << height)] = (
                        depth + expected_path_length(len(samples))
                    )
                    continue
                ranges = np.ptp(samples, axis=0)
                features[tree, node] = rng.choice(len(ranges), p=ranges / ranges.sum())
                values = samples[:, features[tree, node]]
                thresholds[tree, node] = rng.uniform(values.min(), values.max())
                is_above = values > thresholds[tree, node]
                stack += [
                    (2 * node, depth + 1, samples[~is_above]),
                    (2 * node + 1, depth + 1, samples[is_above]),
                ]
        return cls(
            features, thresholds, path_lengths, expected_path_length(sample_size)
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where inliers score 0.5 or less.

        A forest fitted on fewer than two points returns 0.5 for every point.
        """
        if not self.usual_path:
            return np.full(len(points), 0.5)
        num_trees, num_leaves = self.cuts.shape
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (points[rows, features[node]] > thresholds[node])
            total_path_length += path_lengths[node - num_leaves]
        return 2 ** (-total_path_length / num_trees / self.usual_path)
