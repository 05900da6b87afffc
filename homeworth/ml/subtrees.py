"""Level-wise tree growth for random forests. A node's ID (``place``) is 1 at the root; node p has children 2p and 2p + 1.

A tree's random draws are derived from the row or node ID they apply to, so a node is identical whichever task grows it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from homeworth.ml.blocks import Block
from homeworth.ml.histograms import Bins, find_best_splits

SPLIT_DTYPE = np.dtype(
    [
        ("place", "i4"),
        ("feature", "i4"),
        ("cut", "u1"),
        ("gain", "f8"),
        ("means", "f8", 2),
    ]
)

_NODES_AT_ONCE = 128
# Lookup table from a uniform draw to a row's count in the bootstrap sample: the inverse CDF of Poisson(1).
_DRAW_BITS = 14
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(7)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF * 2**_DRAW_BITS, np.arange(2**_DRAW_BITS) + 0.5
).astype(np.uint8)


class TreeConfig(NamedTuple):
    """Hyperparameters for one tree. ``key``, a random odd 64-bit integer, seeds its row and feature sampling."""

    key: np.uint64
    max_depth: int
    min_leaf: float
    n_tried: int
    bootstrap: bool

    def bag(
        self, rows: np.ndarray, row_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree's in-bag rows and their sample weights. ``row_hashes`` holds random bits for each row."""
        if not self.bootstrap:
            return rows, np.ones(len(rows))
        uniform = (row_hashes[rows].view(np.uint64) * self.key) >> (64 - _DRAW_BITS)
        counts = _BOOTSTRAP_COUNTS.take(uniform.view(np.int64), mode="clip")
        in_bag = np.flatnonzero(counts > 0)
        return rows[in_bag], counts.take(in_bag, mode="clip").astype(float)

    def tried(self, places: np.ndarray, n_features: int) -> np.ndarray:
        """Return a boolean mask of the candidate split features for each node."""
        mask = np.arange(n_features) < self.n_tried
        if mask.all():
            return np.tile(mask, (len(places), 1))
        return np.array(
            [
                np.random.default_rng([int(self.key), node_id]).permutation(mask)
                for node_id in places.tolist()
            ]
        )


class Level:
    """The best ``splits`` for a batch of one tree's nodes, given their histograms. Child arrays have shape (node, side).

    ``is_open`` marks children that can be split further, and ``goes_on`` those that also have more than ``min_rows``
    rows. Only the ``smaller`` child of each of their ``parents`` needs its histogram computed: the sibling's is
    obtained by subtracting it from the parent's.
    """

    def __init__(
        self,
        config: TreeConfig,
        bins: Bins,
        places: np.ndarray,
        histograms: np.ndarray,
        min_rows: float = 0,
    ):
        best = find_best_splits(
            histograms,
            bins,
            np.full(len(places), config.min_leaf),
            config.tried(places, len(bins.edges)),
        )
        is_split = (best.gain > 0) & (places < 1 << config.max_depth)
        self.sizes, sums = np.stack([best.left.T, (best.whole - best.left).T], axis=2)
        self.splits = np.empty(is_split.sum(), SPLIT_DTYPE)
        for name, values in zip(
            SPLIT_DTYPE.names, (places, *best[:3], sums / np.maximum(self.sizes, 1))
        ):
            self.splits[name] = values[is_split]
        self.children = 2 * places[:, None] + [0, 1]
        self.is_open = (
            is_split[:, None]
            & (self.sizes >= 2 * config.min_leaf)
            & (self.children < 1 << config.max_depth)
        )
        self.goes_on = self.is_open & (self.sizes > min_rows)
        self.parents = np.flatnonzero(self.goes_on.any(axis=1))
        self.smaller = self.sizes[self.parents].argmin(axis=1)
        self.feature = best.feature
        self.cut = best.cut
        self._counted = histograms

    def below(self, smaller_histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node IDs and histograms of the children to split at the next level."""
        pair, side = np.nonzero(self.goes_on[self.parents])
        histograms = smaller_histograms[pair]
        is_larger = side != self.smaller[pair]
        histograms[is_larger] = (
            self._counted[self.parents[pair[is_larger]]] - histograms[is_larger]
        )
        return self.children[self.goes_on], histograms


def grow_subtree(
    config: TreeConfig,
    place: int,
    block: Block,
    rows: np.ndarray,
    row_hashes: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return all splits of the subtree rooted at node ``place``, given that node's ``rows`` in the block.

    Nodes are processed in batches to limit the number of histograms held in memory.
    """
    rows, weights = config.bag(rows, row_hashes)
    nodes, splits = np.zeros_like(rows), []
    histograms = block.histograms(nodes, 1, weights * labels.take(rows), weights, rows)
    stack = [(np.array([place]), histograms, nodes, rows, weights)]
    while stack:
        node_ids, histograms, nodes, rows, weights = stack.pop()
        level = Level(config, block.bins, node_ids, histograms)
        splits.append(level.splits)
        if not len(level.parents):
            continue
        child = 2 * nodes + block.goes_right(rows, nodes, level.feature, level.cut)
        child_to_pair = np.full(2 * len(node_ids), -1)
        child_to_pair[2 * level.parents + level.smaller] = np.arange(len(level.parents))
        smaller_idx = np.flatnonzero((child_to_pair >= 0).take(child, mode="clip"))
        pairs = child_to_pair[child[smaller_idx]]
        smaller_rows = rows[smaller_idx]
        smaller_weights = weights[smaller_idx]
        smaller_histograms = block.histograms(
            pairs,
            len(level.parents),
            smaller_weights * labels[smaller_rows],
            smaller_weights,
            smaller_rows,
        )
        node_ids, histograms = level.below(smaller_histograms)
        if level.goes_on.all() and len(node_ids) <= _NODES_AT_ONCE:
            stack.append((node_ids, histograms, child, rows, weights))
            continue
        child_to_node = np.where(level.goes_on.ravel(), level.goes_on.cumsum() - 1, -1)
        for start in range(0, len(node_ids), _NODES_AT_ONCE):
            batch = slice(start, start + _NODES_AT_ONCE)
            idx = np.flatnonzero(
                ((child_to_node >= start) & (child_to_node < batch.stop)).take(
                    child, mode="clip"
                )
            )
            stack.append(
                (
                    node_ids[batch],
                    histograms[batch],
                    (child_to_node - start)[child[idx]],
                    rows[idx],
                    weights[idx],
                )
            )
    return np.concatenate(splits)


class FlatTree(NamedTuple):
    """A fitted tree stored as per-node arrays, plus per-feature ``gains``. The right child's index is ``left + 1``.

    A leaf is its own left child and has an infinite threshold, so traversal never leaves it.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls,
        splits: np.ndarray,
        root_mean: float,
        bins: Bins,
        offset: float,
        unit: float,
    ) -> FlatTree:
        """Build a tree from splits that were fitted on fixed-point labels, ``(label - offset) / unit``."""
        splits = splits[np.argsort(splits["place"])]
        node_ids = splits["place"]
        left = np.arange(2 * len(splits) + 1, dtype=np.int32)
        internal_idx = np.where(
            node_ids > 1,
            1 + 2 * np.searchsorted(node_ids, node_ids // 2) + node_ids % 2,
            0,
        )
        feature = np.zeros_like(left)
        threshold = np.full(len(left), np.inf)
        edges = np.concatenate(
            [np.append(feature_edges, np.inf) for feature_edges in bins.edges]
        )
        feature[internal_idx], left[internal_idx] = splits[
            "feature"
        ], 1 + 2 * np.arange(len(splits))
        threshold[internal_idx] = edges[bins.starts[splits["feature"]] + splits["cut"]]
        gains = unit**2 * np.bincount(
            splits["feature"], splits["gain"], len(bins.edges)
        )
        return cls(
            feature,
            threshold,
            left,
            offset + unit * np.append(root_mean, splits["means"]),
            gains,
        )

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of a (row, feature) array.

        Rows that have reached a leaf are periodically removed from the active set. The array is read in column-major
        order, so the most frequently tested features stay in the CPU cache.
        """
        predictions = np.empty(len(values))
        rows = np.arange(len(values))
        node = np.zeros(len(values), np.intp)
        offsets = self.feature * np.intp(len(values))
        left = self.left.astype(np.intp)
        flat_values = values.ravel("F")
        while len(rows):
            for _ in range(6):
                feature_values = flat_values.take(
                    offsets.take(node, mode="clip") + rows, mode="clip"
                )
                node = left.take(node, mode="clip") + (
                    feature_values > self.threshold.take(node, mode="clip")
                )
            predictions[rows] = self.value[node]
            active = np.flatnonzero(left[node] != node)
            rows, node = rows[active], node[active]
        return predictions
