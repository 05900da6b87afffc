"""Histogram-based regression trees. Histograms hold the row count and residual sum per leaf, feature and bin.

Each task builds partial histograms for its partition, which are then summed over the whole dataset. Residuals are
quantized to integers, so every sum is exact and the resulting tree does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

MAX_BINS = 256

# Up to this many internal nodes, evaluating every node on all rows is faster than traversing the tree per row.
_SMALL_TREE_MAX_NODES = 127


@dataclass(frozen=True)
class Bins:
    """Per-feature bin ``edges`` and the bin of the most frequent value (``usual``). Upper edges are inclusive.

    A histogram has one slot per bin plus a final slot for all rows. ``starts`` holds each feature's slot offset.
    """

    edges: list[np.ndarray]
    usual: np.ndarray
    starts: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, max_bins: int) -> Bins:
        """Create one bin per distinct value for low-cardinality features, and quantile bins for the rest."""
        edges, mode_bins = [], []
        for column in sample.T:
            values, counts = np.unique_counts(column)
            cut_indices = np.arange(len(values) - 1)
            if len(values) > max_bins:
                quantile_ranks = np.arange(1, max_bins) * len(column) / max_bins
                cut_indices = np.intersect1d(
                    cut_indices, np.searchsorted(counts.cumsum(), quantile_ranks)
                )
            edges.append(values[cut_indices] / 2 + values[cut_indices + 1] / 2)
            mode_bins.append(np.searchsorted(edges[-1], values[counts.argmax()]))
        return cls(
            edges,
            np.array(mode_bins, np.uint8),
            np.cumsum([0, *(len(feature_edges) + 1 for feature_edges in edges)]),
        )

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode rows of values as a (feature, row) array of bin indices. NaN is treated as greater than all edges.

        With so few edges, comparing the whole column against each edge is faster than a binary search per value.
        """
        codes = np.empty((len(self.edges), len(values)), np.uint8)
        for feature_codes, edges, column in zip(
            codes, self.edges, np.ascontiguousarray(values.T)
        ):
            at_or_below = column <= edges[~np.isnan(edges), None]
            feature_codes[:] = len(at_or_below) - at_or_below.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
        return codes


class Splits(NamedTuple):
    """Best split per leaf, with its squared-error reduction and the (count, sum) of the left child and whole leaf."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    whole: np.ndarray


@dataclass(frozen=True)
class Tree:
    """Regression tree with nodes indexed in level order and all leaves on the last level.

    ``routes`` holds each internal node's feature, highest left-side bin, and left child. A node with no valid split has
    a gain of 0 and passes all its rows to a single child. ``sums`` holds the (count, residual sum) of every node.
    """

    sums: np.ndarray
    depth: int = 0
    routes: np.ndarray = field(default_factory=lambda: np.empty((3, 0), np.int64))
    gains: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def n_leaves(self) -> int:
        return len(self.sums) - len(self.gains)

    @property
    def means(self) -> np.ndarray:
        return self.sums[:, 1] / self.sums[:, 0]

    @property
    def leaf_means(self) -> np.ndarray:
        return self.means[len(self.gains) :]

    def with_leaf_sums(self, leaf_sums: np.ndarray) -> Tree:
        return replace(
            self,
            sums=np.column_stack(
                [self.sums[:, 0], [*self.sums[: len(self.gains), 1], *leaf_sums]]
            ),
        )

    def deepened(self, splits: Splits) -> Tree:
        is_split = splits.gain > 0
        first_child = len(self.sums) + np.cumsum(1 + is_split) - 1 - is_split
        routes = np.array(
            [splits.feature, np.where(is_split, splits.cut, MAX_BINS - 1), first_child]
        )
        left = np.where(is_split[:, None], splits.left, splits.whole)
        children = np.hstack([left, splits.whole - left]).reshape(-1, 2)
        sums = np.vstack(
            [self.sums[: len(self.gains)], splits.whole, children[children[:, 0] > 0]]
        )
        return Tree(
            sums,
            self.depth + 1,
            np.hstack([self.routes, routes]),
            np.append(self.gains, splits.gain),
        )


def assign_leaves(routes: np.ndarray, depth: int, codes: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row."""
    if 0 < routes.shape[1] <= _SMALL_TREE_MAX_NODES:
        return _assign_subtree_leaves(0, routes.T.tolist(), codes).astype(np.int64)
    (feature, cut, first_child), row_indices = routes, np.arange(codes.shape[1])
    node = np.zeros_like(row_indices)
    feature_offset = feature * len(row_indices)
    for _ in range(depth):
        node = first_child.take(node) + (
            codes.take(feature_offset.take(node) + row_indices) > cut.take(node)
        )
    return node - len(feature)


def _assign_subtree_leaves(
    node: int, routes: Sequence[Sequence[int]], codes: np.ndarray
) -> np.ndarray:
    """Return the leaf each row would reach from ``node``. Evaluating node by node keeps the data in the CPU cache."""
    feature, cut, first_child = routes[node]
    goes_right = (codes[feature] > cut).view(np.uint8)
    if first_child >= len(routes):
        return goes_right + (first_child - len(routes))
    left = _assign_subtree_leaves(first_child, routes, codes)
    if cut == MAX_BINS - 1:
        return left
    return left + goes_right * (
        _assign_subtree_leaves(first_child + 1, routes, codes) - left
    )


def compute_leaf_tables(
    leaves_by_tree: Sequence[np.ndarray],
    leaf_counts: Sequence[int],
    residuals: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each tree, yield its residual sums per leaf, then its leaf co-occurrence counts with each earlier tree."""
    for i, (leaves, n_leaves) in enumerate(zip(leaves_by_tree, leaf_counts)):
        yield np.bincount(leaves, residuals, n_leaves)
        for prev_leaves, n_prev_leaves in zip(leaves_by_tree[:i], leaf_counts):
            yield np.bincount(
                leaves * n_prev_leaves + prev_leaves, minlength=n_leaves * n_prev_leaves
            )


def fit_leaf_values(
    trees: Sequence[Tree], tables: Iterator[np.ndarray], learning_rate: float
) -> list[Tree]:
    """Fit each tree's leaf values to the residuals of the earlier trees, using tables from ``compute_leaf_tables``."""
    fitted_trees = []
    for tree in trees:
        leaf_sums = next(tables)
        for prev_tree in fitted_trees:
            leaf_sums = (
                leaf_sums
                - learning_rate
                * next(tables).reshape(tree.n_leaves, -1)
                @ prev_tree.leaf_means
            )
        fitted_trees.append(tree.with_leaf_sums(leaf_sums))
    return fitted_trees


def find_best_splits(
    histograms: np.ndarray, bins: Bins, min_leaf: np.ndarray, feature_masks: np.ndarray
) -> Splits:
    """Find each leaf's best split with at least ``min_leaf`` rows on both sides. Ties go to the first split.

    :param feature_masks: boolean mask of the features each leaf may split on.
    """
    leaf_totals = histograms[:, :, -1:]
    bin_stats = histograms[:, :, :-1].copy()
    bin_stats[:, :, bins.starts[:-1] + bins.usual] = leaf_totals - np.add.reduceat(
        bin_stats, bins.starts[:-1], axis=2
    )
    # Subtract the leaf totals at each feature's last bin so that a single cumulative sum resets for every feature.
    bin_stats[:, :, bins.starts[1:] - 1] -= leaf_totals
    left = bin_stats.cumsum(axis=2, out=bin_stats)
    (n_left, sum_left), (n_total, sum_total) = left.swapaxes(
        0, 1
    ), leaf_totals.swapaxes(0, 1)
    # This is a hot path for deep trees, so the arrays are updated in place.
    n_right = n_total - n_left
    gains = n_left * (sum_total / n_total)
    is_valid = (n_left >= min_leaf[:, None]) & (n_right >= min_leaf[:, None])
    if not feature_masks.all():
        is_valid &= feature_masks.repeat(np.diff(bins.starts), axis=1)
    gains -= sum_left
    gains *= gains
    gains *= n_total
    gains /= np.maximum(np.multiply(n_left, n_right, out=n_right), 1, out=n_right)
    gains *= is_valid
    leaf = np.arange(len(histograms))
    best_slot = gains.argmax(axis=1)
    feature = np.searchsorted(bins.starts, best_slot, "right") - 1
    return Splits(
        feature,
        best_slot - bins.starts[feature],
        gains[leaf, best_slot],
        left[leaf, :, best_slot],
        leaf_totals[:, :, 0].copy(),
    )
