"""Binned training rows, kept on the executors in bounded-size blocks for iterative learners.

Features are grouped into bundles with at most 256 distinct bin combinations per block. Each row then takes one byte and
one histogram update per bundle, so binary and one-hot encoded features add almost no cost.

Blocks are stored in an RDD, which streams them to a task one at a time. A DataFrame would batch thousands of them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, coalesce, struct, unwrap_udt

from homeworth.ml.histograms import Bins

# Path from a tree's root to a node, as one (feature, highest bin of the left child, go right) tuple per split.
Path = tuple[tuple[int, int, bool], ...]

_MAX_COMBINATIONS = 256
_BLOCK_ROWS = 100_000
_CHUNKS_PER_BLOCK = 10
_MAX_ROWS_PER_TASK = 4_000_000
_MALLOC_REUSE_BYTES = 16 << 20
_LOW_BYTE_INDEX = 0 if np.little_endian else 7


class _BundleSlots(NamedTuple):
    """A bundle's histogram slots: ``summed`` over several ``members``, or ``copied`` from single ``sources``."""

    summed: np.ndarray
    members: np.ndarray
    copied: np.ndarray
    sources: np.ndarray


@dataclass(frozen=True)
class Block:
    """``combinations`` has shape (bundle, row), and ``meanings`` maps each (feature, combination) to its bin."""

    bins: Bins
    combinations: np.ndarray
    bundle_of: np.ndarray
    meanings: np.ndarray

    @classmethod
    def of(cls, bins: Bins, codes: np.ndarray) -> Block:
        """Losslessly bundle a (feature, row) array of bin indices."""
        bundles = [np.zeros(codes.shape[1], np.uint8)]
        sizes = [1]
        bundle_of = np.full(len(codes), -1)
        bin_lookup = np.zeros((len(codes), _MAX_COMBINATIONS), np.uint8)
        widths = codes.max(axis=1).astype(int) + 1
        for feature in np.argsort(-widths, kind="stable"):
            # If no bundle is guaranteed to have room, try the last one, since many combinations never occur.
            width = int(widths[feature])
            bundle = next(
                (
                    i
                    for i, size in enumerate(sizes)
                    if size * width <= _MAX_COMBINATIONS
                ),
                len(sizes) - 1,
            )
            joint = bundles[bundle].astype(np.uint16) * width + codes[feature]
            if len(seen := np.flatnonzero(np.bincount(joint))) > _MAX_COMBINATIONS:
                bundle = len(sizes)
                joint = codes[feature]
                seen = np.unique(seen % width)
                bundles.append(joint)
                sizes.append(width)
            bundles[bundle] = (
                np.searchsorted(seen, np.arange(seen[-1] + 1))
                .astype(np.uint8)
                .take(joint)
            )
            bin_lookup[bundle_of == bundle, : len(seen)] = bin_lookup[
                bundle_of == bundle
            ][:, seen // width]
            bin_lookup[feature, : len(seen)], bundle_of[feature], sizes[bundle] = (
                seen % width,
                bundle,
                len(seen),
            )
        return cls(bins, np.array(bundles), bundle_of, bin_lookup)

    def __len__(self) -> int:
        return self.combinations.shape[1]

    def packed(self, rows: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Return the constructor arguments after ``bins`` for a block of the given ``rows`` (default: all)."""
        return (
            self.combinations if rows is None else self.combinations.take(rows, 1),
            self.bundle_of,
            self.meanings,
        )

    def codes(self, features: Iterable[int]) -> np.ndarray:
        """Decode the given features into a (feature, row) array of bins. Other features are left uninitialised."""
        codes = np.empty((len(self.meanings), len(self)), np.uint8)
        for feature in features:
            encoded = self.combinations[self.bundle_of[feature]].tobytes()
            codes[feature] = np.frombuffer(
                encoded.translate(self.meanings[feature].tobytes()), np.uint8
            )
        return codes

    def rows_on(self, paths: Iterable[Path]) -> Iterator[np.ndarray]:
        """Yield the indices of the rows that reach each path's node, reusing any prefix shared with the last path."""
        previous, row_stack = (), [np.arange(len(self))]
        for path in paths:
            prefix_len = next(
                (i for i, (a, b) in enumerate(zip(path, previous)) if a != b),
                min(len(path), len(previous)),
            )
            previous, row_stack = path, row_stack[: prefix_len + 1]
            for feature, threshold, is_right in path[prefix_len:]:
                matches = (self.meanings[feature] > threshold) == is_right
                bundle_codes = self.combinations[self.bundle_of[feature]].take(
                    row_stack[-1]
                )
                row_stack.append(row_stack[-1].compress(matches.take(bundle_codes)))
            yield row_stack[-1]

    def goes_right(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        """Return whether each row's bin exceeds the ``threshold`` for its node's split ``feature``."""
        bundle_codes = self.combinations.take(
            (self.bundle_of[feature] * len(self))[nodes] + rows, mode="clip"
        )
        return (self.meanings[feature] > threshold[:, None]).take(
            nodes * _MAX_COMBINATIONS + bundle_codes, mode="clip"
        )

    def histograms(
        self,
        leaves: np.ndarray,
        n_leaves: int,
        sums: np.ndarray,
        counts: np.ndarray | None = None,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build (leaf, count or sum, slot) histograms of the given ``rows`` (default: all).

        Each feature's default bin (``bins.usual``) is skipped and must be derived by subtraction.
        """
        if (
            rows is not None
            and len(rows) * len(self.meanings)
            < n_leaves * len(self.combinations) * _MAX_COMBINATIONS
        ):
            return self._by_feature(leaves, n_leaves, sums, counts, rows)
        hist = np.zeros((int(self.bins.starts[-1]) + 1, 2 * n_leaves))
        cells = np.multiply(leaves, _MAX_COMBINATIONS, dtype=np.int64)
        # Pack each row's count and sum into a complex number to accumulate both in one operation.
        weights = np.empty(len(cells), complex)
        weights.real, weights.imag = 1 if counts is None else counts, sums
        for bundle_codes, slots in zip(
            self.combinations if rows is None else self._of_rows(rows), self._slots
        ):
            cells.view(np.uint8)[_LOW_BYTE_INDEX::8] = bundle_codes
            table = np.zeros(n_leaves * _MAX_COMBINATIONS, complex)
            np.add.at(table, cells, weights)
            table = table.reshape(n_leaves, _MAX_COMBINATIONS).T.copy().view(float)
            hist[slots.summed], hist[slots.copied] = (
                slots.members @ table,
                table[slots.sources],
            )
        return np.ascontiguousarray(hist.T).reshape(n_leaves, 2, len(hist))

    def _of_rows(self, rows: np.ndarray) -> np.ndarray:
        """Gather ``combinations`` for the given rows, with one memory access per row rather than per row and bundle."""
        return self._by_row.take(rows, 0, mode="clip").T[: len(self.combinations)]

    def _by_feature(
        self,
        leaves: np.ndarray,
        n_leaves: int,
        sums: np.ndarray,
        counts: np.ndarray | None,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Build ``histograms`` per feature, for leaves with too few rows to justify a table per bundle."""
        hist = np.empty((n_leaves, 2, n_slots := int(self.bins.starts[-1]) + 1))
        starts = np.arange(len(self.meanings))[:, None] * _MAX_COMBINATIONS
        cells = (
            self._slot_of.take(
                self._of_rows(rows)[self.bundle_of] + starts, mode="clip"
            )
            + leaves * n_slots
        )
        for stat_idx, weights in enumerate((counts, sums)):
            tiled_weights = None if weights is None else np.tile(weights, len(cells))
            hist[:, stat_idx] = np.bincount(
                cells.ravel(), tiled_weights, n_leaves * n_slots
            ).reshape(n_leaves, n_slots)
            hist[:, stat_idx, -1] = np.bincount(leaves, weights, n_leaves)
        return hist

    @cached_property
    def _by_row(self) -> np.ndarray:
        """``combinations`` transposed to (row, bundle) and padded to a width that NumPy copies in one operation."""
        by_row = np.zeros(
            (len(self), 16 * math.ceil(len(self.combinations) / 16)), np.uint8
        )
        by_row[:, : len(self.combinations)] = self.combinations.T
        return by_row

    @cached_property
    def _slot_of(self) -> np.ndarray:
        """The slot of each (feature, combination). Default bins map to the last slot, which is overwritten later."""
        starts = self.bins.starts
        return np.where(
            self.meanings == self.bins.usual[:, None],
            starts[-1],
            self.meanings + starts[:-1, None],
        )

    @cached_property
    def _slots(self) -> list[_BundleSlots]:
        """Each bundle's slots and the combinations that contribute to them. The first also has the totals slot."""
        starts = self.bins.starts
        feature = np.arange(len(self.meanings)).repeat(np.diff(starts))
        bin_idx = np.arange(starts[-1]) - starts[feature]
        members = np.vstack(
            [
                self.meanings[feature] == bin_idx[:, None],
                np.ones(_MAX_COMBINATIONS, bool),
            ]
        )
        slot_bundle = np.append(
            np.where(bin_idx == self.bins.usual[feature], -1, self.bundle_of[feature]),
            0,
        )
        sizes, slots = members.sum(axis=1), []
        for bundle in range(len(self.combinations)):
            summed, copied = (
                np.flatnonzero((slot_bundle == bundle) & mask)
                for mask in (sizes > 1, sizes == 1)
            )
            slots.append(
                _BundleSlots(
                    summed,
                    members[summed].astype(float),
                    copied,
                    members[copied].argmax(axis=1),
                )
            )
        return slots


def binned_blocks(
    rows: DataFrame, n_rows: int, features: str, bins: Bins, *lists: Column
) -> RDD:
    """Build an RDD of blocks: the ``packed`` bins, then an (element, row) array per fixed-length column in ``lists``.

    Blocks are distributed evenly across full waves of tasks, regardless of how ``rows`` is partitioned.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        math.ceil(2 * n_rows / _BLOCK_ROWS),
        cores * math.ceil(n_rows / cores / _MAX_ROWS_PER_TASK),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _BLOCK_ROWS // _CHUNKS_PER_BLOCK
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for chunk_idx, batch in enumerate(chunks, TaskContext.get().partitionId()):
            vectors, *list_cols = batch.columns
            payload = pickle.dumps(
                [
                    bins.encode(to_feature_matrix(vectors)),
                    *(to_matrix(col).T for col in list_cols),
                ]
            )
            yield pa.record_batch(
                {
                    "task": pa.array([chunk_idx % n_tasks], pa.int32()),
                    "piece": [payload],
                }
            )

    def merge_chunks(chunks: Sequence[list[np.ndarray]]) -> tuple:
        codes, *list_arrays = (
            np.ascontiguousarray(np.hstack(arrays)) for arrays in zip(*chunks)
        )
        return Block.of(bins, codes).packed(), *list_arrays

    def build_blocks(partition: Iterator[Row]) -> Iterator[tuple]:
        enable_memory_reuse()
        chunks = []
        for row in partition:
            chunks.append(pickle.loads(row.piece))
            if sum(chunk[0].shape[1] for chunk in chunks) >= _BLOCK_ROWS:
                yield merge_chunks(chunks)
                chunks = []
        if chunks:
            yield merge_chunks(chunks)

    columns = [
        column.alias(f"_{i}")
        for i, column in enumerate([encode_vector(features), *lists])
    ]
    encoded_df = rows.select(*columns).mapInArrow(encode, "task int, piece binary")
    return encoded_df.repartitionById(n_tasks, "task").rdd.mapPartitions(build_blocks)


def added(parts: RDD, fan_in: int) -> list[np.ndarray]:
    """Sum the per-task lists of arrays element-wise with a tree reduction that merges at most ``fan_in`` at a time."""

    def add(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
        return [a + b for a, b in zip(left, right)]

    while (n_partitions := parts.getNumPartitions()) > fan_in:
        keyed = parts.mapPartitionsWithIndex(
            lambda index, partition: ((index // fan_in, arrays) for arrays in partition)
        )
        parts = keyed.reduceByKey(add, math.ceil(n_partitions / fan_in), int).values()
    return reduce(add, parts.collect())


def enable_memory_reuse() -> None:
    """Make the allocator reuse memory for a task's temporary arrays instead of mapping and zeroing new pages.

    glibc malloc retains freed memory for sizes up to the largest block freed so far. This array is never written to.
    """
    np.empty(_MALLOC_REUSE_BYTES, np.uint8)


def fixed_point_unit(n: int, deviation: float) -> float:
    """Return a fixed-point unit in which a double sums ``n`` residuals exactly.

    Their absolute values add up to at most ``n * deviation``.
    """
    return math.ldexp(1, math.frexp(n * (deviation or 1))[1] - 50)


def to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def encode_vector(features: str) -> Column:
    """Encode a vector column as a struct to send to tasks. Sparse vectors have a ``size`` and omit their zeros."""
    parts = unwrap_udt(features)
    # Dense vectors have null indices, and long runs of null lists are very slow to serialise to Arrow.
    indices = coalesce(parts["indices"], array().cast("array<int>"))
    return struct(
        parts["size"].alias("size"),
        indices.alias("indices"),
        parts["values"].alias("values"),
    )


def to_feature_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert the output of ``encode_vector`` to a column-major (row, feature) matrix."""
    values = vectors.field("values")
    is_sparse = np.asarray(vectors.field("size").is_valid())
    if values.null_count:
        raise ValueError("Feature vectors must not be null")
    if not is_sparse.any():
        return np.asfortranarray(to_matrix(values))
    lengths = values.value_lengths().to_numpy()
    rows = np.arange(len(vectors)).repeat(lengths)
    features = np.arange(len(rows)) - (lengths.cumsum() - lengths)[rows]
    features[is_sparse[rows]] = vectors.field("indices").flatten().to_numpy()
    matrix = np.zeros(
        (len(vectors), vectors.field("size")[is_sparse.argmax()].as_py()), order="F"
    )
    matrix[rows, features] = values.flatten().to_numpy()
    return matrix
