"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each pass inserts one more suffix of every string
at its sorted position, shortest first, storing only the symbol that precedes it. The sorted suffixes are partitioned
into segments by their first symbol. A pass streams the segments sequentially from one file to the next and holds only
one segment in memory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from homeworth.llm.text import counts_to_offsets
from homeworth.sources.task_files import file_system

# Sentinel that precedes the first symbol of a string. This byte never occurs in valid UTF-8.
STRING_START = 255
# Segment 0 holds the empty suffixes, and segment ``1 + s`` holds the suffixes that start with symbol ``s``.
_NUM_SEGMENTS = 256


class PassFiles:
    """Manages the input and output files of each pass in ``folder``, or in-memory buffers if no folder is given."""

    def __init__(self, folder: str | None) -> None:
        self._system, self._folder = file_system(folder) if folder else (None, None)
        self._last: str | pa.Buffer = pa.py_buffer(b"")

    def read(self) -> pa.NativeFile:
        return (
            self._system.open_input_stream
            if isinstance(self._last, str)
            else pa.BufferReader
        )(self._last)

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        # Use a unique file name so that a retried or speculative task cannot touch another attempt's file.
        path = self._system and f"{self._folder}/{uuid.uuid4().hex}"
        with self.read() as source, (
            self._system.open_output_stream(path) if path else pa.BufferOutputStream()
        ) as sink:
            yield source, sink
            output = path or sink.getvalue()
        self.close()
        self._last = output

    def close(self) -> None:
        if isinstance(self._last, str):
            self._system.delete_file(self._last)
        self._last = pa.py_buffer(b"")


class _SuffixBatch(NamedTuple):
    """The suffixes inserted by one pass, in sorted order, with their LCP to the previous and next suffix."""

    string: np.ndarray
    segment: np.ndarray
    place: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def at(self, rows: slice | np.ndarray) -> _SuffixBatch:
        return self._make(column[rows] for column in self)


@dataclass(frozen=True)
class CollectionIndex:
    """The BWT and longest common prefix (LCP) array of a string collection.

    For each suffix in sorted order, stores the preceding symbol and the LCP length with the previous suffix. Equal
    suffixes are ordered by string index, and a common prefix never extends past the end of a string.
    """

    lengths: np.ndarray
    transform: np.ndarray
    common_prefixes: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, lengths: np.ndarray, folder: str | None = None
    ) -> CollectionIndex:
        """Build the index for strings of the given ``lengths``, concatenated in the byte array ``data``."""
        ends = np.cumsum(lengths)
        max_length = int(lengths.max(initial=0))
        string_ids = np.arange(len(lengths))
        lcp_dtype = np.min_scalar_type(max_length + 1)
        batch = _SuffixBatch(
            string_ids,
            np.zeros_like(string_ids, np.uint8),
            string_ids,
            *np.zeros((2, len(string_ids)), lcp_dtype),
        )
        symbol_counts = np.zeros((_NUM_SEGMENTS, 256), np.int64)
        files = PassFiles(folder)
        try:
            for suffix_length in range(max_length + 1):
                column, has_more = (
                    np.full(len(batch.string), STRING_START, np.uint8),
                    lengths[batch.string] > suffix_length,
                )
                column[has_more] = data[
                    ends[batch.string[has_more]] - suffix_length - 1
                ]
                with files.rewrite() as (source, sink):
                    batch = _insert_column(source, sink, symbol_counts, batch, column)
            with files.read() as source:
                segments = [
                    _read_segment(source, size, lcp_dtype)
                    for size in symbol_counts.sum(axis=1)
                ]
        finally:
            files.close()
        return cls(lengths, *map(np.concatenate, zip(*segments)))

    def suffix_rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each suffix length from 0, the ids of the strings with such a suffix, and their suffix array rows."""
        lf_mapping = np.zeros(len(self.transform), np.int32)
        offset = len(self.lengths)
        for symbol in np.flatnonzero(
            np.bincount(self.transform)[:STRING_START]
        ).tolist():
            rows = np.flatnonzero(self.transform == symbol)
            lf_mapping[rows] = np.arange(offset, offset + len(rows))
            offset += len(rows)
        string_ids = rows = np.arange(len(self.lengths))
        for length in range(int(self.lengths.max(initial=0)) + 1):
            yield length, string_ids, rows
            is_longer = self.lengths[string_ids] > length
            string_ids = string_ids[is_longer]
            rows = lf_mapping[rows[is_longer]]


def _read_segment(
    source: pa.NativeFile, size: int, lcp_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(source.read(size), np.uint8)
    return symbols, np.frombuffer(source.read(size * lcp_dtype.itemsize), lcp_dtype)


def _insert_column(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    symbol_counts: np.ndarray,
    batch: _SuffixBatch,
    column: np.ndarray,
) -> _SuffixBatch:
    """Copy all segments with ``batch`` merged in, update ``symbol_counts`` in place, and return the next batch."""
    bounds = np.searchsorted(batch.segment, np.arange(_NUM_SEGMENTS + 1))
    sizes = symbol_counts.sum(axis=1)
    preceding_counts = np.zeros(256, np.int64)
    next_batches = [batch.at(slice(0))]
    for segment in np.flatnonzero(sizes + np.diff(bounds)):
        symbols, lcp = _read_segment(source, sizes[segment], batch.above.dtype)
        rows = slice(bounds[segment], bounds[segment + 1])
        if rows.start < rows.stop:
            inserted = batch.at(rows)
            symbols, lcp, is_new = _merge_segment(symbols, lcp, inserted, column[rows])
            symbol_counts[segment] += np.bincount(column[rows], minlength=256)
            string_ids = inserted.string[np.argsort(column[rows], kind="stable")]
            next_batches.append(
                _extend_suffixes(
                    symbols,
                    lcp,
                    is_new,
                    string_ids,
                    symbol_counts[segment],
                    preceding_counts,
                )
            )
        sink.write(symbols)
        sink.write(lcp[: len(symbols)])
        preceding_counts += symbol_counts[segment]
    extended = batch._make(map(np.concatenate, zip(*next_batches)))
    return extended.at(np.argsort(extended.segment, kind="stable"))


def _merge_segment(
    old_symbols: np.ndarray,
    old_lcp: np.ndarray,
    batch: _SuffixBatch,
    column: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the merged symbols, the merged LCP array (with one trailing padding entry) and a mask of the new rows."""
    size = len(old_symbols) + len(column)
    is_old = np.ones(size, bool)
    is_old[batch.place] = False
    symbols = np.empty(size, np.uint8)
    lcp = np.zeros(size + 1, old_lcp.dtype)
    symbols[is_old], symbols[batch.place] = old_symbols, column
    lcp[:size][is_old] = old_lcp
    lcp[batch.place + 1] = batch.below
    lcp[batch.place] = batch.above
    return symbols, lcp, ~is_old


def _extend_suffixes(
    symbols: np.ndarray,
    lcp: np.ndarray,
    is_new: np.ndarray,
    string_ids: np.ndarray,
    segment_counts: np.ndarray,
    preceding_counts: np.ndarray,
) -> _SuffixBatch:
    """Prepend each new suffix's BWT symbol and compute the position and LCP values of the extended suffix.

    ``string_ids`` must be ordered by that symbol. The position is the number of preceding rows with the same symbol.
    The neighbours derive from the nearest rows with that symbol, so each LCP is 1 plus the minimum LCP over the range
    up to that row. The minimum is 0 if the range crosses a segment boundary.
    """
    symbol_order = np.argsort(symbols, kind="stable")
    offsets = counts_to_offsets(segment_counts)
    new_indices = np.flatnonzero(is_new[symbol_order[: offsets[STRING_START]]])
    symbol = symbols[symbol_order[new_indices]]
    rank = new_indices - offsets[symbol]
    position = preceding_counts[symbol] + rank

    def min_lcp_to_next(indices: np.ndarray) -> np.ndarray:
        # Reverse the ranges so that ``reduceat`` does not also reduce over the gaps between them.
        ranges = symbol_order[indices[::-1, None] + np.arange(2)] + 1
        return np.minimum.reduceat(lcp, ranges.ravel())[::2][::-1]

    lcp_above = (position > 0).astype(lcp.dtype)
    lcp_below = np.ones(len(new_indices), lcp.dtype)
    has_above = rank > 0
    has_below = rank + 1 < segment_counts[symbol]
    lcp_above[has_above] += min_lcp_to_next(new_indices[has_above] - 1)
    lcp_below[has_below] += min_lcp_to_next(new_indices[has_below])
    return _SuffixBatch(
        string_ids[: len(new_indices)], symbol + 1, position, lcp_above, lcp_below
    )
