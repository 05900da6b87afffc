"""Vectorized NumPy helpers for tokenizing and hashing text in batches of about a megabyte."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

# Working memory is a small multiple of this, or of the longest text if that is larger.
_BATCH_BYTES = 1 << 20
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


# Byte translation tables for tokenization: each maps separators to spaces and optionally lowercases A-Z.
WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode(), lower=False)
WHITESPACE_LOWER_TABLE = _build_translation_table(
    string.whitespace.encode(), lower=True
)
ALPHANUMERIC_LOWER_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with strong avalanche properties."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group position of each element, for consecutive groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty groups sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one position for each distinct value, and each element's index into those positions, without sorting."""
    encoded = pa.array(values).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_positions = np.empty(len(encoded.dictionary), np.intp)
    unique_positions[inverse] = np.arange(len(values))
    return unique_positions, inverse


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a uint64."""
    return sliding_uint64_view(data)[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    hashes = mix64(leading_bytes(data, starts, lengths)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span_ids, block_indices = enumerate_groups(block_counts)
    byte_offsets = 8 * (block_indices + 1)
    tail_blocks = leading_bytes(
        data,
        starts[long_spans][span_ids] + byte_offsets,
        lengths[long_spans][span_ids] - byte_offsets,
    )
    hashes[long_spans] += group_sums(
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64)),
        counts_to_offsets(block_counts),
        np.uint64,
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each window of ``length`` consecutive hashes along the last axis."""
    num_ngrams = max(hashes.shape[-1] - length + 1, 0)
    ngram_hashes = hashes[..., :num_ngrams] + np.uint64(length)
    for shift in range(1, length):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[..., shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def run_positions(self, length: int) -> np.ndarray:
        """Return the start positions of all n-grams of ``length`` words that do not cross a text boundary."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)


@dataclass(frozen=True)
class TextBatch:
    """A batch of non-null texts."""

    strings: pa.Array

    def __len__(self) -> int:
        return len(self.strings)

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return the texts as one space-delimited UTF-8 buffer, padded for eight-byte reads, and their offsets."""
        encoded = self.strings.cast(pa.large_binary()).to_pylist()
        return b" ".join([*encoded, b" " * 8]), counts_to_offsets(
            pc.binary_length(self.strings).to_numpy() + 1
        )

    def words(self, translation_table: bytes) -> WordBatch:
        buffer, text_offsets = self.joined()
        data = np.frombuffer(buffer.translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        word_offsets = np.searchsorted(starts, text_offsets)
        text_ids = np.repeat(np.arange(len(self)), np.diff(word_offsets))
        return WordBatch(
            data,
            starts,
            lengths,
            hash_spans(data, starts, lengths),
            text_ids,
            word_offsets,
        )


def iter_text_batches(strings: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Yield ``(row slice, batch)`` pairs of about a megabyte of whole texts each. Nulls become empty strings."""
    offsets = counts_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    batch_starts = np.flatnonzero(
        mark_run_starts(offsets // _BATCH_BYTES)
    ).tolist() or [0]
    for rows in map(slice, batch_starts, [*batch_starts[1:], len(strings)]):
        yield rows, TextBatch(strings[rows].fill_null(""))


def make_text_udf(
    kernel: Callable[[TextBatch], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to a text column in batches of whole texts."""

    def apply(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts) for _, texts in iter_text_batches(strings)]
        )

    return arrow_udf(apply, return_type)
