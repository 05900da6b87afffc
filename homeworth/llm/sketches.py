"""Shingle sets, bottom-k sketches, and similarity search within batches of a few hundred sets."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from homeworth.llm.text import (
    WHITESPACE_LOWER_TABLE,
    TextBatch,
    counts_to_offsets,
    distinct,
    group_sums,
    hash_ngrams,
    mark_run_starts,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and sketch comparison.

    :param words: the number of words per shingle.
    :param percent: the minimum Jaccard similarity of two shingle sets, as a percentage.
    :param sketch_size: the number of smallest hashes retained per set.
    :param miss_chance: the maximum probability that sketch filtering misses a given similar pair.
    """

    words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100 or self.least_overlap < 1:
            raise ValueError(
                "Shingles need a word, and the sketch must be large enough for the similarity"
            )

    @property
    def least_overlap(self) -> int:
        """The minimum overlap of two similar sets within their union's sketch, derived from the binomial tail."""
        size = self.sketch_size
        match_pct = self.percent
        mismatch_pct = 100 - self.percent
        cdf = accumulate(
            math.comb(size, n) * match_pct**n * mismatch_pct ** (size - n) / 100**size
            for n in range(size)
        )
        return sum(probability <= self.miss_chance for probability in cdf)

    def shingle_sets(self, texts: TextBatch) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text with too few words becomes a single shingle."""
        words = texts.words(WHITESPACE_LOWER_TABLE)
        shingles = hash_ngrams(words.hashes, self.words).view(np.int64)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= self.words:
                sorted_shingles = np.sort(
                    shingles[start : start + count - self.words + 1]
                )
                sets.append(sorted_shingles[mark_run_starts(sorted_shingles)])
            else:
                sets.append(
                    hash_ngrams(
                        words.hashes[start : start + count], max(count, 1)
                    ).view(np.int64)
                )
        return sets

    def estimates(self, sketches: Sequence[np.ndarray]) -> np.ndarray:
        """Estimate pairwise Jaccard similarity as the overlap of two sketches divided by their union sketch's size.

        The union sketch holds the values of both up to the smaller of their maximums (Cohen and Kaplan 2009).
        """
        sketch_ids = np.repeat(
            np.arange(len(sketches)), [len(sketch) for sketch in sketches]
        )
        _, hash_ids = distinct(np.concatenate(sketches))
        is_shared = np.bincount(hash_ids)[hash_ids] > 1
        shared_ids, shared_indices = np.unique_inverse(hash_ids[is_shared])
        inverted_lists = np.zeros((len(shared_ids), len(sketches)), np.float32)
        inverted_lists[shared_indices, sketch_ids[is_shared]] = 1
        overlaps = (inverted_lists.T @ inverted_lists).astype(np.int64)
        np.fill_diagonal(overlaps, np.bincount(sketch_ids))

        cutoffs = [
            sketch[-1] if len(sketch) == self.sketch_size else np.iinfo(np.int64).max
            for sketch in sketches
        ]
        truncated_sizes = np.array(
            [sketch.searchsorted(cutoffs, side="right") for sketch in sketches]
        )
        return overlaps / (truncated_sizes + truncated_sizes.T - overlaps)

    def spanning_links(
        self, sets: Sequence[np.ndarray], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield enough verified edges to connect all similar ``sets``, given the known connected ``components``."""
        estimates = self.estimates([shingles[: self.sketch_size] for shingles in sets])
        candidate_matrix = np.triu(
            estimates >= self.least_overlap / self.sketch_size, 1
        )
        sizes = np.array([len(shingles) for shingles in sets])
        components = components.copy()
        unique_positions, shingle_ids = distinct(np.concatenate(sets))
        encoded_sets = np.split(shingle_ids, counts_to_offsets(sizes)[1:-1])
        in_source = np.zeros(len(unique_positions), bool)
        for source, is_candidate in enumerate(candidate_matrix):
            targets = np.flatnonzero(is_candidate & (components != components[source]))
            if not len(targets):
                continue
            in_source[encoded_sets[source]] = True
            overlaps = group_sums(
                in_source[np.concatenate([encoded_sets[i] for i in targets])],
                counts_to_offsets(sizes[targets]),
            )
            in_source[encoded_sets[source]] = False
            for target in targets[
                100 * overlaps
                >= self.percent * (sizes[source] + sizes[targets] - overlaps)
            ]:
                if components[target] != components[source]:
                    components[components == components[target]] = components[source]
                    yield source, target
