"""Interpolated Kneser-Ney character models (Chen and Goodman 1998), stored as sorted arrays of hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from homeworth.llm.text import (
    TextBatch,
    counts_to_offsets,
    distinct,
    group_sums,
    hash_ngrams,
)

DISCOUNT = 0.75
# Base probability that the unigram distribution backs off to.
UNIFORM_PROBABILITY = 1 / 65_536

_SPACE = ord(" ")


def _normalize_code_point(code: int) -> int:
    character = chr(code)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


@dataclass(frozen=True)
class CharacterNgrams:
    """Character n-grams of a text batch. ``occurrences[bounds[i]:bounds[i + 1]]`` indexes ``grams`` for text ``i``.

    Texts are normalized to lowercase letters, with one space after each word and space padding before the first.
    """

    grams: np.ndarray
    occurrences: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, order: int) -> CharacterNgrams:
        padded = [f"{' ' * (order - 1)}{text} " for text in texts.strings.to_pylist()]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        unique_codes = np.flatnonzero(np.bincount(codes))
        normalization_table = np.zeros(unique_codes.max(initial=0) + 1, np.uint64)
        normalization_table[unique_codes] = list(
            map(_normalize_code_point, unique_codes.tolist())
        )
        codes = normalization_table[codes]

        is_letter = codes != _SPACE
        text_offsets = counts_to_offsets(list(map(len, padded)))
        is_target = is_letter | np.roll(is_letter, 1)
        keep_mask = is_target.copy()
        keep_mask[text_offsets[:-1, None] + np.arange(order - 1)] = True
        codes = codes[keep_mask]
        starts = np.flatnonzero(is_target[keep_mask][order - 1 :])
        unique_indices, occurrences = distinct(hash_ngrams(codes, order)[starts])
        bounds = counts_to_offsets(group_sums(is_target, text_offsets))
        return cls(
            codes[starts[unique_indices, None] + np.arange(order)], occurrences, bounds
        )

    def tally(self) -> pa.Table:
        """Return a table of each distinct ``gram`` as a string, with its count ``n``."""
        gram_strings = (
            self.grams.astype(np.uint32).view(f"U{self.grams.shape[1]}").ravel()
        )
        return pa.table(
            {
                "gram": pa.array(gram_strings, pa.string()),
                "n": np.bincount(self.occurrences),
            }
        )


@dataclass(frozen=True)
class SortedLookupTable:
    """Key-value arrays sorted by key and queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities per n-gram (``shares``) and backoff weights per context (``leftovers``)."""

    shares: SortedLookupTable
    leftovers: SortedLookupTable

    @classmethod
    def from_counts(
        cls, grams: np.ndarray, counts: np.ndarray, context_totals: np.ndarray
    ) -> CharacterModel:
        """Build a model from n-grams of all lengths."""
        gram_strings = grams.astype(str)
        codes = to_code_points(gram_strings)
        lengths = np.strings.str_len(gram_strings)
        keys, contexts = np.empty((2, len(grams)), np.uint64)
        for length in np.unique(lengths).tolist():
            keys[lengths == length], contexts[lengths == length] = (
                _hash_ngrams_and_contexts(codes[lengths == length, :length])
            )
        probs = (counts - DISCOUNT) / context_totals
        sort_indices = np.argsort(keys)
        contexts, context_indices = np.unique_inverse(contexts)
        return cls(
            SortedLookupTable(keys[sort_indices], probs[sort_indices]),
            SortedLookupTable(contexts, 1 - np.bincount(context_indices, probs)),
        )


def to_code_points(strings: np.ndarray) -> np.ndarray:
    """Convert each string to a row of code points, zero-padded to the length of the longest."""
    return strings.view(np.uint32).reshape(len(strings), -1).astype(np.uint64)


def _hash_ngrams_and_contexts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram and its context (all code points except the last)."""
    length = grams.shape[1]
    contexts = (
        hash_ngrams(grams[:, :-1], length - 1)[:, 0]
        if length > 1
        else np.zeros(len(grams), np.uint64)
    )
    return hash_ngrams(grams, length)[:, 0], contexts


def conditional_probabilities(
    models: Sequence[CharacterModel], grams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last code point given its context, under each model."""
    probs = np.full((len(models), len(grams)), UNIFORM_PROBABILITY)
    for length in range(1, grams.shape[1] + 1):
        (keys, key_indices), (contexts, context_indices) = map(
            np.unique_inverse, _hash_ngrams_and_contexts(grams[:, -length:])
        )
        for row, model in zip(probs, models):
            row[:] = (
                model.shares.get(keys, 0.0)[key_indices]
                + model.leftovers.get(contexts, 1.0)[context_indices] * row
            )
    return probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: TextBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character of each text (rows) under each model (columns), and each text's character count."""
    ngrams = CharacterNgrams.of(texts, order)
    surprisals = -np.log2(conditional_probabilities(models, ngrams.grams))
    bits = np.column_stack(
        [
            group_sums(surprisal[ngrams.occurrences], ngrams.bounds, np.float64)
            for surprisal in surprisals
        ]
    )
    char_counts = np.diff(ngrams.bounds)
    return bits / np.maximum(char_counts, 1)[:, None], char_counts
