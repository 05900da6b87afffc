"""Sequential pure-Python reference implementations of the reports, used to verify the distributed versions."""

from __future__ import annotations

import math
import string
import struct
import unicodedata
from collections import Counter
from functools import cache
from itertools import chain, cycle

import numpy as np
import pandas as pd
from xxhash import xxh64_intdigest

from homeworth.llm.isolation import expected_path_length
from homeworth.llm.kneser_ney import DISCOUNT, UNIFORM_PROBABILITY
from homeworth.llm.text import WHITESPACE_TABLE, hash_ngrams
from tests.llm.support import spaced_words, make_texts
from tests.llm.test_quality_rules import reference_rule_counts

DEFAULT_SEED = struct.pack("<i", 0)


def spark_hash(*values: bytes | str | int | float) -> int:
    """Reproduce Spark's ``xxhash64``, in which each value's hash seeds the next. Integers are hashed as longs."""
    state = 42
    for value in values:
        if isinstance(value, (int, float)):
            value = struct.pack("<q" if isinstance(value, int) else "<d", value)
        state = xxh64_intdigest(
            value.encode() if isinstance(value, str) else value, state
        )
    return state - (state >> 63 << 64)


def uniform(*values: bytes | str | int | float) -> float:
    return ((spark_hash(*values) % 2**64 >> 12) + 0.5) / 2**52


def count_char_ngrams(text: str, order: int = 4) -> Counter[str]:
    letters = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    padded = " " * (order - 1) + "".join(f"{word} " for word in letters.split())
    return Counter(padded[i : i + order] for i in range(len(padded) - order + 1))


class KneserNey:
    def __init__(self, texts: list[str]):
        self.counts, self.totals, self.kinds, level_counts = (
            Counter(),
            Counter(),
            Counter(),
            Counter(),
        )
        for text in texts:
            level_counts.update(count_char_ngrams(text))
        while "" not in level_counts:
            self.counts.update(level_counts)
            level_counts = Counter(ngram[1:] for ngram in level_counts)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kinds[ngram[:-1]] += 1

    def probability(self, ngram: str) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else UNIFORM_PROBABILITY
        )
        context = ngram[:-1]
        if context not in self.totals:
            return backoff_prob
        return (
            max(self.counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * self.kinds[context] * backoff_prob
        ) / self.totals[context]


def languages(docs: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Compute ``lang_pred``, ``bits_per_char``, ``score`` and ``rejected``. Every text must contain a letter."""
    models, calibration_texts = {}, {}
    for language, texts in train.groupby("lang").text:
        is_holdout = texts.map(uniform) < 0.1
        is_holdout &= min(is_holdout.sum(), (~is_holdout).sum()) >= 10
        models[language], calibration_texts[language] = (
            KneserNey(list(texts[~is_holdout])),
            texts[is_holdout],
        )

    @cache
    def compute_surprisals(ngram: str) -> list[float]:
        return [-math.log2(model.probability(ngram)) for model in models.values()]

    def classify(text: str) -> tuple[str, float, float]:
        ngrams = count_char_ngrams(text)
        bits = np.array(list(ngrams.values())) @ np.array(
            list(map(compute_surprisals, ngrams))
        )
        return (
            list(models)[bits.argmin()],
            bits.min() / ngrams.total(),
            1 / (2 ** ((bits.min() - bits) / 4)).sum(),
        )

    def compute_threshold(language: str) -> float:
        predictions = map(classify, calibration_texts[language])
        rounded_bits = [
            math.ceil(1000 * bits) / 1000
            for predicted, bits, _ in predictions
            if predicted == language
        ]
        return np.quantile(rounded_bits, 0.99) if rounded_bits else math.inf

    result = pd.DataFrame(
        map(classify, docs.text), docs.index, ["lang_pred", "bits_per_char", "score"]
    )
    return result.assign(
        rejected=result.bits_per_char
        > result.lang_pred.map({lang: compute_threshold(lang) for lang in models})
    )


def importance_weights(docs: pd.DataFrame) -> list[float]:
    """Return each text's log-likelihood ratio between the target (good texts) and raw (all texts) models.

    Only the hashing is shared with the library implementation.
    """

    def hash_features(text: str) -> list[int]:
        word_hashes = make_texts([text]).words(WHITESPACE_TABLE).hashes
        return [
            ngram_hash >> 48
            for length in (1, 2)
            for ngram_hash in hash_ngrams(word_hashes, length).tolist()
        ]

    features = docs.text.map(hash_features)
    raw_counts = Counter(chain(*features))
    target_counts = Counter(chain(*features[docs.quality == 1]))
    scale = target_counts.total() / raw_counts.total()
    return [
        sum(
            math.log(
                (target_counts[bucket] + 30) / ((raw_counts[bucket] - 1) * scale + 30)
            )
            for bucket in buckets
        )
        for buckets in features
    ]


def rank_by_gumbel(log_weights: dict[int, float]) -> list[int]:
    def gumbel_key(doc_id: int) -> float:
        return log_weights[doc_id] - math.log(
            -math.log(uniform(DEFAULT_SEED, doc_id, log_weights[doc_id]))
        )

    return sorted(log_weights, key=gumbel_key, reverse=True)


def compute_mix_targets(
    sizes: dict[str, int], weights: dict[str, int]
) -> dict[str, float]:
    """Allocate 150% of the total size by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if weight * rate > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= newly_capped


def compute_mixture(docs: pd.DataFrame) -> dict[int, tuple[float, list[float]]]:
    """Map each document to its source's target and its schedule positions, interpolated from cumulative demand."""
    sized_docs = docs.assign(words=docs.text.map(spaced_words).map(len))
    progress_grid = np.linspace(0, 1, 10_001)
    schedule = {}
    sizes = sized_docs.groupby("source").words.sum().to_dict()
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    for source, target in compute_mix_targets(sizes, weights).items():
        demand = (
            target
            * (progress_grid + (weights[source] - 1) * progress_grid**2)
            / weights[source]
        )
        source_docs, offset = sized_docs[sized_docs.source == source], 0
        for doc_id, n_words in sorted(
            zip(source_docs.doc_id, source_docs.words),
            key=lambda row: spark_hash(DEFAULT_SEED, *row),
        ):
            midpoints = [
                epoch * sizes[source] + offset + n_words / 2 for epoch in range(2)
            ]
            schedule[doc_id] = target, [
                np.interp(midpoint, demand, progress_grid)
                for midpoint in midpoints
                if n_words and midpoint < target
            ]
            offset += n_words
    return schedule


def compute_shard_order(docs: pd.DataFrame) -> list[int]:
    return [
        doc_id for _, doc_id in sorted(zip(map(spark_hash, docs.text), docs.doc_id))
    ]


def _rule_counts(text: str) -> tuple[int, ...]:
    words, characters, symbols, repeated_lines, repeated_words = reference_rule_counts(
        text
    )
    short_words = sum(len(word.encode()) <= 3 for word in spaced_words(text))
    lines = sum(bool(spaced_words(line)) for line in text.split("\n"))
    uppercase, punctuation = (
        sum(map(text.count, charset))
        for charset in (string.ascii_uppercase, string.punctuation)
    )
    return (
        words,
        characters,
        short_words,
        repeated_words,
        lines,
        repeated_lines,
        symbols,
        uppercase,
        punctuation,
    )


def _rule_ratios(counts: tuple[int, ...]) -> list[float]:
    (
        words,
        characters,
        short_words,
        repeated_words,
        lines,
        repeated_lines,
        symbols,
        uppercase,
        punctuation,
    ) = counts
    pairs = [
        (words, characters),
        (short_words, words),
        (symbols, words),
        (uppercase, characters),
        (punctuation, characters),
    ]
    repetition_ratios = [
        max(repeated_words / max(words, 1), 0.2),
        max(repeated_lines / max(lines, 1), 0.3),
    ]
    return [
        numerator / max(denominator, 1) for numerator, denominator in pairs
    ] + repetition_ratios


def _build_isolation_tree(
    points: np.ndarray, rng: np.random.Generator, depth: int = 0
) -> tuple | float:
    if depth == 6 or len(np.unique(points, axis=0)) <= 1:
        return depth + expected_path_length(len(points))
    ranges = np.ptp(points, axis=0)
    feature = rng.choice(len(ranges), p=ranges / ranges.sum())
    split_value = rng.uniform(points[:, feature].min(), points[:, feature].max())
    is_above = points[:, feature] > split_value
    return (
        feature,
        split_value,
        *[
            _build_isolation_tree(points[mask], rng, depth + 1)
            for mask in (is_above, ~is_above)
        ],
    )


def _path_length(tree: tuple | float, point: list[float]) -> float:
    while isinstance(tree, tuple):
        feature, split_value, above, below = tree
        tree = above if point[feature] > split_value else below
    return tree


def quality(docs: pd.DataFrame) -> pd.DataFrame:
    """Compute ``anomaly`` from 200 isolation trees of 64 documents each, and ``kept`` by a threshold grid search."""
    counts = docs.text.map(_rule_counts)
    rng = np.random.default_rng(0)
    points = list(map(_rule_ratios, counts))
    passes_rules = np.array(
        [
            words >= 50 and 2 * repeated_words <= words
            for words, _, _, repeated_words, *_ in counts
        ]
    )
    sort_keys = np.array(
        [
            spark_hash(DEFAULT_SEED, doc_id, *doc_counts)
            for doc_id, doc_counts in zip(docs.doc_id, counts)
        ]
    )
    train_points = np.array(points)[passes_rules][sort_keys[passes_rules].argsort()]
    trees = [
        _build_isolation_tree(
            train_points[rng.choice(len(train_points), 64, replace=False)], rng
        )
        for _ in range(200)
    ]
    path_lengths = np.array(
        [[_path_length(tree, point) for tree in trees] for point in points]
    )
    anomaly = 2 ** (-path_lengths.mean(axis=1) / expected_path_length(64))

    good_scores, bad_scores = (
        anomaly[passes_rules & (docs.quality == label)] for label in (1, 0)
    )
    errors = {
        threshold: (good_scores >= threshold).sum() + (bad_scores < threshold).sum()
        for threshold in np.arange(1, 1002) / 1000
    }
    best_thresholds = [
        threshold
        for threshold, count in errors.items()
        if count == min(errors.values())
    ]
    return pd.DataFrame(
        {
            "anomaly": anomaly,
            "kept": passes_rules
            & (anomaly < best_thresholds[len(best_thresholds) // 2]),
        },
        docs.index,
    )
