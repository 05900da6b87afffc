"""Filter low-quality documents by text statistics: two fixed rules, then an isolation forest calibrated on labels."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, xxhash64

from homeworth.llm.isolation import IsolationForest
from homeworth.llm.rows import get_consistent_labels, document_key, drop_rejected
from homeworth.llm.text import (
    WHITESPACE_TABLE,
    TextBatch,
    to_struct_array,
    distinct,
    group_sums,
    hash_ngrams,
    make_text_udf,
)
from homeworth.operators.joins import join_lookup
from homeworth.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
UNCALIBRATED_THRESHOLD = 0.6

_REPEAT_NGRAM_SIZE = 3
_SHORT_WORD_BYTES = 3
_SCORE_STEPS = 1000
# Maps each statistic to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_punctuation": string.punctuation,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
# Features are ratios (numerator, denominator, lower bound), so length alone never makes a document an outlier. Ratios
# are clipped to their lower bound because good pages also repeat a heading or a footer.
_RATIO_FEATURES = (
    ("n_words", "word_chars", 0.0),
    ("n_short_words", "n_words", 0.0),
    ("n_symbols", "n_words", 0.0),
    ("n_capitals", "word_chars", 0.0),
    ("n_punctuation", "word_chars", 0.0),
    ("n_repeat_words", "n_words", 0.2),
    ("n_dup_lines", "n_lines", 0.3),
)


def compute_rule_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` computed over the full text. All fields are 0 for null input.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and a
    line is a duplicate if it equals an earlier one. A word is repeated if it belongs to a word trigram that occurs
    more than once in the text.
    """
    return make_text_udf(
        _compute_text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)


def fails_fixed_rules(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive."""
    word_count = statistics["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score threshold at or above which documents are rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        trees: int = 200,
        tree_rows: int = 64,
        seed: int = 0,
    ) -> QualityRules:
        """Fit on ``stats_df(doc_id, statistics)`` and ``labels(doc_id, quality)``, where 0 means low quality.

        Each tree is trained on ``tree_rows`` documents sampled from those that pass the fixed rules. Small samples
        prevent masking, where a common type of low-quality text forms a cluster and no longer looks anomalous. The
        threshold minimizes misclassifications over all labelled documents that pass. It falls back to
        ``UNCALIBRATED_THRESHOLD`` unless both classes are present.
        """
        passing_df = stats_df.filter(~fails_fixed_rules(col("statistics")))
        sample_key = xxhash64(lit(seed), "doc_id", "statistics")
        sample = (
            passing_df.orderBy(sample_key)
            .limit(trees * tree_rows)
            .toArrow()["statistics"]
            .combine_chunks()
        )
        forest = IsolationForest.grow(
            _compute_ratio_features(sample), trees, tree_rows, seed
        )

        labelled_df = join_lookup(
            passing_df, get_consistent_labels(labels, "quality"), ["doc_id"]
        )
        score_bin = floor(_anomaly_score(forest, col("statistics")) * _SCORE_STEPS)
        histograms = np.zeros((2, _SCORE_STEPS + 1), np.int64)
        for label, bin_idx, count in (
            labelled_df.groupBy("label", score_bin).count().collect()
        ):
            histograms[label, bin_idx] = count
        return cls(forest, _find_best_threshold(*histograms))

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` and ``kept`` to a DataFrame with a ``statistics`` column."""
        statistics = col("statistics")
        scored_df = stats_df.withColumns(
            {
                "base_failed": fails_fixed_rules(statistics),
                "anomaly": _anomaly_score(self.forest, statistics),
            }
        )
        return scored_df.withColumn(
            "kept", ~col("base_failed") & (col("anomaly") < self.threshold)
        )


def assess_quality(docs: DataFrame, labels: DataFrame, **fit_params: int) -> DataFrame:
    """Return ``doc_id``, ``identity``, ``statistics``, ``base_failed``, ``anomaly`` and ``kept`` for each input row.

    The result depends only on the text, so duplicate rows get the same result and a null id just means the row is
    unlabelled. Null and empty texts fail the fixed rules, and empty input produces empty output. Each task must fit
    its longest text in memory, plus one hash per word. Other columns are ignored. ``fit_params`` are passed to
    ``QualityRules.fit``.
    """
    stats_df = materialize(
        docs.select(
            "doc_id",
            document_key(),
            compute_rule_statistics("text").alias("statistics"),
        )
    )
    return QualityRules.fit(stats_df, labels, **fit_params).judge(stats_df)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **fit_params: int
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with their columns unchanged."""
    return drop_rejected(
        docs, assess_quality(docs, labels, **fit_params).filter("NOT kept")
    )


def _compute_text_statistics(texts: TextBatch) -> pa.Array:
    words = texts.words(WHITESPACE_TABLE)
    starts = words.run_positions(_REPEAT_NGRAM_SIZE)
    _, ngram_ids = distinct(
        hash_ngrams(words.hashes, _REPEAT_NGRAM_SIZE)[starts]
        + words.owners[starts].astype(np.uint64)
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True

    byte_counts, line_counts, unique_line_counts = np.zeros(
        (len(texts), 256), np.int64
    ), *np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.strings.cast(pa.large_binary()).to_pylist()):
        byte_counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        nonblank_lines = [
            line for line in text.split(b"\n") if line and not line.isspace()
        ]
        line_counts[row], unique_line_counts[row] = len(nonblank_lines), len(
            set(nonblank_lines)
        )

    def count_characters(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    return to_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts.strings).to_numpy()
        - count_characters(string.whitespace),
        n_short_words=group_sums(words.lengths <= _SHORT_WORD_BYTES, words.bounds),
        n_repeat_words=group_sums(is_repeated, words.bounds),
        n_lines=line_counts,
        n_dup_lines=line_counts - unique_line_counts,
        **{
            name: count_characters(characters)
            for name, characters in _CHARACTER_CLASSES.items()
        },
    )


def _compute_ratio_features(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    ratios = [
        np.maximum(counts[num] / np.maximum(counts[denom], 1), lower_bound)
        for num, denom, lower_bound in _RATIO_FEATURES
    ]
    return np.column_stack(ratios)


def _anomaly_score(forest: IsolationForest, statistics: Column) -> Column:
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(forest.score(_compute_ratio_features(rows)))

    return arrow_udf(score, "double")(statistics)


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the threshold with the fewest errors, given each class's score histogram. Ties resolve to the median."""
    if not (bad_counts.any() and good_counts.any()):
        return UNCALIBRATED_THRESHOLD
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_STEPS
