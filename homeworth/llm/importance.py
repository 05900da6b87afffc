"""Selection of documents that resemble a target corpus by importance resampling (Xie, Santurkar, Ma and Liang 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one for the target and one for the raw corpus.
A document's importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, log

from homeworth.llm.rows import packed, uniform, unpack_row
from homeworth.llm.text import (
    WHITESPACE_TABLE,
    TextBatch,
    hash_ngrams,
    iter_text_batches,
    make_text_udf,
)
from homeworth.operators.ranking import number_rows
from homeworth.sources.scratch import stage

_NGRAM_SIZES = (1, 2)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        buckets: int = 1 << 16,
        smoothing: float = 30.0,
    ) -> ImportanceModel:
        """Fit the model on the n-gram counts of ``text`` in both DataFrames. Case and punctuation are preserved.

        The raw counts are scaled to the size of the target, and ``smoothing`` is added to every bucket of both. As a
        result, a rare word missing from the target is barely penalised, and an empty target gives uniform weights.
        """
        raw_counts = _collect_bucket_counts(raw, buckets)
        target_counts = _collect_bucket_counts(target, buckets)
        # Leave-one-out: the raw counts include the occurrence being scored, which would lower its own text's weight.
        expected_counts = (
            np.maximum(raw_counts - 1, 0)
            * target_counts.sum()
            / max(raw_counts.sum(), 1)
        )
        return cls(np.log((target_counts + smoothing) / (expected_counts + smoothing)))

    def log_weight(self, text: Column | str = "text") -> Column:
        """Return the log importance weight of the full text, or null if it has no words.

        A task must fit its longest text in memory, along with one hash per unigram and bigram.
        """
        return make_text_udf(
            partial(_compute_log_weights, log_ratios=self.log_ratios), "double"
        )(text)


def gumbel_top_k(
    docs: DataFrame, log_weight: Column, share: float, seed: int = 0
) -> DataFrame:
    """Add the columns ``log_weight``, ``draw`` (the 1-based rank in sampling order) and ``selected``.

    Exactly the fraction ``share`` of the rows is selected, rounded to the nearest row. The noise is a hash of the seed,
    ``doc_id`` and weight, so the result is deterministic. Duplicate rows are drawn consecutively, and rows with a null
    weight come last, in random order. Empty input gives empty output. Existing columns with these names are replaced.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    weighted = stage(packed(docs, log_weight=log_weight))
    noise = -log(-log(uniform(lit(seed), "row.doc_id", "log_weight")))
    perturbed = weighted.table.withColumns(
        {"key": col("log_weight") + noise, "noise": noise}
    )
    ranked = number_rows(perturbed, [desc_nulls_last("key"), "noise"], "draw")
    weighted.discard()
    flagged = ranked.withColumn("selected", col("draw") <= round(share * weighted.rows))
    return unpack_row(flagged, "log_weight", "draw", "selected")


def resample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Sample the fraction ``share`` of ``docs`` to resemble ``target``, adding ``log_weight`` and ``draw``."""
    ranked = gumbel_top_k(
        docs, ImportanceModel.fit(target, docs).log_weight(), share, seed
    )
    return ranked.filter("selected").drop("selected")


def _extract_hashed_features(
    texts: TextBatch, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram."""
    words = texts.words(WHITESPACE_TABLE)
    starts = {length: words.run_positions(length) for length in _NGRAM_SIZES}
    hashes = np.concatenate(
        [
            hash_ngrams(words.hashes, length)[positions]
            for length, positions in starts.items()
        ]
    )
    return np.concatenate([words.owners[positions] for positions in starts.values()]), (
        (hashes >> 32) * buckets >> 32
    ).view(np.int64)


def _compute_log_weights(texts: TextBatch, log_ratios: np.ndarray) -> pa.Array:
    text_indices, buckets = _extract_hashed_features(texts, len(log_ratios))
    log_weights = np.bincount(text_indices, log_ratios[buckets], len(texts))
    return pa.array(
        log_weights,
        pa.float64(),
        mask=np.bincount(text_indices, minlength=len(texts)) == 0,
    )


def _count_partition_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            counts += np.bincount(
                _extract_hashed_features(texts, buckets)[1], minlength=buckets
            )
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _collect_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_partition_buckets, buckets=buckets), "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)
