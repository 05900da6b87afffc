"""Unigram model with additive smoothing, used as the baseline for language model scores."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from homeworth.llm.events import Events, count_events
from homeworth.llm.text import WHITESPACE_LOWER_TABLE, TextBatch
from homeworth.operators.joins import join_lookup
from homeworth.sources.scratch import lean_scratch, stage

_END_TOKEN = 0


@dataclass(frozen=True)
class WordModel:
    """An ``EventModel`` holding the ``counts`` of ``n_distinct`` distinct tokens out of ``n_tokens`` in total.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. ``smoothing`` is added to
    every count, including that of a single out-of-vocabulary token. Words are identified by a 64-bit hash of all
    their bytes.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.1) -> WordModel:
        """Count the tokens in ``text``. Null text yields only the end token; empty input gives an empty vocabulary."""
        with lean_scratch():
            counts = stage(count_events(docs, _tokenize), total=F.sum("n"))
        return cls(counts.table, counts.measures["total"] or 0, counts.rows, smoothing)

    @property
    def events_of(self) -> Callable[[TextBatch], Events]:
        return _tokenize

    def price(self, events: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            events, self.counts, ["key"], "left", size=self.n_distinct
        )
        prob = (coalesce("n", lit(0)) + self.smoothing) / (
            self.n_tokens + self.smoothing * (self.n_distinct + 1)
        )
        return joined_df.withColumns(
            {"log10_p": log10(prob), "known": col("n").isNotNull()}
        ).drop("n")


def _tokenize(texts: TextBatch) -> Events:
    words = texts.words(WHITESPACE_LOWER_TABLE)
    return np.insert(
        words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(texts) + 1)
