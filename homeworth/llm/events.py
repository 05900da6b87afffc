"""Counting and scoring of text events, such as words or bytes in context, for models of any size.

An event is a 64-bit key. A model stays distributed in Spark and scores a table of keys through joins. Joining every
event would shuffle many times the size of the corpus, so the log probabilities of the most frequent events are also
broadcast. Only the remaining events are joined; they are few and spread over many keys, which avoids skew. Both paths
give the same log probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, floor, log2, struct

from homeworth.functions.columns import as_column
from homeworth.llm.rows import stage_with_row_ids, unpack_row
from homeworth.llm.text import (
    TextBatch,
    to_list_array,
    to_struct_array,
    distinct,
    group_sums,
    iter_text_batches,
    make_text_udf,
)
from homeworth.session import map_concurrently
from homeworth.sources.scratch import lean_scratch, materialize

# The event keys of a batch of texts, and the offsets that delimit each text's keys.
Events = tuple[np.ndarray, np.ndarray]

_KEYS_IN_MEMORY = 1 << 20
_PARTIAL_SCORE_SCHEMA = "n_events long, n_known long, log10_p double, rare array<long>"


class EventModel(Protocol):
    """A model in which the probability of a text is the product of its event probabilities."""

    @property
    def events_of(self) -> Callable[[TextBatch], Events]:
        """The function that extracts events on the executors."""

    @property
    def counts(self) -> DataFrame:
        """The count ``n`` of each event ``key`` in the training texts."""

    def price(self, events: DataFrame) -> DataFrame:
        """Add the ``log10_p`` of each row's ``key``, and a ``known`` flag for keys seen in training."""


def count_events(
    docs: DataFrame, events_of: Callable[[TextBatch], Events]
) -> DataFrame:
    """Return the count ``n`` of each event ``key``, pre-aggregating within partitions to avoid hot keys."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_partition_events, events_of), "key long, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    common_events: int = 1_000_000,
    **models: EventModel,
) -> DataFrame:
    """Return the ``keep`` columns plus a struct of ``n_events``, ``n_known`` and ``log10_p`` for each named model.

    All models are applied in a single pass over the full texts. Null text is treated as empty, duplicate rows and rows
    without an id are scored normally, and empty input gives empty output. A ``keep`` column with the same name as a
    model is overwritten. A task needs about 50 bytes of memory per byte of its longest text.

    :param common_events: maximum number of log probabilities to broadcast per model, at 16 bytes each. Does not affect
        results.
    """
    spark = docs.sparkSession

    def broadcast_common_scores(model: EventModel) -> Broadcast:
        top_keys = materialize(_commonest(model.counts, common_events))
        key_scores = (
            model.price(top_keys).select("key", "log10_p").toArrow().sort_by("key")
        )
        return spark.sparkContext.broadcast(
            [column.to_numpy() for column in key_scores.columns]
        )

    def score_rare_events(name: str) -> DataFrame:
        event_scores = models[name].price(
            partially_scored.select("serial", explode(f"{name}.rare").alias("key"))
        )
        totals = struct(
            count_if("known").alias("n_known"), F.sum("log10_p").alias("log10_p")
        )
        return materialize(event_scores.groupBy("serial").agg(totals.alias("rest")))

    with lean_scratch():
        score_columns = [
            make_text_udf(
                partial(_score_common_events, model.events_of, common_scores),
                _PARTIAL_SCORE_SCHEMA,
            )("text").alias(name)
            for (name, model), common_scores in zip(
                models.items(),
                map_concurrently(spark, broadcast_common_scores, models.values()),
            )
        ]
        scored = partially_scored = stage_with_row_ids(
            docs.select(struct(*map(as_column, keep)).alias("row"), *score_columns)
        ).table
        for name, rare_scores in zip(
            models, map_concurrently(spark, score_rare_events, models)
        ):
            sums = [
                f"{name}.{field} + coalesce(rest.{field}, 0) AS {field}"
                for field in ("n_known", "log10_p")
            ]
            total_score = expr(
                f"struct({name}.n_events AS n_events, {', '.join(sums)})"
            )
            scored = (
                scored.join(rare_scores, "serial", "left")
                .withColumn(name, total_score)
                .drop("rest")
            )
    return unpack_row(scored, *models)


def _commonest(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent keys, using a histogram of counts to avoid a single-task sort."""
    count_bin = floor(8 * log2("n"))
    num_keys = 0
    for bin_index, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (num_keys := num_keys + bin_size) > limit:
            return counts.filter(count_bin > bin_index).select("key")
    return counts.select("key")


def _count_partition_events(
    events_of: Callable[[TextBatch], Events], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = counts = empty = np.empty(0, np.int64)
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            batch_keys, batch_counts = np.unique_counts(events_of(texts)[0])
            positions, exists = _search_sorted(keys, batch_keys)
            counts[positions[exists]] += batch_counts[exists]
            keys = np.insert(keys, positions[~exists], batch_keys[~exists])
            counts = np.insert(counts, positions[~exists], batch_counts[~exists])
            if len(keys) > _KEYS_IN_MEMORY:
                yield pa.record_batch({"key": keys, "n": counts})
                keys = counts = empty
    yield pa.record_batch({"key": keys, "n": counts})


def _search_sorted(
    ascending: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion index of each query key in ``ascending``, and a mask of the keys already present."""
    positions = np.searchsorted(ascending, query_keys)
    return positions, (
        ascending.take(positions, mode="clip") == query_keys
        if len(ascending)
        else np.zeros(len(query_keys), bool)
    )


def _score_common_events(
    events_of: Callable[[TextBatch], Events], common: Broadcast, texts: TextBatch
) -> pa.Array:
    """Return each text's partial score over the broadcast events, along with the keys of its remaining events."""
    (common_keys, common_scores), (keys, offsets) = common.value, events_of(texts)
    unique_indices, inverse = distinct(keys)
    order = np.argsort(keys[unique_indices])
    positions, is_common = _search_sorted(common_keys, keys[unique_indices[order]])
    log10_p = np.full(len(order), np.nan)
    log10_p[order[is_common]] = common_scores[positions[is_common]]

    event_scores = log10_p[inverse]
    rare_indices = np.flatnonzero(np.isnan(event_scores))
    event_scores[rare_indices] = 0
    n_events = np.diff(offsets)
    n_rare = np.diff(np.searchsorted(rare_indices, offsets))
    total = group_sums(event_scores, offsets, np.float64)
    return to_struct_array(
        n_events=n_events,
        n_known=n_events - n_rare,
        log10_p=total,
        rare=to_list_array(keys[rare_indices], n_rare),
    )
