"""A pretrained byte-level language model using prediction by partial matching (Cleary and Witten 1984; Moffat 1990).

Each byte is coded in its longest context seen in training. If it never followed that context, an escape is coded and
the model backs off to the next shorter context, excluding the bytes seen in the longer one. Below the empty context,
it falls back to a uniform distribution over the remaining bytes.

The context trie is stored, unpruned, as a Spark table. A node's parent is its context without the oldest byte. Counts
use update exclusion: a byte is counted in a shorter context only when it was new to the longer one. Its count there is
therefore the number of children that contain it, regardless of document order. No node has more than 256 children or
bytes, so no step of building the trie has a hot key.

Each n-gram (a context and the following byte) is packed into one integer, with the oldest byte least significant.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    log10,
    shiftright,
    sort_array,
    struct,
    when,
)

from homeworth.llm.events import Events, count_events
from homeworth.llm.text import TextBatch, counts_to_offsets, sliding_uint64_view
from homeworth.operators.joins import join_lookup, union_by_name
from homeworth.sources.scratch import StagedTable, lean_scratch, stage

MAX_ORDER = 6
# Escape estimation methods: (discount per byte count, base escape weight, escape weight per distinct byte).
ESCAPE_METHODS = {"A": (0.0, 1.0, 0.0), "C": (0.0, 0.0, 1.0), "D": (0.5, 0.0, 0.5)}

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text symbol.
_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256
# Limit broadcast size: scoring runs several joins, and their broadcasts would accumulate in executor memory.
_join = partial(join_lookup, max_bytes=8 << 20)


@dataclass(frozen=True)
class PartialMatchModel:
    """An ``EventModel`` holding a trained PPM trie and its highest-order n-gram counts (``grams``).

    Each row of ``nodes`` has a ``depth``, a ``context``, and the ``symbols`` that followed it with their ``counts`` and
    ``total``. ``in_parent`` is the sum of those symbols' counts in the parent node, which is excluded after an escape.
    """

    grams: StagedTable
    nodes: StagedTable
    order: int
    escape: str
    lower: bool

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 5, escape: str = "D", lower: bool = False
    ) -> PartialMatchModel:
        """Train on every byte of each ``text`` plus an end-of-text symbol. Nulls are empty texts; duplicates count too.

        Empty input produces a uniform distribution over bytes.

        :param order: maximum context length, in bytes.
        :param lower: whether to lowercase A-Z before training and scoring.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(
                f"The order lies between 0 and {MAX_ORDER}, not at {order}"
            )
        if escape not in ESCAPE_METHODS:
            raise ValueError(
                f"Unknown escape method {escape!r}; choose from {list(ESCAPE_METHODS)}"
            )
        with lean_scratch():
            grams = stage(count_events(docs, partial(_extract_ngrams, order, lower)))
            return cls(
                grams, stage(_build_trie(grams.table, order)), order, escape, lower
            )

    @property
    def events_of(self) -> Callable[[TextBatch], Events]:
        return partial(_extract_ngrams, self.order, self.lower)

    @property
    def counts(self) -> DataFrame:
        return self.grams.table

    def price(self, events: DataFrame) -> DataFrame:
        """Add ``log10_p``. Seen n-grams need only their deepest node; each distinct unseen one backs off from there."""
        node_stats_df = self._visit(events.withColumn("depth", lit(self.order)))
        log_prob = log10(self._chance(col("n"), col("total"), col("variety")))
        scored_df = node_stats_df.select(
            *events.columns, when(col("n") > 0, log_prob).alias("log10_p")
        )
        staged_scores = stage(
            scored_df.withColumn("known", col("log10_p").isNotNull()),
            known=count("log10_p"),
        )
        seen_df = staged_scores.table.filter("known")
        unseen_df = staged_scores.table.filter("NOT known").drop("log10_p")
        if staged_scores.measures["known"] == staged_scores.rows:
            return seen_df
        return seen_df.unionByName(
            _join(unseen_df, self._walk(unseen_df.select("key")), ["key"])
        )

    def _visit(self, grams_df: DataFrame) -> DataFrame:
        """Left-join the statistics of the trie node at each n-gram's ``depth``; ``n`` is the count of its last byte."""
        context_expr = f"shiftright(key & {(1 << 8 * self.order) - 1}L, 8 * ({self.order} - depth))"
        with_context_df = grams_df.withColumn("context", expr(context_expr))
        joined_df = _join(
            with_context_df,
            self.nodes.table,
            ["depth", "context"],
            "left",
            size=self.nodes.rows,
        )
        position_expr = (
            f"int(array_position(symbols, int(shiftright(key, {8 * self.order}))))"
        )
        stat_exprs = (
            f"get(counts, {position_expr} - 1) AS n",
            "total",
            "array_size(symbols) AS variety",
            "in_parent",
        )
        return joined_df.selectExpr(*grams_df.columns, *stat_exprs)

    def _chance(self, n: Column, total: Column, num_symbols: Column) -> Column:
        """Return the probability of a byte with count ``n``, or of an escape if ``n`` is null, after exclusions."""
        discount, base_weight, weight_per_symbol = ESCAPE_METHODS[self.escape]
        escape_weight = base_weight + weight_per_symbol * num_symbols
        prob = coalesce(n - discount, escape_weight) / (
            total - discount * num_symbols + escape_weight
        )
        return when(num_symbols > 0, prob).otherwise(1)

    def _walk(self, grams_df: DataFrame) -> DataFrame:
        """Compute ``log10_p`` for each distinct ``key`` by backing off through the trie, including all escapes."""

        def make_state(
            prob: Column,
            excluded_total: Column,
            num_excluded_symbols: Column,
            is_coded: Column,
        ) -> Column:
            excluded = excluded_total.cast("long").alias(
                "total"
            ), num_excluded_symbols.alias("variety")
            return struct(prob.alias("chance"), *excluded, is_coded.alias("coded"))

        def update_state(acc: Column, node: Column) -> Column:
            prob = self._chance(
                node["n"],
                node["total"] - acc["total"],
                node["variety"] - acc["variety"],
            )
            next_state = make_state(
                acc["chance"] * prob,
                node["in_parent"],
                node["variety"],
                node["n"].isNotNull(),
            )
            return when(acc["coded"], acc).otherwise(next_state)

        def finalize(acc: Column) -> Column:
            return log10(
                acc["chance"]
                / when(acc["coded"], 1).otherwise(_ALPHABET_SIZE - acc["variety"])
            )

        node_stats_df = self._visit(
            grams_df.distinct().withColumn(
                "depth", expr(f"explode(sequence(0, {self.order}))")
            )
        )
        node = when(
            col("total") > 0, struct("depth", "n", "total", "variety", "in_parent")
        )
        paths_df = node_stats_df.groupBy("key").agg(
            sort_array(collect_list(node), asc=False).alias("path")
        )
        initial_state = make_state(lit(1.0), lit(0), lit(0), lit(False))
        return paths_df.select(
            "key",
            aggregate("path", initial_state, update_state, finalize).alias("log10_p"),
        )


def _extract_ngrams(order: int, lower: bool, texts: TextBatch) -> Events:
    """Extract the n-gram ending at each byte of each text, and at its end-of-text symbol."""
    separator = _BOUNDARY * (order + 1)
    joined = (
        separator[1:]
        + separator.join(texts.strings.cast(pa.large_binary()).to_pylist())
        + _BOUNDARY * (order + 8)
    )
    grams = sliding_uint64_view(
        np.frombuffer(joined.lower() if lower else joined, np.uint8)
    )
    bounds = counts_to_offsets(pc.binary_length(texts.strings).to_numpy() + 1)
    # Skip n-grams that end in the padding before a text.
    is_coded = np.ones(bounds[-1] + order * len(texts), bool)
    is_coded[
        (bounds[1:] + order * np.arange(len(texts)))[:, None] + np.arange(order)
    ] = False
    return (grams[: len(is_coded)] & np.uint64((1 << 8 * (order + 1)) - 1))[
        is_coded
    ].view(np.int64), bounds


def _build_trie(grams_df: DataFrame, order: int) -> DataFrame:
    levels = [grams_df.withColumn("depth", lit(order))]
    for depth in reversed(range(order)):
        lower_order_df = (
            levels[-1]
            .groupBy(shiftright("key", 8).alias("key"))
            .agg(count("*").alias("n"))
        )
        levels.append(lower_order_df.withColumn("depth", lit(depth)))
    count_in_parent = count("*").over(Window.partitionBy("depth", shiftright("key", 8)))
    edges_df = union_by_name(levels).select(
        "depth",
        expr("key & (shiftleft(1L, 8 * depth) - 1)").alias("context"),
        expr("int(shiftright(key, 8 * depth))").alias("symbol"),
        "n",
        count_in_parent.alias("in_parent"),
    )
    nodes_df = edges_df.groupBy("depth", "context").agg(
        collect_list(struct("symbol", "n")).alias("edges"),
        F.sum("n").alias("total"),
        F.sum("in_parent").alias("in_parent"),
    )
    return nodes_df.selectExpr(
        "depth",
        "context",
        "edges.symbol AS symbols",
        "edges.n AS counts",
        "total",
        "in_parent",
    )
