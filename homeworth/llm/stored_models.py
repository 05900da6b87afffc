"""Kneser-Ney character models stored in Spark tables because they are too large to send to every task.

Tasks receive the costs of the most frequent n-grams, precomputed from the full models. All other n-grams are joined
to the tables, so the number of costs sent affects the size of that join but never a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    lit,
    log2,
    map_from_entries,
    struct,
    substring,
    transform,
    try_element_at,
    zip_with,
)

from homeworth.llm.kneser_ney import (
    DISCOUNT,
    UNIFORM_PROBABILITY,
    CharacterNgrams,
    SortedLookupTable,
    to_code_points,
)
from homeworth.llm.rows import stage_with_row_ids, text_digest
from homeworth.llm.text import (
    TextBatch,
    to_list_array,
    to_struct_array,
    group_sums,
    hash_ngrams,
    make_text_udf,
)
from homeworth.operators.joins import join_lookup
from homeworth.sources.scratch import materialize, stage, temporary_scratch

CONTEXT_EXPR = "left(gram, length(gram) - 1)"

_PARTIAL_SCORE_SCHEMA = (
    "characters long, bits array<double>, rare array<struct<gram: string, n: long>>"
)


@dataclass(frozen=True)
class StoredModels:
    """Per-language discounted probabilities (``shares``) by n-gram and backoff weights (``leftovers``) by context."""

    order: int
    languages: list[str]
    shares: DataFrame
    leftovers: DataFrame
    sent_costs: int

    @classmethod
    def from_counts(
        cls, counts: DataFrame, order: int, sent_costs: int
    ) -> StoredModels:
        """Build the models from ``counts(lang, gram, n, total)``. Tasks receive about ``sent_costs`` cost values."""

        def collect_by_language(value: Column) -> Column:
            return map_from_entries(collect_list(struct("lang", value)))

        discounted_prob = (col("n") - DISCOUNT) / col("total")
        backoff_weight = DISCOUNT * col("count") / col("total")
        discounted_probs = counts.groupBy("gram").agg(
            collect_by_language(discounted_prob).alias("shares"), F.sum("n").alias("n")
        )
        contexts = counts.groupBy(
            "lang", expr(CONTEXT_EXPR).alias("context"), "total"
        ).count()
        backoff_weights = contexts.groupBy("context").agg(
            collect_by_language(backoff_weight).alias("leftovers")
        )
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        return cls(
            order,
            languages,
            materialize(discounted_probs),
            materialize(backoff_weights),
            sent_costs,
        )

    def costs(self, grams: DataFrame) -> DataFrame:
        """Return the per-language ``costs``, in bits, of the last character of each distinct full-order ``gram``."""

        def interpolate(language: Column, lower_order_prob: Column) -> Column:
            discounted_prob, backoff_weight = (
                try_element_at(name, language) for name in ("shares", "leftovers")
            )
            return (
                coalesce(discounted_prob, lit(0.0))
                + coalesce(backoff_weight, lit(1.0)) * lower_order_prob
            )

        # Process one n-gram length at a time to limit skew: the rows per join key are bounded by the alphabet size.
        def compute_probabilities(query_grams: DataFrame, length: int) -> DataFrame:
            suffix = substring("gram", 2, length)
            joined = query_grams.join(self.shares, "gram", "left").withColumns(
                {"context": expr(CONTEXT_EXPR), "ending": suffix}
            )
            joined = joined.join(self.leftovers, "context", "left")
            if length == 1:
                joined = joined.withColumn(
                    "lower", array_repeat(lit(UNIFORM_PROBABILITY), len(self.languages))
                )
            else:
                lower_order_probs = compute_probabilities(
                    query_grams.select(suffix.alias("gram")).distinct(), length - 1
                )
                joined = joined.join(
                    lower_order_probs.toDF("ending", "lower"), "ending"
                )
            return joined.select(
                "gram",
                zip_with(lit(self.languages), "lower", interpolate).alias("chances"),
            )

        probabilities = compute_probabilities(
            materialize(grams.select("gram").distinct()), self.order
        )
        return probabilities.select(
            "gram", transform("chances", lambda prob: -log2(prob)).alias("costs")
        )

    def cross_entropies(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's ``digest``, number of ``characters`` and per-language ``bits`` per character."""
        gram_index, costs = self._commonest
        partial_score_udf = make_text_udf(
            partial(_read, places=gram_index, costs=costs, order=self.order),
            _PARTIAL_SCORE_SCHEMA,
        )
        texts = docs.select(
            text_digest(), partial_score_udf("text").alias("read")
        ).dropDuplicates(["digest"])
        texts = stage_with_row_ids(texts.select("digest", "read.*")).table

        rare_grams = texts.select("serial", inline("rare"))
        num_languages = len(self.languages)
        rare_costs = stage(self.costs(rare_grams))
        cost_sums = array(
            *[F.sum(col("n") * col("costs")[i]) for i in range(num_languages)]
        ).alias("rest")
        rare_totals = (
            join_lookup(
                rare_grams,
                rare_costs.table,
                ["gram"],
                size=rare_costs.rows * num_languages,
            )
            .groupBy("serial")
            .agg(cost_sums)
        )
        total_bits = coalesce(
            zip_with(
                "bits",
                "rest",
                lambda frequent_bits, rare_bits: frequent_bits + rare_bits,
            ),
            "bits",
        )
        bits_per_char = transform(
            total_bits, lambda total: total / greatest("characters", lit(1))
        )
        return texts.join(rare_totals, "serial", "left").select(
            "digest", "characters", bits_per_char.alias("bits")
        )

    @cached_property
    def _commonest(self) -> tuple[SortedLookupTable, np.ndarray]:
        """A hash-to-index lookup for the most frequent n-grams, and their costs indexed by (language, n-gram)."""
        full_order_grams = self.shares.filter(F.length("gram") == self.order).select(
            "gram", "n"
        )
        top_grams = full_order_grams.orderBy(desc("n"), "gram").limit(
            max(self.sent_costs // len(self.languages), 1)
        )
        with temporary_scratch(full_order_grams.sparkSession):
            entries = self.costs(top_grams).toArrow()
        keys = hash_ngrams(
            to_code_points(entries["gram"].to_numpy().astype(str)), self.order
        )[:, 0]
        costs = (
            entries["costs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        sort_indices = np.argsort(keys)
        return SortedLookupTable(keys[sort_indices], sort_indices), costs.T.copy()


def _read(
    texts: TextBatch, places: SortedLookupTable, costs: np.ndarray, order: int
) -> pa.Array:
    """Return each text's character count, the total cost of its n-grams found in ``places``, and counts of the rest."""
    ngrams = CharacterNgrams.of(texts, order)
    cost_indices = places.get(hash_ngrams(ngrams.grams, order)[:, 0], -1)
    is_rare = cost_indices < 0
    known_costs = (np.where(is_rare, 0, cost[cost_indices]) for cost in costs)
    bits = np.column_stack(
        [
            group_sums(cost[ngrams.occurrences], ngrams.bounds, np.float64)
            for cost in known_costs
        ]
    )

    rare_positions = np.flatnonzero(is_rare[ngrams.occurrences])
    text_ids = np.searchsorted(ngrams.bounds, rare_positions, "right") - 1
    packed_keys, counts = np.unique(
        text_ids << 32 | ngrams.occurrences[rare_positions], return_counts=True
    )
    rare_grams = to_struct_array(
        gram=ngrams.tally()["gram"].combine_chunks().take(packed_keys & 0xFFFFFFFF),
        n=counts,
    )
    return to_struct_array(
        characters=np.diff(ngrams.bounds),
        bits=to_list_array(bits.ravel(), np.full(len(texts), len(costs))),
        rare=to_list_array(
            rare_grams, np.bincount(packed_keys >> 32, minlength=len(texts))
        ),
    )
