"""Curriculum-based data mixing, with source weights that change over the course of training.

The area under a source's weight schedule determines its total token allocation, and the shape determines when those
tokens are used. Each source is read in a seeded shuffle order, for multiple epochs if needed. A document's training
position is the time at which the source's cumulative token demand reaches the document's midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    element_at,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from homeworth.functions.columns import as_column
from homeworth.llm.rows import packed, stage_with_row_ids, unpack_row
from homeworth.llm.text import word_count
from homeworth.operators.joins import join_lookup
from homeworth.operators.ranking import number_rows
from homeworth.sources.scratch import StagedTable, lean_scratch, materialize, stage

# Weights of the standard mix, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


@dataclass(frozen=True)
class MixPlan:
    """A planned data mix. Both views preserve the input columns, overwriting any that clash with their output."""

    planned: DataFrame

    def sequence(self, annotated: bool = True) -> DataFrame:
        """Return one row per document per epoch in which it is sampled, range-sorted into training order.

        If ``annotated``, add the training ``position`` from 0 to 1 and the zero-based ``epoch``.
        """
        samples_df = self.planned.select(
            "row", "rank", posexplode("positions").alias("epoch", "position")
        )
        return unpack_row(
            samples_df.orderBy("position", "rank"),
            *(("epoch", "position") if annotated else ()),
        )

    def usage(self) -> DataFrame:
        """Return one row per input row, range-sorted by first training position, with unsampled rows last.

        Adds the document's ``size``, its source's ``source_size`` and ``target``, the tokens ``taken`` from it, and
        the ``positions`` at which it is sampled.
        """
        usage_df = self.planned.withColumn("taken", col("size") * F.size("positions"))
        sorted_df = usage_df.orderBy(get("positions", 0).asc_nulls_last(), "rank")
        return unpack_row(
            sorted_df, "size", "source_size", "target", "taken", "positions"
        )


def build_ramp_schedules(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build linear schedules, assigning ``weights`` round-robin to the sources in code point order, nulls last.

    Each schedule starts at the minimum weight and ramps up so that its mean equals the source's assigned weight.
    """
    ramps = array(
        *[lit([float(min(weights)), 2.0 * weight - min(weights)]) for weight in weights]
    )
    sources_df = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "turn", start=0
    )
    return sources_df.select(
        "source", ramps[(col("turn") % len(weights)).cast("int")].alias("schedule")
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    size: Column | str | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a training run of ``budget`` times the corpus size, sampling each document at most ``max_epochs`` times.

    Tokens that a source cannot supply are redistributed to the others by weight. Documents are never split, so a
    source's token count differs from its target by at most half a document.

    A null source is treated as a regular source. Sources without a schedule are skipped, as are documents of size 0,
    such as null or empty texts. Duplicate rows and rows without an id are separate documents. Empty input produces an
    empty mix.

    :param schedules: one row per ``source`` with its ``schedule``: non-negative weights at evenly spaced points from
        the start to the end of training, linearly interpolated. A single weight gives a constant schedule.
    :param size: token count of each document; defaults to its word count.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    token_count = (
        word_count("text")
        if size is None
        else greatest(as_column(size).cast("long"), lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    with lean_scratch():
        staged_docs = stage_with_row_ids(
            packed(docs, source=struct("source"), size=token_count)
        )
    sources = stage(
        _attach_schedules(staged_docs.table, schedules), total=F.sum("source_size")
    )
    token_cap = col("source_size").cast("double") * max_epochs
    target = _allocate_token_budget(
        sources.table, budget * (sources.measures["total"] or 0), token_cap
    )

    ranked_df = _rank_documents(staged_docs, seed)
    joined_df = join_lookup(
        ranked_df,
        sources.table.withColumn("target", target),
        ["source"],
        size=sources.rows,
    )
    midpoints = array(
        *[epoch * col("source_size") + col("middle") for epoch in range(max_epochs)]
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _schedule_time_at_share(midpoint / col("target")),
    )
    plan_df = joined_df.select(
        "serial", "rank", "source_size", "target", positions.alias("positions")
    )
    return MixPlan(staged_docs.table.join(materialize(plan_df), "serial"))


def _attach_schedules(docs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, validated schedule, cumulative ``areas`` under it, and total area as ``weight``."""
    schedules_df = schedules.groupBy(struct("source").alias("source")).agg(
        F.min("schedule").cast("array<double>").alias("schedule"),
        count_distinct("schedule").alias("versions"),
    )
    sizes_df = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    validated_schedule = expr(
        """CASE WHEN schedule IS NULL OR size(schedule) = 0 THEN array(0D, 0D)
                WHEN versions > 1 OR exists(schedule, w -> w IS NULL OR w < 0 OR w >= double('inf'))
                THEN raise_error('Each source needs one schedule of finite, non-negative weights')
                WHEN size(schedule) = 1 THEN concat(schedule, schedule)
                ELSE schedule END"""
    )
    areas = expr(
        """aggregate(sequence(1, size(schedule) - 1), array(0D), (areas, i) ->
               array_append(areas, areas[i - 1] + (schedule[i - 1] + schedule[i]) / 2 / (size(schedule) - 1)))"""
    )
    sources_df = sizes_df.join(schedules_df, "source", "left").select(
        "source", "source_size", validated_schedule.alias("schedule")
    )
    return sources_df.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1)
    )


def _allocate_token_budget(
    sources_df: DataFrame, total_tokens: float, token_cap: Column
) -> Column:
    """Allocate ``total_tokens`` by water-filling: raise the rate per weight until uncapped sources cover the rest."""
    rate, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (col("weight") * rate < token_cap)
        uncapped_count, uncapped_weight, capped_tokens = sources_df.agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, col("weight"))),
            F.sum(when(~is_uncapped & (col("weight") > 0), token_cap)),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            return least(col("weight") * rate, token_cap)
        rate = max(rate, (total_tokens - (capped_tokens or 0)) / uncapped_weight)
        prev_uncapped_count = uncapped_count


def _rank_documents(staged_docs: StagedTable, seed: int) -> DataFrame:
    """Compute each document's shuffled ``rank`` and the token offset of its midpoint in its source (``middle``).

    The running total is computed within slices and then across slices, so no window partition exceeds the square root
    of the row count, however skewed the sources are.
    """
    projected_df = staged_docs.table.select("serial", "source", "size", "row.doc_id")
    sort_keys = ["source", xxhash64(lit(seed), "doc_id", "size"), "doc_id", "serial"]
    ranked_df = number_rows(projected_df, sort_keys, "rank").withColumn(
        "slice", expr(f"rank DIV {math.isqrt(staged_docs.rows) + 1}")
    )
    slice_totals_df = ranked_df.groupBy("source", "slice").agg(
        F.sum("size").alias("tokens")
    )
    slice_offset = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("tokens")
    with_offsets_df = ranked_df.join(
        slice_totals_df.select("source", "slice", slice_offset.alias("before")),
        ["source", "slice"],
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source", "slice").orderBy("rank")
    )
    return with_offsets_df.withColumn(
        "middle", col("before") + running_total - col("size") / 2
    )


def _schedule_time_at_share(share: Column) -> Column:
    """Return the time at which a source reaches ``share`` of its cumulative demand, which is piecewise quadratic."""
    area = share * col("weight")
    num_segments = F.size("schedule") - 1
    segment = (
        least(
            F.size(F.filter("areas", lambda cumulative_area: cumulative_area < area)),
            num_segments,
        )
        - 1
    )
    start_weight = col("schedule")[segment]
    end_weight = col("schedule")[segment + 1]
    remaining_area = (area - col("areas")[segment]) * num_segments
    interpolated_weight = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (
        segment + 2 * remaining_area / (start_weight + interpolated_weight)
    ) / num_segments
