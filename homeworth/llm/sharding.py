"""Split documents into shards of near-equal size using sampled split points and only DataFrame functions.

All records start in one key range. Each pass draws a size-weighted sample of the keys in every oversized range and
splits the range at the sample's quantiles. Consecutive ranges are then assigned to shards by their exact sizes.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    get,
    greatest,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from homeworth.functions.columns import as_column
from homeworth.llm.rows import packed, stage_with_row_ids, uniform, unpack_row
from homeworth.operators.joins import join_lookup
from homeworth.session import SHUFFLE_PARTITIONS
from homeworth.sources.scratch import StagedTable, stage

_MAX_SUBRANGES = 255
# Split ranges more finely than needed, so that sampling error rarely forces another pass.
_SUBRANGES_PER_TARGET = 3
_SAMPLES_PER_SUBRANGE = 24
# Cap the range size because each range is sorted by a single task.
_MAX_RANGE_BYTES = 256 << 20
_TASK_BYTES = 128 << 20


def record_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus one byte for its separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    order: Column | str | None = None,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within it, and sort the rows by both.

    Rows are ordered by ``order``, nulls first, then by ``doc_id``. The default order is a hash of the text, which
    shuffles the corpus and keeps identical texts adjacent. A shard's size in bytes differs from the mean by at most
    ``tolerance`` times the mean plus the largest record. Rows with the same ``order`` value stay in one shard unless
    their total size exceeds that margin or 256 MB.

    Null texts, null IDs and duplicate rows are treated as regular records. Shards may be empty when there are few
    records. All input columns are preserved, except that ``shard`` and ``slot`` are overwritten.
    """
    group_key = xxhash64("text") if order is None else as_column(order)
    return _assign_shards(
        _stage_records(docs, group=group_key), shards, tolerance, seed
    )


def shard_in_stored_order(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Shard a scan of a sorted table like ``shard_documents``, preserving its file and row order."""
    part_number = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    block = struct(
        part_number.alias("part"),
        input_file_name().alias("file"),
        input_file_block_start().alias("start"),
    )
    staged = _stage_records(docs, block=block)
    # Row IDs (``serial``) are consecutive within a file block, so adding a per-block offset gives a global row number.
    block_stats = staged.table.groupBy("block").agg(
        F.count("*").alias("rows"), F.min("serial").alias("first")
    )
    offset = F.sum("rows").over(Window.orderBy("block")) - col("rows") - col("first")
    with_offsets = join_lookup(
        staged.table, block_stats.select("block", offset.alias("shift")), ["block"]
    )
    return _assign_shards(
        replace(staged, table=with_offsets.withColumn("group", expr("serial + shift"))),
        shards,
        tolerance,
        seed,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _stage_records(docs: DataFrame, **columns: Column) -> StagedTable:
    records = packed(docs, size=record_size(), range=array(lit(0)), **columns)
    return stage_with_row_ids(records, total=F.sum("size"), largest=F.max("size"))


def _assign_shards(
    staged: StagedTable, shards: int, tolerance: float, seed: int
) -> DataFrame:
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    total_bytes = staged.measures["total"] or 1
    target_bytes = min(tolerance * total_bytes / shards, _MAX_RANGE_BYTES)
    max_group_bytes = target_bytes + (staged.measures["largest"] or 0)
    is_oversized = col("bytes") > when(col("one_group"), max_group_bytes).otherwise(
        target_bytes + col("largest")
    )
    num_subranges = least(
        ceil(_SUBRANGES_PER_TARGET * col("bytes") / target_bytes), lit(_MAX_SUBRANGES)
    )

    sort_key = struct("group", col("row.doc_id").alias("doc_id"), "serial")
    records = staged.table.select("row", "size", sort_key.alias("key"), "range")
    for depth in itertools.count():
        range_stats = stage(
            _compute_range_stats(records), overfull=count_if(is_oversized)
        )
        if not range_stats.measures["overfull"]:
            break
        oversized_ranges = range_stats.table.filter(is_oversized).withColumn(
            "parts", num_subranges
        )
        records_to_split = join_lookup(
            records.drop("row"),
            oversized_ranges,
            ["range"],
            size=range_stats.measures["overfull"],
        )
        records = _subdivide_ranges(
            records, _sample_splitters(records_to_split, lit([seed, depth]))
        )
        range_stats.discard()

    midpoint = F.sum("bytes").over(Window.orderBy("range")) - col("bytes") / 2
    # Reuse the exact sizes to assign ranges to sort tasks, so Spark need not scan the texts to sample partition bounds.
    num_tasks = max(
        int(records.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
        math.ceil(total_bytes / _TASK_BYTES),
    )
    shard, task = (
        floor(midpoint / total_bytes * count).cast("int")
        for count in (shards, num_tasks)
    )
    assignments = range_stats.table.select(
        "range", "rows", shard.alias("shard"), task.alias("task")
    )
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - col(
        "rows"
    )
    assigned_records = join_lookup(
        records,
        assignments.withColumn("first_slot", first_slot).drop("rows"),
        ["range"],
        "left",
    )
    range_window = Window.partitionBy("task", "shard", "first_slot").orderBy("key")
    slot = col("first_slot") + row_number().over(range_window) - 1
    return unpack_row(
        assigned_records.repartitionById(num_tasks, "task").withColumn("slot", slot),
        "shard",
        "slot",
    )


def _compute_range_stats(records: DataFrame) -> DataFrame:
    """Compute each range's size statistics, and whether all its keys share one group, or one group and one ID."""

    def is_constant(field: str) -> Column:
        return F.min(xxhash64(field)) == F.max(xxhash64(field))

    return records.groupBy("range").agg(
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
        is_constant("key.group").alias("one_group"),
        (is_constant("key.group") & is_constant("key.doc_id")).alias("one_id"),
    )


def _key_prefix() -> Column:
    """Return the shortest key prefix needed to split a range, so a group is split only when it is alone in one."""
    return struct(
        col("key.group").alias("group"),
        when(col("one_group"), col("key.doc_id")).alias("doc_id"),
        when(col("one_id"), col("key.serial")).alias("serial"),
    )


def _sample_splitters(records: DataFrame, seed: Column) -> DataFrame:
    """Return each oversized range's sorted split points (``cuts``), the quantiles of a byte-weighted sample."""
    prefix = _key_prefix()
    expected_draws = col("size") / col("bytes") * col("parts") * _SAMPLES_PER_SUBRANGE
    sample = (
        records.filter(
            uniform(seed, "key.group", "key.doc_id", prefix["serial"]) < expected_draws
        )
        .groupBy("range", "one_group", "one_id", "parts", prefix.alias("cut"))
        .agg(
            F.sum(greatest(F.round(expected_draws).cast("long"), lit(1))).alias(
                "weight"
            )
        )
    )
    range_window = Window.partitionBy("range")
    cumulative_weight = F.sum("weight").over(range_window.orderBy("cut"))
    total_weight = F.sum("weight").over(range_window)
    weighted_sample = sample.withColumns(
        {"reached": cumulative_weight, "whole": total_weight}
    )
    quantiles = weighted_sample.filter(
        "reached * parts DIV whole > (reached - weight) * parts DIV whole"
    )
    return quantiles.groupBy("range", "one_group", "one_id").agg(
        sort_array(collect_list("cut")).alias("cuts")
    )


def _subdivide_ranges(records: DataFrame, splitters: DataFrame) -> DataFrame:
    """Append each record's subrange index to its ``range``. Keys equal to a split point get their own subrange."""
    staged_splitters = stage(splitters, all=F.sum(size("cuts")))
    joined = join_lookup(
        records,
        staged_splitters.table,
        ["range"],
        "left",
        size=staged_splitters.measures["all"] or 0,
    )

    def binary_search_step(lower_bound: Column, step: Column) -> Column:
        return when(
            get("cuts", lower_bound + step - 1) < _key_prefix(), lower_bound + step
        ).otherwise(lower_bound)

    def to_subrange_index(lower_bound: Column) -> Column:
        return 2 * lower_bound + get("cuts", lower_bound).eqNullSafe(
            _key_prefix()
        ).cast("int")

    steps = lit([1 << bit for bit in reversed(range(_MAX_SUBRANGES.bit_length()))])
    subrange_index = aggregate(steps, lit(0), binary_search_step, to_subrange_index)
    return joined.select(
        "row", "size", "key", array_append("range", subrange_index).alias("range")
    )
