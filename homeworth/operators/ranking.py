"""Row numbering and top-k selection without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from homeworth.operators.joins import join_lookup
from homeworth.sources.scratch import materialize
from homeworth.sources.tables import create_small_table

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of the
    preceding partitions. End ``order`` with a unique column: it breaks ties and lets a skewed value
    span partitions.
    """
    ordered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                output_col: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )
    offsets = []
    for partition, size in sorted(ordered.groupBy("_range").count().collect()):
        offsets.append((partition, start))
        start += size
    offsets_df = broadcast(
        create_small_table(df.sparkSession, offsets, "_range int, _offset long")
    )
    return (
        ordered.join(offsets_df, "_range")
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_range", "_offset")
    )


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str, **aggs: Column
) -> DataFrame:
    """Add a 1-based row number within each group, plus the group-level aggregates ``aggs``. Scales to any group size."""
    numbered = number_rows(df, [*keys, *order], output_col).withColumn(
        "_group", struct(*keys)
    )
    group_stats = numbered.groupBy("_group").agg(
        F.min(output_col).alias("_first"),
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    joined = join_lookup(numbered, group_stats, ["_group"])
    return joined.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_group", "_first"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark limits every group to ``k`` rows per task before the shuffle, which
    avoids skew from hot keys. A larger ``k`` falls back to range partitioning.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        numbered = add_group_row_number(df, keys, order, output_col)
    return numbered.filter(col(output_col) <= k).withColumn(
        output_col, col(output_col).cast("int")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def top_rows(
    df: DataFrame, order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Only those rows go through the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_col, row_number().over(Window.orderBy(*order)))
    )


def quantile_classes(
    df: DataFrame,
    score_col: str,
    id_col: str,
    n_classes: int,
    output_col: str = "quantile_class",
) -> DataFrame:
    """Bin rows into equal-frequency classes, numbered from 0 by ascending score. Tied scores share a class."""
    numbered = number_rows(df, [score_col, id_col], "_position", start=0)
    max_position = max(numbered.count() - 1, 1)
    class_index = greatest(
        lit(0), ceil(n_classes * F.min("_position") / max_position) - 1
    ).cast("int")
    class_lookup = numbered.groupBy(score_col).agg(class_index.alias(output_col))
    return join_lookup(
        numbered, class_lookup, [score_col], "left", size=max_position + 1
    ).select(*df.columns, output_col)
