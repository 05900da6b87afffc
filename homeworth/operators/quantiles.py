"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task, however many there are. This module
only sorts batches of bounded size. An oversized group is narrowed first: histograms locate the small value
ranges ("brackets") that contain the target ranks, and only the rows within those ranges
are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    lit,
    nanvl,
    percentile_approx,
    spark_partition_id,
    try_divide,
    when,
)

from homeworth.functions.columns import alias_columns, quoted
from homeworth.operators.joins import join_lookup
from homeworth.session import max_in_memory_rows
from homeworth.sources.scratch import StagedTable, materialize, stage

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# A column name and a probability, such as ("price", 0.5) for the median price.
Quantile = tuple[str, float]

# Histogram cells per bracket in each narrowing pass. On uniform data, each pass shrinks a bracket by this factor.
_NUM_CELLS = 4096
# Maximum number of low bits dropped when mapping a double to a cell. Each integer up to 512 still gets its own cell.
_MAX_CELL_BITS = 44
_BATCHES_PER_CHUNK = 8
_CELL_SCHEMA = "_column long, _n long, _below long, _cell long, _size long, _low double, _high double"


class _Bracket(NamedTuple):
    """A range from ``low`` to ``high`` holding ``size`` of a column's ``n`` values, with ``below`` values under it."""

    column: int
    n: int = 0
    below: int = 0
    size: float = math.inf
    low: float = -math.inf
    high: float = math.inf


def melt(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``keys``, ``column_name`` and a double ``value``, dropping nulls and NaNs."""
    numeric_df = df.selectExpr(
        *map(quoted, keys), *[f"{_number(name)} AS {quoted(name)}" for name in columns]
    )
    return numeric_df.unpivot(list(keys), None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of each column within each group.

    Returns ``keys``, ``column_name``, the count ``n`` and one column per named probability. Nulls are
    ignored, and an all-null column produces no row. ``df`` is scanned several times, so materialize it
    first if it is expensive to compute.
    """
    if df.count() > max_in_memory_rows(df.sparkSession):
        return _narrowed_quantiles(df, columns, probabilities, keys)
    return _sorted_quantiles(df, columns, probabilities, keys)


def _sorted_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    values = (
        melt(df, columns, keys)
        .groupBy(*keys, "column_name")
        .agg(expr(f"{_collect_sorted('value')} AS _values"))
    )
    quantile_exprs = [
        f"{_quantile_from_sorted('_values', probability)} AS {name}"
        for name, probability in probabilities.items()
    ]
    return values.selectExpr(
        *keys, "column_name", "bigint(size(_values)) AS n", *quantile_exprs
    )


def column_quantile(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float | None]:
    """Return one quantile per column over the whole table, or None for a column with no values."""
    if df.count() > max_in_memory_rows(df.sparkSession):
        results = _quantile_by_cells(
            df, list(dict.fromkeys(columns)), float(probability)
        )
    else:
        results = {
            row.column_name: row.q
            for row in _sorted_quantiles(df, columns, {"q": probability}).collect()
        }
    return {name: results.get(name) for name in columns}


def summarize(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column | Quantile]
) -> DataFrame:
    """Group by ``keys`` and compute ``aggs``, each either a Spark aggregate expression or an exact ``Quantile``."""
    quantile_specs = {name: agg for name, agg in aggs.items() if isinstance(agg, tuple)}
    native_aggs = [
        agg.alias(name) for name, agg in aggs.items() if name not in quantile_specs
    ]
    columns = sorted({column for column, _ in quantile_specs.values()})
    if not quantile_specs or df.count() <= max_in_memory_rows(df.sparkSession):
        array_cols = {column: f"_values{i}" for i, column in enumerate(columns)}
        quantile_exprs = {
            name: f"{_quantile_from_sorted(array_cols[column], p)} AS {name}"
            for name, (column, p) in quantile_specs.items()
        }
        grouped = df.groupBy(*keys).agg(
            *native_aggs,
            *[
                expr(f"{_collect_sorted(c)} AS {name}")
                for c, name in array_cols.items()
            ],
        )
        return grouped.selectExpr(
            *keys, *[quantile_exprs.get(name, name) for name in aggs]
        )

    by_column = _narrowed_quantiles(
        df, columns, {name: p for name, (_, p) in quantile_specs.items()}, keys
    )
    pivot_exprs = {
        name: when(col("column_name") == column, col(name))
        for name, (column, _) in quantile_specs.items()
    }
    # Combine the aggregates and quantiles with a union and regroup, because a join would drop null keys.
    aggregated = df.groupBy(*keys).agg(count("*"), *native_aggs)
    combined = aggregated.unionByName(
        by_column.select(*keys, *alias_columns(pivot_exprs)), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(*[F.max(name).alias(name) for name in aggs])


def medians_from_value_counts(value_counts: DataFrame, key: str) -> DataFrame:
    """Compute the exact ``median_value`` per key from one row per distinct ``value`` and its ``count``.

    The values are range-partitioned, and running counts are computed only for the partitions containing the median.
    """
    partitioned = materialize(
        value_counts.repartitionByRange(key, "value").withColumn(
            "_range", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(key)
    size = F.sum("count")
    ranges = partitioned.groupBy(key, "_range").agg(
        size.alias("_size"),
        F.sum(size).over(key_window.orderBy("_range")).alias("_end"),
        (F.sum(size).over(key_window) / 2).alias("_half"),
    )
    # At most two ranges per key, and at most two values, contain the midpoint.
    median_ranges = ranges.filter("_half BETWEEN _end - _size AND _end")
    running_count = F.sum("count").over(
        Window.partitionBy(key, "_range").orderBy("value")
    )
    values = join_lookup(partitioned, median_ranges, [key, "_range"]).withColumn(
        "_end", expr("_end - _size") + running_count
    )
    return (
        values.filter("_half BETWEEN _end - count AND _end")
        .groupBy(key)
        .agg(avg("value").alias("median_value"))
    )


def approximate_quantiles(
    value: Column | str, probabilities: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Build single-pass aggregates from a mergeable sketch, with relative rank error up to about ``1 / accuracy``."""
    sketch = percentile_approx(value, list(probabilities.values()), accuracy)
    return [sketch[i].alias(name) for i, name in enumerate(probabilities)]


def _number(column: str) -> str:
    """Return SQL that casts the column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(column)}), NULL)"


def _collect_sorted(column: str) -> str:
    """Return a SQL aggregate that collects a sorted array. Use only on groups within ``max_in_memory_rows``."""
    return f"sort_array(collect_list({_number(column)}))"


def _position(probability: float, n: str) -> str:
    """Return SQL for the zero-based, usually fractional, index of a quantile among ``n`` sorted values."""
    return f"({float(probability)!r}D * ({n} - 1))"


def _interpolate(position: str, lower: str, upper: str) -> str:
    return f"if({lower} = {upper}, {lower}, {lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def _quantile_from_sorted(values: str, probability: float) -> str:
    """Return SQL for the quantile of a sorted array."""
    position = _position(probability, f"size({values})")
    return _interpolate(
        position,
        *[
            f"get({values}, int({round_func}({position})))"
            for round_func in ("floor", "ceil")
        ],
    )


def _narrowed_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str],
) -> DataFrame:
    """Compute quantiles by sorting small groups in full and only the brackets of oversized groups."""
    # Identify columns by index for faster hashing, and pack the keys into a struct so the join is null-safe.
    key_struct = [f"struct({', '.join(map(quoted, keys))}) AS _keys"] if keys else []
    group = ["_keys", "_column"] if keys else ["_column"]
    column_indices = range(len(columns))

    def unpivot_columns(indices: Iterable[int]) -> DataFrame:
        structs = ", ".join(
            f"struct({i} AS _column, {_number(columns[i])} AS value)" for i in indices
        )
        return df.selectExpr(*key_struct, f"inline(array({structs}))").filter(
            "value IS NOT NULL"
        )

    brackets = _narrow_brackets(
        unpivot_columns, column_indices, group, list(probabilities.values())
    )
    # Skip rescanning an ungrouped column if each of its brackets has one distinct value, as with flags and counts.
    resolved_indices = (
        set()
        if keys
        else {*brackets.measures["narrowed"]} - {*brackets.measures["mixed"]}
    )
    unresolved_values = unpivot_columns(
        [i for i in column_indices if i not in resolved_indices] or [0]
    )
    sorted_rows = (
        join_lookup(
            unresolved_values, brackets.table, group, "left", size=brackets.rows
        )
        .filter("_low IS NULL OR (_low < _high AND value >= _low AND value <= _high)")
        .groupBy(*group, "_n", "_below")
        .agg(expr(f"{_collect_sorted('value')} AS _values"), count("*").alias("_size"))
        .selectExpr(
            *group,
            "coalesce(_n, _size) AS _n",
            "coalesce(_below, 0) AS _below",
            "_size",
            "_values",
        )
    )
    # A single-valued bracket can be any size, since its rows are never collected.
    all_brackets = sorted_rows.unionByName(
        brackets.table.filter("_low = _high"), allowMissingColumns=True
    )
    quantile_exprs = [
        expr(f"{_quantile_from_brackets(p)} AS {name}")
        for name, p in probabilities.items()
    ]
    key_cols = [
        *[col("_keys")[key].alias(key) for key in keys],
        lit(list(columns))[col("_column")].alias("column_name"),
    ]
    return (
        all_brackets.groupBy(*group, "_n")
        .agg(*quantile_exprs)
        .select(*key_cols, col("_n").alias("n"), *probabilities)
    )


def _quantile_from_brackets(probability: float) -> str:
    """Return a SQL aggregate over a group's brackets that interpolates the quantile between its two adjacent ranks."""

    def value_at(rank: str) -> str:
        offset = f"({rank} - _below)"
        value = f"if(_values IS NULL, _low, _values[int({offset})])"
        return f"max(if({offset} >= 0 AND {offset} < _size, {value}, NULL))"

    position = _position(probability, "_n")
    return _interpolate(
        position, value_at(f"floor({position})"), value_at(f"ceil({position})")
    )


def _narrow_brackets(
    values: Callable[[Iterable[int]], DataFrame],
    columns: range,
    group: list[str],
    probabilities: Sequence[float],
) -> StagedTable:
    """Find the brackets of oversized groups: ``_size`` rows from ``_low`` to ``_high``, preceded by ``_below`` rows.

    Each group starts as one bracket of all its ``_n`` rows. Each pass builds an equal-width histogram of every
    bracket that is still oversized, and the cells containing a target rank become the new brackets.
    """
    all_values = values(columns)
    limit = max_in_memory_rows(all_values.sparkSession)
    value, low, high, below, size = map(
        col, ("value", "_low", "_high", "_below", "_size")
    )
    bracket_aggs = [
        count("*").alias("_size"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    ]
    needs_split = (size > limit) & (low < high)
    # The min and max get their own cells, so every pass makes progress, even with infinite values.
    cell = (
        when(value == low, -1)
        .when(value == high, _NUM_CELLS + 1)
        .otherwise(
            floor(
                _NUM_CELLS
                * nanvl(try_divide(value / 2 - low / 2, high / 2 - low / 2), lit(0.0))
            )
        )
    )
    positions = [_position(probability, "_n") for probability in probabilities]
    has_target_rank = " OR ".join(
        f"(ceil({p}) >= _below AND floor({p}) < _below + _size)" for p in positions
    )

    brackets = all_values.groupBy(*group).agg(*bracket_aggs).filter(size > limit)
    brackets = brackets.withColumns({"_n": size, "_below": lit(0).cast("long")})
    while True:
        staged = stage(
            brackets,
            narrowed=collect_set("_column"),
            mixed=collect_set(when(low < high, col("_column"))),
            too_full=collect_set(when(needs_split, col("_column"))),
        )
        if not staged.measures["too_full"]:
            return staged
        cells = (
            join_lookup(
                values(staged.measures["too_full"]),
                staged.table.filter(needs_split),
                group,
                size=staged.rows,
            )
            .filter(value.between(low, high))
            .groupBy(*group, "_n", "_below", cell.alias("_cell"))
            .agg(*bracket_aggs)
        )
        preceding_count = (
            F.sum(size).over(Window.partitionBy(*group, "_below").orderBy("_cell"))
            - size
        )
        narrowed = (
            cells.withColumn("_below", below + preceding_count)
            .filter(has_target_rank)
            .drop("_cell")
        )
        brackets = staged.table.filter(~needs_split).unionByName(narrowed)


def _quantile_by_cells(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float]:
    """Compute an ungrouped quantile per column by narrowing until each bracket has one distinct value.

    Flags and small counts need only one pass. Tasks build histograms column by column, so wide tables aren't unpivoted.
    """
    size = col("_size")
    bracket_window = Window.partitionBy("_column", "_below")
    position = _position(probability, "_n")
    bracket_aggs = [
        F.sum(size).alias("_size"),
        F.min("_low").alias("_low"),
        F.max("_high").alias("_high"),
    ]
    n = greatest("_n", F.sum(size).over(bracket_window))
    below = col("_below") + F.sum(size).over(bracket_window.orderBy("_cell")) - size
    unresolved, resolved = [_Bracket(index) for index in range(len(columns))], []
    while unresolved:
        arrays_df = df.selectExpr(
            f"array({', '.join(_number(columns[bracket.column]) for bracket in unresolved)}) AS numbers"
        )
        cells = arrays_df.mapInArrow(
            partial(_count_cells, unresolved, max_in_memory_rows(df.sparkSession)),
            _CELL_SCHEMA,
        )
        target_cells = (
            cells.groupBy("_column", "_n", "_below", "_cell")
            .agg(*bracket_aggs)
            .withColumns({"_all": n, "_earlier": below})
            .selectExpr(
                "_column", "_all AS _n", "_earlier AS _below", "_size", "_low", "_high"
            )
            .filter(
                f"ceil({position}) >= _below AND floor({position}) < _below + _size"
            )
        )
        narrowed = [_Bracket(*row) for row in target_cells.collect()]
        unresolved = [bracket for bracket in narrowed if bracket.low < bracket.high]
        resolved += [bracket for bracket in narrowed if bracket.low == bracket.high]
    results = {}
    # A column has two brackets when its quantile falls between two distinct values.
    for bracket in sorted(resolved):
        lower, fraction = (
            results.get(name := columns[bracket.column], bracket.low),
            probability * (bracket.n - 1) % 1,
        )
        results[name] = (
            lower if lower == bracket.low else lower + fraction * (bracket.low - lower)
        )
    return results


def _count_cells(
    brackets: Sequence[_Bracket], limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial histograms for each bracket, from input arrays with one element per bracket.

    Brackets of at most ``limit`` rows get one cell per distinct value.
    """
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        matrices = [
            np.asarray(batch.column(0).flatten()).reshape(-1, len(brackets)).T.copy()
            for batch in chunk
        ]
        for bracket, *arrays in zip(brackets, *matrices):
            values = np.concatenate(arrays)
            # Adding zero normalizes -0.0 to 0.0.
            values = (
                np.sort(values[(values >= bracket.low) & (values <= bracket.high)])
                + 0.0
            )
            if not len(values):
                continue
            low_int, high_int = _to_sortable_ints(
                np.array([bracket.low, bracket.high])
            ).tolist()
            shift = (
                min(((high_int - low_int) // _NUM_CELLS).bit_length(), _MAX_CELL_BITS)
                if bracket.size > limit
                else 0
            )
            cells = _to_sortable_ints(values) >> shift
            ends = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells))
            starts = np.append(0, ends[:-1])
            bracket_cols = {
                f"_{name}": np.full(len(ends), getattr(bracket, name))
                for name in ("column", "n", "below")
            }
            cell_cols = {
                "_cell": cells[starts],
                "_size": ends - starts,
                "_low": values[starts],
                "_high": values[ends - 1],
            }
            yield pa.record_batch(bracket_cols | cell_cols)


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map doubles to int64 values with the same sort order."""
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)
