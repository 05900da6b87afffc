"""Column expressions for assigning numeric values to bins and grid cells."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    try_divide,
    when,
)


def left_closed_bin(
    value: Column, low: Column, high: Column, num_bins: Column | int
) -> Column:
    """Return the zero-based index among equal-width ``[lo, hi)`` bins (last bin closed); 0 if the range is zero."""
    num_bins = lit(num_bins)
    index = when(
        high > low, least(floor(num_bins * (value - low) / (high - low)), num_bins - 1)
    ).otherwise(0)
    return when(value.isNotNull(), index).cast("int")


def right_closed_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based index among equal-width ``(lo, hi]`` bins (first bin closed); 0 if the range is zero."""
    index = when(
        high > low, ceil(num_bins * (value - low) / (high - low)) - 1
    ).otherwise(0)
    return when(
        value.isNotNull(), greatest(lit(0), least(index, lit(num_bins - 1)))
    ).cast("int")


def automatic_bin_count(n: Column, value_range: Column, iqr: Column) -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, capping the latter at ``2 * sqrt(n)``."""
    freedman_diaconis = least(try_divide(value_range * cbrt(n), 2 * iqr), 2 * sqrt(n))
    return (
        when(value_range > 0, ceil(greatest(log2(n) + 1, freedman_diaconis)))
        .otherwise(1)
        .cast("int")
    )


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the ``[edge, next edge)`` bin containing the value, or null if it is out of range."""
    labelled_bins = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *[
            when((value >= low) & (value < high), label)
            for (low, high), label in labelled_bins
        ]
    )


def grid_cell(x: str, y: str, cells_per_unit: int) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` indices on a square grid anchored at the origin."""
    return [
        floor(cells_per_unit * col(x)).alias("cell_x"),
        floor(cells_per_unit * col(y)).alias("cell_y"),
    ]
