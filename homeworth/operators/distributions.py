"""Aggregations for histograms, density curves, box plots and pair plots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    stddev_samp,
    when,
)

from homeworth.functions.binning import automatic_bin_count, left_closed_bin
from homeworth.functions.columns import as_column
from homeworth.functions.normal import normal_density
from homeworth.operators.joins import join_lookup
from homeworth.operators.quantiles import QUARTILES, column_quantile, melt, quantiles
from homeworth.sources.scratch import materialize, stage

# KDE pre-aggregation cells per bandwidth, and the kernel truncation radius in bandwidths.
_CELLS_PER_BANDWIDTH = 32
_KERNEL_RADIUS = 8


def count_in_bins(
    values: DataFrame, keys: Sequence[str], bin_specs: DataFrame
) -> DataFrame:
    """Count each group's ``value`` in equal-width bins, including empty bins.

    ``bin_specs`` has one row per group with its ``low``, ``high`` and number of ``bins``. Values outside that
    range are excluded. Returns ``keys``, ``bin_no``, ``lo``, ``hi`` and ``n``.
    """
    value, low, high, bins, bin_no = map(
        col, ("value", "low", "high", "bins", "bin_no")
    )
    staged = stage(
        bin_specs.select(
            *keys, low, high, when(high > low, bins).otherwise(1).alias("bins")
        )
    )
    spec_cols = staged.table.columns
    binned = (
        join_lookup(values, staged.table, keys, size=staged.rows)
        .filter(value.between(low, high))
        .select(
            *spec_cols,
            left_closed_bin(value, low, high, bins).alias("bin_no"),
            lit(1).alias("n"),
        )
    )
    zeros = staged.table.select(
        *spec_cols,
        explode(sequence(lit(0), bins - 1)).alias("bin_no"),
        lit(0).alias("n"),
    )
    counts = (
        binned.unionByName(zeros).groupBy(*spec_cols, bin_no).agg(F.sum("n").alias("n"))
    )
    edges = [
        (low + step * (high - low) / bins).alias(name)
        for name, step in (("lo", bin_no), ("hi", bin_no + 1))
    ]
    return counts.select(*keys, bin_no, *edges, "n")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute a histogram for each column over its own min-max range."""
    values = melt(df, columns)
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return count_in_bins(values, ["column_name"], ranges.withColumn("bins", lit(bins)))


def upper_tail_histograms(
    df: DataFrame, columns: Sequence[str], probability: float = 0.995
) -> DataFrame:
    """Bin the values above each column's quantile (``cutoff``), deriving the bin count from those values."""
    cutoffs = {
        name: lit(cutoff).cast("double")
        for name, cutoff in column_quantile(df, columns, probability).items()
    }
    tails = df.select(
        *[
            when(col(name) > cutoff, col(name)).alias(name)
            for name, cutoff in cutoffs.items()
        ]
    )
    tails = materialize(tails.dropna(how="all"))
    bins = automatic_bin_count(
        col("n"), col("high") - col("low"), col("q3") - col("q1")
    )
    bin_specs = quantiles(
        tails, columns, {"low": 0.0, "q1": 0.25, "q3": 0.75, "high": 1.0}
    ).withColumn("bins", bins)
    cutoff = map_from_arrays(lit(list(cutoffs)), array(*cutoffs.values()))[
        col("column_name")
    ]
    counts = count_in_bins(melt(tails, columns), ["column_name"], bin_specs)
    return counts.select(
        "column_name", "bin_no", cutoff.alias("cutoff"), "lo", "hi", "n"
    )


def pair_histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Count rows in the non-empty 2D bins of every column pair, with each pair ordered by column name."""
    names = sorted(columns)
    ranges = df.agg(
        *[array(F.min(name), F.max(name)).cast("array<double>") for name in names]
    ).first()
    binned = df.select(
        *[
            left_closed_bin(
                as_column(name), *(lit(bound).cast("double") for bound in bounds), bins
            ).alias(f"b{i}")
            for i, (name, bounds) in enumerate(zip(names, ranges))
        ]
    )
    pairs = list(combinations(range(len(names)), 2))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count in a dense array to avoid a Spark row per listing and pair. Nulls go to an extra last bin."""
        counts = np.zeros((len(pairs), (bins + 1) ** 2), dtype=np.int64)
        for batch in batches:
            bin_ids = [np.asarray(column.fill_null(bins)) for column in batch.columns]
            for pair, (a, b) in enumerate(pairs):
                counts[pair] += np.bincount(
                    bin_ids[a] * (bins + 1) + bin_ids[b], minlength=counts.shape[1]
                )
        non_null = counts.reshape(-1, bins + 1, bins + 1)[:, :bins, :bins]
        indices = np.nonzero(non_null)
        yield pa.record_batch(
            [*map(pa.array, indices), pa.array(non_null[indices])],
            ["pair", "bin_a", "bin_b", "n"],
        )

    partial_counts = binned.mapInArrow(
        count_partition, "pair long, bin_a long, bin_b long, n long"
    )
    label_cols = [
        lit([names[pair[i]] for pair in pairs])[col("pair").cast("int")].alias(
            f"column_{side}"
        )
        for i, side in enumerate("ab")
    ]
    bin_cols = [col(name).cast("int").alias(name) for name in ("bin_a", "bin_b")]
    return partial_counts.groupBy(*label_cols, *bin_cols).agg(F.sum("n").alias("n"))


def kernel_density(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), points: int = 1000
) -> DataFrame:
    """Compute Gaussian KDE curves with Scott's bandwidth, extending half the data range on each side.

    Values are pre-aggregated to the means of narrow cells, so the kernel evaluation cost does not grow with the
    row count; the resulting error is well under 0.1% of a curve's peak. Constant columns produce no curve.
    """
    group_cols = [*keys, "column_name"]
    value, low, high, bandwidth = map(col, ("value", "low", "high", "bandwidth"))
    values = melt(df, columns, keys)
    stats = stage(
        values.groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            (stddev_samp(value) * F.pow(count("*"), -0.2)).alias("bandwidth"),
        )
        .filter(low < high)
    )
    stats_cols = stats.table.columns
    cells = (
        join_lookup(values, stats.table, group_cols, size=stats.rows)
        .groupBy(*stats_cols, floor(_CELLS_PER_BANDWIDTH * (value - low) / bandwidth))
        .agg(count("*").alias("weight"), avg(value).alias("value"))
    )
    start = low - (high - low) / 2
    step = 2 * (high - low) / (points - 1)
    x = start + col("point_no") * 2 * (high - low) / (points - 1)
    first = greatest(
        floor((value - _KERNEL_RADIUS * bandwidth - start) / step), lit(0)
    ).cast("int")
    last = least(
        ceil((value + _KERNEL_RADIUS * bandwidth - start) / step), lit(points - 1)
    ).cast("int")
    mass = (
        col("weight") * normal_density((x - value) / bandwidth) / (col("n") * bandwidth)
    )
    # Each cell contributes only to grid points within its kernel radius, so zero-fill the grid to avoid gaps.
    exploded = cells.withColumn("point_no", explode(sequence(first, last)))
    masses = exploded.select(*stats_cols, "point_no", mass.alias("mass"))
    grid_points = explode(sequence(lit(0), lit(points - 1))).alias("point_no")
    zeros = stats.table.select(*stats_cols, grid_points, lit(0.0).alias("mass"))
    densities = (
        masses.unionByName(zeros)
        .groupBy(*stats_cols, "point_no")
        .agg(F.sum("mass").alias("density"))
    )
    return densities.select(
        *group_cols, "point_no", x.alias("x"), "n", "bandwidth", "density"
    )


def iqr_fences(iqr_factor: float) -> tuple[Column, Column]:
    """Return the lower and upper fences, ``iqr_factor`` interquartile ranges beyond columns ``q1`` and ``q3``."""
    margin = iqr_factor * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute quartiles, whiskers (the extreme values within the fences) and outlier counts per group and column."""
    group_cols = [*keys, "column_name"]
    is_inlier = col("value").between(*iqr_fences(iqr_factor))
    return (
        join_lookup(
            melt(df, columns, keys), quantiles(df, columns, QUARTILES, keys), group_cols
        )
        .groupBy(*group_cols, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )
