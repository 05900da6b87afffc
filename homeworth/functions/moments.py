"""Mergeable moments: count, mean and sum of squared deviations (Chan, Golub and LeVeque 1979)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, count, sqrt, struct, var_pop, when


def _moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    return struct(n.alias("n"), mean.alias("mean"), m2.alias("squares"))


def aggregate_moments(col_name: str) -> Column:
    """Aggregate a group's non-null values into a moments struct."""
    return _moments_struct(
        count(col_name), avg(col_name), var_pop(col_name) * count(col_name)
    )


def merge_moments(a: Column, b: Column) -> Column:
    """Merge the moments of two sets of values; ``b`` may be null."""
    n, delta = a.n + b.n, b["mean"] - a["mean"]
    merged = _moments_struct(
        n,
        a["mean"] + delta * b.n / n,
        a.squares + b.squares + delta * delta * a.n * b.n / n,
    )
    return when(b.isNull() | (b.n == 0), a).when(a.n == 0, b).otherwise(merged)


def mean_from_moments(moments: Column) -> Column:
    return moments["mean"]


def stddev_from_moments(moments: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return when(moments.n > 1, sqrt(moments.squares / (moments.n - 1)))
