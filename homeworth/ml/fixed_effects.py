"""Fixed-effects least squares with per-group intercepts and shared slopes, for any number of groups.

Demeaning within each group eliminates the intercepts, leaving a regression on the features alone. Spark aggregates its
cross-product matrix, whose size is independent of the number of rows and groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count

from homeworth.functions.columns import total
from homeworth.operators.joins import join_lookup
from homeworth.sources.scratch import stage

# Approximate relative rounding error left by a feature that is constant within groups or collinear with others.
_ROUNDING_NOISE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FixedEffects:
    """Result of a fixed-effects fit: ``slopes`` by feature name and a ``groups`` DataFrame.

    ``groups`` holds each group's keys, row count (``n``), mean target (``mean``), and fitted value at the overall
    feature means (``adjusted``).
    """

    slopes: dict[str, float]
    groups: DataFrame


def fit_fixed_effects(
    rows: DataFrame, keys: Sequence[str], target: Column, features: Mapping[str, Column]
) -> FixedEffects:
    """Fit on rows with no missing keys, features or target. Uses the minimum-norm slopes if they are not unique."""
    value_cols = [f"_value_{i}" for i in range(len(features) + 1)]
    value_exprs = [
        column.cast("double").alias(name)
        for name, column in zip(value_cols, [*features.values(), target])
    ]
    staged_rows = stage(
        rows.select(*keys, *value_exprs).dropna(), means=array(*map(avg, value_cols))
    )
    staged_groups = stage(
        staged_rows.table.groupBy(*keys).agg(
            count("*").alias("n"), array(*map(avg, value_cols)).alias("_means")
        )
    )

    joined_df = join_lookup(
        staged_rows.table,
        staged_groups.table,
        keys,
        size=staged_groups.rows,
        spread_by=value_cols[-1:],
    )
    demeaned_df = joined_df.selectExpr(
        f"zip_with(array({', '.join(value_cols)}), _means, (value, mean) -> value - mean) AS row"
    )
    cross_products = array(
        *[F.sum(col("value") * col("row")[j]) for j in range(len(value_cols))]
    )
    scatter_rows = (
        demeaned_df.selectExpr("row", "posexplode(row) AS (line, value)")
        .groupBy("line")
        .agg(cross_products)
        .collect()
    )
    scatter = np.zeros((len(value_cols), len(value_cols)))
    overall_means = np.array([mean or 0.0 for mean in staged_rows.measures["means"]])
    for row_index, sums in scatter_rows:
        scatter[row_index] = sums
    staged_rows.discard()

    slopes = _solve_min_norm(
        scatter[:-1, :-1], scatter[:-1, -1], staged_rows.rows * overall_means[:-1] ** 2
    ).tolist()
    group_means = col("_means")
    feature_effect = total(
        (group_means[i] - mean) * slope
        for i, (mean, slope) in enumerate(zip(overall_means.tolist(), slopes))
    )
    target_mean = group_means[len(features)]
    groups_df = staged_groups.table.select(
        *keys,
        "n",
        target_mean.alias("mean"),
        (target_mean - feature_effect).alias("adjusted"),
    )
    return FixedEffects(dict(zip(features, slopes)), groups_df)


def _solve_min_norm(
    scatter: np.ndarray, target_products: np.ndarray, magnitudes: np.ndarray
) -> np.ndarray:
    """Solve the normal equations. Rank is determined from the correlation matrix, so it ignores feature scale."""
    has_variance = scatter.diagonal() > _ROUNDING_NOISE * magnitudes
    scales = np.sqrt(scatter.diagonal()[has_variance])
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter[np.ix_(has_variance, has_variance)] / np.outer(scales, scales)
    )
    eigenvectors = eigenvectors / scales[:, None]
    is_identified = eigenvalues > _COLLINEARITY_TOLERANCE
    identified_basis = eigenvectors[:, is_identified]
    null_basis = np.linalg.qr(eigenvectors[:, ~is_identified]).Q
    solution = identified_basis @ (
        target_products[has_variance] @ identified_basis / eigenvalues[is_identified]
    )
    slopes = np.zeros(len(scatter))
    slopes[has_variance] = solution - null_basis @ (solution @ null_basis)
    return slopes
