"""Residual diagnostics per group. Inputs must have non-null ``actual`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    inline,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from homeworth.functions.binning import right_closed_bin
from homeworth.functions.columns import has_multiple_values
from homeworth.functions.normal import normal_quantile
from homeworth.operators.accuracy import regression_metrics, with_errors
from homeworth.operators.distributions import box_stats, count_in_bins, iqr_fences
from homeworth.operators.joins import join_lookup
from homeworth.operators.quantiles import QUARTILES, quantiles
from homeworth.operators.ranking import add_group_row_number, top_per_group
from homeworth.sources.scratch import materialize

TRIM_PROBABILITY = 0.975


def _with_error_cutoff(
    df: DataFrame, keys: Sequence[str], probability: float
) -> DataFrame:
    errors = with_errors(df)
    cutoffs = quantiles(errors, ["error"], {"cutoff": probability}, keys)
    return join_lookup(errors, cutoffs.select(*keys, "cutoff"), keys)


def _explode_subsets(errors: DataFrame) -> DataFrame:
    """Emit every row with ``subset_name`` 'all', and again with 'trimmed' unless its error exceeds the cutoff."""
    exploded = errors.withColumn("subset_name", explode(lit(["all", "trimmed"])))
    return exploded.filter("subset_name = 'all' OR error <= cutoff")


def trimmed_summary(
    df: DataFrame, keys: Sequence[str], probability: float = TRIM_PROBABILITY
) -> DataFrame:
    """Compute mean error metrics with and without the largest undervaluations.

    The trimmed ``mpe`` is the trimmed mean error as a percentage of the mean actual value of all rows.
    """

    def build_metrics_sql(condition: str) -> str:
        aggs = {
            "n": "count(error)",
            "cutoff": "max(cutoff)",
            "me": "avg(error)",
            "mae": "avg(absolute_error)",
            "mape": "avg(ape)",
        }
        return ", ".join(
            f"{agg} FILTER (WHERE {condition}) AS {name}" for name, agg in aggs.items()
        )

    subsets = expr(f"""array(
            struct('all' AS subset_name, {build_metrics_sql("true")}, avg(percentage_error) AS mpe),
            struct('trimmed' AS subset_name, {build_metrics_sql("error <= cutoff")},
                   try_divide(100 * avg(error) FILTER (WHERE error <= cutoff), avg(actual)) AS mpe)
        ) AS subsets""")
    return (
        _with_error_cutoff(df, keys, probability)
        .groupBy(*keys)
        .agg(subsets)
        .select(*keys, inline("subsets"))
    )


def residual_histograms(
    df: DataFrame,
    keys: Sequence[str],
    bins: int = 50,
    probability: float = TRIM_PROBABILITY,
) -> DataFrame:
    """Compute error histograms for the full and trimmed subsets, each binned over its own range."""
    group_keys = [*keys, "subset_name"]
    values = _explode_subsets(_with_error_cutoff(df, keys, probability)).select(
        *group_keys, col("error").alias("value")
    )
    ranges = values.groupBy(*group_keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return count_in_bins(values, group_keys, ranges.withColumn("bins", lit(bins)))


def residual_boxes(
    df: DataFrame, keys: Sequence[str], probability: float = TRIM_PROBABILITY
) -> DataFrame:
    """Compute the error quartiles, whiskers and outlier counts for the full and trimmed subsets."""
    subsets = _explode_subsets(_with_error_cutoff(df, keys, probability))
    return box_stats(subsets, ["error"], [*keys, "subset_name"]).drop("column_name")


def qq_points(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    probability: float = TRIM_PROBABILITY,
) -> DataFrame:
    """Compute normal Q-Q plot points and reference line values for the full and trimmed residuals.

    Trimming removes only the largest errors, so both subsets can share one sort.
    """

    def build_moments(condition: str) -> Column:
        return expr(
            f"struct(count_if({condition}) AS n, avg(error) FILTER (WHERE {condition}) AS mean,"
            f" stddev_pop(error) FILTER (WHERE {condition}) AS deviation)"
        )

    errors = _with_error_cutoff(df, keys, probability).select(
        *keys, id_col, "error", "cutoff"
    )
    ranked = add_group_row_number(
        errors,
        keys,
        ["error", id_col],
        "place",
        whole=build_moments("true"),
        trimmed=build_moments("error <= cutoff"),
    )
    subset_stats = when(col("subset_name") == "all", col("whole")).otherwise(
        col("trimmed")
    )
    return (
        _explode_subsets(ranked)
        .withColumn("level", col("place") / (subset_stats.n + 1))
        .withColumn("normal_quantile", normal_quantile(col("level")))
        .withColumn(
            "line_value",
            subset_stats["mean"] + subset_stats.deviation * col("normal_quantile"),
        )
        .select(
            *keys,
            "subset_name",
            "place",
            col("error").alias("residual"),
            "normal_quantile",
            "line_value",
        )
    )


def scaled_residuals(df: DataFrame, keys: Sequence[str], bins: int = 6) -> DataFrame:
    """Add the error scaled by its group's standard deviation (null if constant) and the prediction's ``fitted_bin``."""
    errors = with_errors(df)
    group_stats = errors.groupBy(*keys).agg(
        when(has_multiple_values("error"), stddev_pop("error")).alias("_deviation"),
        F.min("predicted").alias("_low"),
        F.max("predicted").alias("_high"),
    )
    return join_lookup(errors, group_stats, keys).select(
        *errors.columns,
        try_divide("error", "_deviation").alias("scaled_residual"),
        right_closed_bin(col("predicted"), col("_low"), col("_high"), bins).alias(
            "fitted_bin"
        ),
    )


def top_inlier_errors(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    skip: int = 250,
    k: int = 5,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return each group's ``k`` largest absolute errors, excluding the top ``skip`` and IQR outliers among the rest."""
    order = [desc("absolute_error"), asc(id_col)]
    scaled = scaled_residuals(df, keys).filter("scaled_residual IS NOT NULL")
    skipped_ids = top_per_group(with_errors(df), keys, order, skip).select(id_col)
    remaining = materialize(
        join_lookup(scaled, skipped_ids, [id_col], "left_anti").drop(
            "error", "percentage_error", "ape"
        )
    )
    quartiles = quantiles(remaining, ["scaled_residual"], QUARTILES, keys).select(
        *keys, "q1", "q3"
    )
    inliers = join_lookup(remaining, quartiles, keys).filter(
        col("scaled_residual").between(*iqr_fences(iqr_multiplier))
    )
    return top_per_group(inliers.drop("q1", "q3"), keys, order, k)


def calibration(df: DataFrame, keys: Sequence[str], bins: int = 6) -> DataFrame:
    """Compute the error mean and standard deviation in equal-width bins of the predicted and of the actual value."""
    group_keys = [*keys, "axis"]
    unpivoted = df.selectExpr(
        *keys,
        "actual",
        "predicted",
        "stack(2, 'predicted', predicted, 'actual', actual) AS (axis, value)",
    )
    ranges = unpivoted.groupBy(*group_keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_no = right_closed_bin(col("value"), col("low"), col("high"), bins)
    binned = join_lookup(unpivoted, ranges, group_keys).withColumn("bin_no", bin_no)
    metrics = regression_metrics(
        binned,
        [*group_keys, "bin_no"],
        ["n", "mean_actual", "mean_predicted", "me", "error_std_sample"],
    )
    return metrics.withColumnsRenamed(
        {"me": "mean_error", "error_std_sample": "error_std"}
    )


def error_trend(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of the prediction on the overvaluation; return its coefficients and ``r2``."""
    covariance = covar_pop("predicted", "error")
    slope = when(
        has_multiple_values("error"),
        when(
            has_multiple_values("predicted"), try_divide(covariance, var_pop("error"))
        ).otherwise(0.0),
    )
    r2 = when(
        has_multiple_values("predicted"),
        try_divide(slope * covariance, var_pop("predicted")),
    )
    return (
        with_errors(df, overvaluation=True)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            slope.alias("slope"),
            (avg("predicted") - slope * avg("error")).alias("intercept"),
            r2.alias("r2"),
        )
    )
