"""Regression and classification metrics for any grouping of the scored rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    count,
    count_if,
    explode,
    expr,
    format_number,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from homeworth.functions.errors import AGGREGATES, QUANTILES, error_columns
from homeworth.operators.quantiles import Quantile, summarize

# (column name, inclusive lower bound, inclusive upper bound)
Slice = tuple[str, float, float]

FULL_REPORT_METRICS = (
    "n",
    "rmse",
    "r2",
    "me",
    "mae",
    "mape",
    "median_error",
    "median_ae",
    "median_ape",
    "within_5",
    "within_10",
    "within_25",
    "error_std",
    "interval_low",
    "interval_high",
)


def with_errors(
    df: DataFrame,
    actual: Column | str = "actual",
    predicted: str = "predicted",
    overvaluation: bool = False,
) -> DataFrame:
    """Add ``error``, ``absolute_error``, ``percentage_error`` and ``ape`` to each row."""
    return df.withColumns(error_columns(actual, predicted, overvaluation))


def regression_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = FULL_REPORT_METRICS,
    *,
    actual: str = "actual",
    predicted: str = "predicted",
    overvaluation: bool = False,
    extra: Mapping[str, Column | Quantile] | None = None,
    level: float = 0.95,
) -> DataFrame:
    """Compute the named ``homeworth.functions.errors`` metrics per group, ignoring null actuals and predictions.

    ``extra`` adds aggregates over all of the group's rows, or additional quantiles as ``(column, probability)``.
    ``interval_low`` and ``interval_high`` bound the central error interval with coverage ``level``.
    """
    if not 0 < level <= 1:
        raise ValueError(
            f"The level of an interval lies above 0 and at most at 1, not at {level}"
        )
    quantiles = QUANTILES | {
        "interval_low": ("error", (1 - level) / 2),
        "interval_high": ("error", (1 + level) / 2),
    }
    is_scored = col(actual).isNotNull() & col(predicted).isNotNull()
    masked_columns = {
        "actual": when(is_scored, col(actual)),
        "predicted": when(is_scored, col(predicted)),
    }
    errors_df = with_errors(df.withColumns(masked_columns), overvaluation=overvaluation)
    aggregations = {
        name: quantiles.get(name) or expr(AGGREGATES[name]) for name in metrics
    }
    return summarize(errors_df, keys, {**(extra or {}), **aggregations})


def ratio_metrics(
    df: DataFrame, keys: Sequence[str], actual: str = "actual"
) -> DataFrame:
    """Compute errors as percentages of each group's mean and median actual, strict hit rates and prediction spread."""
    other_metrics = [
        "under_5",
        "under_10",
        "under_25",
        "prediction_std",
        "prediction_low",
        "prediction_high",
        "pct_error_std",
    ]
    metrics_df = regression_metrics(
        df,
        keys,
        ["n", "wape", "median_ae", "median_actual", *other_metrics],
        actual=actual,
    )
    ratio = try_divide(100 * col("median_ae"), col("median_actual")).alias(
        "median_ae_ratio"
    )
    return metrics_df.select(*keys, "n", "wape", "median_ae", ratio, *other_metrics)


def format_metrics(metrics_df: DataFrame, places: int = 2) -> DataFrame:
    """Format metrics for display: amounts as integers with thousands separators, other doubles rounded."""
    amount_cols = {"rmse", "me", "mae", "median_error", "median_ae"}
    double_cols = [name for name, dtype in metrics_df.dtypes if dtype == "double"]
    return metrics_df.withColumns(
        {
            c: format_number(c, 0) if c in amount_cols else bround(c, places)
            for c in double_cols
        }
    )


def with_pooled_group(df: DataFrame, key: str, label: str) -> DataFrame:
    """Duplicate each row with ``key`` set to ``label``, so one aggregation yields per-group and overall results."""
    return df.withColumn(key, explode(array(key, lit(label))))


def append_mean_row(
    metrics_df: DataFrame, key: str, label: str, sum_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Append a row with the unweighted mean of each metric across groups, summing ``sum_cols`` instead."""
    aggregations = [
        (F.sum if name in sum_cols else avg)(name).alias(name)
        for name in metrics_df.columns
        if name != key
    ]
    return with_pooled_group(metrics_df, key, label).groupBy(key).agg(*aggregations)


def explode_by_slice(df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Emit each row once per distinct slice ``(column_name, lo, hi)`` that it matches. Bounds are inclusive."""
    bound_type = (
        "long"
        if all(isinstance(bound, int) for _, *bounds in slices for bound in bounds)
        else "double"
    )
    matches = [
        when(
            col(name).between(lo, hi),
            struct(lit(name), lit(lo), lit(hi)).cast(
                f"struct<column_name: string, lo: {bound_type}, hi: {bound_type}>"
            ),
        )
        for name, lo, hi in dict.fromkeys(map(tuple, slices))
    ]
    return df.select("*", inline(array(*matches))).filter("column_name IS NOT NULL")


def confusion_counts(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Return the non-zero cells ``(true_class, predicted_class, n)`` of each group's confusion matrix."""
    class_cols = [
        col(actual).alias("true_class"),
        col(predicted).alias("predicted_class"),
    ]
    return (
        df.dropna(subset=[actual, predicted])
        .groupBy(*keys, *class_cols)
        .agg(count("*").alias("n"))
    )


def classification_metrics(
    confusion_df: DataFrame,
    keys: Sequence[str],
    positive_label: object = 1,
    binary: bool | None = None,
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per group from the output of ``confusion_counts``.

    If ``binary``, the scores are those of the positive class. Otherwise they are macro-averaged over all true and
    predicted classes. By default a group is binary if it has exactly two true classes. A score with a zero
    denominator is 0.
    """
    unpivoted_df = confusion_df.selectExpr(
        *keys,
        "stack(2, true_class, n, 0L, if(true_class = predicted_class, n, 0L), predicted_class, 0L, n, 0L)"
        " AS (label, truths, guesses, hits)",
    )
    class_counts = unpivoted_df.groupBy(*keys, "label").agg(
        *[F.sum(c).alias(c) for c in ("truths", "guesses", "hits")]
    )
    is_binary = count_if(col("truths") > 0) == 2 if binary is None else lit(binary)

    def aggregate_score(numerator: str, denominator: str) -> Column:
        score = expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")
        return when(
            is_binary, F.sum(when(col("label") == positive_label, score).otherwise(0))
        ).otherwise(avg(score))

    return class_counts.groupBy(*keys).agg(
        when(is_binary, "binary").otherwise("macro").alias("averaging"),
        try_divide(F.sum("hits"), F.sum("truths")).alias("accuracy"),
        aggregate_score("hits", "guesses").alias("precision_score"),
        aggregate_score("hits", "truths").alias("recall_score"),
        aggregate_score("2 * hits", "truths + guesses").alias("f1_score"),
    )


def full_confusion_matrix(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add zero-count cells to ``confusion_counts``. The size is quadratic in the number of classes, not of rows."""
    classes = confusion_df.select(
        *keys, explode(array("true_class", "predicted_class"))
    ).distinct()
    class_pairs = classes.toDF(*keys, "true_class").join(
        classes.toDF(*keys, "predicted_class"), list(keys)
    )
    zero_counts = class_pairs.withColumn("n", lit(0))
    return (
        confusion_df.unionByName(zero_counts)
        .groupBy(*keys, "true_class", "predicted_class")
        .agg(F.sum("n").alias("n"))
    )
