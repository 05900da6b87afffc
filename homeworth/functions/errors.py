"""Row-level prediction errors and aggregate error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from homeworth.functions.columns import as_column

HIT_RATE_THRESHOLDS = (5, 10, 25)

# SQL aggregate expressions over ``actual``, ``predicted`` and the columns returned by ``error_columns``.
AGGREGATES = {
    "n": "count(error)",
    "mean_actual": "avg(actual)",
    "mean_predicted": "avg(predicted)",
    "me": "avg(error)",
    "mae": "avg(absolute_error)",
    "mse": "avg(error * error)",
    "rmse": "sqrt(avg(error * error))",
    "mpe": "avg(percentage_error)",
    "mape": "avg(ape)",
    "mape_fraction": "avg(CASE WHEN actual > 0 THEN absolute_error / actual END)",
    "wape": "try_divide(100 * avg(absolute_error), avg(actual))",
    "r2": "CASE WHEN min(actual) < max(actual) THEN 1 - try_divide(avg(error * error), var_pop(actual)) END",
    "error_std": "stddev_pop(error)",
    "error_std_sample": "stddev_samp(error)",
    "pct_error_std": "stddev_samp(percentage_error)",
    "prediction_std": "stddev_samp(predicted)",
    "prediction_std_pop": "stddev_pop(predicted)",
    "prediction_low": "avg(predicted) - 1.95D * stddev_samp(predicted)",
    "prediction_high": "avg(predicted) + 1.95D * stddev_samp(predicted)",
    "n_over": "count_if(predicted > actual)",
    "n_under": "count_if(predicted < actual)",
    "over_ape": "avg(ape * int(predicted > actual))",
    "under_ape": "avg(ape * int(predicted < actual))",
    **{
        f"within_{threshold}": f"100 * avg(int(ape <= {threshold}))"
        for threshold in HIT_RATE_THRESHOLDS
    },
    **{
        f"under_{threshold}": f"100 * avg(int(ape < {threshold}))"
        for threshold in HIT_RATE_THRESHOLDS
    },
}

# Exact quantiles of the same columns, as (column, probability).
QUANTILES = {
    "median_actual": ("actual", 0.5),
    "median_error": ("error", 0.5),
    "median_ae": ("absolute_error", 0.5),
    "median_ape": ("ape", 0.5),
}


def error_columns(
    actual: Column | str, predicted: Column | str, overvaluation: bool = False
) -> dict[str, Column]:
    """Return signed, absolute and percentage error columns. Percentages are null unless ``actual`` is positive.

    The signed error is ``actual - predicted``, or ``predicted - actual`` when ``overvaluation`` is true.
    """
    actual = as_column(actual)
    predicted = as_column(predicted)
    error = predicted - actual if overvaluation else actual - predicted
    return {
        "error": error,
        "absolute_error": F.abs(error),
        "percentage_error": when(actual > 0, 100 * error / actual),
        "ape": when(actual > 0, 100 * F.abs(error) / actual),
    }
