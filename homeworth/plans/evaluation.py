"""Accuracy reports and residual diagnostics for the logged predictions of each model run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from homeworth.operators import accuracy, residuals
from homeworth.operators.accuracy import regression_metrics
from homeworth.sources.schemas import IS_VALID_VALUATION
from homeworth.sources.tables import read_table

__all__ = [
    "calibration_table",
    "classification_scores",
    "macro_scores",
    "over_under_valuation",
    "ratio_report",
    "regression_report",
    "residual_box_stats",
    "residual_histogram",
    "residual_qq_points",
    "residual_trend",
    "row_errors",
    "run_scaled_residuals",
    "trimmed_residual_summary",
    "worst_typical_errors",
]

RUN_KEYS = ["run_name"]


def usable_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valuations", IS_VALID_VALUATION)


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of every logged prediction. Positive errors indicate overvaluation."""
    entries = read_table(spark, data_dir, "valuations").select(
        "entry_id", "run_name", "row_id", "actual", "predicted"
    )
    return accuracy.with_errors(entries, overvaluation=True).drop("actual", "predicted")


def regression_report(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Build each run's full accuracy report: mean and median errors, hit rates and an error interval at ``level``."""
    return regression_metrics(
        usable_valuations(spark, data_dir),
        RUN_KEYS,
        accuracy.FULL_REPORT_METRICS,
        level=level,
    )


def macro_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's bias, dispersion and goodness of fit. Positive errors indicate overvaluation."""
    metrics = [
        "n",
        "me",
        "mae",
        "mse",
        "rmse",
        "mpe",
        "mape",
        "error_std",
        "error_std_sample",
        "r2",
    ]
    scores = regression_metrics(
        usable_valuations(spark, data_dir), RUN_KEYS, metrics, overvaluation=True
    )
    return scores.withColumnRenamed("error_std", "error_std_pop")


def ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's errors relative to the typical price, strict hit rates and prediction dispersion."""
    return accuracy.ratio_metrics(usable_valuations(spark, data_dir), RUN_KEYS)


def over_under_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's percentage error into overvaluation and undervaluation."""
    breakdown = regression_metrics(
        usable_valuations(spark, data_dir),
        RUN_KEYS,
        ["n", "n_over", "n_under", "over_ape", "under_ape"],
    )
    return breakdown.withColumn(
        "mean_of_both", (col("over_ape") + col("under_ape")) / 2
    )


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier run's confusion matrix, with the run's metrics joined to every cell."""
    counts = accuracy.confusion_counts(
        read_table(spark, data_dir, "class_predictions"),
        RUN_KEYS,
        "true_class",
        "predicted_class",
    )
    return accuracy.full_confusion_matrix(counts, RUN_KEYS).join(
        accuracy.classification_metrics(counts, RUN_KEYS), RUN_KEYS
    )


def trimmed_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean errors before and after trimming its largest 2.5% of undervaluations."""
    return residuals.trimmed_summary(usable_valuations(spark, data_dir), RUN_KEYS)


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of each run's untrimmed and trimmed residuals."""
    return residuals.residual_histograms(
        usable_valuations(spark, data_dir), RUN_KEYS, bins
    )


def residual_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each run's untrimmed and trimmed residuals."""
    return residuals.residual_boxes(usable_valuations(spark, data_dir), RUN_KEYS)


def run_scaled_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each residual scaled by its run's standard deviation, with its fitted-value bin and log-scaled APE."""
    scaled = residuals.scaled_residuals(usable_valuations(spark, data_dir), RUN_KEYS)
    return scaled.select(
        "entry_id",
        "run_name",
        "scaled_residual",
        "fitted_bin",
        log1p("ape").alias("log_ape"),
    )


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for the untrimmed and trimmed residuals, to assess the tails."""
    return residuals.qq_points(usable_valuations(spark, data_dir), RUN_KEYS, "entry_id")


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 6) -> DataFrame:
    """Compute each run's bias and dispersion per price bin."""
    return residuals.calibration(usable_valuations(spark, data_dir), RUN_KEYS, bins)


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend between each run's predictions and errors."""
    return residuals.error_trend(usable_valuations(spark, data_dir), RUN_KEYS)


def worst_typical_errors(
    spark: SparkSession, data_dir: str, skip: int = 250, k: int = 5
) -> DataFrame:
    """Return each run's ``k`` largest errors after excluding outliers, which are mostly mistyped prices."""
    entries = usable_valuations(spark, data_dir).select(
        "run_name", "entry_id", "row_id", "actual", "predicted"
    )
    top_errors = residuals.top_inlier_errors(entries, RUN_KEYS, "entry_id", skip, k)
    return top_errors.select(
        "run_name", "place", "entry_id", "row_id", "predicted", "scaled_residual"
    )
