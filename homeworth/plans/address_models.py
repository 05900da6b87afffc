"""Price models that use address features instead of zone mean prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from homeworth.functions.columns import long_lit
from homeworth.ml.learners import PREDICTED, learner
from homeworth.ml.training import build_feature_stages, fit_learners, predict
from homeworth.operators.accuracy import ratio_metrics, regression_metrics, with_errors
from homeworth.operators.joins import union_by_name
from homeworth.operators.profiling import frequencies
from homeworth.plans.addresses import ADDRESS_CATEGORIES, address_features
from homeworth.plans.preparation import PREPARED_FEATURES, ZONE_MEANS, Preparation
from homeworth.session import map_concurrently, run_concurrently
from homeworth.sources.scratch import materialize, new_scratch_path
from homeworth.sources.versioned import publish_reports

__all__ = ["address_price_model", "compare_address_models"]

NUMERIC_FEATURES = (
    *[name for name in PREPARED_FEATURES if name not in ("cusec", *ZONE_MEANS)],
    "numero",
)


def _load_tables_with_addresses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the prepared train and test rows with a positive price, inner-joined to their address features."""

    def prepare_splits() -> list[DataFrame]:
        prepared = Preparation.of(spark, data_dir)
        return [prepared.train, prepared.test]

    splits, addresses = run_concurrently(
        spark, prepare_splits, lambda: materialize(address_features(spark, data_dir))
    )
    return map_concurrently(
        spark,
        lambda df: materialize(df.filter("price > 0").join(addresses, "row_id")),
        splits,
    )


def _predict_test_set(
    train: DataFrame, test: DataFrame, models: Sequence[str]
) -> DataFrame:
    stages = build_feature_stages(NUMERIC_FEATURES, ADDRESS_CATEGORIES)
    fitted_models = fit_learners(
        stages, [learner(name, "price") for name in models], train
    )
    return materialize(
        union_by_name(
            predict(model, test).select(
                lit(name).alias("model_name"), "row_id", "district", "price", PREDICTED
            )
            for name, model in zip(models, fitted_models)
        )
    )


def _find_unseen_categories(train: DataFrame, test: DataFrame) -> DataFrame:
    categories = {name: col(name) for name in ADDRESS_CATEGORIES}
    train_counts, test_counts = (
        frequencies(df, categories, "column_name", "category") for df in (train, test)
    )
    return test_counts.join(train_counts, ["column_name", "category"], "left_anti")


def address_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test prices with boosted trees on listing attributes, street class, district and neighbourhood."""
    train, test = _load_tables_with_addresses(spark, data_dir)
    predictions = _predict_test_set(train, test, ["boost"])
    reports = {
        "unseen_categories": lambda: _find_unseen_categories(train, test),
        "ratio_metrics": lambda: ratio_metrics(predictions, ["model_name"], "price"),
    }
    publish_reports(spark, output_dir or new_scratch_path(spark, "reports"), reports)
    return with_errors(predictions, "price").select(
        "row_id", "district", "price", PREDICTED, "error", "ape"
    )


def compare_address_models(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("tree", "forest", "boost"),
) -> DataFrame:
    """Compare the regression metrics of several models on the same address-enriched train/test split."""
    train, test = _load_tables_with_addresses(spark, data_dir)
    metrics = ["rmse", "mae", "me", "wape", "r2", "under_5", "under_10", "under_25"]
    extra_aggs = {
        "n_train": long_lit(train.count()),
        "n_test": count("*"),
        "mean_price": avg("price"),
    }
    return regression_metrics(
        _predict_test_set(train, test, models),
        ["model_name"],
        metrics,
        actual="price",
        extra=extra_aggs,
    )
