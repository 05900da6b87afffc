"""Tree learners for Spark ML pipelines, configured through a common set of hyperparameter names."""

from __future__ import annotations

import math
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from homeworth.ml.boosting import OverlappedGBTRegressor
from homeworth.ml.forests import GroupedForestRegressor
from homeworth.ml.stages import get_explicit_params
from homeworth.operators.splitting import SEED

PREDICTED = "predicted"

_FOREST_DEFAULTS = {"n_trees": 100, "max_features": "all", "cacheNodeIds": True}

# Estimator class and default settings per preset. A forest's trees share the same passes over the data. Spark's
# built-in boosting needs one pass per level of each tree, whereas overlapped boosting needs one per tree.
PRESETS: dict[str, tuple[type[Estimator], dict[str, Any]]] = {
    "tree": (DecisionTreeRegressor, {"max_depth": 10, "min_leaf": 10, "max_bins": 64}),
    "forest": (
        RandomForestRegressor,
        {**_FOREST_DEFAULTS, "max_depth": 12, "min_leaf": 5},
    ),
    # Uses Spark's maximum depth. Each leaf needs 1/20,000 of the rows, which bounds the model size on any dataset.
    "forest_deep": (
        GroupedForestRegressor,
        {
            **_FOREST_DEFAULTS,
            "max_depth": 30,
            "min_leaf": 2,
            "minWeightFractionPerNode": 5e-5,
        },
    ),
    "boost": (
        GBTRegressor,
        {"n_trees": 100, "max_depth": 4, "min_leaf": 10, "learning_rate": 0.15},
    ),
    "boost_shallow": (
        GBTRegressor,
        {"n_trees": 100, "max_depth": 3, "learning_rate": 0.1},
    ),
    "boost_deep": (
        GBTRegressor,
        {"n_trees": 100, "max_depth": 6, "learning_rate": 0.3, "max_bins": 256},
    ),
    "boost_slow": (
        OverlappedGBTRegressor,
        {
            "n_trees": 1000,
            "max_depth": 6,
            "learning_rate": 0.03,
            "max_features": 0.5,
            "treesPerPass": 8,
        },
    ),
    "classifier": (
        RandomForestClassifier,
        {"n_trees": 10, "max_depth": 7, "min_leaf": 5, "max_features": "onethird"},
    ),
}


def _to_spark_param(setting: str, value: Any, is_boosted: bool) -> tuple[str, Any]:
    match setting:
        case "n_trees":
            return ("maxIter" if is_boosted else "numTrees"), value
        case "max_depth":
            return "maxDepth", value
        case "max_bins":
            return "maxBins", value
        case "min_leaf":
            return "minInstancesPerNode", value
        case "min_split":
            # Spark only constrains the size of child nodes, so require half the rows in each child.
            return "minInstancesPerNode", math.ceil(value / 2)
        case "max_features":
            return "featureSubsetStrategy", str(value)
        case "learning_rate":
            # The gradient of Spark's squared loss is twice the residual, so halve the step size.
            return "stepSize", value / 2
    return setting, value


def as_forest(learner: Estimator) -> Estimator:
    """Convert a regression tree to an equivalent single-tree forest without bootstrap, which supports more params."""
    if isinstance(learner, DecisionTreeRegressor):
        return RandomForestRegressor(
            **get_explicit_params(learner), numTrees=1, bootstrap=False
        )
    return learner


def configure_learner(
    learner: Estimator,
    *,
    overlapped: bool | None = None,
    grouped: bool | None = None,
    **settings: Any,
) -> Estimator:
    """Return a copy of the learner with ``settings`` applied. Unrecognized names are passed through as Spark params.

    ``overlapped`` selects the boosting implementation and ``grouped`` the forest one. Other learners ignore them.
    """
    if "max_features" in settings:
        learner = as_forest(learner)
    cls, is_boosted = type(learner), isinstance(learner, GBTRegressor)
    if is_boosted and overlapped is not None:
        cls = OverlappedGBTRegressor if overlapped else GBTRegressor
    if isinstance(learner, RandomForestRegressor) and grouped is not None:
        cls = GroupedForestRegressor if grouped else RandomForestRegressor
    overrides = dict(
        _to_spark_param(name, value, is_boosted) for name, value in settings.items()
    )
    return cls(
        **{
            name: value
            for name, value in get_explicit_params(learner).items()
            if hasattr(cls, name)
        }
        | overrides
    )


def learner(preset: str, target: str, **settings: Any) -> Estimator:
    """Build a seeded estimator from ``PRESETS`` that predicts ``target`` into the ``predicted`` column."""
    if preset not in PRESETS:
        raise ValueError(f"Unknown learner {preset!r}; choose from {list(PRESETS)}")
    cls, defaults = PRESETS[preset]
    return configure_learner(
        cls(labelCol=target, predictionCol=PREDICTED, seed=SEED), **defaults | settings
    )


def get_hyperparameters(stage: Estimator) -> dict[str, Any]:
    return {
        param.name: value
        for param, value in sorted(
            stage.extractParamMap().items(), key=lambda p: p[0].name
        )
    }
