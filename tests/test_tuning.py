"""Test learners, hyperparameter searches and error curves against brute-force trees and directly fitted models."""

from __future__ import annotations

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import DenseVector
from homeworth.ml.learners import PREDICTED, learner
from homeworth.ml.stages import FeatureVector
from homeworth.ml.training import fit_pipeline, build_model_pipeline, predict
from homeworth.session import CONCURRENT_JOBS
from tests.support import settings


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(3)
    homes = pd.DataFrame(
        {"row_id": range(60), "x": rng.permutation(60), "z": rng.permutation(60)}
    )
    return homes.assign(
        y=3 + np.sin(homes.x / 9) + homes.z / 60 + rng.normal(0, 0.3, 60)
    )


@pytest.fixture(scope="module")
def matrix(spark, frame):
    return FeatureVector(["x", "z"]).transform(
        spark.createDataFrame(frame).repartition(1)
    )


def collect_predictions(model, rows) -> list[float]:
    return [
        row[1]
        for row in sorted(model.transform(rows).select("row_id", PREDICTED).collect())
    ]


def brute_force_tree(rows: pd.DataFrame, max_depth: int, min_split: int) -> pd.Series:
    """Fit a regression tree by exhaustive split search and return each row's leaf mean.

    A split is valid only if each child has at least ``min_split / 2`` rows.
    """
    splits = [
        rows[feature] <= threshold
        for feature in "xz"
        for threshold in sorted(rows[feature])
    ]
    splits = [
        left for left in splits if 2 * min(left.sum(), (~left).sum()) >= min_split
    ]
    if max_depth == 0 or not splits:
        return pd.Series(rows.y.mean(), rows.index)
    best = min(
        splits,
        key=lambda left: sum(
            rows.y[mask].var(ddof=0) * mask.sum() for mask in (left, ~left)
        ),
    )
    return pd.concat(
        [
            brute_force_tree(rows[mask], max_depth - 1, min_split)
            for mask in (best, ~best)
        ]
    ).sort_index()


@pytest.mark.parametrize(
    ("max_depth", "min_split"), [(2, 2), (12, 2), (12, 7), (4, 10), (3, 61)]
)
def test_tree_respects_max_depth_and_min_split(frame, matrix, max_depth, min_split):
    tree = learner("tree", "y", max_depth=max_depth, min_split=min_split).fit(matrix)
    assert collect_predictions(tree, matrix) == pytest.approx(
        brute_force_tree(frame, max_depth, min_split).tolist()
    )


def predict_per_tree(trees, frame) -> np.ndarray:
    vectors = list(map(DenseVector, frame[["x", "z"]].to_numpy()))
    return np.array([[tree.predict(vector) for vector in vectors] for tree in trees])


def test_seeded_fit_is_independent_of_parallelism(spark, monkeypatch):
    def fit_and_predict(cores: int) -> list[float]:
        columns = [
            f"xxhash64(id, {seed}) / 1e19 AS {name}"
            for seed, name in enumerate(("x", "z", "noise"))
        ]
        df = spark.range(0, 50_000, 1, cores).selectExpr(
            "id AS row_id", *columns, "x * z + noise AS y"
        )
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with settings(
            spark, {CONCURRENT_JOBS: cores, "spark.sql.shuffle.partitions": cores}
        ):
            pipeline = build_model_pipeline(
                learner("forest", "y", n_trees=3, max_depth=4), ["x", "z"]
            )
            return collect_predictions(
                fit_pipeline(pipeline, df), df.where("row_id < 500")
            )

    assert fit_and_predict(2) == pytest.approx(fit_and_predict(4), rel=1e-9)
