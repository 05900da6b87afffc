"""Test the large-table estimators against brute-force trees and Spark ML."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from homeworth.ml import boosting, large_forests, subtrees
from homeworth.ml.blocks import Block
from homeworth.ml.forests import fit_learner, to_scalable_learner
from homeworth.ml.histograms import Bins, find_best_splits
from homeworth.ml.learners import learner
from homeworth.ml.stages import FeatureVector
from homeworth.ml.training import fit_learners, predict
from tests.support import force_large_table_mode, measure_peak_memory
from tests.test_tuning import brute_force_tree, collect_predictions


def generate_homes(n: int = 400) -> pd.DataFrame:
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(
        {"row_id": range(n), "x": rng.integers(0, 14, n), "z": rng.integers(0, 9, n)}
    )
    return pdf.assign(y=9 + np.sin(pdf.x / 2) * pdf.z / 4 + rng.normal(0, 0.2, n))


def assemble_features(spark, pdf):
    return FeatureVector(["x", "z"]).transform(spark.createDataFrame(pdf).coalesce(2))


def test_each_tree_matches_brute_force_on_its_bootstrap_sample(spark, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "_fit", pytest.fail)
    monkeypatch.setattr(subtrees, "_NODES_AT_ONCE", 2)
    pdf = generate_homes()
    estimator = learner("forest", "y", n_trees=2, max_depth=9, min_leaf=3)
    features_df = assemble_features(spark, pdf)
    with force_large_table_mode(spark, 1000):
        forest = fit_learner(estimator, features_df)
    row_hashes = sorted(
        features_df.select("row_id", xxhash64(monotonically_increasing_id())).collect()
    )
    for tree, config in zip(
        forest.trees, large_forests._build_tree_configs(estimator, 400, 2), strict=True
    ):
        row_idx, sample_counts = config.bag(np.arange(400), np.array(row_hashes)[:, 1])
        sample = pdf.iloc[row_idx.repeat(sample_counts.astype(int))].reset_index(
            drop=True
        )
        assert 220 < len(row_idx) < 290 and 340 < len(sample) < 460
        np.testing.assert_allclose(
            tree.predict(sample[["x", "z"]].to_numpy(float)),
            brute_force_tree(sample, 9, 6),
        )


def test_tree_without_sampling_matches_spark_ml(spark):
    features_df = assemble_features(spark, generate_homes())
    estimator = learner("tree", "y", max_depth=6, max_features="all")
    model = to_scalable_learner(estimator).fit(features_df)
    spark_model = estimator.fit(features_df)
    assert collect_predictions(model, features_df) == pytest.approx(
        collect_predictions(spark_model, features_df), rel=1e-9
    )
    assert model.featureImportances.toArray() == pytest.approx(
        spark_model.featureImportances.toArray()
    )


def test_large_table_uses_overlapped_boosting_with_same_params(spark, monkeypatch):
    monkeypatch.setattr(GBTRegressor, "_fit", pytest.fail)
    features_df = assemble_features(spark, generate_homes())
    params = {"n_trees": 3, "max_depth": 2, "learning_rate": 0.4}
    with force_large_table_mode(spark):
        model = fit_learner(learner("boost", "y", **params), features_df)
    overlapped_model = learner("boost", "y", overlapped=True, **params).fit(features_df)
    assert collect_predictions(model, features_df) == pytest.approx(
        collect_predictions(overlapped_model, features_df), rel=1e-9
    )


@pytest.mark.parametrize(
    "chosen",
    [
        {"weightCol": "x"},
        {"subsamplingRate": 0.5},
        {"max_bins": 300},
        {"leafCol": "at"},
    ],
)
def test_unsupported_params_fall_back_to_spark_ml(spark, chosen):
    for estimator in (
        learner("forest", "y", **chosen),
        learner("boost", "y", **chosen),
    ):
        assert to_scalable_learner(estimator) is estimator


def make_block(pdf) -> Block:
    values = pdf[["x", "z"]].to_numpy(float)
    bins = Bins.from_sample(values, 32)
    return Block.of(bins, bins.encode(values))


def test_small_leaf_and_large_leaf_histogram_paths_agree():
    block = make_block(generate_homes())
    row_idx = np.arange(400)
    args = row_idx % 50, 50, row_idx - 99.0, row_idx % 3 + 1.0
    assert (block.histograms(*args, row_idx) == block.histograms(*args)).all()


def test_forest_and_boosting_bypass_spark_ml_on_large_table(spark, monkeypatch):
    for estimator_cls in (RandomForestRegressor, GBTRegressor):
        monkeypatch.setattr(estimator_cls, "_fit", pytest.fail)
    df = spark.createDataFrame(generate_homes().assign(y=0.1))
    estimators = [
        learner(name, "y", n_trees=2, max_depth=1) for name in ("forest", "boost")
    ]
    with force_large_table_mode(spark):
        models = fit_learners([FeatureVector(["x", "z"])], estimators, df)
    for model in models:
        assert model.stages[-1].getNumTrees == 2 and collect_predictions(
            model, df
        ) == pytest.approx([0.1] * 400)


def test_subtrees_sharing_rows_are_assigned_to_the_same_task():
    child_subtrees = [
        large_forests._Subtree(((0, 6, side),), tree, 2 + side, 200)
        for side in (0, 1)
        for tree in range(50)
    ]
    tasks = large_forests._assign_subtrees_to_tasks(
        child_subtrees, make_block(generate_homes()), most_rows=300, n_tasks=1
    )
    assert sorted(tasks) == [child_subtrees[:50], child_subtrees[50:]]


def test_find_best_splits_has_bounded_memory_for_many_nodes():
    pdf, n_nodes = generate_homes(100_000), 5000
    block = make_block(pdf)
    node_ids = pdf.row_id.to_numpy() % n_nodes
    labels = (1000 * pdf.y).round()
    histograms = block.histograms(node_ids, n_nodes, labels.to_numpy())
    feature_mask = np.ones((n_nodes, 2), bool)
    best_splits, peak_bytes = measure_peak_memory(
        lambda: find_best_splits(histograms, block.bins, np.ones(n_nodes), feature_mask)
    )
    assert peak_bytes < 3 * histograms.nbytes
    node_pdf = pdf[node_ids == 7]
    y = labels[node_ids == 7]
    split_masks = [
        node_pdf[name] <= value
        for name in ("x", "z")
        for value in node_pdf[name].unique()
    ]
    gains = [
        ((y.groupby(mask).transform("mean") - y.mean()) ** 2).sum()
        for mask in split_masks
    ]
    assert best_splits.gain[7] == pytest.approx(max(gains))


def test_tree_predicts_on_column_major_batch_without_copying():
    pdf = generate_homes(5000)
    config = subtrees.TreeConfig(np.uint64(1), 30, 1, 2, False)
    block = make_block(pdf)
    labels = (100 * pdf.x + pdf.z).to_numpy(float)
    splits = subtrees.grow_subtree(
        config, 1, block, np.arange(5000), np.zeros(5000, np.int64), labels
    )
    tree = subtrees.FlatTree.of(splits, labels.mean(), block.bins, 0, 1)
    values = np.asfortranarray(
        np.pad(pdf[["x", "z"]].to_numpy(float), ((0, 0), (0, 60)))
    )
    predicted, peak_bytes = measure_peak_memory(lambda: tree.predict(values))
    assert (predicted == labels).all() and peak_bytes < values.nbytes / 2


def test_histogram_of_node_shared_by_candidates_is_computed_once(spark, monkeypatch):
    block = make_block(generate_homes())
    original_add = large_forests.added
    sizes = []
    candidates = [learner("forest", "y", n_trees=3, min_split=size) for size in (4, 8)]
    configs = [
        config
        for candidate in candidates
        for config in large_forests._build_tree_configs(candidate, 400, 2)
    ]
    stored_blocks = [
        (
            block.packed(),
            np.random.default_rng(6).integers(0, 2**63, (1, 400)),
            np.arange(400.0)[None],
        )
    ]

    def spy_add(*args):
        sizes.append(len((sums := original_add(*args))[0]))
        return sums

    monkeypatch.setattr(large_forests, "added", spy_add)
    roots = [((), tree) for tree in range(6)]
    histograms = large_forests._compute_histograms(
        spark.sparkContext.parallelize(stored_blocks, 1), block.bins, configs, roots
    )
    [[expected]] = large_forests._compute_partition_histograms(
        block.bins, [()] * 6, configs, stored_blocks
    )
    assert sizes == [3] and (histograms == expected).all()


def test_boosting_multiple_targets_bins_rows_once(spark, monkeypatch):
    df = spark.createDataFrame(generate_homes().eval("w = log(y)")).coalesce(1)
    original_binned_blocks = boosting.binned_blocks
    calls = []
    model_specs = [("boost", "y"), ("forest", "y"), ("boost", "w")]
    estimators = [
        learner(name, target, n_trees=2, max_depth=1) for name, target in model_specs
    ]
    monkeypatch.setattr(
        boosting,
        "binned_blocks",
        lambda *args: calls.append(args) or original_binned_blocks(*args),
    )
    with force_large_table_mode(spark):
        models = fit_learners([FeatureVector(["x", "z"])], estimators, df)
        assert len(calls) == 1 and isinstance(
            models[1].stages[-1], large_forests.LargeForestModel
        )
        [standalone_model] = fit_learners(
            [FeatureVector(["x", "z"])], estimators[2:], df
        )
    assert collect_predictions(models[2], df) == pytest.approx(
        collect_predictions(standalone_model, df), rel=1e-12
    )
