"""Overlapped boosting against trees grown row by row, and against Spark's own boosting where the two must agree."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr, lit

from homeworth.ml import blocks, boosting
from homeworth.ml.blocks import Block, binned_blocks
from homeworth.ml.boosting import OverlappedGBTRegressor, fit_ensembles, fit_bins
from homeworth.ml.histograms import Bins, assign_leaves
from homeworth.ml.learners import PREDICTED, learner
from homeworth.ml.stages import FeatureVector
from tests.support import measure_peak_memory

FEATURE_NAMES = ["x", "z", "flag", "constant"]


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(5)
    homes = pd.DataFrame(
        {
            "x": rng.integers(0, 25, 150),
            "z": rng.integers(-9, 9, 150) / 4,
            "constant": 7,
        }
    )
    homes = homes.assign(row_id=homes.index, flag=(rng.random(150) < 0.2).astype(int))
    return homes.assign(
        y=9 + np.sin(homes.x / 4) * homes.z + 2 * homes.flag + rng.normal(0, 0.2, 150)
    )


@pytest.fixture(scope="module")
def matrix(spark, frame):
    return FeatureVector(FEATURE_NAMES).transform(
        spark.createDataFrame(frame).repartition(3)
    )


def make_overlapped_regressor(**params) -> OverlappedGBTRegressor:
    return learner("boost", "y", overlapped=True, **params)


def collect_predictions(model, rows) -> list[float]:
    return [
        row[1]
        for row in sorted(model.transform(rows).select("row_id", PREDICTED).collect())
    ]


def brute_force_boosting(
    frame, train_mask, n_trees, max_depth, min_leaf, learning_rate, treesPerPass=1
):
    """Return predictions for all rows after each tree. An unfinished tree is a (depth, leaf row masks) pair."""
    y = frame.y.to_numpy()
    split_masks = [
        (frame[name] <= value).to_numpy()
        for name in FEATURE_NAMES
        for value in np.unique(frame[name])
    ]
    staged_preds = [np.full(len(y), y[train_mask].mean())]
    active_trees = []

    def split_leaf(leaf):
        def squared_error(children):
            return round(
                sum(
                    (y - staged_preds[-1])[child & train_mask].var()
                    * (child & train_mask).sum()
                    for child in children
                ),
                9,
            )

        candidates = [(leaf & mask, leaf & ~mask) for mask in split_masks]
        valid_splits = [
            children
            for children in candidates
            if min((child & train_mask).sum() for child in children) >= min_leaf
        ]
        return min([(leaf,), *valid_splits], key=squared_error)

    while len(staged_preds) <= n_trees:
        trees = active_trees + [(0, [np.ones(len(y), bool)])] * treesPerPass
        active_trees = [
            (depth + 1, sum(map(split_leaf, leaves), ()))
            for depth, leaves in trees
            if depth < max_depth
        ]
        for leaves in (leaves for depth, leaves in trees if depth == max_depth):
            updates = [
                leaf * (y - staged_preds[-1])[leaf & train_mask].mean()
                for leaf in leaves
            ]
            staged_preds.append(staged_preds[-1] + learning_rate * sum(updates))
    return staged_preds[1 : n_trees + 1]


def test_jointly_trained_models_match_brute_force(spark, frame, matrix, monkeypatch):
    # Lower the limits to force re-persisting residuals, multiple passes over the leaves and multi-round aggregation.
    for name, value in {
        "_PASSES_PER_STORE": 3,
        "_SLOTS_PER_PASS": 600,
        "_FAN_IN": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    params_by_filter = {
        "row_id >= 0": {
            "n_trees": 5,
            "max_depth": 3,
            "min_leaf": 22,
            "learning_rate": 0.3,
        },
        "row_id % 3 != 0": {
            "n_trees": 14,
            "max_depth": 2,
            "min_leaf": 1,
            "learning_rate": 0.8,
            "treesPerPass": 3,
        },
        "x < 20": {"n_trees": 2, "max_depth": 0, "min_leaf": 1, "learning_rate": 0.1},
    }
    fit_specs = [
        (make_overlapped_regressor(**params), expr(condition))
        for condition, params in params_by_filter.items()
    ]
    ensembles = fit_ensembles(
        matrix, fit_specs, fit_bins(matrix, make_overlapped_regressor())
    )
    for (condition, params), ensemble in zip(params_by_filter.items(), ensembles):
        train_mask = frame.eval(condition).to_numpy()
        staged_preds = brute_force_boosting(frame, train_mask, **params)
        for model in (ensemble, ensemble.model(spark)):
            assert collect_predictions(model, matrix) == pytest.approx(
                staged_preds[-1].tolist(), rel=1e-9
            )
        step = params.get("treesPerPass", 1)
        errors = [(frame.y - predicted)[~train_mask] for predicted in staged_preds]
        for n_trees in (
            ()
            if train_mask.all()
            else (*range(step, len(staged_preds), step), len(staged_preds))
        ):
            assert ensemble.held_out_rmse[n_trees] == pytest.approx(
                np.sqrt((errors[n_trees - 1] ** 2).mean())
            )


def test_single_tree_with_unit_learning_rate_matches_spark_ml(matrix):
    params = {"n_trees": 1, "max_depth": 4, "min_leaf": 5, "learning_rate": 1.0}
    model = make_overlapped_regressor(**params).copy().fit(matrix)
    spark_model = learner("boost", "y", **params).fit(matrix)
    assert collect_predictions(model, matrix) == pytest.approx(
        collect_predictions(spark_model, matrix), rel=1e-9
    )
    assert model.featureImportances.toArray() == pytest.approx(
        spark_model.featureImportances.toArray()
    )


def test_single_row_or_constant_label_predicts_that_label(matrix):
    for train_df in (matrix.where("row_id = 3"), matrix.withColumn("y", lit(0.1))):
        model = make_overlapped_regressor(n_trees=2, max_depth=2).fit(train_df)
        assert collect_predictions(model, matrix) == pytest.approx(
            [train_df.first().y] * 150
        )


def test_bins_are_equal_frequency_and_isolate_frequent_values():
    values = np.concatenate([np.arange(600.0), np.full(400, 299.5)])[:, None]
    bins = Bins.from_sample(values, 10)
    assert np.bincount(bins.encode(values)[0]).tolist() == [
        100,
        100,
        100,
        400,
        100,
        100,
        100,
    ] and bins.usual == [3]


@pytest.mark.parametrize(
    "settings", [{"lossType": "absolute"}, {"weightCol": "x"}, {"max_bins": 300}]
)
def test_rejects_unsupported_params_and_empty_input(matrix, settings):
    with pytest.raises(ValueError, match="Overlapped boosting"):
        make_overlapped_regressor(**settings).fit(matrix)
    with pytest.raises(ValueError, match="no rows"):
        make_overlapped_regressor().fit(matrix.where("row_id < 0"))


def test_bounded_blocks_and_joint_histograms_do_not_change_predictions(
    spark, frame, matrix, monkeypatch
):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 10)
    monkeypatch.setattr(boosting, "_ROWS_PER_JOINT_LEAF", 0.1)
    params = {"n_trees": 6, "max_depth": 3, "min_leaf": 9, "learning_rate": 0.3}
    train_mask = frame.row_id % 4 > 0
    bins = fit_bins(matrix, make_overlapped_regressor())
    block_sizes = [
        len(Block(bins, *packed))
        for (packed,) in binned_blocks(matrix, 150, "features", bins).collect()
    ]
    [ensemble] = fit_ensembles(
        matrix, [(make_overlapped_regressor(**params), expr("row_id % 4 > 0"))], bins
    )
    assert sum(block_sizes) == 150 and max(block_sizes) == 10
    expected = brute_force_boosting(frame, train_mask.to_numpy(), **params)[-1]
    assert collect_predictions(ensemble, matrix) == pytest.approx(
        expected.tolist(), rel=1e-9
    )


def test_one_hot_columns_pack_into_one_byte_per_row():
    values = np.eye(200)[np.random.default_rng(1).integers(0, 200, 3000)]
    bins = Bins.from_sample(values, 32)
    block = Block.of(bins, bins.encode(values))
    assert (
        block.combinations.nbytes == 3000
        and (block.codes(range(200)) == values.T).all()
    )


def test_active_trees_of_a_model_share_one_histogram_pass(monkeypatch):
    rng = np.random.default_rng(1)
    original_histograms = Block.histograms
    calls = []
    values = rng.integers(0, 9, (20_000, 3))
    residuals = rng.integers(-99, 99, 20_000).astype(float)
    bins = Bins.from_sample(values, 32)
    block = Block.of(bins, bins.encode(values))
    train_idx = np.arange(100, 20_000)
    trees = [
        (n_leaves, rng.integers(0, n_leaves, 20_000), np.zeros((n_leaves, 2, 28)))
        for n_leaves in (1, 2, 4, 8)
    ]
    monkeypatch.setattr(
        Block,
        "histograms",
        lambda *args: calls.append(args) or original_histograms(*args),
    )
    boosting._accumulate_joint_histograms(block, trees, residuals, np.arange(100))
    assert len(calls) == 1
    for n_leaves, leaf_ids, histograms in trees:
        assert (
            histograms
            == original_histograms(
                block,
                leaf_ids[train_idx],
                n_leaves,
                residuals[train_idx],
                rows=train_idx,
            )
        ).all()


def test_multi_model_blocks_round_trip_through_small_records():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 9, (50_000, 3))
    bins = Bins.from_sample(values, 32)
    packed = Block.of(bins, bins.encode(values)).packed()
    stored_blocks = [
        (packed, rng.random((8, 50_000)) < 0.9, rng.random((8, 50_000)))
        for _ in range(2)
    ]
    records = [
        pickle.dumps(record) for record in boosting._blocks_to_records(0, stored_blocks)
    ]
    assert max(map(len, records)) < 600_000
    np.testing.assert_equal(
        list(boosting._records_to_blocks(map(pickle.loads, records))), stored_blocks
    )


def test_assign_leaves_does_not_allocate_node_by_row_matrix():
    rng = np.random.default_rng(3)
    row_idx = np.arange(50_000)
    codes = rng.integers(0, 32, (5, len(row_idx)), np.uint8)
    node_ids = np.zeros_like(row_idx)
    routing_table = np.array(
        [rng.integers(0, 5, 63), rng.integers(0, 31, 63), 1 + 2 * np.arange(63)]
    )
    for _ in range(6):
        feature, threshold, first_child = routing_table[:, node_ids]
        node_ids = first_child + (codes[feature, row_idx] > threshold)
    leaf_ids, peak_bytes = measure_peak_memory(
        lambda: assign_leaves(routing_table, 6, codes)
    )
    assert (leaf_ids == node_ids - 63).all() and peak_bytes < 30 * len(row_idx)


@pytest.mark.parametrize("max_bins", [2, 32, 256])
def test_bin_encoding_matches_searchsorted_without_calling_it(monkeypatch, max_bins):
    normal = np.random.default_rng(4).normal(size=2000)
    sample = np.column_stack(
        [
            normal,
            normal > 1,
            np.ones(2000),
            np.where(normal > 1, np.nan, normal.round()),
        ]
    )
    bins = Bins.from_sample(sample, max_bins)
    edge_cases = np.concatenate([*bins.edges, [np.nan, np.inf, -np.inf, -0.0]])
    values = np.vstack([sample, np.tile(edge_cases[:, None], 4)])
    expected = [np.searchsorted(*feature) for feature in zip(bins.edges, values.T)]
    monkeypatch.setattr(
        np, "searchsorted", lambda *_: pytest.fail("Searched value by value")
    )
    assert (bins.encode(values) == expected).all()


def test_sparse_vectors_are_serialized_without_zeros(spark):
    vectors = [
        Vectors.dense(range(50)),
        Vectors.sparse(50, {3: 1, 49: -2}),
        Vectors.sparse(50, {}),
    ] * 2
    df = spark.createDataFrame([(vector,) for vector in vectors], ["features"])
    encoded = df.select(blocks.encode_vector("features")).toArrow()[0].combine_chunks()
    assert (
        len(encoded.field("values").flatten()) == 104
        and not encoded.field("indices").null_count
    )
    for row_slice in (slice(0, 6), slice(1, 5), slice(2, 3), slice(3, 4)):
        assert blocks.to_feature_matrix(encoded[row_slice]).tolist() == [
            vector.toArray().tolist() for vector in vectors[row_slice]
        ]
