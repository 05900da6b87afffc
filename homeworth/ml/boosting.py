"""Squared-loss gradient boosting with at most one data pass per tree, for any number of models at once.

Spark ML runs a job for every level of every tree of every model. Here tree construction is overlapped: each pass starts
a new tree, grows all unfinished trees by one level, and finalizes the oldest. Each split is optimal for the current
residuals of all training rows. Leaf values are fitted last, on the exact residuals of all earlier trees, so training
error never increases. Models with different hyperparameters or training rows share the same passes.

The binned rows and their residuals stay on the executors in blocks of bounded size. Residuals are updated every few
passes, and the blocks are periodically checkpointed to the shared scratch directory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count, groupby, repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from homeworth.ml.blocks import (
    Block,
    added,
    to_feature_matrix,
    to_matrix,
    binned_blocks,
    enable_memory_reuse,
    encode_vector,
    fixed_point_unit,
)
from homeworth.ml.histograms import (
    MAX_BINS,
    Bins,
    Splits,
    Tree,
    find_best_splits,
    compute_leaf_tables,
    assign_leaves,
    fit_leaf_values,
)
from homeworth.ml.stages import SavedStage
from homeworth.ml.tree_format import to_spark_model
from homeworth.sources.scratch import (
    delete_scratch_path,
    new_scratch_path,
    temporary_scratch,
)

# Practical limit on models trained together. Each adds nine bytes per stored row and its own histograms to every pass.
MODELS_PER_RUN = 8

_BINNING_SAMPLE_ROWS = 20_000
_PASSES_PER_UPDATE = 4
_PASSES_PER_STORE = 32
# Spark serializes ten records as one value and holds several copies of it that cannot be spilled.
_RECORD_BYTES = 1 << 19
# Exceeding the histogram slot limit costs an extra pass; exceeding the task fan-in costs an extra aggregation round.
_SLOTS_PER_PASS = 1 << 20
_FAN_IN = 16
# Trees share a joint histogram per block as long as their leaf combinations stay within these count and size limits.
_MAX_JOINT_LEAVES = 64
_ROWS_PER_JOINT_LEAF = 256
_REQUIRED_SETTINGS = {
    "lossType": "squared",
    "subsamplingRate": 1,
    "minInfoGain": 0,
    "weightCol": None,
    "validationIndicatorCol": None,
}


class OverlappedGBTRegressor(SavedStage, GBTRegressor):
    """Estimator with the same params and model type as ``GBTRegressor``, trained with ``fit_ensembles``.

    It starts from the mean label and applies shrinkage to every tree, whereas Spark gives its first tree full weight.

    With shallow trees and a low learning rate, ``treesPerPass`` can start several trees at once. They then need feature
    subsampling to differ from each other, so set ``featureSubsetStrategy`` to a fraction or a count.
    """

    treesPerPass = Param(
        Params._dummy(),
        "treesPerPass",
        "how many trees each pass starts",
        TypeConverters.toInt,
    )
    copy = Params.copy

    def __init__(self, *, treesPerPass: int = 1, **kwargs: Any):
        super().__init__(**kwargs)
        self._set(treesPerPass=treesPerPass)

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        [ensemble] = fit_ensembles(
            dataset, [(self, lit(True))], fit_bins(dataset, self)
        )
        return ensemble.model(dataset.sparkSession)


# A learner and the filter condition that selects its training rows.
FitSpec = tuple[OverlappedGBTRegressor, Column]


@dataclass
class Ensemble:
    """Training state of one model. Residuals are quantized to integer multiples of ``unit``.

    ``held_out_rmse`` maps the number of finished trees after each pass to the RMSE on the held-out rows.
    """

    learner: OverlappedGBTRegressor
    bins: Bins
    n_train: int
    n_held_out: int
    mean: float
    unit: float
    random: np.random.Generator
    trees: list[Tree] = field(default_factory=list)
    growing: list[Tree] = field(default_factory=list)
    held_out_rmse: dict[int, float] = field(default_factory=dict)
    n_stored: int = 0

    @property
    def rate(self) -> float:
        # The gradient of Spark's squared loss is twice the residual.
        return 2 * self.learner.getStepSize()

    @property
    def min_leaf(self) -> float:
        return max(
            self.learner.getMinInstancesPerNode(),
            self.learner.getMinWeightFractionPerNode() * self.n_train,
        )

    @property
    def is_finished(self) -> bool:
        max_trees = self.learner.getMaxIter()
        return (
            max_trees in self.held_out_rmse
            if self.n_held_out
            else len(self.trees) == max_trees
        )

    def start_pass(self) -> list[Tree]:
        """Start new trees if more are needed, then remove and return those that have reached the maximum depth."""
        n_remaining = self.learner.getMaxIter() - len(self.trees) - len(self.growing)
        new_trees = [Tree(np.array([[self.n_train, 0.0]]))] * min(
            n_remaining, self.learner.getOrDefault("treesPerPass")
        )
        trees = self.growing + new_trees
        max_depth = self.learner.getMaxDepth()
        self.growing = [tree for tree in trees if tree.depth < max_depth]
        return [tree for tree in trees if tree.depth == max_depth]

    def draw_features(self) -> np.ndarray:
        """Return a random mask of candidate features for each leaf of the growing trees."""
        strategy = self.learner.getFeatureSubsetStrategy()
        n_features = len(self.bins.edges)
        subset_size = (
            n_features
            if strategy == "all"
            else float(strategy) * (n_features if "." in strategy else 1)
        )
        indices = np.tile(
            np.arange(n_features), (sum(tree.n_leaves for tree in self.growing), 1)
        )
        return self.random.permuted(indices, axis=1) < subset_size

    def steps(self, start: int = 0) -> list[tuple]:
        """Return the (routes, depth, leaf values) that tasks need to apply each finished tree from ``start`` on."""
        scale = self.rate * self.unit
        return [
            (tree.routes, tree.depth, scale * tree.leaf_means)
            for tree in self.trees[start:]
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the prediction column. Avoids building a Spark ``model`` for an ensemble used once and not saved."""
        bins = self.bins
        mean = self.mean
        steps = self.steps()

        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(
                mean
                + _sum_step_predictions(steps, bins.encode(to_feature_matrix(vectors)))
            )

        vectors = encode_vector(self.learner.getFeaturesCol())
        return rows.withColumn(
            self.learner.getPredictionCol(), arrow_udf(predict, "double")(vectors)
        )

    def model(self, spark: SparkSession) -> GBTRegressionModel:
        return to_spark_model(
            spark, self.learner, self.trees, self.bins, self.mean, self.rate * self.unit
        )


def fit_bins(rows: DataFrame, learner: GBTRegressor) -> Bins:
    """Compute bin edges from a seeded sample of bounded size, as Spark ML does. Labels are not used."""
    if learner.getMaxBins() > MAX_BINS:
        raise ValueError(f"Overlapped boosting allows at most {MAX_BINS} bins")
    return Bins.from_sample(sample_features(rows, learner), learner.getMaxBins())


def sample_features(
    rows: DataFrame, learner: GBTRegressor | RandomForestRegressor
) -> np.ndarray:
    """Return a seeded sample of bounded size as a (row, feature) array."""
    fraction = min(_BINNING_SAMPLE_ROWS / max(rows.count(), 1), 1.0)
    sample_df = rows.sample(fraction=fraction, seed=learner.getSeed())
    vectors = (
        sample_df.select(vector_to_array(col(learner.getFeaturesCol())))
        .toArrow()[0]
        .combine_chunks()
    )
    if not len(vectors):
        raise ValueError("There are no rows to train on")
    return to_matrix(vectors)


def fit_ensembles(
    rows: DataFrame, fit_specs: Sequence[FitSpec], bins: Bins
) -> list[Ensemble]:
    """Train one ensemble per learner on the rows matching its condition. Results equal those of separate fits."""
    spark = rows.sparkSession
    ensembles = _init_ensembles(rows, fit_specs, bins)
    cached_rdds = [
        _build_binned_blocks(rows, fit_specs, ensembles).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    checkpoint_path = None
    with temporary_scratch(spark):
        try:
            for pass_number in count(1):
                _grow_one_level(cached_rdds[-1], ensembles)
                if all(ensemble.is_finished for ensemble in ensembles):
                    return ensembles
                # This pass materialized the latest cached RDD, so its predecessor can be unpersisted.
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                if pass_number % _PASSES_PER_UPDATE and pass_number % _PASSES_PER_STORE:
                    continue
                blocks = cached_rdds[-1].map(
                    partial(
                        _apply_steps,
                        bins,
                        [ensemble.steps(ensemble.n_stored) for ensemble in ensembles],
                    )
                )
                if pass_number % _PASSES_PER_STORE == 0:
                    previous_path, checkpoint_path = checkpoint_path, new_scratch_path(
                        spark, "blocks"
                    )
                    blocks.mapPartitionsWithIndex(_blocks_to_records).saveAsPickleFile(
                        checkpoint_path, batchSize=1
                    )
                    records = spark.sparkContext.pickleFile(
                        checkpoint_path, 1
                    ).coalesce(blocks.getNumPartitions())
                    blocks = records.mapPartitions(_records_to_blocks)
                    delete_scratch_path(spark, previous_path)
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                for ensemble in ensembles:
                    ensemble.n_stored = len(ensemble.trees)
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()


def get_unmet_settings(learner: GBTRegressor | RandomForestRegressor) -> dict[str, Any]:
    """Return the required value of each learner param that is incompatible with histogram-based training."""
    params = {param.name: value for param, value in learner.extractParamMap().items()}
    return {
        name: value
        for name, value in _REQUIRED_SETTINGS.items()
        if params.get(name, value) != value
    }


def _init_ensembles(
    rows: DataFrame, fit_specs: Sequence[FitSpec], bins: Bins
) -> list[Ensemble]:
    labels = [
        when(is_train, col(learner.getLabelCol())) for learner, is_train in fit_specs
    ]
    agg_exprs = [
        struct(F.count(label), avg(label), stddev_pop(label)) for label in labels
    ]
    n_rows, *label_stats = rows.agg(F.count("*"), *agg_exprs).first()
    ensembles = []
    for (learner, _), (n_train, mean, stddev) in zip(fit_specs, label_stats):
        for name, value in get_unmet_settings(learner).items():
            raise ValueError(f"Overlapped boosting needs {name} to be {value}")
        if (
            learner.getOrDefault("treesPerPass") - 1
        ) << learner.getMaxDepth() > _SLOTS_PER_PASS**0.5:
            raise ValueError(
                "Overlapped boosting needs fewer trees per pass at this depth"
            )
        if not n_train:
            raise ValueError("There are no rows to train on")
        rng = np.random.default_rng(abs(learner.getSeed()))
        ensembles.append(
            Ensemble(
                learner,
                bins,
                n_train,
                n_rows - n_train,
                mean,
                fixed_point_unit(n_train, stddev),
                rng,
            )
        )
    return ensembles


def _build_binned_blocks(
    rows: DataFrame, fit_specs: Sequence[FitSpec], ensembles: Sequence[Ensemble]
) -> RDD:
    """Build an RDD of (packed bins, training masks, residuals) blocks. The last two are (model, row) arrays."""
    first = ensembles[0]
    means = np.array([[ensemble.mean] for ensemble in ensembles], float)
    train_masks = F.array(
        *[coalesce(is_train, lit(False)) for _, is_train in fit_specs]
    )
    labels = F.array(
        *[col(learner.getLabelCol()).cast("double") for learner, _ in fit_specs]
    )
    n_rows = first.n_train + first.n_held_out
    features_col = first.learner.getFeaturesCol()
    return binned_blocks(
        rows, n_rows, features_col, first.bins, train_masks, labels
    ).map(lambda block: (*block[:2], block[2] - means))


def _grow_one_level(blocks: RDD, ensembles: Sequence[Ensemble]) -> None:
    """Add one level to every growing tree and fit leaf values for the trees at maximum depth."""

    def get_structures(trees: Sequence[Tree]) -> list[tuple]:
        return [(tree.routes, tree.depth, tree.n_leaves) for tree in trees]

    bins = ensembles[0].bins
    grown_by_model = [ensemble.start_pass() for ensemble in ensembles]
    feature_masks = [ensemble.draw_features() for ensemble in ensembles]
    min_leaf = np.repeat(
        [ensemble.min_leaf for ensemble in ensembles], list(map(len, feature_masks))
    )
    feature_masks = np.vstack(feature_masks)
    steps = [ensemble.steps(ensemble.n_stored) for ensemble in ensembles]
    trees = [
        (ensemble.unit, get_structures(ensemble.growing), get_structures(grown))
        for ensemble, grown in zip(ensembles, grown_by_model)
    ]

    split_batches = []
    n_slots = int(bins.starts[-1]) + 1
    batch_size = max(_SLOTS_PER_PASS // n_slots, 1)
    for start in range(0, max(len(feature_masks), 1), batch_size):
        batch = slice(start, start + batch_size)
        aggregate_partition = partial(
            _aggregate_blocks, bins, steps, trees, range(len(feature_masks))[batch]
        )
        histograms, errors, *tables = added(
            blocks.mapPartitions(aggregate_partition), _FAN_IN
        )
        split_batches.append(
            find_best_splits(histograms, bins, min_leaf[batch], feature_masks[batch])
        )

    splits, start, tables = (
        Splits(*map(np.concatenate, zip(*split_batches))),
        0,
        iter(tables),
    )
    for ensemble, grown, squared_errors in zip(ensembles, grown_by_model, errors):
        if ensemble.n_held_out:
            ensemble.held_out_rmse[len(ensemble.trees)] = math.sqrt(
                squared_errors / ensemble.n_held_out
            )
        ensemble.trees += fit_leaf_values(grown, tables, ensemble.rate)
        for i, tree in enumerate(ensemble.growing):
            ensemble.growing[i] = tree.deepened(
                Splits(*(array[start : start + tree.n_leaves] for array in splits))
            )
            start += tree.n_leaves


def _aggregate_blocks(
    bins: Bins,
    steps: Sequence[list],
    trees: Sequence[tuple],
    wanted: range,
    blocks: Iterator[tuple],
) -> Iterator[list[np.ndarray]]:
    """Aggregate a partition into leaf histograms, held-out squared errors, and leaf tables for the fully grown trees.

    Histograms cover only the ``wanted`` leaves, which are indexed consecutively across all growing trees of all models.
    """
    enable_memory_reuse()
    histograms, totals = np.zeros((len(wanted), 2, int(bins.starts[-1]) + 1)), []
    split_features = _get_split_features(
        [*steps, *(growing + grown for _, growing, grown in trees)]
    )
    for packed, train_masks, stored_residuals in blocks:
        block, errors, tables, leaf_offset = Block(bins, *packed), [], [], -wanted.start
        codes = block.codes(split_features)
        for (unit, growing, grown), model_steps, train_mask, model_residuals in zip(
            trees, steps, train_masks, stored_residuals
        ):
            residuals = model_residuals - _sum_step_predictions(model_steps, codes)
            held_out = np.flatnonzero(~train_mask)
            errors.append((residuals[held_out] ** 2).sum())
            quantized = np.rint(residuals / unit)
            tree_specs = []
            final_leaves = [
                assign_leaves(routes, depth, codes)[train_mask]
                for routes, depth, _ in grown
            ]
            tables += compute_leaf_tables(
                final_leaves,
                [n_leaves for *_, n_leaves in grown],
                quantized[train_mask],
            )
            for routes, depth, n_leaves in growing:
                low = max(leaf_offset, 0)
                high = min(leaf_offset + n_leaves, len(wanted))
                if low < high:
                    leaves = assign_leaves(routes, depth, codes)
                    size = min(high - low + 1, n_leaves)
                    if high - low < n_leaves:
                        leaves += leaf_offset - low
                        leaves[(leaves < 0) | (leaves >= high - low)] = high - low
                    tree_specs.append((size, leaves, histograms[low:high]))
                leaf_offset += n_leaves
            _accumulate_joint_histograms(block, tree_specs, quantized, held_out)
        totals = [
            total + table
            for total, table in zip(totals or repeat(0.0), [np.array(errors), *tables])
        ]
    if totals:
        yield [histograms, *totals]


def _accumulate_joint_histograms(
    block: Block, trees: Sequence[tuple], residuals: np.ndarray, held_out: np.ndarray
) -> None:
    """Add a block to each tree's histograms in place. Trees are (leaf count, leaf index per row, histograms) tuples.

    Rows are aggregated by their joint leaf index across several trees, then marginalized to get per-tree histograms.
    """
    max_joint_leaves = min(_MAX_JOINT_LEAVES, len(block) // _ROWS_PER_JOINT_LEAF)
    groups = []
    for tree in sorted(trees, key=lambda tree: -tree[0]):
        eligible_groups = (
            candidate
            for candidate in groups
            if tree[0] == 1
            or math.prod(member[0] for member in [tree, *candidate]) <= max_joint_leaves
        )
        if not (group := next(eligible_groups, [])):
            groups.append(group)
        group.append(tree)
    for group in groups:
        sizes = [size for size, *_ in group]
        joint_leaves = np.zeros(len(block), np.int64)
        for size, leaves, _ in group:
            joint_leaves *= size
            joint_leaves += leaves
        joint_leaves[held_out] = math.prod(sizes)
        joint_histograms = block.histograms(
            joint_leaves, math.prod(sizes) + 1, residuals
        )[:-1]
        for i, (size, _, histograms) in enumerate(group):
            by_leaf = joint_histograms.reshape(
                math.prod(sizes[:i]), size, -1, *joint_histograms.shape[1:]
            )
            histograms += by_leaf.sum(axis=(0, 2))[: len(histograms)]


def _apply_steps(bins: Bins, steps: Sequence[list], block: tuple) -> tuple:
    """Return the block with its residuals reduced by each model's boosting ``steps`` since the last update."""
    packed, train_masks, residuals = block
    codes = Block(bins, *packed).codes(_get_split_features(steps))
    return (
        packed,
        train_masks,
        residuals
        - np.array(
            [_sum_step_predictions(model_steps, codes) for model_steps in steps]
        ),
    )


def _blocks_to_records(task: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Split blocks on row boundaries into small records that can be read independently."""
    for block_index, ((combinations, *layout), *other_arrays) in enumerate(blocks):
        arrays = [combinations, *other_arrays]
        n_records = math.ceil(sum(array.nbytes for array in arrays) / _RECORD_BYTES)
        for chunks in zip(
            *(np.array_split(array, n_records, axis=1) for array in arrays)
        ):
            yield (task, block_index), layout, chunks


def _records_to_blocks(records: Iterator[tuple]) -> Iterator[tuple]:
    for _, block_records in groupby(records, key=lambda record: record[0]):
        _, layouts, chunks = zip(*block_records)
        combinations, *other_arrays = map(np.hstack, zip(*chunks))
        yield (combinations, *layouts[0]), *other_arrays


def _get_split_features(models: Sequence[Sequence[tuple]]) -> set[int]:
    """Return the features that any of the models' trees split on. Each tree is a tuple starting with its routes."""
    return {
        feature
        for trees in models
        for routes, *_ in trees
        for feature in routes[0].tolist()
    }


def _sum_step_predictions(steps: Sequence[tuple], codes: np.ndarray) -> np.ndarray:
    return sum(
        (
            leaf_values.take(assign_leaves(*structure, codes))
            for *structure, leaf_values in steps
        ),
        np.zeros(codes.shape[1]),
    )
