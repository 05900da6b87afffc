"""Random forests for large tables: split large nodes with aggregated histograms, then grow subtrees locally in tasks.

Spark ML shuffles a histogram for every node of every tree from every partition, and rescans all rows for every few
thousand nodes. Here only the top levels require passes over the table, and all trees share those passes. The rows are
then shuffled once, to size-bounded tasks that grow entire subtrees. Subtrees of different trees whose rows largely
overlap share a task, so each row is sent to far fewer tasks than there are trees. Every split uses all of its node's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    monotonically_increasing_id,
    rint,
    stddev_pop,
    xxhash64,
)

from homeworth.ml.blocks import (
    Block,
    Path,
    added,
    to_feature_matrix,
    binned_blocks,
    enable_memory_reuse,
    encode_vector,
    fixed_point_unit,
)
from homeworth.ml.boosting import sample_features
from homeworth.ml.histograms import Bins
from homeworth.ml.stages import SavedStage, StageWriter
from homeworth.ml.subtrees import FlatTree, Level, TreeConfig, grow_subtree
from homeworth.session import broadcast_with_code, max_task_rows

# Exceeding the histogram slot limit adds another pass; exceeding the fan-in adds another round of aggregation.
_SLOTS_PER_PASS = 1 << 20
_FAN_IN = 16
_HISTOGRAM_BATCH_SIZE = 40_000
# Each task can hold the rows of this many maximum-size subtrees, so that overlapping subtrees can be co-located.
_SUBTREES_PER_TASK = 4
_TASKS_PER_CORE = 2
_TREES_PER_BATCH = 10


class _Subtree(NamedTuple):
    path: Path
    tree: int
    place: int
    size: float


class _TreesWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        chunks = batched(self.instance.trees, _TREES_PER_BATCH)
        batches = [
            pa.record_batch(list(map(pa.array, zip(*chunk))), list(FlatTree._fields))
            for chunk in chunks
        ]
        trees = pa.Table.from_batches(batches).append_column(
            "tree", [np.arange(self.instance.getNumTrees)]
        )
        self.sparkSession.createDataFrame(trees).write.parquet(f"{path}/trees")


class LargeForestModel(
    Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, SavedStage
):
    """Random forest model that averages the predictions of its ``trees``, which use 24 bytes per node."""

    def __init__(self, trees: Sequence[FlatTree] = (), **columns: str):
        super().__init__()
        self.trees, self._shipped = list(trees), None
        self._set(**columns)

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        importances = sum(tree.gains / (tree.gains.sum() or 1) for tree in self.trees)
        return DenseVector(importances / (importances.sum() or 1))

    def means_by_size(self, sizes: Sequence[int]) -> Column:
        """Return an array column with the mean prediction of the first n trees, for each n in ``sizes``."""
        self._shipped = self._shipped or broadcast_with_code(
            SparkSession.active(), self.trees
        )
        broadcast_trees, sizes = self._shipped, np.array(sizes)

        def predict(vectors: pa.Array) -> pa.Array:
            features = to_feature_matrix(vectors)
            total = np.zeros(len(vectors))
            means = np.empty((len(vectors), len(sizes)))
            for size, tree in enumerate(broadcast_trees.value[: sizes.max()], 1):
                total += tree.predict(features)
                means[:, sizes == size] = total[:, None] / size
            return pa.ListArray.from_arrays(
                np.arange(len(means) + 1, dtype=np.int32) * len(sizes), means.ravel()
            )

        return arrow_udf(predict, "array<double>")(encode_vector(self.getFeaturesCol()))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.getPredictionCol(), self.means_by_size([self.getNumTrees])[0]
        )

    def write(self) -> StageWriter:
        return _TreesWriter(self)

    @classmethod
    def load(cls, path: str) -> LargeForestModel:
        model = cls.read().load(path)
        trees_table = SparkSession.active().read.parquet(f"{path}/trees").toArrow()
        columns = trees_table.sort_by("tree").select(FlatTree._fields).columns
        model.trees.extend(
            FlatTree(*(cell.values.to_numpy() for cell in row)) for row in zip(*columns)
        )
        return model


class LargeForestRegressor(SavedStage, RandomForestRegressor):
    """Estimator that accepts the params of ``RandomForestRegressor`` and trains with ``fit_forests_jointly``."""

    def _fit(self, dataset: DataFrame) -> LargeForestModel:
        return fit_forests_jointly(dataset, [self])[0]


def fit_forests_jointly(
    rows: DataFrame, learners: Sequence[RandomForestRegressor]
) -> list[LargeForestModel]:
    """Fit forests that share the same label, bins and seed. Each model is identical to one fitted on its own.

    As in Spark ML, the bootstrap samples are determined by the seed and by each row's partition and position.
    """
    first_learner = learners[0]
    label = col(learners[0].getLabelCol()).cast("double")
    sample = sample_features(rows, first_learner)
    bins = Bins.from_sample(sample, first_learner.getMaxBins())
    agg_exprs = count("*"), count(label), avg(label), stddev_pop(label)
    n_rows, n_labels, mean, stddev = rows.agg(*agg_exprs).first()
    if n_labels < n_rows or not math.isfinite(stddev):
        raise ValueError("Labels must not be null, NaN or infinite")
    unit = fixed_point_unit(n_rows, stddev)
    offset = round(mean / unit) * unit
    configs = [
        config
        for learner in learners
        for config in _build_tree_configs(learner, n_rows, len(bins.edges))
    ]
    row_hashes = xxhash64(monotonically_increasing_id())
    labels = rint((label - offset) / unit)
    blocks = binned_blocks(
        rows,
        n_rows,
        first_learner.getFeaturesCol(),
        bins,
        array(row_hashes),
        array(labels),
    )
    rows_per_task = min(max_task_rows(rows.sparkSession), n_rows / 3)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        root_means, splits, subtrees = _grow_top_levels(
            blocks, bins, configs, rows_per_task / _SUBTREES_PER_TASK
        )
        n_tasks = _TASKS_PER_CORE * blocks.context.defaultParallelism
        tasks = _assign_subtrees_to_tasks(
            subtrees, Block.of(bins, bins.encode(sample)), rows_per_task, n_tasks
        )
        for tree, subtree_splits in _grow_subtrees(blocks, bins, configs, tasks):
            splits[tree].append(subtree_splits)
    finally:
        blocks.unpersist()
    trees = (
        FlatTree.of(np.concatenate(parts), root, bins, offset, unit)
        for parts, root in zip(splits, root_means)
    )
    columns = {
        name: first_learner.getOrDefault(name)
        for name in ("featuresCol", "labelCol", "predictionCol")
    }
    return [
        LargeForestModel(list(islice(trees, learner.getNumTrees())), **columns)
        for learner in learners
    ]


def _build_tree_configs(
    learner: RandomForestRegressor, n_rows: int, n_features: int
) -> list[TreeConfig]:
    strategy = learner.getFeatureSubsetStrategy().lower()
    n_trees = learner.getNumTrees()
    sizes = {
        "all": n_features,
        "onethird": n_features / 3,
        "sqrt": n_features**0.5,
        "log2": math.log2(n_features),
    }
    sizes["auto"] = sizes["all" if n_trees == 1 else "onethird"]
    subset_size = (
        sizes[strategy]
        if strategy in sizes
        else float(strategy) * (1 if strategy.isdigit() else n_features)
    )
    min_leaf = max(
        learner.getMinInstancesPerNode(), learner.getMinWeightFractionPerNode() * n_rows
    )
    keys = np.random.PCG64(abs(learner.getSeed())).random_raw(n_trees) | np.uint64(1)
    return [
        TreeConfig(
            key,
            learner.getMaxDepth(),
            min_leaf,
            math.ceil(subset_size) or 1,
            learner.getBootstrap(),
        )
        for key in keys
    ]


def _grow_top_levels(
    blocks: RDD, bins: Bins, rules: Sequence[TreeConfig], most_rows: float
) -> tuple[np.ndarray, list[list[np.ndarray]], list[_Subtree]]:
    """Split all nodes larger than ``most_rows``. Return each tree's root mean and splits, and the subtrees left to grow."""
    paths = {(tree, 1): () for tree in range(len(rules))}
    splits = [[] for _ in rules]
    subtrees = []
    root_hists = _compute_histograms(
        blocks, bins, rules, [((), tree) for tree in range(len(rules))]
    )
    frontier = {
        tree: (np.array([1]), root_hists[tree, None]) for tree in range(len(rules))
    }
    while frontier:
        levels, pending = {
            tree: Level(rules[tree], bins, *nodes, most_rows)
            for tree, nodes in frontier.items()
        }, []
        for tree, level in levels.items():
            splits[tree].append(level.splits)
            for node_id, feature, split_bin in level.splits[
                ["place", "feature", "cut"]
            ].tolist():
                for is_right in (False, True):
                    paths[tree, 2 * node_id + is_right] = (
                        *paths[tree, node_id],
                        (feature, split_bin, is_right),
                    )
            is_subtree_root = level.is_open & ~level.goes_on
            for node_id, size in zip(
                level.children[is_subtree_root].tolist(),
                level.sizes[is_subtree_root].tolist(),
            ):
                subtrees.append(_Subtree(paths[tree, node_id], tree, node_id, size))
            pending += [
                (paths[tree, node_id], tree)
                for node_id in level.children[level.parents, level.smaller]
            ]
        end_offsets = np.cumsum([len(level.parents) for level in levels.values()])
        tree_hists = np.split(
            _compute_histograms(blocks, bins, rules, pending), end_offsets
        )
        frontier = {
            tree: level.below(hists)
            for (tree, level), hists in zip(levels.items(), tree_hists)
            if len(hists)
        }
    return (
        root_hists[:, 1, -1] / np.maximum(root_hists[:, 0, -1], 1),
        splits,
        sorted(subtrees),
    )


def _compute_histograms(
    blocks: RDD,
    bins: Bins,
    rules: Sequence[TreeConfig],
    nodes: Sequence[tuple[Path, int]],
) -> np.ndarray:
    """Compute the histograms of the given nodes, each identified by its path and tree index.

    Jointly fitted forests share their bootstrap samples, so nodes common to several forests are deduplicated.
    """
    keys = [(path, rules[tree].key, rules[tree].bootstrap) for path, tree in nodes]
    index_by_key = {key: i for i, key in enumerate(keys)}
    histograms = np.empty((len(nodes), 2, int(bins.starts[-1]) + 1))
    for batch in batched(
        map(index_by_key.get, sorted(index_by_key)),
        max(_SLOTS_PER_PASS // histograms.shape[2], 1),
    ):
        task = partial(
            _compute_partition_histograms,
            bins,
            [nodes[i][0] for i in batch],
            [rules[nodes[i][1]] for i in batch],
        )
        histograms[list(batch)] = added(blocks.mapPartitions(task), _FAN_IN)[0]
    return histograms[[index_by_key[key] for key in keys]]


def _compute_partition_histograms(
    bins: Bins,
    paths: Sequence[Path],
    rules: Sequence[TreeConfig],
    blocks: Iterator[tuple],
) -> Iterator[list[np.ndarray]]:
    enable_memory_reuse()
    histograms = np.zeros((len(paths), 2, int(bins.starts[-1]) + 1))
    for packed, (row_hashes,), (labels,) in blocks:
        block, bags, batch_size = Block(bins, *packed), [], 0
        for end, (config, node_rows) in enumerate(zip(rules, block.rows_on(paths)), 1):
            bags.append(config.bag(node_rows, row_hashes))
            batch_size += len(node_rows) + histograms.shape[2]
            if batch_size >= _HISTOGRAM_BATCH_SIZE or end == len(paths):
                nodes = np.arange(len(bags)).repeat([len(rows) for rows, _ in bags])
                rows, weights = map(np.concatenate, zip(*bags))
                weighted_labels = weights * labels.take(rows)
                histograms[end - len(bags) : end] += block.histograms(
                    nodes, len(bags), weighted_labels, weights, rows
                )
                bags, batch_size = [], 0
    yield [histograms]


def _assign_subtrees_to_tasks(
    subtrees: Sequence[_Subtree], sample: Block, most_rows: float, n_tasks: int
) -> list[list[_Subtree]]:
    """Greedily assign each subtree to the task that needs the fewest extra rows for it, as estimated from a sample.

    Each task is limited to roughly ``most_rows`` distinct rows and ``1 / n_tasks`` of the total work. The assignment
    does not affect the fitted trees.
    """
    max_work = max(sum(subtree.size for subtree in subtrees) / n_tasks, most_rows)
    tasks, coverage, row_counts, work = (
        [],
        np.zeros((len(sample), 0), bool),
        np.empty(0),
        np.empty(0),
    )
    subtree_samples = zip(
        subtrees, sample.rows_on(subtree.path for subtree in subtrees)
    )
    for subtree, sample_rows in sorted(subtree_samples, key=lambda pair: -pair[0].size):
        extra_rows = subtree.size * (
            1 - coverage[sample_rows].sum(axis=0) / (len(sample_rows) + 1)
        )
        is_low_cost = extra_rows <= max(
            subtree.size / 2, most_rows / _SUBTREES_PER_TASK**2
        )
        candidates = np.flatnonzero(
            is_low_cost
            & (row_counts + extra_rows <= most_rows)
            & (work + subtree.size <= max_work)
        )
        task = (
            candidates[extra_rows[candidates].argmin()]
            if len(candidates)
            else len(tasks)
        )
        if task == len(tasks):
            tasks.append([])
            coverage = np.pad(coverage, ((0, 0), (0, 1)))
            extra_rows = np.append(extra_rows, subtree.size)
            row_counts, work = np.append(row_counts, 0), np.append(work, 0)
        tasks[task].append(subtree)
        coverage[sample_rows, task] = True
        row_counts[task] += extra_rows[task]
        work[task] += subtree.size
    return [sorted(tasks[task]) for task in np.argsort(-work)]


def _grow_subtrees(
    blocks: RDD,
    bins: Bins,
    rules: Sequence[TreeConfig],
    tasks: Sequence[list[_Subtree]],
) -> list[tuple[int, np.ndarray]]:
    """Grow every subtree and return its tree index and splits.

    Shuffle files are cleaned up immediately so that they do not accumulate across fits.
    """
    if not tasks:
        return []
    broadcast_tasks = blocks.context.broadcast(
        [list(map(tuple, subtrees)) for subtrees in tasks]
    )
    shuffled_rdd = blocks.mapPartitions(
        partial(_route_rows_to_tasks, bins, broadcast_tasks)
    ).partitionBy(len(tasks), int)
    splits_rdd = shuffled_rdd.mapPartitionsWithIndex(
        partial(_grow_task_subtrees, bins, rules, broadcast_tasks)
    )
    subtree_splits = splits_rdd.collect()
    splits_rdd.cleanShuffleDependencies()
    broadcast_tasks.destroy()
    return subtree_splits


def _route_rows_to_tasks(
    bins: Bins, tasks: Broadcast, blocks: Iterator[tuple]
) -> Iterator[tuple[int, tuple]]:
    """Emit each block's rows once per task that needs them, keyed by task index."""
    paths, task_ids = zip(
        *sorted(
            (path, task)
            for task, subtrees in enumerate(tasks.value)
            for path, *_ in subtrees
        )
    )
    for packed, (row_hashes,), (labels,) in blocks:
        block = Block(bins, *packed)
        rows_by_task = [[] for _ in tasks.value]
        for task, rows in zip(task_ids, block.rows_on(paths)):
            rows_by_task[task].append(rows.astype(np.int32))
        for task, task_rows in enumerate(rows_by_task):
            row_mask = np.zeros(len(block), bool)
            row_mask[np.concatenate(task_rows)] = True
            if len(rows := np.flatnonzero(row_mask)):
                yield task, (
                    block.packed(rows),
                    row_hashes.take(rows),
                    labels.take(rows),
                )


def _grow_task_subtrees(
    bins: Bins,
    rules: Sequence[TreeConfig],
    tasks: Broadcast,
    task: int,
    dealt: Iterator[tuple[int, tuple]],
) -> Iterator[tuple[int, np.ndarray]]:
    enable_memory_reuse()
    packed_blocks, *row_arrays = zip(*(payload for _, payload in dealt))
    block = Block.of(
        bins,
        np.hstack(
            [
                Block(bins, *packed).codes(range(len(bins.edges)))
                for packed in packed_blocks
            ]
        ),
    )
    row_hashes, labels = map(np.concatenate, row_arrays)
    paths, trees, node_ids, _ = zip(*tasks.value[task])
    for tree, node_id, rows in zip(trees, node_ids, block.rows_on(paths)):
        yield tree, grow_subtree(rules[tree], node_id, block, rows, row_hashes, labels)
