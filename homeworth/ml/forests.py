"""Random forests that are trained, saved and scored in small groups of trees.

Trees in a forest are independent, so a forest is the weighted mean of smaller forests with different seeds.
Spark ML holds statistics for all active nodes of a fit at once, and serializes a model as a single object. With deep
trees, grouping keeps both small, and groups can be trained concurrently even when the input has few partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched, chain, pairwise

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from homeworth.ml.boosting import (
    MODELS_PER_RUN,
    OverlappedGBTRegressor,
    fit_ensembles,
    fit_bins,
    get_unmet_settings,
)
from homeworth.ml.histograms import MAX_BINS
from homeworth.ml.large_forests import LargeForestRegressor
from homeworth.ml.stages import SavedStage, StageWriter, get_explicit_params
from homeworth.session import get_fit_semaphore, max_in_memory_rows, map_concurrently
from homeworth.sources import files

TREES_PER_GROUP = 10
RUNNING_SUM = "_running_sum"

# Spark adds the partition index to the seed, so nearby seeds would produce duplicate random sequences.
_SEED_STRIDE = 1_000_003
# Deeper boosted trees have too many leaves to aggregate their histograms on every pass.
_MAX_OVERLAPPED_DEPTH = 8


def split_forest(
    forest: RandomForestRegressor, boundaries: Iterable[int]
) -> list[RandomForestRegressor]:
    """Split a forest at the cumulative tree counts in ``boundaries``. Groups share its params but get distinct seeds."""
    params = get_explicit_params(forest)
    seed = forest.getSeed()
    return [
        RandomForestRegressor(
            **params | {"numTrees": end - start, "seed": seed + start * _SEED_STRIDE}
        )
        for start, end in pairwise(sorted({0, *boundaries}))
    ]


def to_scalable_learner(learner: Estimator) -> Estimator:
    """Return a learner that trains the same type of ensemble, with the same params on all rows, in far fewer passes.

    Its random sampling differs from Spark ML's, so its trees differ too. Unsupported learners are returned unchanged.
    """
    if type(learner) in (RandomForestRegressor, GroupedForestRegressor):
        scalable_cls = LargeForestRegressor
    elif (
        type(learner) is GBTRegressor and learner.getMaxDepth() <= _MAX_OVERLAPPED_DEPTH
    ):
        scalable_cls = (
            OverlappedGBTRegressor
            if learner.getFeatureSubsetStrategy() == "all"
            else None
        )
    else:
        scalable_cls = None
    if (
        not scalable_cls
        or get_unmet_settings(learner)
        or learner.getMaxBins() > MAX_BINS
        or learner.getLeafCol()
    ):
        return learner
    return scalable_cls(**get_explicit_params(learner) | {"seed": learner.getSeed()})


def fit_learner(learner: Estimator, rows: DataFrame) -> Transformer:
    """Fit a learner within the session's concurrency limit. Each group of a forest counts as one fit.

    Inputs larger than ``max_in_memory_rows`` use ``to_scalable_learner``, unless a feature is marked as nominal.
    """
    return _fit_single(_adapt_learner(rows, learner), rows)


def fit_concurrently(
    learners: Sequence[Estimator], rows: DataFrame
) -> list[Transformer]:
    """Fit each learner as in ``fit_learner``. Overlapped GBT learners with equal bins share binned rows and passes."""
    spark = rows.sparkSession
    adapted_learners = [_adapt_learner(rows, learner) for learner in learners]
    indices_by_key = defaultdict(list)
    for i, adapted in enumerate(adapted_learners):
        can_share = type(adapted) is OverlappedGBTRegressor
        indices_by_key[
            (
                (adapted.getFeaturesCol(), adapted.getMaxBins(), adapted.getSeed())
                if can_share
                else i
            )
        ].append(i)

    def fit_batch(batch: Sequence[int]) -> list[Transformer]:
        if len(batch) == 1:
            return [_fit_single(adapted_learners[batch[0]], rows)]
        with get_fit_semaphore(spark):
            ensembles = fit_ensembles(
                rows,
                [(adapted_learners[i], lit(True)) for i in batch],
                fit_bins(rows, adapted_learners[batch[0]]),
            )
            return map_concurrently(
                spark, lambda ensemble: ensemble.model(spark), ensembles
            )

    batches = [
        batch
        for indices in indices_by_key.values()
        for batch in batched(indices, MODELS_PER_RUN)
    ]
    models_by_index = dict(
        zip(chain(*batches), chain(*map_concurrently(spark, fit_batch, batches)))
    )
    return [models_by_index[i] for i in range(len(adapted_learners))]


def _adapt_learner(rows: DataFrame, learner: Estimator) -> Estimator:
    if (scalable := to_scalable_learner(learner)) is not learner:
        attrs_by_type = (
            rows.schema[learner.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
        )
        if "nominal" not in attrs_by_type and rows.count() > max_in_memory_rows(
            rows.sparkSession
        ):
            return scalable
    return learner


def _fit_single(learner: Estimator, rows: DataFrame) -> Transformer:
    if isinstance(learner, GroupedForestRegressor):
        return learner.fit(rows)
    with get_fit_semaphore(rows.sparkSession):
        return learner.fit(rows)


def accumulate_predictions(
    scored_df: DataFrame, model: Transformer, n_trees: int, prediction_col: str
) -> DataFrame:
    """Add the prediction of a tree or forest to ``RUNNING_SUM``, weighted by its number of trees."""
    return (
        model.transform(scored_df)
        .withColumn(RUNNING_SUM, col(RUNNING_SUM) + n_trees * col(prediction_col))
        .drop(prediction_col)
    )


class _GroupsWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        groups = self.instance.groups
        group_paths = [f"{path}/groups/{i:06d}" for i in range(len(groups))]
        map_concurrently(
            self.sparkSession, RandomForestRegressionModel.save, groups, group_paths
        )


class GroupedForestModel(Model, SavedStage):
    """Model that averages all trees in its ``groups``, with accessors matching ``RandomForestRegressionModel``."""

    def __init__(self, groups: Sequence[RandomForestRegressionModel]):
        super().__init__()
        self.groups = list(groups)

    @property
    def getNumTrees(self) -> int:
        return sum(group.getNumTrees for group in self.groups)

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return [tree for group in self.groups for tree in group.trees]

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(
            sum(g.getNumTrees * g.featureImportances.toArray() for g in self.groups)
            / self.getNumTrees
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn(RUNNING_SUM, lit(0.0))
        prediction_col = self.groups[0].getPredictionCol()
        for group in self.groups:
            scored_df = accumulate_predictions(
                scored_df, group, group.getNumTrees, prediction_col
            )
        return scored_df.withColumn(
            prediction_col, col(RUNNING_SUM) / self.getNumTrees
        ).drop(RUNNING_SUM)

    def write(self) -> StageWriter:
        return _GroupsWriter(self)

    @classmethod
    def load(cls, path: str) -> GroupedForestModel:
        spark = SparkSession.active()
        return cls(
            map_concurrently(
                spark,
                RandomForestRegressionModel.load,
                files.glob_paths(spark, path, "groups/*"),
            )
        )


class GroupedForestRegressor(SavedStage, RandomForestRegressor):
    """Estimator with the same params as ``RandomForestRegressor`` that trains ``TREES_PER_GROUP`` trees per fit."""

    def _fit(self, dataset: DataFrame) -> GroupedForestModel:
        groups = split_forest(
            self, [*range(0, self.getNumTrees(), TREES_PER_GROUP), self.getNumTrees()]
        )
        return GroupedForestModel(
            map_concurrently(
                dataset.sparkSession, partial(fit_learner, rows=dataset), groups
            )
        )
