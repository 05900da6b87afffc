"""Building, fitting and applying model pipelines."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, var_pop

from homeworth.ml.forests import fit_learner, fit_concurrently
from homeworth.ml.learners import PREDICTED
from homeworth.ml.stages import (
    FEATURES,
    CategoryEncoder,
    FeatureVector,
    MedianImputer,
    ModeImputer,
    NumericInputs,
    StandardScaler,
    get_feature_names,
)
from homeworth.operators.cleaning import numeric_columns, text_columns
from homeworth.session import fit_partitions, max_task_rows
from homeworth.sources.scratch import enable_checkpoints
from homeworth.sources.tables import create_small_table

Stage = Estimator | Transformer

# Without imputation, nulls are replaced by a sentinel below all real values, which a tree can isolate with a split.
MISSING_SENTINEL = -1e9
# Smaller partitions cost more in split statistics than they gain in parallelism.
_MIN_PARTITION_ROWS = 10_000


def infer_feature_columns(
    df: DataFrame, exclude: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return the numeric and string columns not in ``exclude``. Exclude IDs and all targets to avoid target leakage."""
    candidates_df = df.drop(*exclude)
    return numeric_columns(candidates_df), text_columns(candidates_df)


def build_feature_stages(
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    *,
    impute: bool | Stage = True,
    impute_categories: bool | Stage = False,
    scale: bool | Stage = False,
    encoder: CategoryEncoder | None = None,
) -> list[Stage]:
    """Build the stages that turn raw columns into a feature vector. Pass a stage instead of ``True`` to use your own.

    Categorical columns are one-hot encoded from their training values; pass an ``encoder`` to change the category limit.
    """
    stages = [NumericInputs(numeric)]
    for option, default_cls, columns in (
        (impute, MedianImputer, numeric),
        (scale, StandardScaler, numeric),
        (impute_categories, ModeImputer, categorical),
    ):
        if option and columns:
            stages.append(default_cls(columns) if option is True else option)
    if categorical:
        stages.append(encoder or CategoryEncoder(categorical))
    return [
        *stages,
        FeatureVector(
            numeric, [f"{name}_index" for name in categorical], MISSING_SENTINEL
        ),
    ]


def build_model_pipeline(
    learner: Estimator,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    **options,
) -> Pipeline:
    """Build a pipeline of the stages from ``build_feature_stages`` followed by the learner."""
    return Pipeline(
        stages=[*build_feature_stages(numeric, categorical, **options), learner]
    )


def get_input_columns(pipeline: Pipeline) -> set[str]:
    """Return the columns that the pipeline's stages read as features, excluding those produced by an earlier stage."""
    names = set()
    for stage in reversed(pipeline.getStages()):
        if stage.hasParam("outputCols") and stage.isSet("outputCols"):
            names.difference_update(stage.getOrDefault("outputCols"))
        if stage.hasParam("inputCols") and stage.isSet("inputCols"):
            names.update(stage.getOrDefault("inputCols"))
        if stage.hasParam("inputCol") and stage.isSet("inputCol"):
            names.add(stage.getOrDefault("inputCol"))
    return names


@contextmanager
def training_rows(
    df: DataFrame, ids: Sequence[str], rows: int | None = None, parallel_fits: int = 1
) -> Iterator[tuple[DataFrame, int]]:
    """Cache a DataFrame for repeated passes and yield it with its row count.

    Spark ML samples per partition, so rows are partitioned and sorted by ``ids``, and the partition count depends only
    on the row count and configuration. This makes a seeded fit independent of the input file layout and the machine,
    and a partition lost to an executor failure is recomputed identically.
    """
    spark = df.sparkSession
    rows = df.count() if rows is None else rows
    enable_checkpoints(spark)
    min_partitions = rows // max(max_task_rows(spark) // 4, _MIN_PARTITION_ROWS) + 1
    n_partitions = max(
        min(
            math.ceil(fit_partitions(spark) / parallel_fits),
            rows // _MIN_PARTITION_ROWS,
        ),
        min_partitions,
    )
    cached_df = df.repartition(n_partitions, *ids).sortWithinPartitions(*ids).persist()
    try:
        cached_df.count()
        yield cached_df, rows
    finally:
        cached_df.unpersist()


@contextmanager
def training_matrix(
    stages: Sequence[Stage],
    train: DataFrame,
    labels: Sequence[str],
    id_col: str = "row_id",
) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """Fit the feature stages and yield the fitted pipeline with a cached DataFrame of feature vectors and labels."""
    n_rows = train.count()
    if not n_rows:
        raise ValueError("There are no rows to train on")
    featurizer = Pipeline(stages=list(stages)).fit(train)
    features_df = featurizer.transform(train).select(
        id_col, FEATURES, *dict.fromkeys(labels)
    )
    with training_rows(features_df, [id_col], n_rows) as (matrix, _):
        yield featurizer, matrix


def fit_learners(
    stages: Sequence[Stage],
    learners: Sequence[Estimator],
    train: DataFrame,
    id_col: str = "row_id",
) -> list[PipelineModel]:
    """Fit several learners concurrently on features that are computed once."""
    with training_matrix(
        stages, train, [learner.getLabelCol() for learner in learners], id_col
    ) as (featurizer, matrix):
        models = fit_concurrently(learners, matrix)
    return [PipelineModel([*featurizer.stages, model]) for model in models]


def fit_pipeline(
    pipeline: Pipeline, train: DataFrame, id_col: str = "row_id"
) -> PipelineModel:
    *stages, learner = pipeline.getStages()
    return fit_learners(stages, [learner], train, id_col)[0]


def predict(
    model: Transformer, df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``predicted`` column to a batch or streaming DataFrame, leaving its input columns unchanged.

    :param extra_cols: columns produced by the model's stages to include in the output.
    """
    return model.transform(df.withColumn("_input", struct("*"))).select(
        "_input.*", *extra_cols, PREDICTED
    )


def predict_with_models(
    models: Mapping[str, PipelineModel], df: DataFrame, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Score with the models from one ``fit_learners`` call, writing each prediction to the column named by its key.

    The models share their feature stages, so features are computed only once per row.

    :param keep: input columns to retain in the output.
    """
    distinct_feature_stages = {tuple(model.stages[:-1]) for model in models.values()}
    if len(distinct_feature_stages) > 1:
        raise ValueError("The models must share their feature stages")
    scored_df = PipelineModel(list(chain(*distinct_feature_stages))).transform(
        df.withColumn("_input", struct(*keep))
    )
    for name, model in models.items():
        scored_df = (
            model.stages[-1].transform(scored_df).withColumnRenamed(PREDICTED, name)
        )
    return scored_df.select("_input.*", *models)


def _compute_feature_gains(model: Transformer, features_df: DataFrame) -> np.ndarray:
    """Return the reduction in training error from each feature's splits, on an arbitrary scale."""
    if not isinstance(model, GBTRegressionModel):
        return model.featureImportances.toArray()
    # Spark's importances ignore the shrinkage on all trees but the first, so weight each tree by its loss reduction.
    initial_loss = features_df.agg(var_pop(model.getLabelCol())).first()[0]
    gains = -np.diff(
        [initial_loss, *model.evaluateEachIteration(features_df, "squared")]
    )
    return sum(
        max(gain, 0.0) * tree.featureImportances.toArray()
        for gain, tree in zip(gains, model.trees)
    )


def fit_with_importances(
    pipeline: Pipeline, train: DataFrame, id_col: str = "row_id"
) -> tuple[PipelineModel, DataFrame]:
    """Fit a pipeline and compute its feature importances while the training data is still cached."""
    *stages, learner = pipeline.getStages()
    with training_matrix(stages, train, [learner.getLabelCol()], id_col) as (
        featurizer,
        matrix,
    ):
        model = fit_learner(learner, matrix)
        return PipelineModel([*featurizer.stages, model]), compute_feature_importances(
            PipelineModel([model]), matrix
        )


def compute_feature_importances(
    model: PipelineModel,
    train: DataFrame,
    names: Sequence[str] | None = None,
    top: int = 20,
) -> DataFrame:
    """Rank features by their share of the model's error reduction on the training data."""
    features_df = PipelineModel(model.stages[:-1]).transform(train)
    names = get_feature_names(features_df) if names is None else names
    gains = _compute_feature_gains(model.stages[-1], features_df)
    if len(names) != len(gains):
        raise ValueError(
            f"There are {len(names)} feature names for {len(gains)} importances"
        )
    # Fall back to uniform importances if the model has no splits.
    importances = (
        gains / gains.sum() if gains.any() else np.full(len(names), 1 / len(names))
    )
    sorted_pairs = sorted(
        zip(names, importances.tolist()), key=lambda pair: (-pair[1], pair[0])
    )
    ranked = [
        (name, importance, rank, rank <= top)
        for rank, (name, importance) in enumerate(sorted_pairs, start=1)
    ]
    schema = (
        f"feature string, importance double, importance_rank int, in_top_{top} boolean"
    )
    return create_small_table(train.sparkSession, ranked, schema)
