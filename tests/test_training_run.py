"""Tests that a training run computes shared steps once and exports the same output as training each model alone."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from homeworth.ml import boosting
from homeworth.ml.learners import learner
from homeworth.ml.stages import FeatureVector, NumericInputs, ScaleModel
from homeworth.ml.training import predict_with_models
from homeworth.sources import task_files
from tests.support import assert_tables_equal
from tests.test_large_forests import make_block, generate_homes, assemble_features


def read_parquet_bytes(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.glob("*.parquet")}


@pytest.mark.parametrize("is_reachable", [True, False])
def test_copy_table_copies_all_rows_and_never_overwrites(
    spark, tmp_path, monkeypatch, is_reachable
):
    source, destination = tmp_path / "año 100%", tmp_path / "new #1" / "copy"
    spark.range(0, 50, 1, 3).write.parquet(str(source))
    if not is_reachable:
        monkeypatch.setattr(
            task_files,
            "file_system",
            lambda _: task_files.fs.FileSystem.from_uri("unknown://folder"),
        )
    run_copy = partial(task_files.copy_table, spark, str(source), str(destination))
    run_copy()
    with pytest.raises(FileExistsError):
        run_copy()
    assert_tables_equal(spark.read.parquet(str(destination)), spark.range(50))
    assert (
        read_parquet_bytes(destination) == read_parquet_bytes(source)
    ) == is_reachable


def test_predict_rejects_models_with_different_feature_stages(spark):
    models = {
        name: PipelineModel([FeatureVector([name]), ScaleModel()])
        for name in ("x", "z")
    }
    with pytest.raises(ValueError, match="share their feature stages"):
        predict_with_models(models, spark.range(1))


def test_wide_feature_vectors_use_codegen_within_jit_method_size_limit(spark, capsys):
    names = [f"x{i}" for i in range(60)]
    df = spark.range(0, 2, 1, 1).selectExpr(
        *[f"nullif(id, 0) + {n} AS {name}" for n, name in enumerate(names)]
    )
    stages = [
        NumericInputs(names),
        ScaleModel(dict.fromkeys(names, (1.0, 2.0))),
        FeatureVector(names, missing=-7.0),
    ]
    features_df = PipelineModel(stages).transform(df).select("features")
    features_df.explain("codegen")
    assert all(
        int(size) < 8000
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    )
    features_df.explain()
    interpreted_exprs = re.findall(
        r"transform\((.*?)lambdafunction", capsys.readouterr().out
    )
    assert not any("#" in expr for expr in interpreted_exprs)
    assert [list(row.features) for row in features_df.collect()] == [
        [-7] * 60,
        [i / 2 for i in range(60)],
    ]


def test_histogram_counts_and_sums_are_exact():
    pdf = generate_homes()
    block = make_block(pdf)
    leaves = pdf.row_id.to_numpy() % 3
    sums = 2.0**42 - pdf.row_id.to_numpy()
    counts = pdf.z.to_numpy() + 1.0
    histograms = block.histograms(leaves, 3, sums, counts)
    for value in set(range(14)) - {block.bins.usual[0]}:
        leaf_masks = [(leaves == leaf) & (pdf.x == value) for leaf in range(3)]
        assert histograms[:, :, value].tolist() == [
            [counts[mask].sum(), sums[mask].sum()] for mask in leaf_masks
        ]


def test_binning_sample_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_BINNING_SAMPLE_ROWS", 100)
    features = assemble_features(spark, generate_homes())
    estimator = learner("forest", "y")
    np.testing.assert_array_equal(
        *(boosting.sample_features(features, estimator) for _ in range(2))
    )
