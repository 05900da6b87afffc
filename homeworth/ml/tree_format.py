"""Convert histogram-based trees to a standard Spark ML model that scores in the JVM and loads without this package.

Spark ML has no API for building a model from existing trees, but its persistence format is backward compatible.
The trees are therefore written in that format and loaded back.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from homeworth.ml.histograms import Bins, Tree
from homeworth.session import map_concurrently
from homeworth.sources import files
from homeworth.sources.scratch import new_scratch_path, temporary_scratch
from homeworth.sources.tables import create_small_table

_FORMAT_VERSION = "4.1.0"
# Impurity is set to 0: histograms do not track node variance, and neither predictions nor feature importances need it.
_NODE_STRUCT_SQL = """named_struct(
    'id', int(id), 'prediction', prediction, 'impurity', 0D,
    'impurityStats', array(n, n * prediction, n * prediction * prediction), 'rawCount', bigint(n), 'gain', gain,
    'leftChild', int(left_child), 'rightChild', int(right_child),
    'split', named_struct(
        'featureIndex', int(feature), 'leftCategoriesOrThreshold', if(feature < 0, array(), array(threshold)),
        'numCategories', -1
    )
) AS nodeData"""


def to_spark_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    bins: Bins,
    mean: float,
    scale: float,
) -> GBTRegressionModel:
    """Build a GBT model that predicts ``mean`` plus ``scale`` times the sum of the trees' leaf means."""
    params = {
        p.name: value
        for p, value in estimator.extractParamMap().items()
        if hasattr(GBTRegressor, p.name)
    }
    column_params = {
        name: params[name] for name in ("featuresCol", "labelCol", "predictionCol")
    }
    metadata = _build_metadata("GBTRegressionModel", estimator.uid, params) | {
        "numFeatures": len(bins.edges)
    }
    tree_metadata = [
        (
            tree_id,
            json.dumps(
                _build_metadata(
                    "DecisionTreeRegressionModel",
                    f"{estimator.uid}_{tree_id}",
                    column_params,
                )
            ),
            1.0,
        )
        for tree_id in range(len(trees))
    ]
    thresholds = np.concatenate([np.append(edges, np.inf) for edges in bins.edges])
    nodes = pa.concat_tables(
        _build_node_table(
            tree_id, tree, thresholds, bins.starts, 0 if tree_id else mean, scale
        )
        for tree_id, tree in enumerate(trees)
    )
    tables = {
        "data": spark.createDataFrame(nodes.combine_chunks()).selectExpr(
            "int(tree) AS treeID", _NODE_STRUCT_SQL
        ),
        "treesMetadata": create_small_table(
            spark, tree_metadata, "_1 int, _2 string, _3 double"
        ),
    }
    with temporary_scratch(spark):
        path = new_scratch_path(spark, "trees")
        files.write_json(
            spark,
            f"{path}/metadata/model.json",
            metadata | {"numTrees": len(trees)},
            indent=None,
        )
        map_concurrently(
            spark,
            lambda name: tables[name].coalesce(1).write.parquet(f"{path}/{name}"),
            tables,
        )
        return GBTRegressionModel.load(path)


def _build_metadata(class_name: str, uid: str, params: dict) -> dict:
    header = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "sparkVersion": _FORMAT_VERSION,
        "timestamp": 0,
    }
    return header | {"uid": uid, "paramMap": params, "defaultParamMap": {}}


def _build_node_table(
    tree_id: int,
    tree: Tree,
    thresholds: np.ndarray,
    bin_starts: np.ndarray,
    offset: float,
    scale: float,
) -> pa.Table:
    """Return one row per split or leaf, skipping pass-through nodes. Split-only fields are -1 for leaves."""
    feature, split_bin, first_child = tree.routes
    split_ids = np.flatnonzero(tree.gains > 0)
    node_ids = np.append(split_ids, np.arange(len(tree.gains), len(tree.sums)))
    next_node = np.pad(first_child, (0, tree.n_leaves))
    next_node[node_ids] = node_ids
    for _ in range(tree.depth):
        next_node = next_node[next_node]
    left, right = np.searchsorted(
        node_ids, next_node[[first_child[split_ids], first_child[split_ids] + 1]]
    )
    split_columns = {
        "gain": scale**2 * tree.gains[split_ids] / tree.sums[split_ids, 0],
        "left_child": left,
        "right_child": right,
        "feature": feature[split_ids],
        "threshold": thresholds[bin_starts[feature[split_ids]] + split_bin[split_ids]],
    }
    node_columns = {
        "tree": np.full(len(node_ids), tree_id),
        "id": np.arange(len(node_ids)),
        "n": tree.sums[node_ids, 0],
        "prediction": offset + scale * tree.means[node_ids],
    }
    return pa.table(
        node_columns
        | {
            name: np.append(values, np.full(tree.n_leaves, -1))
            for name, values in split_columns.items()
        }
    )
