"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from homeworth.operators.joins import join_lookup
from homeworth.session import max_task_rows
from homeworth.sources.scratch import materialize, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges(a, b)`` with its ``component``, the smallest reachable node id.

    Each iteration contracts every node into the neighbour with the lowest hash, which shrinks the graph by a constant
    factor regardless of its diameter. Once the remaining graph fits in a single task, it is labelled in memory.
    """
    max_rows = max_task_rows(edges.sparkSession)
    links = stage(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    leader_mappings = []
    while links.rows > max_rows:
        adjacency = links.table.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        priority = xxhash64(lit(len(leader_mappings)), "other")
        mapping = stage(
            adjacency.groupBy("node").agg(min_by("other", priority).alias("leader"))
        )
        relabelled = links.table
        for endpoint_col in ("a", "b"):
            relabelled = join_lookup(
                relabelled,
                mapping.table.withColumnRenamed("node", endpoint_col),
                [endpoint_col],
                size=mapping.rows,
            )
            relabelled = relabelled.drop(endpoint_col).withColumnRenamed(
                "leader", endpoint_col
            )
        contracted = (
            relabelled.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        previous_links, links = links, stage(contracted)
        previous_links.discard()
        leader_mappings.append(mapping)

    labels = materialize(
        links.table.groupBy().applyInArrow(
            _label_small_graph, "node long, component long"
        )
    )
    if not leader_mappings:
        return labels
    for mapping in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        propagated = join_lookup(
            mapping.table, leader_labels, ["leader"], "left", size=mapping.rows
        )
        labels = materialize(
            propagated.select(
                "node", coalesce("component", "leader").alias("component")
            )
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_lookup(labels, min_nodes, ["component"]).select(
        "node", col("smallest").alias("component")
    )


def _label_small_graph(links: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    a, b = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
