"""Closeness centrality within a radius, on an undirected graph ``edges(node_a, node_b)``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from homeworth.operators.joins import join_lookup
from homeworth.session import max_task_rows
from homeworth.sources.scratch import StagedTable, stage

_ARCS_PER_SALT_BUCKET = 32
# Lower bound on the target paths per task; smaller tasks are not worth the scheduling overhead.
_MIN_PATHS = 25_000


def closeness(n_reached: Column, total_distance: Column, n_nodes: int) -> Column:
    """Compute Wasserman-Faust closeness: inverse mean distance, weighted by the fraction of nodes reached."""
    n_others = n_reached - 1
    return when(
        total_distance > 0,
        (n_others / total_distance) * (n_others / max(n_nodes - 1, 1)),
    ).otherwise(0.0)


def to_directed_edges(edges: DataFrame, length: Column) -> DataFrame:
    """Return ``(node, neighbour, length)`` for both directions of each edge, excluding self-loops."""
    weighted_edges = edges.filter("node_a <> node_b").withColumn("length", length)
    return weighted_edges.selectExpr(
        "stack(2, node_a, node_b, node_b, node_a) AS (node, neighbour)", "length"
    )


def local_closeness(
    edges: DataFrame, radius: float, length_col: str | None = None
) -> DataFrame:
    """Compute each ``node_id``'s closeness over the nodes within ``radius``, in ``length_col`` units or else in hops.

    Shortest paths are expanded from all sources at once, one edge per iteration, up to the radius. Only the frontier
    (paths improved in the last iteration) is joined to the arcs. A source with an empty frontier is aggregated to a
    single row, which later iterations do not shuffle. Returns ``n_reached`` (including the node itself),
    ``sum_distance`` and ``closeness``. The cost is the number of nodes times the number each one reaches. The partition
    count scales with the number of paths in each iteration, which keeps per-task memory bounded.
    """
    edge_length = col(length_col) if length_col else lit(1).cast("long")
    arcs = stage(
        _build_salted_arcs(edges, edge_length, radius),
        nodes=expr("count_if(node = neighbour)"),
    )
    # Seed the paths with the arcs, including each node's zero-length self-loop.
    live = arcs.table.selectExpr(
        "node AS node_id",
        "neighbour AS node",
        "parts",
        "length AS distance",
        "node <> neighbour AS is_new",
    )
    avg_degree = arcs.rows / max(arcs.measures["nodes"], 1)
    previous = None
    n_live = arcs.rows
    n_frontier = arcs.rows - arcs.measures["nodes"]
    while True:
        paths = _sum_up_finished(
            _expand_frontier(live, arcs, radius, n_live + n_frontier * avg_degree)
        )
        if previous:
            paths = paths.unionByName(previous.table.filter("node IS NULL"))
        staged = stage(paths, live=count("node"), frontier=count_if("is_new"))
        n_live = staged.measures["live"]
        n_frontier = staged.measures["frontier"]
        if previous:
            previous.discard()
        if not n_frontier:
            break
        previous = staged
        live = staged.table.filter("node IS NOT NULL").select(live.columns)

    arcs.discard()
    total_distance = col("sum_distance").cast("double" if length_col else "long")
    score = closeness(col("n_reached"), total_distance, arcs.measures["nodes"])
    return staged.table.select(
        "node_id",
        "n_reached",
        total_distance.alias("sum_distance"),
        score.alias("closeness"),
    )


def _build_salted_arcs(edges: DataFrame, length: Column, radius: float) -> DataFrame:
    """Return the shortest arc within ``radius`` for each node pair, plus zero-length self-loops, with salt columns.

    ``part`` is the arc's salt bucket within its node, and ``parts`` is the neighbour's bucket count. Every path that
    reaches a high-degree node joins to all of its arcs, so salting spreads that skewed work across tasks.
    """
    self_loops = edges.select(
        explode(array("node_a", "node_b")).alias("node")
    ).selectExpr("node", "node", "0")
    candidate_arcs = (
        to_directed_edges(edges, length)
        .filter(col("length") <= radius)
        .union(self_loops)
    )
    arcs = candidate_arcs.groupBy("node", "neighbour").agg(
        F.min("length").alias("length")
    )
    hubs = stage(
        arcs.groupBy("node")
        .agg(ceil(count("*") / _ARCS_PER_SALT_BUCKET).alias("parts"))
        .filter("parts > 1")
    )

    def add_bucket_count(df: DataFrame, endpoint_col: str) -> DataFrame:
        joined = join_lookup(
            df,
            hubs.table.withColumnRenamed("node", endpoint_col),
            [endpoint_col],
            "left",
            size=hubs.rows,
        )
        return joined.fillna(1, ["parts"])

    salted_arcs = add_bucket_count(arcs, "node").withColumn(
        "part", pmod(xxhash64("neighbour"), "parts")
    )
    return add_bucket_count(salted_arcs.drop("parts"), "neighbour")


def _expand_frontier(
    live: DataFrame, arcs: StagedTable, radius: float, estimated_paths: float
) -> DataFrame:
    """Extend the frontier by one arc and merge the result into ``live``, keeping the shortest path per node pair.

    ``estimated_paths`` is the approximate number of paths to merge, and determines the partition count.
    """
    spark = live.sparkSession
    paths_per_task = max(max_task_rows(spark) / 2, _MIN_PATHS)
    n_partitions = max(
        math.ceil(estimated_paths / paths_per_task),
        spark.sparkContext.defaultParallelism,
        2,
    )
    salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    frontier = live.filter("is_new").select("node_id", "node", "distance", salt)
    extended = join_lookup(
        frontier, arcs.table, ["node", "part"], size=arcs.rows, spread_by=["node_id"]
    )
    candidates = extended.filter("node <> neighbour").selectExpr(
        "node_id", "neighbour AS node", "parts", "distance + length AS distance"
    )
    all_paths = live.withColumn("known", col("distance")).unionByName(
        candidates.filter(col("distance") <= radius), allowMissingColumns=True
    )
    is_new = coalesce(F.min("distance") < F.min("known"), lit(True))
    grouped = all_paths.repartition(n_partitions, "node_id").groupBy(
        "node_id", "node", "parts"
    )
    return grouped.agg(F.min("distance").alias("distance"), is_new.alias("is_new"))


def _sum_up_finished(paths: DataFrame) -> DataFrame:
    """Aggregate the paths of each source with an empty frontier into a single row with a null ``node``."""
    has_frontier = F.max("is_new").over(Window.partitionBy("node_id"))
    grouped = paths.withColumn("node", when(has_frontier, col("node"))).groupBy(
        "node_id", "node"
    )
    return grouped.agg(
        *[F.max(name).alias(name) for name in ("parts", "distance", "is_new")],
        count("*").alias("n_reached"),
        # Decimal sums are order-independent, so nodes with the same distances get identical scores.
        F.sum(col("distance").cast("decimal(28, 9)")).alias("sum_distance"),
    )
