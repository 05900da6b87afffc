"""Global closeness centrality, estimated from distances to a sample of pivots (Eppstein and Wang 2001).

Pivots are stratified along a space-filling curve within each component, which estimates mean distances
far better than simple random sampling. Components with no more nodes than pivots are solved exactly.

Extending paths by one edge per join would take as many joins as the network's diameter. Instead, the curve also
partitions the network into tiles: each task computes the shortest paths within its tile, and only the distances at
tile boundaries are exchanged through Spark between iterations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from homeworth.operators.closeness import to_directed_edges, closeness
from homeworth.operators.components import connected_components
from homeworth.operators.joins import join_lookup
from homeworth.operators.ranking import number_rows
from homeworth.session import max_task_rows
from homeworth.sources.scratch import materialize, stage

_Z_ORDER_BITS = 26
# Minimum and maximum tile size, as fractions of the task row limit. A task stores one distance per node and pivot.
_TILE_SHARES = (1 / 400, 1 / 8)


def global_closeness(
    edges: DataFrame, nodes: DataFrame, length_col: str = "length_m", pivots: int = 128
) -> DataFrame:
    """Return each ``node_id`` with its ``component_id``, component size ``n_reached`` and ``closeness``.

    ``nodes`` provides ``node_id``, ``longitude`` and ``latitude``; coordinates affect only performance and sampling.
    """
    node_tiles, n_nodes, n_tiles = _assign_tiles_and_pivots(edges, nodes, pivots)
    arcs = to_directed_edges(edges, col(length_col).cast("double"))
    arcs = join_lookup(arcs, node_tiles.select("node", "tile"), ["node"], size=n_nodes)
    arcs = join_lookup(
        arcs,
        node_tiles.selectExpr("node AS neighbour", "tile AS next_tile"),
        ["neighbour"],
        size=n_nodes,
    )
    arcs = materialize(arcs)

    def apply_per_tile(
        entries: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        # Tiles are cheap to shuffle but expensive to process, so each gets its own partition.
        left, right = (
            side.repartitionById(n_tiles, "tile").groupBy("tile")
            for side in (entries, arcs)
        )
        return left.cogroup(right).applyInArrow(lambda a, b: func(a, b, pivots), schema)

    # Paths enter a tile at a pivot or across its boundary. Iterate until no entry distance improves.
    seeds = node_tiles.filter("pivot IS NOT NULL").selectExpr(
        "tile", "node", "pivot", "0D AS distance", "true AS is_new"
    )
    entries = stage(seeds, improved=count("*"))
    is_new = coalesce(F.min("distance") < F.min("before"), lit(True))
    while entries.measures["improved"]:
        current = entries.table
        candidates = apply_per_tile(
            current.filter("is_new"),
            _compute_exit_distances,
            "tile int, node long, pivot long, distance double",
        )
        combined = current.withColumn("before", col("distance")).unionByName(
            candidates, allowMissingColumns=True
        )
        shortest = combined.groupBy("tile", "node", "pivot").agg(
            F.min("distance").alias("distance"), is_new.alias("is_new")
        )
        previous, entries = entries, stage(shortest, improved=count_if("is_new"))
        previous.discard()

    sums = node_tiles.join(
        apply_per_tile(
            entries.table, _sum_pivot_distances, "node long, to_pivots double"
        ),
        "node",
        "left",
    )
    total_distance = (
        col("to_pivots") * col("n_reached") / least("n_reached", lit(pivots))
    )
    return sums.select(
        col("node").alias("node_id"),
        col("component").alias("component_id"),
        "n_reached",
        closeness(col("n_reached"), total_distance, n_nodes).alias("closeness"),
    )


def _assign_tiles_and_pivots(
    edges: DataFrame, nodes: DataFrame, pivots: int
) -> tuple[DataFrame, int, int]:
    """Assign each ``node`` its ``component``, ``n_reached``, ``tile`` and nullable ``pivot``; count nodes and tiles."""
    spark = edges.sparkSession
    components = connected_components(edges.selectExpr("node_a AS a", "node_b AS b"))
    with_z_order = components.join(
        nodes.select(col("node_id").alias("node"), _z_order().alias("z")), "node"
    )
    ordered = number_rows(with_z_order, ["component", "z", "node"], "position", start=0)
    n_nodes = ordered.count()
    n_tiles = _choose_tile_count(
        n_nodes, spark.sparkContext.defaultParallelism, max_task_rows(spark)
    )
    tile = floor(col("position") * n_tiles / max(n_nodes, 1)).cast("int")

    # Split each component into equal strata along the curve and sample one pivot per stratum.
    ranges = ordered.groupBy("component").agg(
        F.min("position").alias("first"), count("*").alias("n_reached")
    )
    rank = col("position") - col("first")
    n_strata = least("n_reached", lit(pivots))
    stratum = floor(rank * n_strata / col("n_reached"))
    start, end = (
        ceil(index * col("n_reached") / n_strata) for index in (stratum, stratum + 1)
    )
    pivot = when(
        rank == start + pmod(xxhash64("component", stratum), end - start), stratum
    )

    node_tiles = join_lookup(ordered, ranges, ["component"], size=n_nodes).withColumns(
        {"tile": tile, "pivot": pivot}
    )
    return (
        materialize(
            node_tiles.select("node", "component", "n_reached", "tile", "pivot")
        ),
        n_nodes,
        n_tiles,
    )


def _choose_tile_count(n_nodes: int, cores: int, rows_per_task: int) -> int:
    """Choose the fewest tiles that keep the cores busy and each fit in a task, since boundaries add iterations."""
    min_size, max_size = (
        max(int(fraction * rows_per_task), 64) for fraction in _TILE_SHARES
    )
    return max(min(n_nodes // min_size, cores), n_nodes // max_size + 1, 2)


def _z_order() -> Column:
    """Compute the Z-order (Morton) code by interleaving the bits of longitude and latitude."""
    axes = [
        f"bigint(least(greatest({name} + 180, 0), 359.9) / 360 * {2**_Z_ORDER_BITS})"
        for name in ("longitude", "latitude")
    ]
    bits = [
        f"shiftleft({axis} & {1 << bit}, {bit + i})"
        for i, axis in enumerate(axes)
        for bit in range(_Z_ORDER_BITS)
    ]
    return expr(" | ".join(bits))


def _compute_exit_distances(entries: pa.Table, arcs: pa.Table, pivots: int) -> pa.Table:
    """Return the distance from each pivot, via ``entries``, to the reachable adjacent nodes in other tiles."""
    node_ids, distances = _compute_tile_distances(entries, arcs, pivots)
    boundary_arcs = arcs.filter(
        np.asarray(arcs["tile"]) != np.asarray(arcs["next_tile"])
    )
    exits, first_idx = np.unique(
        np.asarray(boundary_arcs["neighbour"]), return_index=True
    )
    tiles = np.asarray(boundary_arcs["next_tile"])[first_idx]
    distances = distances[np.searchsorted(node_ids, exits)]
    row, pivot = np.nonzero(np.isfinite(distances))
    return pa.table(
        {
            "tile": tiles[row],
            "node": exits[row],
            "pivot": pivot,
            "distance": distances[row, pivot],
        }
    )


def _sum_pivot_distances(entries: pa.Table, arcs: pa.Table, pivots: int) -> pa.Table:
    """Return each node in the tile with the sum of its distances to all reachable pivots."""
    node_ids, distances = _compute_tile_distances(entries, arcs, pivots)
    in_tile = np.isin(node_ids, np.asarray(arcs["node"]))
    return pa.table(
        {
            "node": node_ids[in_tile],
            "to_pivots": distances.sum(axis=1, where=np.isfinite(distances))[in_tile],
        }
    )


def _compute_tile_distances(
    entries: pa.Table, arcs: pa.Table, pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Relax one tile's arcs starting from ``entries``. Return sorted node ids and a node-by-pivot distance matrix."""
    arcs = arcs.sort_by("node")
    node_ids = np.unique(
        np.concatenate([entries["node"], arcs["node"], arcs["neighbour"]])
    )
    arc_offsets = np.append(
        np.searchsorted(np.asarray(arcs["node"]), node_ids), arcs.num_rows
    )
    neighbours = np.searchsorted(node_ids, np.asarray(arcs["neighbour"]))
    lengths = np.asarray(arcs["length"])

    # The matrix is flattened, and the frontier holds the indices whose distance improved in the last iteration.
    distances = np.full(len(node_ids) * pivots, np.inf)
    last_writer = np.zeros(len(distances), dtype=np.int64)
    frontier = np.searchsorted(
        node_ids, np.asarray(entries["node"])
    ) * pivots + np.asarray(entries["pivot"])
    distances[frontier] = np.asarray(entries["distance"])
    while len(frontier):
        node = frontier // pivots
        degree = arc_offsets[node + 1] - arc_offsets[node]
        source = frontier.repeat(degree)
        arc = (arc_offsets[node] + degree - degree.cumsum()).repeat(degree) + np.arange(
            len(source)
        )
        target = neighbours[arc] * pivots + source % pivots
        new_distance = distances[source] + lengths[arc]
        is_shorter = new_distance < distances[target]
        target = target[is_shorter]
        np.minimum.at(distances, target, new_distance[is_shorter])
        # Only one write per target is retained, which deduplicates the frontier without sorting.
        last_writer[target] = np.arange(len(target))
        frontier = target[last_writer[target] == np.arange(len(target))]
    return node_ids, distances.reshape(-1, pivots)
