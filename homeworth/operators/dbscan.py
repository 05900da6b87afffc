"""Exact two-dimensional DBSCAN (Ester et al. 1996) on a grid (Gan and Tao 2015).

Cells are small enough that all their points are neighbours. A cell with ``min_samples`` rows is therefore core
without any distance computation, and clusters are connected components of a graph of cells rather than points.
Rows with the same coordinates are aggregated into one weighted *site*. Pairwise distances are computed only at
the sparse boundaries of clusters.
"""

from __future__ import annotations

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
)

from homeworth.functions.coordinates import euclidean_norm
from homeworth.operators.components import connected_components
from homeworth.operators.joins import join_lookup, union_by_name
from homeworth.operators.ranking import number_rows
from homeworth.sources.scratch import StagedTable, materialize, stage, temporary_scratch

_CELLS_PER_EPS = 1.5
_CELL_KEYS = ["cx", "cy"]
_NEIGHBOUR_OFFSETS = list(product(range(-2, 3), repeat=2))
_DIRECTIONS = [offset for offset in product(range(-1, 2), repeat=2) if offset != (0, 0)]
# A cell with more sites than this is subdivided 8 x 8 before any site-to-site distances are computed.
_SITES_PER_BOX = 2048
_SUBDIVISIONS = 8
_MAX_DEPTH = 12
# With 4 x 4 subdivision, eps spans six subcells. Those at the offsets below are within eps of the whole centre subcell.
_CORE_CHECK_SUBDIVISIONS = 4
_WITHIN_EPS_OFFSETS = [
    (dx, dy)
    for dx, dy in product(range(-5, 6), repeat=2)
    if math.hypot(abs(dx) + 1, abs(dy) + 1) < 6
]


def dbscan(
    df: DataFrame, id_col: str, x: str, y: str, eps: float, min_samples: int
) -> DataFrame:
    """Add ``is_core`` and ``cluster_id`` columns. Rows must have finite coordinates and unique integer ids.

    A row is core if at least ``min_samples`` rows, including itself, are within ``eps``. Clusters are numbered
    from 0 in order of their smallest core id. Border rows get the smallest cluster id among their core neighbours,
    and noise rows get -1.
    """
    points = df.select(id_col, col(x).alias("x"), col(y).alias("y"))
    sites = points.groupBy("x", "y").agg(
        F.count("*").alias("weight"), F.min(id_col).cast("long").alias("site")
    )
    with temporary_scratch(df.sparkSession) as retain:
        labels = retain(
            stage(
                _label_sites(sites, eps, min_samples).toDF(
                    x, y, "is_core", "cluster_id"
                )
            )
        )
    return join_lookup(df, labels.table, [x, y], size=labels.rows).select(
        *df.columns, "is_core", "cluster_id"
    )


def _label_sites(sites: DataFrame, eps: float, min_samples: int) -> DataFrame:
    sites = _mark_core_sites(
        stage(sites.withColumns(_cell_coordinates(eps))), eps, min_samples
    )
    core = StagedTable(sites.table.filter("is_core"), sites.measures["core"])

    # A core cell's node id is its smallest core id, so each component is labelled with its cluster's smallest core id.
    extreme_points = [
        max_by(struct("x", "y"), dx * col("x") + dy * col("y"))
        for dx, dy in _DIRECTIONS
    ]
    cells = _compute_bounding_boxes(
        core.table,
        0,
        F.min("site").alias("node"),
        array(*extreme_points).alias("outposts"),
    )
    core_links, border_links = _find_core_and_border_links(
        sites.table.filter("NOT is_core"), core, cells, eps
    )

    components = connected_components(core_links)
    cluster_ids = number_rows(
        components.filter("node = component").select("component"),
        ["component"],
        "cluster_id",
        0,
    )
    cell_clusters = join_lookup(components, cluster_ids, ["component"], size=cells.rows)
    core_site_nodes = _join_cell_nodes(core.table, cells).select("site", "node")
    candidates = join_lookup(
        core_site_nodes.unionByName(border_links),
        cell_clusters,
        ["node"],
        size=cells.rows,
    )
    assignments = candidates.groupBy("site").agg(
        F.min("cluster_id").alias("cluster_id")
    )

    return sites.table.join(assignments, "site", "left").selectExpr(
        "x", "y", "is_core", "coalesce(cluster_id, -1)"
    )


def _find_core_and_border_links(
    non_core: DataFrame, core: StagedTable, cells: StagedTable, eps: float
) -> tuple[DataFrame, DataFrame]:
    """Return the links ``(a, b)`` between core cells, and ``(site, node)`` from sites to core cells within ``eps``."""
    cell_pairs = materialize(_find_neighbouring_cells(cells.table, eps))
    # If the extreme points do not establish a link, probe the second cell from the first cell's core sites,
    # using the first cell's node id as the site id.
    unresolved_pairs = cell_pairs.filter("NOT is_linked").select(
        *_CELL_KEYS, "a", "to_x", "to_y"
    )
    core_probes = join_lookup(
        core.table,
        unresolved_pairs,
        _CELL_KEYS,
        size=cells.rows * len(_NEIGHBOUR_OFFSETS) // 2,
    )
    probes = _build_probes(non_core).unionByName(
        core_probes.selectExpr("a AS site", "x", "y", "to_x AS cx", "to_y AS cy")
    )
    neighbour_weights = _compute_neighbour_weights(
        _join_cell_nodes(probes, cells), core, cells, eps
    )
    site_links = materialize(neighbour_weights.select("site", "node").distinct())

    self_loops = cells.table.selectExpr("node AS a", "node AS b")
    probed_links = site_links.toDF("a", "b").join(self_loops, "a", "left_semi")
    return (
        union_by_name(
            [self_loops, cell_pairs.filter("is_linked").select("a", "b"), probed_links]
        ),
        site_links,
    )


def _join_cell_nodes(df: DataFrame, cells: StagedTable) -> DataFrame:
    """Inner join to the core cells on the cell keys, adding each cell's ``node`` id."""
    return join_lookup(
        df, cells.table.select(*_CELL_KEYS, "node"), _CELL_KEYS, size=cells.rows
    )


def _cell_coordinates(eps: float, subdivisions: int = 1) -> dict[str, Column]:
    """Return a point's cell coordinates, with each cell side split into ``subdivisions`` parts.

    ``subdivisions`` must be a power of two, so that floating-point scaling is exact and the cells nest.
    """
    return {
        f"c{axis}": floor(col(axis) * (_CELLS_PER_EPS / eps) * float(subdivisions))
        for axis in "xy"
    }


def _explode_cell_offsets(
    df: DataFrame, offsets: list[tuple[int, int]] = _NEIGHBOUR_OFFSETS
) -> DataFrame:
    """Emit each row once per offset from its own cell, adding the target cell as ``(to_x, to_y)``."""
    offsets_sql = ", ".join(f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in offsets)
    return df.selectExpr("*", f"inline(array({offsets_sql}))").selectExpr(
        *df.columns, "cx + dx AS to_x", "cy + dy AS to_y"
    )


def _mark_core_sites(sites: StagedTable, eps: float, min_samples: int) -> StagedTable:
    """Add ``is_core``. Nearby subcell weights identify most core sites; only the rest need an exact neighbour count."""
    subcell_sites = sites.table.withColumns(
        _cell_coordinates(eps, _CORE_CHECK_SUBDIVISIONS)
    )
    subcell_weights = subcell_sites.groupBy(*_CELL_KEYS).agg(
        F.sum("weight").alias("weight")
    )
    nearby_weights = (
        _explode_cell_offsets(subcell_weights, _WITHIN_EPS_OFFSETS)
        .groupBy("to_x", "to_y")
        .agg(F.sum("weight").alias("weight"))
    )
    core_subcells = nearby_weights.filter(col("weight") >= min_samples).selectExpr(
        "to_x AS cx", "to_y AS cy"
    )
    unresolved_sites = join_lookup(
        subcell_sites, core_subcells, _CELL_KEYS, "left_anti"
    ).withColumns(_cell_coordinates(eps))
    neighbour_weights = _compute_neighbour_weights(
        _build_probes(unresolved_sites),
        sites,
        _compute_bounding_boxes(sites.table, 0),
        eps,
    )
    neighbour_counts = neighbour_weights.groupBy("site").agg(
        F.sum("weight").alias("neighbours")
    )
    is_core = coalesce(col("neighbours") >= min_samples, lit(True)).alias("is_core")
    marked_sites = sites.table.join(neighbour_counts, "site", "left").select(
        *sites.table.columns, is_core
    )
    return stage(marked_sites, core=count_if("is_core"))


def _build_probes(sites: DataFrame) -> DataFrame:
    """Emit each site once per cell that its eps-neighbourhood can overlap."""
    # There are few rows but each is expensive to process, so repartition to use all cores.
    repartitioned = sites.repartition(
        sites.sparkSession.sparkContext.defaultParallelism, "site"
    )
    return _explode_cell_offsets(repartitioned).selectExpr(
        "site", "x", "y", "to_x AS cx", "to_y AS cy"
    )


def _find_neighbouring_cells(cells: DataFrame, eps: float) -> DataFrame:
    """Return each pair of nearby core cells once, with ``is_linked`` set if their extreme points are within ``eps``."""
    target_cells = cells.selectExpr(
        "cx AS to_x", "cy AS to_y", "node AS b", "outposts AS others"
    )
    is_linked = exists(
        "outposts",
        lambda p: exists(
            "others", lambda q: euclidean_norm(p.x - q.x, p.y - q.y) <= eps
        ),
    )
    cell_pairs = _explode_cell_offsets(
        cells, [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]
    ).join(target_cells, ["to_x", "to_y"])
    return cell_pairs.select(
        *_CELL_KEYS,
        "to_x",
        "to_y",
        col("node").alias("a"),
        "b",
        is_linked.alias("is_linked"),
    )


def _compute_bounding_boxes(
    sites: DataFrame, depth: int, *extra_aggregations: Column
) -> StagedTable:
    """Compute each cell's weight, bounding box, subdivision flag (``is_crowded``) and any ``extra_aggregations``."""
    boxes = sites.groupBy(*_CELL_KEYS).agg(
        F.sum("weight").alias("weight"),
        ((F.count("*") > _SITES_PER_BOX) & lit(depth < _MAX_DEPTH)).alias("is_crowded"),
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
        *extra_aggregations,
    )
    return stage(boxes, crowded=count_if("is_crowded"))


def _compute_neighbour_weights(
    probes: DataFrame, sites: StagedTable, cells: StagedTable, eps: float
) -> DataFrame:
    """Return rows whose ``weight`` sums, per probe, to the weight of the sites within ``eps`` in its target cell.

    A bounding box entirely within ``eps`` of the probe contributes its full weight, and one entirely outside is
    pruned. A partially overlapping box is scanned site by site if small, and otherwise subdivided and checked again,
    which avoids full scans of dense cells. ``cells`` is the output of ``_compute_bounding_boxes`` at depth 0.
    """
    x, y, west, east, south, north = map(
        col, ("x", "y", "west", "east", "south", "north")
    )
    min_distance = euclidean_norm(
        greatest(west - x, x - east, lit(0.0)), greatest(south - y, y - north, lit(0.0))
    )
    max_distance = euclidean_norm(
        greatest(x - west, east - x), greatest(y - south, north - y)
    )
    probe_cols = [name for name in probes.columns if name not in _CELL_KEYS]
    weight_dfs = []
    for depth in count():
        cell_sites = sites.table.withColumns(
            _cell_coordinates(eps, _SUBDIVISIONS**depth)
        )
        boxes = _compute_bounding_boxes(cell_sites, depth) if depth else cells
        box_bounds = boxes.table.select(
            *_CELL_KEYS, "weight", "is_crowded", west, east, south, north
        )
        overlaps = join_lookup(probes, box_bounds, _CELL_KEYS, size=boxes.rows).filter(
            min_distance <= eps
        )
        weight_dfs.append(
            overlaps.filter(max_distance <= eps).select(*probe_cols, "weight")
        )

        partial_overlaps = overlaps.filter(max_distance > eps)
        cell_sites = cell_sites.selectExpr(
            *_CELL_KEYS, "x AS site_x", "y AS site_y", "weight"
        )
        site_pairs = join_lookup(
            partial_overlaps.filter("NOT is_crowded").select(*probe_cols, *_CELL_KEYS),
            cell_sites,
            _CELL_KEYS,
            size=sites.rows,
        )
        weight_dfs.append(
            site_pairs.filter(
                euclidean_norm(x - col("site_x"), y - col("site_y")) <= eps
            ).select(*probe_cols, "weight")
        )
        if not boxes.measures["crowded"]:
            break
        remaining = stage(
            partial_overlaps.filter("is_crowded").select(*probe_cols, *_CELL_KEYS)
        )
        if not remaining.rows:
            break
        probes = remaining.table
        for axis in _CELL_KEYS:
            first_subcell = col(axis) * _SUBDIVISIONS
            probes = probes.withColumn(
                axis,
                explode(sequence(first_subcell, first_subcell + _SUBDIVISIONS - 1)),
            )
    return union_by_name(weight_dfs)
