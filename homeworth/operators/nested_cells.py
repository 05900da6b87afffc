"""Count the points within a radius of each site without materializing site-point pairs.

Sites and points are assigned to the cubic cells of an octree-style grid, and cell pairs are compared by the bounding
boxes of their contents. If a pair is entirely within the radius (``inside``), the point cell's totals apply to every
site in the site cell. Only pairs that straddle the radius are subdivided (``open``) into cells of half the side length,
until both cells fit in a task (``rim``). Each site is then shuffled once and cogrouped with its cell's boundary points.
The task continues bisecting in memory and computes distances only for points near the search boundary, so the cost
per site grows with the square root of the number of nearby points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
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
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from homeworth.operators.joins import join_lookup, union_by_name
from homeworth.session import balanced_task_rows
from homeworth.sources.scratch import StagedTable, stage

AXES = ("x", "y", "z")
CELL_ROWS = 16_384

_RELATIONS = ("inside", "rim", "open")
# Subdivision stops at this side length, which is below the resolution of doubles near 1.
_MIN_CELL_SIDE = 2.0**-56
# In-memory bisection stops once the site count or the number of distance computations is within its limit.
_MAX_LEAF_SITES = 16
_MAX_LEAF_DISTANCES = 1 << 16
_TASK_ROWS = 100_000


@dataclass(frozen=True)
class _Grid:
    """A grid of cubic cells whose side halves at each level. At level 0, neighbouring cells cover the whole radius."""

    radius: float

    def side(self, level: int) -> float:
        return min(max(1.001 * self.radius, 1e-9), 2.0) / 2**level

    def cell(self, level: int) -> Column:
        index_exprs = ", ".join(
            f"floor({axis} / {self.side(level)!r}D) AS {axis}" for axis in AXES
        )
        return expr(f"struct({level} AS level, {index_exprs})")

    def boxes(self, df: DataFrame, level: int, alias: str) -> DataFrame:
        """Return one struct per non-empty cell with its ``cell``, ``parent``, row count ``n`` and bounding box."""
        bounds = [
            expr(f"{func}({axis}) AS {func}_{axis}")
            for func in ("min", "max")
            for axis in AXES
        ]
        grouped = df.groupBy(
            self.cell(level).alias("cell"), self.cell(level - 1).alias("parent")
        )
        return grouped.agg(count("*").alias("n"), *bounds).select(
            struct("*").alias(alias)
        )

    def members(self, df: DataFrame, levels: Sequence[int], cell_col: str) -> DataFrame:
        """Explode each row into one row per level, with its cell at that level in ``cell_col``."""
        return df.withColumn(cell_col, explode(array(*map(self.cell, levels))))


def sum_weights_within_radius(
    sites: DataFrame, points: DataFrame, radius: float, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each ``site`` with the sorted ``labels`` of the points within ``radius`` and their summed ``weights``.

    Both tables need ``AXES`` between -1 and 1 and should be materialized, as each level rescans them. Sites must be
    distinct and identified by ``site``; points need a non-null ``label`` and a positive integer ``weight``.

    :param cell_rows: the maximum sites or points in a cell sent to a task without subdivision. Never affects results.
    """
    grid = _Grid(radius)
    pairs_by_level = _find_cell_pairs(grid, sites, points, cell_rows)
    pairs = union_by_name(staged.table for staged in pairs_by_level)
    levels = range(len(pairs_by_level))
    home_cells = stage(
        _assign_home_cells(grid, sites, pairs, levels, cell_rows), load=F.sum("load")
    )
    total_rows = home_cells.measures["load"] or 0
    n_groups = (
        total_rows // balanced_task_rows(sites.sparkSession, total_rows, _TASK_ROWS) + 1
    )

    def partition_by_group(df: DataFrame, salt: Column) -> DataFrame:
        grouped = df.withColumn("part", salt).withColumn(
            "group", pmod(xxhash64("home", "part"), lit(n_groups))
        )
        return grouped.drop("parts").repartition(n_groups, "group")

    sites_by_cell = grid.members(sites, levels, "site_cell")
    site_df = join_lookup(
        sites_by_cell,
        home_cells.table,
        ["site_cell"],
        size=home_cells.rows,
        spread_by=AXES,
    )
    site_df = partition_by_group(
        site_df.select("home", "parts", "site", *AXES), pmod(xxhash64(*AXES), "parts")
    )
    point_df = _join_points_to_home_cells(
        home_cells, pairs, grid.members(points, levels, "point_cell")
    )
    point_df = partition_by_group(point_df, explode(sequence(lit(0), col("parts") - 1)))
    schema = StructType([sites.schema["site"]]).add(
        "labels", ArrayType(points.schema["label"].dataType)
    )
    schema = schema.add("weights", ArrayType(LongType())).toNullable()
    sum_weights = partial(_sum_weights_by_label, radius, to_arrow_schema(schema))
    return (
        site_df.groupBy("group")
        .cogroup(point_df.groupBy("group"))
        .applyInArrow(lambda a, b: sum_weights(a, b), schema)
    )


def _find_cell_pairs(
    grid: _Grid, sites: DataFrame, points: DataFrame, cell_rows: int
) -> list[StagedTable]:
    """Return, per level, the ``site_cell`` and ``point_cell`` pairs within the radius and their ``relation``."""

    def is_within_radius(delta: str) -> Column:
        return (
            expr(" + ".join(f"{delta} * {delta}".format(axis) for axis in AXES))
            <= grid.radius * grid.radius
        )

    def subdivide(df: DataFrame, role: str) -> DataFrame:
        """Return the bounding boxes for the children of cells in ``open`` pairs."""
        with_cell = grid.members(df, [level - 1], f"{role}_cell")
        parents = open_pairs.select(f"{role}_cell")
        open_rows = join_lookup(
            with_cell,
            parents,
            [f"{role}_cell"],
            "left_semi",
            size=n_open,
            spread_by=AXES,
        )
        return grid.boxes(open_rows, level, role).withColumn(
            f"{role}_cell", col(f"{role}.parent")
        )

    offsets = [zip(AXES, steps) for steps in product((-1, 0, 1), repeat=len(AXES))]
    neighbours = [
        f"struct(0 AS level, {', '.join(f'site.cell.{a} + {step} AS {a}' for a, step in offset)})"
        for offset in offsets
    ]
    site_boxes = grid.boxes(sites, 0, "site").withColumn(
        "neighbour", expr(f"explode(array({', '.join(neighbours)}))")
    )
    candidates = site_boxes.join(
        grid.boxes(points, 0, "point"), col("neighbour") == col("point.cell")
    )
    levels = []
    may_match = is_within_radius(
        "greatest(site.min_{0} - point.max_{0}, point.min_{0} - site.max_{0}, 0D)"
    )
    all_match = is_within_radius(
        "greatest(site.max_{0} - point.min_{0}, point.max_{0} - site.min_{0})"
    )
    while True:
        is_leaf = (greatest("site.n", "point.n") <= cell_rows) | lit(
            grid.side(len(levels)) < _MIN_CELL_SIDE
        )
        classified = candidates.where(may_match).select(
            col("site.cell").alias("site_cell"),
            col("point.cell").alias("point_cell"),
            col("point.n").alias("n_points"),
            when(all_match, "inside")
            .when(is_leaf, "rim")
            .otherwise("open")
            .alias("relation"),
        )
        levels.append(
            stage(
                classified,
                **{name: count_if(col("relation") == name) for name in _RELATIONS},
            )
        )
        if not (n_open := levels[-1].measures["open"]):
            return levels
        level, open_pairs = len(levels), levels[-1].table.where("relation = 'open'")
        candidates = open_pairs.join(subdivide(sites, "site"), "site_cell").join(
            subdivide(points, "point"), "point_cell"
        )


def _assign_home_cells(
    grid: _Grid,
    sites: DataFrame,
    pairs: DataFrame,
    levels: Sequence[int],
    cell_rows: int,
) -> DataFrame:
    """Return the sites' leaf cells, each with an id (``home``), salt count (``parts``) and row estimate (``load``)."""
    open_cells = pairs.where("relation = 'open'").select("site_cell").distinct()
    cell_counts = grid.members(sites, levels, "site_cell").groupBy("site_cell").count()
    unsplit_cells = cell_counts.join(open_cells, "site_cell", "left_anti").withColumn(
        "parent", _ancestor_cell("1")
    )
    candidates = unsplit_cells.join(
        open_cells.selectExpr("site_cell AS parent", "true AS is_reached"),
        "parent",
        "left",
    )
    boundary_counts = (
        pairs.where("relation = 'rim'")
        .groupBy("site_cell")
        .agg(F.sum("n_points").alias("n_points"))
    )
    home_cells = candidates.where("is_reached OR site_cell.level = 0").join(
        boundary_counts, "site_cell", "left"
    )
    n_salts = ceil(col("count") / cell_rows)
    estimated_rows = col("count") + n_salts * coalesce("n_points", lit(0))
    home_id = monotonically_increasing_id()
    return home_cells.select(
        "site_cell",
        home_id.alias("home"),
        n_salts.alias("parts"),
        estimated_rows.alias("load"),
    )


def _ancestor_cell(levels_up: str) -> Column:
    """Return the ancestor of ``site_cell`` that is ``levels_up`` (a SQL expression) levels above it."""
    index_exprs = ", ".join(
        f"shiftright(site_cell.{axis}, {levels_up}) AS {axis}" for axis in AXES
    )
    return expr(f"struct(site_cell.level - {levels_up} AS level, {index_exprs})")


def _join_points_to_home_cells(
    home_cells: StagedTable, pairs: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each home cell's boundary points, plus label totals (with null ``AXES``) for cells entirely in range."""
    # A home cell inherits the pairs of all its ancestors.
    ancestors = home_cells.table.withColumn(
        "steps", expr("explode(sequence(0, site_cell.level))")
    )
    ancestors = ancestors.withColumn("site_cell", _ancestor_cell("steps"))
    boundary_cells = (
        pairs.where("relation = 'rim'")
        .join(ancestors, "site_cell")
        .select("point_cell", "home", "parts")
    )
    boundary_points = join_lookup(
        points, boundary_cells, ["point_cell"], spread_by=AXES
    ).select("home", "parts", "label", "weight", *AXES)
    weight = F.sum("weight").alias("weight")
    totals = points.groupBy("point_cell", "label").agg(weight)
    inside_totals = (
        pairs.where("relation = 'inside'")
        .join(totals, "point_cell")
        .groupBy("site_cell", "label")
        .agg(weight)
    )
    inherited_totals = ancestors.join(inside_totals, "site_cell")
    return union_by_name(
        [
            boundary_points,
            inherited_totals.groupBy("home", "parts", "label").agg(weight),
        ]
    )


def _sum_weights_by_label(
    radius: float, schema: pa.Schema, sites: pa.Table, points: pa.Table
) -> pa.Table:
    """Sum the in-range weights by label for each site in a cogroup, using only its home cell's points."""
    sort_keys = [("home", "ascending"), ("part", "ascending")]
    sites, points = sites.sort_by(sort_keys).combine_chunks(), points.sort_by(
        [*sort_keys, ("label", "ascending")]
    )
    site_xyz, point_xyz = (
        np.array([table[axis].to_numpy() for axis in AXES]) for table in (sites, points)
    )
    labels = pc.unique(points["label"]).sort()
    weights = points["weight"].to_numpy()
    codes = pc.index_in(points["label"], labels).to_numpy()
    point_groups = _group_rows_by_home_cell(points)
    results = []
    for home_key, site_idx in _group_rows_by_home_cell(sites).items():
        point_idx = point_groups.get(home_key, site_idx[:0])
        unique_codes, local_codes = np.unique(codes[point_idx], return_inverse=True)
        for batch, sums in _sum_weights_by_bisection(
            radius,
            site_xyz,
            site_idx,
            point_xyz[:, point_idx],
            local_codes,
            weights[point_idx],
        ):
            rows, cols = np.nonzero(sums)
            results.append(
                (
                    batch,
                    np.count_nonzero(sums, axis=1),
                    unique_codes[cols],
                    sums[rows, cols],
                )
            )
    if not results:
        return schema.empty_table()
    site_rows, list_sizes, label_codes, weight_sums = map(np.concatenate, zip(*results))
    offsets = pa.array(np.append(0, list_sizes.cumsum()), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (labels.take(label_codes), weight_sums)
    ]
    return pa.table([sites["site"].take(site_rows), *list_arrays], schema.names).cast(
        schema
    )


def _group_rows_by_home_cell(
    sorted_table: pa.Table,
) -> dict[tuple[int, int], np.ndarray]:
    keys = np.array([sorted_table[name].to_numpy() for name in ("home", "part")])
    starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    return dict(
        zip(
            zip(*keys[:, starts].tolist()),
            np.split(np.arange(sorted_table.num_rows), starts[1:]),
        )
    )


def _sum_weights_by_bisection(
    radius: float,
    sites: np.ndarray,
    site_idx: np.ndarray,
    points: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``site_idx``, each with a site-by-code matrix of summed weights. ``codes`` must be sorted."""
    radius_sq = radius * radius
    stack = [
        (site_idx, np.arange(len(codes)), np.zeros(codes.max(initial=-1) + 1, np.int64))
    ]
    while stack:
        batch, candidates, totals = stack.pop()
        site_xyz, point_xyz = sites.take(batch, 1), points.take(candidates, 1)
        low = site_xyz.min(axis=1, keepdims=True)
        high = site_xyz.max(axis=1, keepdims=True)
        low_delta = low - point_xyz
        high_delta = point_xyz - high
        # Pre-aggregated totals have NaN coordinates, so they fail both comparisons and count towards every site.
        may_miss = (np.minimum(low_delta, high_delta) ** 2).sum(axis=0) > radius_sq
        may_match = (np.maximum(low_delta, high_delta).clip(0) ** 2).sum(
            axis=0
        ) <= radius_sq
        inside, candidates, totals = (
            candidates.compress(~may_miss),
            candidates.compress(may_miss & may_match),
            totals.copy(),
        )
        np.add.at(totals, codes.take(inside), weights.take(inside))
        if (
            len(batch) > _MAX_LEAF_SITES
            and len(batch) * (len(candidates) + len(totals)) > _MAX_LEAF_DISTANCES
        ):
            sorted_batch = batch[np.argsort(site_xyz[np.argmax(high - low)])]
            stack += [
                (half, candidates, totals) for half in np.array_split(sorted_batch, 2)
            ]
            continue
        sums = np.tile(totals, (len(batch), 1))
        if len(candidates):
            unique_codes, starts = np.unique(codes.take(candidates), return_index=True)
            dist_sq = sum(
                (a[:, None] - b) ** 2
                for a, b in zip(site_xyz, points.take(candidates, 1))
            )
            sums[:, unique_codes] += np.add.reduceat(
                (dist_sq <= radius_sq) * weights.take(candidates), starts, axis=1
            )
        yield batch, sums
