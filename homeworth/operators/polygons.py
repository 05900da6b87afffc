"""Point-in-polygon joins, implemented as a single equi-join on grid cells.

Containment uses ray casting: a point is inside a ring when a ray from it towards +x crosses the ring an odd number
of times. The ray only intersects edges that span its y coordinate, so each shape is split into horizontal *strips*
of a few edges each. A single strip is enough to test a point, so no per-point aggregation is needed: when the
strips can be broadcast, the points are not shuffled at all.

Strip heights and cell sides are powers of two, so dividing by them is exact and no point falls between strips.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    posexplode,
    rint,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from homeworth.functions.columns import alias_columns, is_finite
from homeworth.functions.geometry import parse_shape
from homeworth.operators.joins import join_lookup
from homeworth.operators.ranking import first_per_group
from homeworth.sources.schemas import COORDINATE_COLUMNS
from homeworth.sources.scratch import stage
from homeworth.sources.tables import get_cpu_partition_count

# A strip spanning more than this many cells is indexed at a grid level that is coarser by the same factor.
_MAX_SPAN = 64
_CELL_KEYS = ["_level", "_column", "_row"]
_SHELL_CODE = 1


def describe_shapes(shapes: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Replace the WKT column with polygon, hole and point counts and a bounding box, null if parsing fails."""
    shape, points = col("_shape"), col("_points")
    parsed = shapes.withColumn("_shape", parse_shape(wkt)).withColumn(
        "_points", flatten(flatten(shape))
    )
    stats = {
        "is_readable": shape.isNotNull(),
        "n_polygons": array_size(shape),
        "n_holes": array_size(flatten(shape)) - array_size(shape),
        "n_points": array_size(points),
        "min_lon": array_min(points.x),
        "min_lat": array_min(points.y),
        "max_lon": array_max(points.x),
        "max_lat": array_max(points.y),
    }
    return parsed.withColumns(stats).drop(wkt, "_shape", "_points")


class PolygonIndex:
    """A spatial index over a boundary layer, built once and reusable across joins to point tables.

    ``attributes`` are the shape columns added to matched points; the first must uniquely identify the shape.
    Unparseable shapes match nothing. If only first matches are needed, ``skip_copies`` deduplicates shapes by WKT,
    keeping the smallest id. ``cell_size`` affects only performance and defaults to roughly the median strip size.
    """

    def __init__(
        self,
        shapes: DataFrame,
        attributes: Sequence[str],
        wkt: str = "wkt",
        cell_size: float | None = None,
        skip_copies: bool = False,
    ):
        self._attributes = list(attributes)
        shape_id = attributes[0]
        n_partitions = get_cpu_partition_count(shapes)
        shapes = shapes.select(*attributes, wkt)
        if skip_copies:
            shapes = first_per_group(shapes, [wkt], [shape_id])
        # Repartition before parsing, since WKT is far smaller to shuffle than the exploded edges.
        edges = _extract_edges(
            shapes.repartition(n_partitions, shape_id), self._attributes, wkt
        )
        width = col("_east") - col("_west")
        height = col("_north") - col("_south")
        strips = stage(
            _build_strips(edges, self._attributes),
            width=percentile_approx(width, 0.5, 100),
            height=percentile_approx(height, 0.5, 100),
        )
        self._width, self._height = (
            2.0 ** round(math.log2(cell_size or strips.measures[dim] or 1.0))
            for dim in ("width", "height")
        )
        span = greatest(width / self._width, height / self._height, lit(1.0))
        grid_rows = sequence(
            floor(self._in_rows("_south")), ceil(self._in_rows("_north")) - 1
        )
        grid_columns = sequence(
            floor(self._in_columns("_west")), floor(self._in_columns("_east"))
        )
        self._index = (
            strips.table.withColumn(
                "_level", floor(log(float(_MAX_SPAN), span)).cast("int")
            )
            .withColumn("_row", explode(grid_rows))
            .withColumn("_column", explode(grid_columns))
        )
        # Measure the index size in edges, since one row can hold many.
        n_edges, levels = self._index.agg(
            F.sum("_n_edges"), collect_set("_level")
        ).collect()[0]
        self._size = n_edges or 0
        self._levels = sorted(levels) or [0]

    def _in_columns(self, x: str) -> Column:
        return col(x) / (self._width * F.pow(lit(_MAX_SPAN), "_level"))

    def _in_rows(self, y: str) -> Column:
        return col(y) / (self._height * F.pow(lit(_MAX_SPAN), "_level"))

    def _in_cells(self, points: DataFrame, xy: Sequence[str]) -> DataFrame:
        cell_cols = {
            "_column": floor(self._in_columns(xy[0])),
            "_row": floor(self._in_rows(xy[1])),
        }
        return points.withColumn("_level", explode(lit(self._levels))).withColumns(
            cell_cols
        )

    def _match(
        self,
        points: DataFrame,
        xy: Sequence[str],
        strict: bool,
        how: str,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        matched = join_lookup(
            self._in_cells(points, xy),
            self._index,
            _CELL_KEYS,
            how,
            size=self._size,
            condition=_strip_contains(*map(col, xy), strict),
            skewed_like=(
                None if skewed_like is None else self._in_cells(skewed_like, xy)
            ),
        )
        return matched.select(*points.columns, *self._attributes)

    def join(
        self,
        points: DataFrame,
        xy: Sequence[str] = COORDINATE_COLUMNS,
        strict: bool = False,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per point and covering shape. With ``strict``, points on a boundary do not match.

        If ``points`` is the output of another join, pass that join's input as ``skewed_like`` so that hot cells
        can be detected without running the join twice.
        """
        return self._match(points, xy, strict, "inner", skewed_like)

    def left_join(
        self,
        points: DataFrame,
        id_col: str,
        xy: Sequence[str] = COORDINATE_COLUMNS,
        strict: bool = False,
    ) -> DataFrame:
        """Like ``join``, but keep unmatched points with null attributes. ``id_col`` must be unique."""
        if len(self._levels) == 1:
            return self._match(points, xy, strict, "left")
        # Points are looked up once per grid level, so a direct outer join would emit a row for each unmatched level.
        return points.join(
            self.join(points.select(id_col, *xy), xy, strict).drop(*xy), id_col, "left"
        )

    def first_match(
        self,
        points: DataFrame,
        keys: Sequence[str],
        xy: Sequence[str] = COORDINATE_COLUMNS,
        strict: bool = False,
    ) -> DataFrame:
        """Return each matched point's ``keys`` and its covering shape with the smallest id. ``keys[0]`` is its id."""
        matches = self.join(
            points.select(*dict.fromkeys([*keys, *xy])), xy, strict
        ).select(*keys, *self._attributes)
        return first_per_group(matches, keys[:1], self._attributes[:1])


def _extract_edges(shapes: DataFrame, attributes: list[str], wkt: str) -> DataFrame:
    """Explode parseable shapes into edges oriented north, each with its polygon index (``part``) and ring ``code``."""
    points, ring = col("_points"), col("_ring")
    bounds = [
        func(axis) for func in (array_min, array_max) for axis in (points.x, points.y)
    ]
    segments = arrays_zip(
        F.slice(points, 1, size(points) - 1).alias("_from"),
        F.slice(points, 2, size(points)).alias("_to"),
    )
    start, end = col("_from"), col("_to")
    lower = when(start.y <= end.y, start).otherwise(end)
    upper = when(start.y <= end.y, end).otherwise(start)
    code = when(ring == 0, _SHELL_CODE).otherwise(
        xxhash64(ring).bitwiseAND(~_SHELL_CODE)
    )
    fields = {
        "x1": lower.x,
        "y1": lower.y,
        "x2": upper.x,
        "y2": upper.y,
        "part": col("_part"),
        "code": code,
    }
    return (
        shapes.select(
            *attributes, posexplode(parse_shape(wkt)).alias("_part", "_rings")
        )
        .select(*attributes, "_part", posexplode("_rings").alias("_ring", "_points"))
        .filter(is_finite(*bounds))
        .select(*attributes, "_part", "_ring", inline(segments))
        .select(*attributes, struct(*alias_columns(fields)).alias("_edge"))
    )


def _build_strips(edges: DataFrame, attributes: list[str]) -> DataFrame:
    """Return each strip's bounding box and ``_polygons``, the edges that intersect it grouped by polygon.

    The strip height is about twice the shape's mean edge height, so however irregular a shape is, its strips
    hold fewer than three times its edge count in total.
    """
    edge = col("_edge")
    height = col("_height")
    strip_no = col("_number")
    shape_window = Window.partitionBy(attributes[0])
    min_height = 1e-12 * F.max(F.abs(edge.y1) + F.abs(edge.y2) + 1).over(shape_window)
    target_height = greatest(2 * avg(edge.y2 - edge.y1).over(shape_window), min_height)
    parts = array_distinct("_edges.part")
    edges_by_polygon = transform(
        parts, lambda part: F.filter("_edges", lambda e: e.part == part)
    )
    return (
        edges.withColumn("_height", F.pow(lit(2), rint(log2(target_height))))
        .withColumn(
            "_number",
            explode(sequence(floor(edge.y1 / height), floor(edge.y2 / height))),
        )
        .groupBy(*attributes, height, strip_no)
        .agg(
            collect_list(edge).alias("_edges"),
            count("*").alias("_n_edges"),
            F.min(least(edge.x1, edge.x2)).alias("_west"),
            F.max(greatest(edge.x1, edge.x2)).alias("_east"),
        )
        .withColumns(
            {
                "_polygons": edges_by_polygon,
                "_south": strip_no * height,
                "_north": (strip_no + 1) * height,
            }
        )
        .drop("_edges", "_height", "_number")
    )


def _strip_contains(x: Column, y: Column, strict: bool) -> Column:
    """Check whether a point lies within the strip and inside one of its polygons."""

    def update_parity(acc: Column, edge: Column) -> Column:
        """XOR in the ring's code if the ray crosses the edge. A point on the edge yields null, which propagates."""
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        return (
            when((y < edge.y1) | (y > edge.y2), acc)
            .when(
                cross_product > 0,
                when(y < edge.y2, acc.bitwiseXOR(edge.code)).otherwise(acc),
            )
            .when(
                (cross_product < 0)
                | (x < least(edge.x1, edge.x2))
                | (x > greatest(edge.x1, edge.x2)),
                acc,
            )
        )

    def polygon_contains(edges: Column) -> Column:
        # Two crossings of a ring cancel out, so the result is the shell code only inside the shell and outside all holes.
        return coalesce(
            aggregate(edges, lit(0).cast("long"), update_parity) == _SHELL_CODE,
            lit(not strict),
        )

    in_bbox = (
        (y >= col("_south"))
        & (y < col("_north"))
        & x.between(col("_west"), col("_east"))
    )
    return in_bbox & exists("_polygons", polygon_contains)
