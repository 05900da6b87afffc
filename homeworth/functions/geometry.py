"""WKT parsing and measurement of lines and polygons represented as nested arrays.

A line or ring is an array of ``(x, y)`` points. A polygon is an array of rings: the exterior shell
followed by its holes. A shape is an array of polygons (a multipolygon).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    element_at,
    flatten,
    forall,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    signum,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
)

from homeworth.functions.columns import let
from homeworth.functions.coordinates import euclidean_norm

# Possessive quantifiers keep the regex engine from recursing once per vertex.
_NUMBER = r"[-+]?+(?=\.?\d)\d*+\.?+\d*+(?:[eE][-+]?\d++)?+"
_POINT = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\s*+\({_POINT}(?:,{_POINT}){{3,}}+\)\s*+"
_POLYGON = rf"\s*+\({_RING}(?:,{_RING})*+\)\s*+"
_SHAPE_WKT_PATTERN = rf"\A\s*+(?:(?i:POLYGON){_POLYGON}|(?i:MULTIPOLYGON)\s*+\({_POLYGON}(?:,{_POLYGON})*+\)\s*+)\z"
_LINE_WKT_PATTERN = rf"\A\s*+(?i:LINESTRING)\s*+\({_POINT}(?:,{_POINT})++\)\s*+\z"


def _extract_coordinate_text(wkt: Column | str, pattern: str) -> Column:
    """Extract the text from the first number to the last, converting whitespace to spaces; null if malformed."""
    coordinate_text = regexp_extract(wkt, r"(?s)[-+.\d].*[.\d]", 0)
    return when(
        rlike(wkt, lit(pattern)), regexp_replace(coordinate_text, r"[\t-\r]", " ")
    )


def _parse_points(text: Column) -> Column:
    def parse_point(pair: Column) -> Column:
        x, y = (
            substring_index(trim(pair), " ", count).cast("double") for count in (1, -1)
        )
        return struct(x.alias("x"), y.alias("y"))

    return transform(split(text, ","), parse_point)


def parse_line(wkt: Column | str) -> Column:
    """Parse a ``LINESTRING`` into an array of points; null if it is malformed or has fewer than two points."""
    return _parse_points(_extract_coordinate_text(wkt, _LINE_WKT_PATTERN))


def parse_shape(wkt: Column | str) -> Column:
    """Parse a ``POLYGON`` or ``MULTIPOLYGON``; null unless every ring is closed and has at least four points."""

    def is_closed(ring: Column) -> Column:
        return ring[0] == element_at(ring, -1)

    polygons = transform(
        split(_extract_coordinate_text(wkt, _SHAPE_WKT_PATTERN), r"\) *\) *, *\( *\("),
        lambda polygon: transform(split(polygon, r"\) *, *\("), _parse_points),
    )
    return let(polygons, lambda shape: when(forall(flatten(shape), is_closed), shape))


def segments(points: Column) -> Column:
    """Return the line segments ``(x1, y1, x2, y2)`` between consecutive points."""
    return transform(
        F.slice(points, 2, size(points) - 1),
        lambda end, i: struct(
            points[i].x.alias("x1"),
            points[i].y.alias("y1"),
            end.x.alias("x2"),
            end.y.alias("y2"),
        ),
    )


def line_length(points: Column) -> Column:
    line_segments = let(points, segments)
    return aggregate(
        line_segments,
        lit(0.0),
        lambda acc, s: acc + euclidean_norm(s.x2 - s.x1, s.y2 - s.y1),
    )


def _moments_struct(area: Column, x: Column, y: Column) -> Column:
    return struct(area.alias("area"), x.alias("x"), y.alias("y"))


def _sum_moments(moments: Column) -> Column:
    zero = lit(0.0)
    return aggregate(
        moments,
        _moments_struct(zero, zero, zero),
        lambda a, b: _moments_struct(a.area + b.area, a.x + b.x, a.y + b.y),
    )


def _ring_moments(ring: Column, is_hole: Column, origin: Column) -> Column:
    """Compute shoelace area and first moments about a local origin; area is positive for shells, negative for holes."""

    def triangle_moments(edge: Column) -> Column:
        x1 = edge.x1 - origin.x
        y1 = edge.y1 - origin.y
        x2 = edge.x2 - origin.x
        y2 = edge.y2 - origin.y
        area = (x1 * y2 - x2 * y1) / 2
        return _moments_struct(area, area * (x1 + x2) / 3, area * (y1 + y2) / 3)

    def normalize_sign(moments: Column) -> Column:
        sign = signum(moments.area) * when(is_hole, -1).otherwise(1)
        return _moments_struct(sign * moments.area, sign * moments.x, sign * moments.y)

    return let(
        _sum_moments(transform(segments(ring), triangle_moments)), normalize_sign
    )


def area_and_centroid(polygons: Column) -> Column:
    """Return a shape's planar area and area-weighted centroid as ``(area, x, y)``, regardless of winding order.

    The centroid is null when the area is 0.
    """

    def measure_shape(shape: Column) -> Column:
        origin = shape[0][0][0]
        moments = transform(
            shape,
            lambda polygon: transform(
                polygon, lambda r, i: _ring_moments(r, i > 0, origin)
            ),
        )
        return let(
            _sum_moments(flatten(moments)),
            lambda m: _moments_struct(
                m.area,
                origin.x + try_divide(m.x, m.area),
                origin.y + try_divide(m.y, m.area),
            ),
        )

    return let(polygons, measure_shape)
