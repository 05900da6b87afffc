from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise, product
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from homeworth.functions.binning import bin_label, left_closed_bin, right_closed_bin
from homeworth.functions.coordinates import dms_to_degrees
from homeworth.functions.geometry import (
    line_length,
    parse_line,
    parse_shape,
    area_and_centroid,
)
from homeworth.functions.normal import normal_quantile
from homeworth.functions.projection import to_utm
from homeworth.operators.polygons import PolygonIndex, describe_shapes
from homeworth.plans.error_geography import GRADES, MAPE_EDGES, R2_EDGES
from homeworth.sources.tables import create_small_table


def square_ring_wkt(x: float, y: float, side: float) -> str:
    return f"({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y})"


def evaluate_expression(spark, values, data_type, expr_fn) -> list:
    df = create_small_table(
        spark, enumerate(values), f"i int, v {data_type}"
    ).repartition(1)
    return [row[1] for row in sorted(df.select("i", expr_fn(col("v"))).collect())]


def test_wkt_polygons_parse_only_when_well_formed_and_closed(spark):
    # The malformed WKT strings are synthetic.
    cases = {
        "POLYGON((0 0,1 0,1 1,0 0))": (1, 0, 4),
        " polygon ( ( 0  0 , +1. 0 ,\n1e0\t.1E1, 0 0 ) ) ": (1, 0, 4),
        f"MULTIPOLYGON (({square_ring_wkt(0, 0, 4)}, {square_ring_wkt(1, 1, 1)}) , ( {square_ring_wkt(9, 9, 1)} ))": (
            2,
            1,
            15,
        ),
        "POLYGON ((0 0, 1 0, 1 1, 0 1))": None,
        "POLYGON ((0 0, 1 0, 0 0))": None,
        "POLYGON ((0 0, 1 0, 1 1, 0 0)": None,
        "POLYGON ((0 0, 1 0, 1 1, 0 0)) x": None,
        "POLYGON ((0 0, 1 . , 1 1, 0 0))": None,
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))": None,
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))": None,
        "POLYGON EMPTY": None,
        "POINT (1 1)": None,
        "": None,
        None: None,
    }
    summary_df = describe_shapes(
        create_small_table(spark, enumerate(cases), "i int, wkt string").repartition(1)
    ).orderBy("i")
    actual = [
        (r.n_polygons, r.n_holes, r.n_points) if r.is_readable else None
        for r in summary_df.collect()
    ]
    assert actual == list(cases.values())


def test_parses_ring_with_many_vertices(spark):
    angles = [*np.linspace(0, 2 * math.pi, 50_000, endpoint=False), 0]
    circle = (
        "POLYGON (("
        + ", ".join(f"{math.cos(a):.9f} {math.sin(a):.9f}" for a in angles)
        + "))"
    )
    assert evaluate_expression(
        spark, [circle], "string", lambda v: area_and_centroid(parse_shape(v)).area
    ) == [pytest.approx(math.pi)]


def test_linestring_requires_at_least_two_points(spark):
    lines = [
        "LINESTRING (0 0, 3 4, 3 5)",
        "LINESTRING(0 0,0 0)",
        "LINESTRING (1 1)",
        "LINESTRING EMPTY",
        None,
    ]
    assert evaluate_expression(
        spark, lines, "string", lambda v: line_length(parse_line(v))
    ) == [6.0, 0.0, None, None, None]


def test_holes_are_subtracted_regardless_of_winding_order(spark):
    shapes = [
        f"POLYGON ({square_ring_wkt(0, 0, 4)}, {square_ring_wkt(1, 1, 1)})",
        f"POLYGON ((4 4, 4 0, 0 0, 0 4, 4 4), {square_ring_wkt(1, 1, 1)})",
        "POLYGON ((0 0, 1 1, 2 2, 0 0))",
    ]
    ccw_shell, cw_shell, degenerate = evaluate_expression(
        spark, shapes, "string", lambda v: area_and_centroid(parse_shape(v))
    )
    assert tuple(ccw_shell) == pytest.approx((15, 2.033333, 2.033333))
    assert tuple(cw_shell) == pytest.approx(tuple(ccw_shell))
    assert tuple(degenerate) == (0, None, None)


def test_utm_projection_matches_meridian_arc_length_and_is_conformal(spark):
    step = 1e-4
    points = [
        (-3, 0),
        (-3, 40.5),
        (-5.5, 40.5),
        (-5.5 + step, 40.5),
        (-5.5, 40.5 + step),
    ]
    origin, on_meridian, base_point, east, north = map(
        np.array,
        evaluate_expression(
            spark, points, "array<double>", lambda v: array(*to_utm(v[0], v[1]))
        ),
    )
    semi_major_axis, e2 = 6378137.0, 0.00669438002290
    latitudes = np.linspace(0, math.radians(40.5), 100_001)
    w = np.sqrt(1 - e2 * np.sin(latitudes) ** 2)
    meridian_radius = semi_major_axis * (1 - e2) / w**3
    parallel_radius = semi_major_axis * np.cos(latitudes) / w
    assert origin == pytest.approx([500_000, 0], abs=1e-9)
    assert on_meridian == pytest.approx(
        [500_000, 0.9996 * np.trapezoid(meridian_radius, latitudes)], abs=1e-4
    )
    d_east = (east - base_point) / parallel_radius[-1]
    d_north = (north - base_point) / meridian_radius[-1]
    assert d_east == pytest.approx([d_north[1], -d_north[0]], abs=1e-5 * d_north[1])


def test_converts_dms_to_decimal_degrees(spark):
    cases = {
        "40°25'0.48'' N": 40.4168,
        "3°42'13.68\" W": -3.7038,
        " 3° 42' 13.68'' O ": -3.7038,
        "3°30'E": 3.5,
        "0°30' S": -0.5,
        "40°25'0.48''": None,
        "40°25'0.48'' n": None,
        "40°25'0.48' N": None,
        "40°25'0.48'' N\n": None,
        "1;2;3;N": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, cases, "string", dms_to_degrees) == pytest.approx(
        list(cases.values())
    )


def test_normal_quantile_is_accurate_in_centre_and_tails(spark):
    probabilities = [1e-300, 1e-12, 1e-6, 0.01, 0.075, 0.25, 0.5, 0.9, 0.999, 1 - 1e-12]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate_expression(
        spark, probabilities, "double", normal_quantile
    ) == pytest.approx(expected, rel=1e-13)


def test_bins_and_labels_at_boundary_values(spark):
    values = [0.0, 1.0, 2.0, 6.0, None]
    low = lit(0.0)
    high = lit(6.0)
    assert evaluate_expression(
        spark, values, "double", lambda v: right_closed_bin(v, low, high, 6)
    ) == [0, 0, 1, 5, None]
    assert evaluate_expression(
        spark, values, "double", lambda v: left_closed_bin(v, low, high, 6)
    ) == [0, 1, 2, 5, None]
    assert evaluate_expression(
        spark, [0.0], "double", lambda v: left_closed_bin(v, low, low, 6)
    ) == [0]
    r2_grades = evaluate_expression(
        spark,
        [1.0, 0.8, -0.3],
        "double",
        lambda v: bin_label(v, R2_EDGES, GRADES[::-1]),
    )
    assert r2_grades == [None, "Green", None]
    assert evaluate_expression(
        spark, [0.05, None], "double", lambda v: bin_label(v, MAPE_EDGES, GRADES)
    ) == ["Yellow", None]


SHAPES = {
    "a": f"POLYGON ({square_ring_wkt(0, 0, 2)})",
    "b": f"POLYGON ({square_ring_wkt(2, 0, 2)})",
    "holed": f"MULTIPOLYGON (({square_ring_wkt(10, 0, 6)}, {square_ring_wkt(11, 1, 4)}), ({square_ring_wkt(12, 2, 2)}))",
    "diamond": "POLYGON ((22 0, 24 2, 22 4, 20 2, 22 0))",
    "overlapping parts": f"MULTIPOLYGON (({square_ring_wkt(30, 0, 2)}), ({square_ring_wkt(31, 0, 2)}))",
    "unreadable": "POLYGON ((0 0, 99 0, 99 99",
}
# Maps each point to (shapes with the point in their interior, shapes with the point on their boundary).
POINT_CASES = {
    (1, 1): (["a"], []),
    (2, 1): ([], ["a", "b"]),
    (0, 2): ([], ["a"]),
    (5, 5): ([], []),
    (10.5, 1): (["holed"], []),
    (11, 3): ([], ["holed"]),
    (11.5, 3): ([], []),
    (13, 3): (["holed"], []),
    (21, 2): (["diamond"], []),
    (21, 1): ([], ["diamond"]),
    (20.5, 4): ([], []),
    (31.5, 1): (["overlapping parts"], []),
    (None, 1): ([], []),
    (math.inf, math.nan): ([], []),
}


@pytest.mark.parametrize("cell_size", [None, 0.02, 100])
def test_spatial_join_handles_boundaries_holes_and_overlaps_at_any_cell_size(
    spark, either_route, cell_size
):
    index = PolygonIndex(
        create_small_table(spark, SHAPES.items(), "name string, wkt string"),
        ["name"],
        cell_size=cell_size,
    )
    points_df = create_small_table(
        spark,
        [(i, *xy) for i, xy in enumerate(POINT_CASES)],
        "id int, longitude double, latitude double",
    )
    expected = dict(enumerate(POINT_CASES.values()))

    def collect_matches(df):
        return sorted(
            ((row.id, row.name) for row in df.collect()),
            key=lambda pair: (pair[0], pair[1] or ""),
        )

    assert collect_matches(index.join(points_df)) == [
        (i, name)
        for i, (interior, boundary) in expected.items()
        for name in interior + boundary
    ]
    assert collect_matches(index.left_join(points_df, "id", strict=True)) == [
        (i, name)
        for i, (interior, _) in expected.items()
        for name in interior or [None]
    ]
    assert collect_matches(index.first_match(points_df, ["id"])) == [
        (i, min(interior + boundary))
        for i, (interior, boundary) in expected.items()
        if interior + boundary
    ]


def test_spatial_join_is_empty_without_valid_shapes(spark):
    index = PolygonIndex(
        create_small_table(spark, [("a", None)], "name string, wkt string"), ["name"]
    )
    assert (
        index.join(
            create_small_table(spark, [(1.0, 1.0)], "longitude double, latitude double")
        ).count()
        == 0
    )


def classify_point_in_ring(point, ring) -> str:
    """Classify a point by ray casting, using exact arithmetic and a northward ray rather than an eastward one."""
    (x, y), crossings = point, 0
    for (x1, y1), (x2, y2) in pairwise(ring):
        if x1 == x2 == x and min(y1, y2) <= y <= max(y1, y2):
            return "border"
        if x1 != x2 and min(x1, x2) <= x <= max(x1, x2):
            edge_y = y1 + Fraction((y2 - y1) * (x - x1), x2 - x1)
            if edge_y == y:
                return "border"
            crossings += edge_y > y and x < max(x1, x2)
    return "inside" if crossings % 2 else "outside"


@pytest.mark.parametrize("strict", [False, True])
def test_spatial_join_matches_brute_force_on_self_intersecting_rings_of_mixed_sizes(
    spark, either_route, strict
):
    # Random vertices produce self-intersecting rings; the last ring is far larger than the others.
    rng = np.random.default_rng(11)
    vertices = [rng.integers(-8, 9, (n, 2)).tolist() for n in (3, 4, 6, 9, 15, 40)]
    vertices.append([[-(10**6), -(10**6)], [10**6, 10**6], [10**6, -(10**6)]])
    rings = [[*ring, ring[0]] for ring in vertices]
    wkts = [
        "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in ring) + "))" for ring in rings
    ]
    points = [*product(range(-9, 10), repeat=2), (0, 0)]

    index = PolygonIndex(
        create_small_table(spark, enumerate(wkts), "shape int, wkt string"), ["shape"]
    )
    joined_df = index.join(
        create_small_table(spark, points, "longitude double, latitude double"),
        strict=strict,
    )
    accepted = {"inside"} if strict else {"inside", "border"}
    expected = [
        (*point, i)
        for point in points
        for i, ring in enumerate(rings)
        if classify_point_in_ring(point, ring) in accepted
    ]
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected)


def test_deduplicating_shapes_keeps_smallest_id(spark):
    shapes_df = create_small_table(
        spark, [(name, SHAPES["a"]) for name in "cab"], "name string, wkt string"
    )
    point_df = create_small_table(
        spark, [(1.0, 1.0)], "longitude double, latitude double"
    )
    assert [
        row.name
        for row in PolygonIndex(shapes_df, ["name"], skip_copies=True)
        .join(point_df)
        .collect()
    ] == ["a"]
