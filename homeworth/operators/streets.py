"""Build an undirected street network from directed road segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    least,
    reverse,
)

from homeworth.functions.columns import let
from homeworth.functions.geometry import line_length, parse_line
from homeworth.functions.projection import DEFAULT_ZONE, line_to_utm, to_utm


def parse_street_lines(segments: DataFrame) -> DataFrame:
    """Return each segment's ``from_node``, ``to_node`` and parsed ``points``, dropping segments with invalid WKT."""
    parsed = array_compact(array(parse_line("wkt")))
    return segments.select("from_node", "to_node", explode(parsed).alias("points"))


def build_street_edges(lines: DataFrame, zone: int = DEFAULT_ZONE) -> DataFrame:
    """Return one undirected edge per pair of connected nodes, with ``node_a <= node_b``.

    Reversed and duplicate segments count as one street in ``n_streets``. ``length_m`` is the length of the
    edge's shortest street, and ``total_length_m`` is the sum over all its streets.
    """
    streets = lines.groupBy(
        least("from_node", "to_node").alias("node_a"),
        greatest("from_node", "to_node").alias("node_b"),
        let(col("points"), lambda points: least(points, reverse(points))).alias(
            "points"
        ),
    ).count()
    return (
        streets.withColumn("length", line_length(line_to_utm(col("points"), zone)))
        .groupBy("node_a", "node_b")
        .agg(
            F.sum("count").alias("n_segments"),
            count("*").alias("n_streets"),
            F.min("length").alias("length_m"),
            F.sum("length").alias("total_length_m"),
        )
    )


def build_street_nodes(lines: DataFrame, zone: int = DEFAULT_ZONE) -> DataFrame:
    """Return each node's coordinates in degrees and UTM metres. Conflicting positions resolve to the minimum point."""
    endpoints = lines.selectExpr(
        "stack(2, from_node, points[0], to_node, element_at(points, -1)) AS (node_id, point)"
    )
    nodes = endpoints.groupBy("node_id").agg(F.min("point").alias("point"))
    easting, northing = to_utm(col("longitude"), col("latitude"), zone)
    node_coords = nodes.selectExpr(
        "node_id", "point.x AS longitude", "point.y AS latitude"
    )
    return node_coords.withColumns({"easting": easting, "northing": northing})
