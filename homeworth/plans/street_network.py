"""Reports on the street graph, the closeness centrality of its nodes, and prices by centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from homeworth.functions.coordinates import DEGREES_PER_KM
from homeworth.operators.closeness import local_closeness
from homeworth.operators.joins import join_lookup
from homeworth.operators.nearest import nearest_join
from homeworth.operators.pivot_closeness import global_closeness
from homeworth.operators.quantiles import summarize
from homeworth.operators.ranking import quantile_classes
from homeworth.operators.streets import (
    parse_street_lines,
    build_street_edges,
    build_street_nodes,
)
from homeworth.session import run_concurrently
from homeworth.sources.schemas import COORDINATE_COLUMNS, HAS_LOCATION
from homeworth.sources.scratch import materialize, new_scratch_path
from homeworth.sources.tables import read_table, repartition_to_cores
from homeworth.sources.versioned import publish_table

__all__ = [
    "price_by_street_closeness",
    "street_closeness_map",
    "street_global_closeness",
    "street_graph",
    "street_hop_closeness",
]

WALKING_METRES = 400


def _read_street_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = read_table(spark, data_dir, "street_segments", "wkt IS NOT NULL").select(
        "from_node", "to_node", "wkt"
    )
    return parse_street_lines(repartition_to_cores(segments))


def _publish_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> list[DataFrame]:
    output_dir, lines = output_dir or new_scratch_path(
        spark, "streets"
    ), _read_street_lines(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: publish_table(build_street_edges(lines), f"{output_dir}/edges"),
        lambda: publish_table(build_street_nodes(lines), f"{output_dir}/nodes"),
    )


def street_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the undirected street network as ``nodes`` and ``edges`` in metres, and return the edges."""
    edges, _ = _publish_network(spark, data_dir, output_dir)
    return edges


def street_closeness_map(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = WALKING_METRES,
    classes: int = 15,
) -> DataFrame:
    """Compute each node's closeness within a network distance of ``radius_m``, binned into quantile classes."""
    scores = local_closeness(
        build_street_edges(_read_street_lines(spark, data_dir)), radius_m, "length_m"
    )
    return quantile_classes(
        scores.withColumnRenamed("sum_distance", "sum_distance_m"),
        "closeness",
        "node_id",
        classes,
    )


def street_hop_closeness(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Compute each node's closeness within ``steps`` hops, ignoring edge lengths."""
    edges = _read_street_lines(spark, data_dir).selectExpr(
        "from_node AS node_a", "to_node AS node_b"
    )
    return local_closeness(edges, steps).withColumnRenamed("sum_distance", "sum_steps")


def street_global_closeness(
    spark: SparkSession, data_dir: str, pivots: int = 128
) -> DataFrame:
    """Estimate each node's closeness to all nodes in its connected component."""
    return global_closeness(*_publish_network(spark, data_dir), pivots=pivots)


def price_by_street_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit prices by the closeness class of the nearest node, for listings within 400 m of one."""
    listings = read_table(
        spark, data_dir, "listings", f"{HAS_LOCATION} AND unitprice > 0"
    )
    listings = listings.select("row_id", "unitprice", *COORDINATE_COLUMNS)
    nodes = build_street_nodes(_read_street_lines(spark, data_dir)).select(
        "node_id", *COORDINATE_COLUMNS
    )

    def match_nearest_nodes() -> DataFrame:
        max_distance_deg = WALKING_METRES / 1000 * DEGREES_PER_KM
        matched = nearest_join(
            listings, nodes, "row_id", "node_id", max_distance=max_distance_deg
        )
        return materialize(matched.select("row_id", "node_id", "unitprice"))

    matched, node_classes = run_concurrently(
        spark, match_nearest_nodes, lambda: street_closeness_map(spark, data_dir)
    )
    aggregations = {
        "n_listings": count("*"),
        "n_nodes": count_distinct("node_id"),
        "mean_unitprice": avg("unitprice"),
        "median_unitprice": ("unitprice", 0.5),
    }
    classified = join_lookup(
        matched, node_classes.select("node_id", "quantile_class"), ["node_id"]
    )
    return summarize(classified, ["quantile_class"], aggregations)
