"""Reports that spatially join listings and map points to zones (neighbourhoods) and census sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    lit,
    stddev_samp,
    try_divide,
)

from homeworth.functions.columns import log_if_positive
from homeworth.functions.geometry import parse_shape, area_and_centroid
from homeworth.functions.projection import shape_to_utm
from homeworth.operators.distributions import box_stats
from homeworth.operators.polygons import PolygonIndex, describe_shapes
from homeworth.operators.quantiles import QUARTILES, approximate_quantiles, summarize
from homeworth.operators.ranking import number_rows
from homeworth.session import run_concurrently
from homeworth.sources.schemas import COORDINATE_COLUMNS, HAS_LOCATION
from homeworth.sources.scratch import materialize
from homeworth.sources.tables import read_table

__all__ = [
    "approx_zone_price_quartiles",
    "assign_zones",
    "map_points_per_zone",
    "official_area_centroids",
    "parse_boundaries",
    "section_price_stats",
    "tag_listings_within_zone",
    "zone_box_stats",
    "zone_price_stats",
]

ZONE_COLUMNS = ("locationid", "locationname")


def build_zone_index(zones: DataFrame, *extra: str) -> PolygonIndex:
    """Build a spatial index of zones that adds ``locationid``, ``locationname`` and any ``extra`` columns to points."""
    return PolygonIndex(zones, [*ZONE_COLUMNS, *extra])


def build_section_index(sections: DataFrame) -> PolygonIndex:
    """Build a spatial index of census sections that adds ``cusec`` to points."""
    return PolygonIndex(sections, ["cusec"])


def _read_geolocated_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "listings", HAS_LOCATION).select(
        "row_id", *columns, *COORDINATE_COLUMNS
    )


def _join_listings_to_zones(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    zone_index = build_zone_index(read_table(spark, data_dir, "zones"))
    return zone_index.join(_read_geolocated_listings(spark, data_dir, *columns)).drop(
        "row_id", *COORDINATE_COLUMNS
    )


def assign_listing_zones(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return ``row_id`` and ``columns`` for each listing in a zone, with the smallest zone id that covers it."""
    zone_index = PolygonIndex(
        read_table(spark, data_dir, "zones"), ZONE_COLUMNS, skip_copies=True
    )
    return zone_index.first_match(
        read_table(spark, data_dir, "listings", HAS_LOCATION), ["row_id", *columns]
    )


def zone_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per zone, ranked by descending mean price."""
    aggregations = {"n_listings": count("*"), "n_unitprice": count("unitprice")}
    for name in ("price", "unitprice"):
        aggregations |= {
            f"{name}_median": (name, 0.5),
            f"{name}_mean": avg(name),
            f"{name}_std": stddev_samp(name),
        }
    joined = materialize(_join_listings_to_zones(spark, data_dir, "price", "unitprice"))
    stats = summarize(joined, ZONE_COLUMNS, aggregations)
    return number_rows(
        stats, [desc_nulls_last("price_mean"), "locationid"], "price_rank"
    )


def section_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean of price and unit price per census section."""
    aggregations = {"n_listings": count("*"), "n_unitprice": count("unitprice")}
    for name in ("price", "unitprice"):
        aggregations |= {f"{name}_median": (name, 0.5), f"{name}_mean": avg(name)}
    section_index = build_section_index(read_table(spark, data_dir, "census_sections"))
    joined = section_index.join(
        _read_geolocated_listings(spark, data_dir, "price", "unitprice")
    ).drop("row_id", *COORDINATE_COLUMNS)
    return summarize(materialize(joined), ["cusec"], aggregations)


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to every combination of census section and zone that covers it."""
    section_index, zone_index = run_concurrently(
        spark,
        lambda: build_section_index(read_table(spark, data_dir, "census_sections")),
        lambda: build_zone_index(read_table(spark, data_dir, "zones")),
    )
    listings = _read_geolocated_listings(spark, data_dir, "assetid", "price")
    joined = zone_index.join(section_index.join(listings), skewed_like=listings)
    return joined.select(
        "row_id",
        "cusec",
        "locationid",
        "locationname",
        "assetid",
        "price",
        log_if_positive("price").alias("logprice"),
    )


def tag_listings_within_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listings to the zones that strictly contain them; those on a boundary or outside get nulls."""
    listings = read_table(spark, data_dir, "listings").select(
        "row_id", "assetid", *COORDINATE_COLUMNS
    )
    zone_index = build_zone_index(read_table(spark, data_dir, "zones"), "zonelevelid")
    return zone_index.left_join(listings, "row_id", strict=True).drop(
        *COORDINATE_COLUMNS
    )


def zone_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of floor area and price per zone name."""
    columns = ["constructedarea", "price"]
    joined = materialize(
        _join_listings_to_zones(spark, data_dir, *columns).drop("locationid")
    )
    return box_stats(joined, columns, ["locationname"])


def approx_zone_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate unit price quartiles per zone and quarter in one pass; period 0 is the rollup of all quarters."""
    joined = _join_listings_to_zones(spark, data_dir, "period_ym", "unitprice").filter(
        "unitprice IS NOT NULL"
    )
    grouped = joined.groupingSets(
        [["locationid", "period_ym"], ["locationid"]], "locationid", "period_ym"
    )
    quartiles = grouped.agg(
        count("*").alias("n"),
        *approximate_quantiles("unitprice", QUARTILES, accuracy=1000),
    )
    return quartiles.fillna(0, ["period_ym"])


def map_points_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points of interest by zone and category, with their density per square kilometre."""
    zones = read_table(spark, data_dir, "zones")
    points = read_table(spark, data_dir, "map_points", "code IS NOT NULL")
    joined = build_zone_index(zones).join(points, ("lng", "lat"))
    counts = joined.groupBy("locationid", "code", "locationname").agg(
        count("*").alias("n_points")
    )
    areas = zones.select(
        "locationid",
        (area_and_centroid(shape_to_utm(parse_shape("wkt"))).area / 1e6).alias(
            "area_km2"
        ),
    )
    return counts.join(areas, "locationid").withColumn(
        "per_km2", try_divide("n_points", "area_km2")
    )


def parse_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse status, structure and bounding box of each geometry in both boundary layers."""
    zones, sections = (
        read_table(spark, data_dir, layer).select(
            lit(layer).alias("layer"),
            col(id_column).cast("string").alias("shape_id"),
            "wkt",
        )
        for layer, id_column in (("zones", "locationid"), ("census_sections", "cusec"))
    )
    return describe_shapes(zones.unionByName(sections))


def official_area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of each official neighbourhood. The geometries are already in metres."""
    areas = read_table(spark, data_dir, "official_areas").withColumn(
        "surface", area_and_centroid(parse_shape("wkt"))
    )
    return areas.selectExpr(
        "objectid",
        "nombre",
        "surface.area AS area_m2",
        "surface.x AS centroid_x",
        "surface.y AS centroid_y",
    )
