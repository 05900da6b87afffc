"""Coordinate-based grid aggregations, spatial queries and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, when

from homeworth.functions.binning import grid_cell
from homeworth.functions.columns import log_if_positive
from homeworth.functions.coordinates import DEGREES_PER_KM
from homeworth.functions.projection import DEFAULT_ZONE, in_zone, to_utm
from homeworth.ml.clustering import assign_kmeans_clusters
from homeworth.ml.stages import StandardScaler
from homeworth.operators.cleaning import require_columns
from homeworth.operators.dbscan import dbscan
from homeworth.operators.joins import join_lookup
from homeworth.operators.nearest import nearest_join
from homeworth.operators.sphere import (
    IS_ON_EARTH,
    count_within_radius,
    distance_to_nearest_km,
)
from homeworth.operators.splitting import train_test_split
from homeworth.operators.vicinity import Location, nearest_to, within_radius
from homeworth.sources.schemas import COORDINATE_COLUMNS, HAS_LOCATION, IS_NEAR_CITY
from homeworth.sources.scratch import materialize, stage
from homeworth.sources.tables import get_cpu_partition_count, read_table

__all__ = [
    "dbscan_locations",
    "derive_location_features",
    "kmeans_locations",
    "listings_within_radius",
    "map_point_grid",
    "nearest_comparables",
    "nearest_listings",
    "price_surface",
    "project_listings",
]

CELLS_PER_DEGREE = 200
STUDY_LOCATION = Location(longitude=-3.659439, latitude=40.409554)
LANDMARK_KINDS = ("centre", "avenue", "metro", "ring_road", "health_centre")


def price_surface(
    spark: SparkSession, data_dir: str, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the mean price, unit price and log price per grid cell across the city."""
    cells = read_table(spark, data_dir, "listings", IS_NEAR_CITY).groupBy(
        *grid_cell(*COORDINATE_COLUMNS, cells_per_degree)
    )
    return cells.agg(
        count("*").alias("n_listings"),
        avg("price").alias("mean_price"),
        avg("unitprice").alias("mean_unitprice"),
        avg(log_if_positive("price")).alias("mean_logprice"),
    )


def map_point_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count points of interest per category and grid cell, with each cell's share of the category total."""
    points = read_table(
        spark,
        data_dir,
        "map_points",
        "code IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL",
    )
    cells = points.groupBy("code", *grid_cell("lng", "lat", cells_per_degree)).agg(
        count("*").alias("n_points")
    )
    with_totals = join_lookup(cells, points.groupBy("code").count(), ["code"])
    return with_totals.withColumn("code_share", col("n_points") / col("count")).drop(
        "count"
    )


def project_listings(
    spark: SparkSession, data_dir: str, zone: int = DEFAULT_ZONE
) -> DataFrame:
    """Project listings to UTM metres. Coordinates are null outside the zone, where the projection does not apply."""
    point = [col(name) for name in COORDINATE_COLUMNS]
    easting, northing = to_utm(col("x"), col("y"), zone)
    in_zone_coords = {
        axis: when(in_zone(*point, zone), value) for axis, value in zip("xy", point)
    }
    listings = read_table(spark, data_dir, "listings").withColumns(in_zone_coords)
    return listings.select(
        "row_id", easting.alias("easting"), northing.alias("northing")
    )


def listings_within_radius(
    spark: SparkSession,
    data_dir: str,
    centre: Location = STUDY_LOCATION,
    km: float = 1.0,
) -> DataFrame:
    """Return the listings within ``km`` of ``centre``, with their count and their share of all listings."""
    listings = read_table(spark, data_dir, "listings")
    require_columns(listings, COORDINATE_COLUMNS)
    selected = within_radius(
        read_table(spark, data_dir, "listings", centre.box(km)),
        centre,
        km,
        listings.count(),
    )
    return selected.select(
        "row_id", "assetid", "price", "distance_km", "n_selected", "selected_share"
    )


def nearest_listings(
    spark: SparkSession, data_dir: str, centre: Location = STUDY_LOCATION, k: int = 1042
) -> DataFrame:
    """Return the ``k`` listings nearest to ``centre``, with the distance to the furthest of them."""
    nearest = nearest_to(read_table(spark, data_dir, "listings"), centre, k)
    return nearest.select(
        "row_id", "place", "assetid", "price", "distance_km", "furthest_km"
    )


def nearest_comparables(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Predict each test unit price as the mean of the ``k`` nearest train listings with a different ``assetid``."""
    listings = read_table(
        spark, data_dir, "listings", f"{HAS_LOCATION} AND unitprice > 0"
    )
    train, test = train_test_split(
        listings.select("row_id", "assetid", "unitprice", *COORDINATE_COLUMNS)
    )
    comparables = nearest_join(
        test.drop("unitprice"), train, "row_id", "row_id", k=k, differ_in="assetid"
    )
    predictions = comparables.groupBy("row_id").agg(
        count("*").cast("int").alias("n_comparables"),
        min_by("row_id_right", "place").alias("nearest_row_id"),
        (F.max("distance") / DEGREES_PER_KM).alias("furthest_km"),
        avg("unitprice").alias("predicted"),
    )
    return (
        test.select("row_id", "unitprice")
        .join(predictions, "row_id", "left")
        .fillna(0, ["n_comparables"])
    )


def kmeans_locations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Cluster the listings by their coordinates using k-means."""
    points = read_table(spark, data_dir, "listings", IS_NEAR_CITY).select(
        "row_id", *COORDINATE_COLUMNS
    )
    clustered = assign_kmeans_clusters(points, COORDINATE_COLUMNS, k)
    return clustered.selectExpr(
        "row_id",
        "cluster_id",
        "centre_x AS centre_lon",
        "centre_y AS centre_lat",
        "cluster_size",
    )


def dbscan_locations(
    spark: SparkSession, data_dir: str, eps: float = 0.2, min_samples: int = 500
) -> DataFrame:
    """Cluster listings with DBSCAN, labelling those outside dense areas as noise. ``eps`` is in standard deviations."""
    points = read_table(spark, data_dir, "listings", IS_NEAR_CITY).select(
        "row_id", *COORDINATE_COLUMNS
    )
    scaled = StandardScaler(COORDINATE_COLUMNS).fit(points).transform(points)
    return dbscan(scaled, "row_id", *COORDINATE_COLUMNS, eps, min_samples).drop(
        *COORDINATE_COLUMNS
    )


def derive_location_features(
    spark: SparkSession, data_dir: str, walking_km: float = 0.4
) -> DataFrame:
    """Compute each listing's great-circle distance to the nearest landmark of each kind, and count nearby map points.

    ``codes`` lists the categories within ``walking_km`` in order, and ``code_counts`` the number of points in each.
    Features are computed once per distinct location, and are null for listings without valid coordinates.
    """
    listings = read_table(spark, data_dir, "listings").select(
        "row_id", *COORDINATE_COLUMNS
    )
    points = read_table(spark, data_dir, "map_points").selectExpr(
        "code", "lng AS longitude", "lat AS latitude"
    )
    landmarks = read_table(spark, data_dir, "landmarks").selectExpr(
        "kind", "lon AS longitude", "lat AS latitude"
    )
    locations = listings.filter(IS_ON_EARTH).select(*COORDINATE_COLUMNS).distinct()
    # The spatial search is CPU-bound, so repartition across all cores regardless of input size.
    locations = materialize(
        locations.repartition(get_cpu_partition_count(listings), *COORDINATE_COLUMNS)
    )
    distance_columns = [f"km_to_{kind}" for kind in LANDMARK_KINDS]
    with_distances = distance_to_nearest_km(
        locations, landmarks.filter(IS_ON_EARTH), LANDMARK_KINDS
    )
    with_counts = count_within_radius(
        with_distances,
        points.filter(IS_ON_EARTH),
        "code",
        walking_km,
        keep=distance_columns,
    )
    features = stage(
        with_counts.selectExpr(
            *COORDINATE_COLUMNS,
            *distance_columns,
            "nearby.code AS codes",
            "nearby.n AS code_counts",
        )
    )
    return join_lookup(
        listings, features.table, COORDINATE_COLUMNS, "left", size=features.rows
    ).selectExpr(
        "row_id",
        *distance_columns,
        "aggregate(code_counts, 0L, (total, n) -> total + n) AS n_points",
        "codes",
        "code_counts",
    )
