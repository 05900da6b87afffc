"""Tests for nearest-neighbour joins and clustering, checked against brute-force implementations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from homeworth.ml.clustering import assign_kmeans_clusters
from homeworth.operators import dbscan as dbscan_module
from homeworth.operators import nested_cells
from homeworth.operators.dbscan import dbscan
from homeworth.operators.sphere import count_within_radius
from homeworth.operators.vicinity import Location, nearest_to, within_radius
from homeworth.plans import locations
from homeworth.sources.tables import create_small_table
from tests.support import (
    copy_data_with_overrides,
    force_large_table_mode,
    run_sql_to_pandas,
)

POINT_SCHEMA = "id long, longitude double, latitude double"


def make_edge_case_points(n: int, seed: int) -> pd.DataFrame:
    """Generate grid points with many distance ties.

    Includes a hot spot holding a third of the rows, a dense cluster sharing one advert, and distant outliers.
    """
    rng = np.random.default_rng(seed)
    xy = rng.integers(0, 25, (n, 2)).astype(float)
    advert = rng.integers(0, 40, n).astype(str).astype(object)
    draws = rng.random(n)
    xy[draws < 0.33] = 12.5
    in_cluster = draws > 0.6
    xy[in_cluster], advert[in_cluster] = (
        5.5 + rng.normal(0, 1e-3, (in_cluster.sum(), 2)),
        "knot",
    )
    xy[:3], advert[3:6] = [[-900, 3], [0, 4000], [1e6, -1e6]], None
    return pd.DataFrame(
        {
            "id": rng.permutation(n),
            "longitude": xy[:, 0],
            "latitude": xy[:, 1],
            "advert": advert,
        }
    )


def euclidean_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dx = a[:, None, 0] - b[None, :, 0]
    dy = a[:, None, 1] - b[None, :, 1]
    return np.sqrt(dx * dx + dy * dy)


def haversine_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a).T[:, :, None], np.radians(b).T
    hav = (
        np.sin((lat_a - lat_b) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(hav))


def equirectangular_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    km_per_degree = 111.32 * np.array([math.cos(math.radians(40.4168)), 1])
    return euclidean_distances(a * km_per_degree, b * km_per_degree)


def make_points_df(spark, xy: np.ndarray):
    return spark.createDataFrame(
        pd.DataFrame(
            {"id": range(len(xy)), "longitude": xy[:, 0], "latitude": xy[:, 1]}
        )
    )


def test_radius_counts_in_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(7)

    def generate_coords(n: int) -> np.ndarray:
        """Generate n points in two dense clusters about one radius apart, n town-wide points and one outlier."""
        clusters = rng.normal([-3.7, 40.4], 1e-4, (n, 2)) + rng.integers(
            0, 2, (n, 1)
        ) * [0, 0.0036]
        return np.vstack(
            [clusters, rng.normal([-3.7, 40.4], 4e-3, (n, 2)), [[100, -60]]]
        )

    sites = generate_coords(300)
    points = generate_coords(1500)[:-1].repeat(rng.integers(1, 3, 3000), axis=0)
    labelled_df = make_points_df(spark, points).selectExpr(
        "nullif(id % 4, 3) AS code", "longitude", "latitude"
    )
    actual = count_within_radius(
        make_points_df(spark, sites), labelled_df, "code", 0.4, cell_rows=100
    ).collect()
    counts_by_site = {
        (row.longitude, row.latitude): list(map(tuple, row.nearby)) for row in actual
    }
    assert len(actual) == len(sites)
    for site, in_radius in zip(sites, haversine_km(sites, points) <= 0.4):
        counts = np.bincount(np.flatnonzero(in_radius) % 4)[:3]
        assert counts_by_site[tuple(site)] == [
            (code, n) for code, n in enumerate(counts) if n
        ]


def test_cell_pairing_scales_subquadratically_with_density(spark):
    def measure_cost(n: int) -> tuple[int, int]:
        """Return the number of stored cell pairs and the number of site-point distance computations."""
        points = spark.range(0, n, 1, 2).selectExpr(
            "xxhash64(id) / 1e19 AS x", "xxhash64(-id) / 1e19 AS y", "0D AS z"
        )
        grid = nested_cells._Grid(1.0)
        levels = nested_cells._find_cell_pairs(grid, points, points, cell_rows=8)
        sizes = dict(
            grid.members(points, range(len(levels)), "cell")
            .groupBy("cell")
            .count()
            .collect()
        )
        boundary_pairs = [
            pair
            for level in levels
            for pair in level.table.where("relation = 'rim'").collect()
        ]
        return sum(level.rows for level in levels), sum(
            sizes[pair.site_cell] * sizes[pair.point_cell] for pair in boundary_pairs
        )

    assert (np.divide(measure_cost(6000), measure_cost(600)) < 45).all()


def test_proximity_queries_require_price_column(spark):
    no_price_df = create_small_table(spark, [(1, 0.0, 0.0)], POINT_SCHEMA)
    for query_fn in (within_radius, nearest_to):
        with pytest.raises(ValueError, match="price"):
            query_fn(no_price_df, Location(0, 0), 1)


def test_true_scale_measures_a_degree_of_latitude_as_111_km(spark):
    north_df = create_small_table(spark, [(1, -3.7, 41.4)], POINT_SCHEMA)
    default_km, true_km = north_df.select(
        Location(-3.7, 40.4).km_to(), Location(-3.7, 40.4, true_scale=True).km_to()
    ).first()
    assert (default_km, true_km) == pytest.approx((84.753, 111.32), abs=1e-3)


def brute_force_dbscan(
    xy: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the DBSCAN core-point mask and cluster labels. Input rows must be sorted by id."""
    adjacency = np.vstack(
        [euclidean_distances(block, xy) <= eps for block in np.array_split(xy, 20)]
    )
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(xy), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            cluster_id = labels.max() + 1
            frontier = np.arange(len(xy)) == seed
            while frontier.any():
                labels[frontier] = cluster_id
                frontier = adjacency[frontier & is_core].any(axis=0) & (labels < 0)
    return is_core, labels


def assert_dbscan_is_exact(
    spark, xy: np.ndarray, eps: float, min_samples: int
) -> np.ndarray:
    points = spark.createDataFrame(
        pd.DataFrame({"id": np.arange(len(xy)), "u": xy[:, 0], "v": xy[:, 1]})
    )
    actual = (
        dbscan(points, "id", "u", "v", eps, min_samples).toPandas().sort_values("id")
    )
    is_core, labels = brute_force_dbscan(xy, eps, min_samples)
    assert list(actual.is_core) == list(is_core)
    assert list(actual.cluster_id) == list(labels)
    return labels


def test_dbscan_neighbourhood_includes_self_and_eps_boundary(spark):
    line = np.array([[0.0, 0], [1, 0], [2, 0], [10, 0]])
    assert list(assert_dbscan_is_exact(spark, line, 1.0, 3)) == [0, 0, 0, -1]
    assert list(assert_dbscan_is_exact(spark, line, 1.0, 4)) == [-1] * 4


def test_dbscan_with_many_sparsely_connected_clusters(spark, either_route):
    rng = np.random.default_rng(3)
    xy = np.vstack([rng.uniform(-15, 15, (1000, 2)), np.full((500, 2), 2.0)])
    assert assert_dbscan_is_exact(spark, rng.permutation(xy), 1.0, 4).max() > 20


def test_dbscan_splits_dense_cells(spark, monkeypatch):
    monkeypatch.setattr(dbscan_module, "_SITES_PER_BOX", 20)
    rng = np.random.default_rng(4)
    clusters = [
        rng.normal(centre, 0.12, (400, 2)) for centre in ([0, 0], [1.6, 0.3], [4, 4])
    ]
    assert_dbscan_is_exact(
        spark, np.vstack([rng.uniform(-3, 6, (300, 2)), *clusters]), 1.0, 150
    )


def test_dbscan_locations_match_brute_force(spark, medium_data):
    listings = run_sql_to_pandas(
        "SELECT * FROM listings WHERE longitude IS NOT NULL AND latitude > 40 ORDER BY row_id",
        medium_data,
    )
    xy = listings[["longitude", "latitude"]].to_numpy()
    is_core, labels = brute_force_dbscan(
        (xy - xy.mean(axis=0)) / xy.std(axis=0), 0.2, 500
    )
    actual = (
        locations.dbscan_locations(spark, medium_data).toPandas().sort_values("row_id")
    )
    assert (list(actual.row_id), list(actual.is_core), list(actual.cluster_id)) == (
        list(listings.row_id),
        list(is_core),
        list(labels),
    )


def test_kmeans_converges_to_compact_clusters(spark, damaged_data):
    listings = run_sql_to_pandas(
        "SELECT * FROM listings WHERE longitude IS NOT NULL AND latitude > 40",
        damaged_data,
    )
    actual = (
        locations.kmeans_locations(spark, damaged_data)
        .toPandas()
        .merge(listings, on="row_id", validate="1:1")
    )
    xy = actual[["longitude", "latitude"]].to_numpy()
    centroids = actual[["centre_lon", "centre_lat"]].to_numpy()
    assert len(actual) == len(listings) and sorted(actual.cluster_id.unique()) == list(
        range(20)
    )
    assert (
        actual.cluster_size == actual.groupby("cluster_id").row_id.transform("size")
    ).all()
    assert np.hypot(*(xy - centroids).T) == pytest.approx(
        euclidean_distances(xy, np.unique(centroids, axis=0)).min(axis=1)
    )
    means = (
        actual.groupby("cluster_id")[["longitude", "latitude"]]
        .transform("mean")
        .to_numpy()
    )
    cost = ((xy - centroids) ** 2).sum()
    assert (
        0.95 * cost < ((xy - means) ** 2).sum()
        and cost < 0.1 * ((xy - xy.mean(axis=0)) ** 2).sum()
    )


def test_kmeans_with_k_distinct_points_assigns_one_cluster_each_in_sorted_order(spark):
    points = create_small_table(
        spark,
        [(1, 2.0, 0.0), (2, 1.0, 5.0), (3, 2.0, 0.0), (4, 1.0, 4.0)],
        POINT_SCHEMA,
    )
    clustered = assign_kmeans_clusters(points, ["longitude", "latitude"], k=3).select(
        "id", "cluster_id", "cluster_size"
    )
    assert sorted(map(tuple, clustered.collect())) == [
        (1, 2, 2),
        (2, 1, 1),
        (3, 2, 2),
        (4, 0, 1),
    ]


def test_location_features_match_brute_force(spark, small_data, tmp_path):
    def distance_km(listing, longitude, latitude):
        dlon = np.radians(longitude - listing.longitude)
        dlat = np.radians(latitude - listing.latitude)
        cos_product = np.cos(np.radians(latitude)) * math.cos(
            math.radians(listing.latitude)
        )
        return (
            2
            * 6371
            * np.arcsin(
                np.sqrt(np.sin(dlat / 2) ** 2 + cos_product * np.sin(dlon / 2) ** 2)
            )
        )

    # Synthetic edge cases: listings and points at the antimeridian, at the pole and out of range,
    # plus a missing landmark kind.
    data_dir = copy_data_with_overrides(
        small_data,
        tmp_path,
        listings="""SELECT * REPLACE (
            CASE row_id % 50 WHEN 1 THEN 180 WHEN 2 THEN 181 ELSE longitude END AS longitude,
            CASE row_id % 50 WHEN 1 THEN 0 WHEN 3 THEN 89.999 ELSE latitude END AS latitude) FROM listings""",
        map_points="FROM map_points UNION ALL VALUES ('BUOY', -179.999, 0), ('FLAG', 170, 89.999), ('OFF', 180.001, 0)",
        landmarks="FROM landmarks WHERE kind <> 'metro'",
    )
    with force_large_table_mode(spark, task_rows=4000):
        actual = {
            row.row_id: row
            for row in locations.derive_location_features(spark, data_dir).collect()
        }
    listings, landmarks = run_sql_to_pandas(
        "FROM listings", data_dir
    ), run_sql_to_pandas("FROM landmarks", data_dir)
    points = run_sql_to_pandas("FROM map_points WHERE abs(lng) <= 180", data_dir)
    assert sorted(actual) == sorted(listings.row_id) and {"BUOY", "FLAG"} <= {
        (r.codes or [""])[0] for r in actual.values()
    }
    for listing in listings.itertuples():
        row = actual[listing.row_id]
        if not (abs(listing.longitude) <= 180 and abs(listing.latitude) <= 90):
            assert set(row[1:]) == {None}
            continue
        nearest_km = (
            distance_km(listing, landmarks.lon, landmarks.lat)
            .groupby(landmarks.kind)
            .min()
        )
        counts = (
            points.code[distance_km(listing, points.lng, points.lat) <= 0.4]
            .value_counts()
            .sort_index()
        )
        assert list(row[1:6]) == pytest.approx(
            list(map(nearest_km.get, locations.LANDMARK_KINDS)), abs=1e-6
        )
        assert (row.n_points, row.codes, row.code_counts) == (
            counts.sum(),
            list(counts.index),
            list(counts),
        )
