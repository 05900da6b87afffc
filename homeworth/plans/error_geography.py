"""Error analysis of each model run by neighbourhood, grid cell and listing slice."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    when,
)

from homeworth.functions.binning import bin_label, grid_cell
from homeworth.functions.geometry import parse_shape, area_and_centroid
from homeworth.functions.projection import shape_to_utm, to_utm
from homeworth.operators.accuracy import (
    Slice,
    explode_by_slice,
    regression_metrics,
    with_errors,
)
from homeworth.operators.joins import join_lookup, union_by_name
from homeworth.operators.polygons import PolygonIndex
from homeworth.operators.ranking import top_per_group
from homeworth.operators.residuals import scaled_residuals
from homeworth.plans.evaluation import RUN_KEYS, usable_valuations
from homeworth.plans.locations import CELLS_PER_DEGREE
from homeworth.plans.zones import ZONE_COLUMNS, assign_listing_zones
from homeworth.session import map_concurrently
from homeworth.sources.schemas import (
    COORDINATE_COLUMNS,
    HAS_LOCATION,
    IS_NEAR_CITY,
    IS_VALID_VALUATION,
)
from homeworth.sources.scratch import materialize, new_scratch_path
from homeworth.sources.tables import read_table
from homeworth.sources.versioned import publish_reports, publish_table

__all__ = [
    "error_surface",
    "slice_metrics",
    "supported_zone_residuals",
    "weakest_zones",
    "zone_error_detail",
    "zone_error_report",
    "zone_metric_averages",
]

RUN_ZONE_KEYS = ["run_name", "locationname"]

# Colour grades from best to worst, and the bin edges for each metric.
GRADES = ("Green", "Yellow", "Orange", "Red", "Black")
MAPE_EDGES = (0, 0.05, 0.10, 0.15, 0.20, 1)
R2_EDGES = (-0.2, 0.2, 0.4, 0.6, 0.8, 1)
APE_EDGES = (0, 25, 50, 75, 100)

# Absolute percentage error at which a listing's severity on the error map reaches its cap of 1.
SEVERE_APE = 15
MIN_TRAIN_ROWS = 100

SLICES = (
    ("constructedarea", 0, 60),
    ("constructedarea", 60, 120),
    ("constructedarea", 120, 1000),
    ("price", 0, 100_000),
    ("price", 100_000, 500_000),
    ("price", 500_000, 10_000_000),
    ("roomnumber", 0, 1),
    ("roomnumber", 2, 3),
    ("roomnumber", 4, 100),
    ("distance_to_city_center", 0, 2),
    ("distance_to_city_center", 2, 5),
    ("distance_to_city_center", 5, 50),
)


def _load_entries_and_support(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return valid valuations with their zone, and ``n_train`` (listings the run never scored) per run and zone."""
    listing_zones = materialize(
        assign_listing_zones(spark, data_dir).select("row_id", "locationname")
    )
    valuations = read_table(spark, data_dir, "valuations").select(
        "entry_id", "run_name", "row_id", "actual", "predicted"
    )
    entries = materialize(
        join_lookup(valuations, listing_zones, ["row_id"], size=listing_zones.count())
    )
    held_out_counts = entries.groupBy(*RUN_ZONE_KEYS).agg(
        count_distinct("row_id").alias("n_held_out")
    )
    support = held_out_counts.join(
        listing_zones.groupBy("locationname").count(), "locationname"
    )
    return entries.filter(IS_VALID_VALUATION), support.selectExpr(
        *RUN_ZONE_KEYS, "count - n_held_out AS n_train"
    )


def grade_zones(entries: DataFrame, support: DataFrame) -> DataFrame:
    """Compute regression metrics and colour grades per run and zone, joining ``n_train`` from ``support``."""
    metrics = regression_metrics(
        entries, RUN_ZONE_KEYS, ["n", "mape_fraction", "rmse", "r2"]
    )
    zone_metrics = metrics.join(support, RUN_ZONE_KEYS).selectExpr(
        *RUN_ZONE_KEYS, "n AS n_test", "n_train", "mape_fraction AS mape", "rmse", "r2"
    )
    grades = {
        "mape_band": bin_label(col("mape"), MAPE_EDGES, GRADES),
        "r2_band": bin_label(col("r2"), R2_EDGES, GRADES[::-1]),
    }
    return zone_metrics.withColumns(grades)


def zone_error_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return metrics, train and test row counts and colour grades per run and neighbourhood.

    Also publishes each run's overall metrics, and the scored listings with their zone's grades.
    """
    output_dir = output_dir or new_scratch_path(spark, "evaluation")
    entries, support = _load_entries_and_support(spark, data_dir)
    report = publish_table(grade_zones(entries, support), f"{output_dir}/zones")
    grades = report.select(*RUN_ZONE_KEYS, "mape_band", "r2_band")
    extra_reports = {
        "overall": lambda: regression_metrics(
            entries, RUN_KEYS, ["n", "mape_fraction", "r2", "mse"]
        ),
        "graded_listings": lambda: join_lookup(
            entries, grades, RUN_ZONE_KEYS, size=grades.count()
        ),
    }
    publish_reports(spark, output_dir, extra_reports)
    return report


def zone_metric_averages(
    spark: SparkSession, data_dir: str, min_train_rows: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Average each run's zone metrics over all zones and over those with at least ``min_train_rows`` train rows."""
    zone_metrics = grade_zones(*_load_entries_and_support(spark, data_dir))
    in_set = (col("zone_set") == "all") | (col("n_train") >= min_train_rows)
    means = [
        avg(when(in_set, col(name))).alias(f"mean_{name}")
        for name in ("n_train", "mape", "rmse", "r2")
    ]
    zone_sets = zone_metrics.withColumn("zone_set", explode(lit(["all", "supported"])))
    return zone_sets.groupBy("run_name", "zone_set").agg(
        count_if(in_set).alias("n_zones"), *means
    )


def weakest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's five neighbourhoods with the highest MAPE and the ten with the fewest train rows."""
    zone_metrics = grade_zones(*_load_entries_and_support(spark, data_dir))
    rankings = [
        top_per_group(zone_metrics, RUN_KEYS, [order, "locationname"], k).withColumn(
            "list_name", lit(name)
        )
        for name, order, k in (
            ("worst_mape", desc("mape"), 5),
            ("fewest_train", asc("n_train"), 10),
        )
    ]
    return union_by_name(rankings).select(
        "run_name", "list_name", "place", "locationname", "n_test", "n_train", "mape"
    )


def supported_zone_residuals(
    spark: SparkSession, data_dir: str, more_than: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Return scaled residuals and fitted-value bins for neighbourhoods with over ``more_than`` train rows."""
    entries, support = _load_entries_and_support(spark, data_dir)
    supported = join_lookup(
        entries, support.filter(col("n_train") > more_than), RUN_ZONE_KEYS, "left_semi"
    )
    return scaled_residuals(supported, RUN_KEYS).select(
        "entry_id", *RUN_ZONE_KEYS, "predicted", "scaled_residual", "fitted_bin"
    )


def zone_error_detail(
    spark: SparkSession, data_dir: str, name_part: str = "Mirador"
) -> DataFrame:
    """Return errors with UTM coordinates (metres) for the neighbourhoods whose name contains ``name_part``."""
    is_selected = col("locationname").contains(name_part)
    point_columns = ["row_id", *COORDINATE_COLUMNS]
    zones = read_table(spark, data_dir, "zones")
    centroids = (
        zones.filter(is_selected)
        .withColumn("surface", area_and_centroid(shape_to_utm(parse_shape("wkt"))))
        .selectExpr(
            "locationid",
            "surface.x AS centroid_easting",
            "surface.y AS centroid_northing",
        )
    )
    selected_index, full_index = map_concurrently(
        spark,
        lambda polygons: PolygonIndex(polygons, ZONE_COLUMNS, skip_copies=True),
        [zones.filter(is_selected), zones],
    )
    # Prefilter to listings in a selected zone, then match against all zones: an overlapping zone with a lower id wins.
    candidates = materialize(
        selected_index.first_match(
            read_table(spark, data_dir, "listings", HAS_LOCATION), point_columns
        )
    )
    easting, northing = to_utm(*map(col, COORDINATE_COLUMNS))
    listings = join_lookup(
        full_index.first_match(candidates, point_columns).filter(is_selected),
        centroids,
        ["locationid"],
    )
    listings = listings.withColumns({"easting": easting, "northing": northing}).drop(
        *COORDINATE_COLUMNS
    )
    return with_errors(
        join_lookup(usable_valuations(spark, data_dir), listings, ["row_id"])
    ).select(
        "entry_id",
        "run_name",
        "locationid",
        "locationname",
        "easting",
        "northing",
        "ape",
        least(lit(1.0), col("ape") / SEVERE_APE).alias("severity"),
        "centroid_easting",
        "centroid_northing",
    )


def error_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE and the number of valuations in each APE bin, per run and grid cell."""
    listings = read_table(spark, data_dir, "listings", IS_NEAR_CITY)
    cells = listings.select("row_id", *grid_cell(*COORDINATE_COLUMNS, CELLS_PER_DEGREE))
    entries = with_errors(
        join_lookup(
            usable_valuations(spark, data_dir), cells, ["row_id"], size=cells.count()
        )
    )
    ape = col("ape")
    bin_counts = [
        count_if((ape >= low) & (ape < high)).alias(f"n_{low}_{high}")
        for low, high in pairwise(APE_EDGES)
    ]
    overflow_count = count_if(ape >= APE_EDGES[-1]).alias(f"n_{APE_EDGES[-1]}_up")
    return entries.groupBy("run_name", "cell_x", "cell_y").agg(
        count("*").alias("n"), avg(ape).alias("mape"), *bin_counts, overflow_count
    )


def slice_metrics(
    spark: SparkSession, data_dir: str, slices: Sequence[Slice] = SLICES
) -> DataFrame:
    """Compute each run's metrics per ``(column, lo, hi)`` slice. The defaults cover size, price and distance."""
    return accuracy_by_slice(
        usable_valuations(spark, data_dir),
        read_table(spark, data_dir, "listings"),
        slices,
    )


def accuracy_by_slice(
    entries: DataFrame, listings: DataFrame, slices: Sequence[Slice]
) -> DataFrame:
    """Compute error metrics for ``entries`` per run and listing slice. Both slice bounds are inclusive."""
    attributes = listings.select(
        *dict.fromkeys(["row_id", "price", *[name for name, _, _ in slices]])
    )
    predictions = entries.select("run_name", "row_id", "actual", "predicted")
    sliced = explode_by_slice(
        join_lookup(predictions, attributes, ["row_id"], size=attributes.count()),
        slices,
    )
    group_keys = ["run_name", "column_name", "lo", "hi"]
    error_metrics = ["me", "mae", "mpe", "mape"]
    metrics = regression_metrics(
        sliced, group_keys, ["n", *error_metrics], extra={"mean_price": avg("price")}
    )
    return metrics.select(*group_keys, "n", "mean_price", *error_metrics)
