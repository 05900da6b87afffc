"""Proximity queries on ``longitude`` and ``latitude`` coordinates. Distances are great-circle distances in km."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, concat_ws, count, struct

from homeworth.functions.metrics import chord, unit_vector
from homeworth.operators.joins import union_by_name
from homeworth.operators.nearest import nearest_join
from homeworth.operators.nested_cells import AXES, CELL_ROWS, sum_weights_within_radius
from homeworth.session import map_concurrently
from homeworth.sources.schemas import COORDINATE_COLUMNS
from homeworth.sources.scratch import materialize

IS_ON_EARTH = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"


def count_within_radius(
    sites: DataFrame,
    points: DataFrame,
    label_col: str,
    radius_km: float,
    cell_rows: int = CELL_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Count the points within the radius of each distinct site, as a sorted ``nearby`` array of ``(label, n)``.

    The sites' ``keep`` columns are passed through to avoid a later join on rows with large arrays. Points with a null
    label are ignored. ``cell_rows`` is forwarded to ``sum_weights_within_radius``.
    """
    vector_cols = dict(zip(AXES, unit_vector(*map(col, COORDINATE_COLUMNS))))
    weighted_points = (
        points.groupBy(col(label_col).alias("label"), *COORDINATE_COLUMNS)
        .agg(count("*").alias("weight"))
        .dropna()
    )
    inputs = [
        df.withColumns(vector_cols).drop(*COORDINATE_COLUMNS)
        for df in (_with_site_key(sites, keep), weighted_points)
    ]
    weights = sum_weights_within_radius(
        *map_concurrently(sites.sparkSession, materialize, inputs),
        chord(radius_km),
        cell_rows,
    )
    label_counts = weights.select(
        "site", col("labels").alias(label_col), col("weights").alias("n")
    )
    return label_counts.select("site.*", arrays_zip(label_col, "n").alias("nearby"))


def distance_to_nearest_km(
    sites: DataFrame, landmarks: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return each distinct site with ``km_to_{kind}``, the distance to the nearest landmark of that kind, or null."""

    def compute_distances(kind: str) -> DataFrame:
        candidates = (
            landmarks.filter(col("kind") == kind).select(*COORDINATE_COLUMNS).distinct()
        )
        candidates = candidates.withColumn(
            "landmark", concat_ws(" ", *COORDINATE_COLUMNS)
        )
        matched = nearest_join(
            _with_site_key(sites), candidates, "site", "landmark", metric="great_circle"
        )
        return matched.select(
            *COORDINATE_COLUMNS, col("distance").alias(f"km_to_{kind}")
        )

    distances = union_by_name(
        [
            sites.select(*COORDINATE_COLUMNS),
            *map_concurrently(sites.sparkSession, compute_distances, kinds),
        ]
    )
    return distances.groupBy(*COORDINATE_COLUMNS).agg(
        *[F.min(f"km_to_{kind}").alias(f"km_to_{kind}") for kind in kinds]
    )


def _with_site_key(places: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return places.select(
        *COORDINATE_COLUMNS, struct(*COORDINATE_COLUMNS, *keep).alias("site")
    )
