"""Radius and nearest-neighbour queries for listings around a single location."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from homeworth.functions.columns import long_lit
from homeworth.functions.coordinates import (
    DEGREES_PER_KM,
    LATITUDE_DEGREES_PER_KM,
    euclidean_norm,
)
from homeworth.operators.cleaning import require_columns
from homeworth.operators.ranking import top_rows
from homeworth.sources.schemas import COORDINATE_COLUMNS


@dataclass(frozen=True)
class Location:
    """A reference point for distances. By default both axes use the longitude scale, which underestimates
    north-south distances by a quarter; set ``true_scale`` to scale each axis separately.
    """

    longitude: float
    latitude: float
    true_scale: bool = False

    @property
    def _stretch(self) -> float:
        return DEGREES_PER_KM / LATITUDE_DEGREES_PER_KM if self.true_scale else 1.0

    def degrees_to(self, coord_cols: Sequence[str] = COORDINATE_COLUMNS) -> Column:
        return euclidean_norm(
            col(coord_cols[0]) - self.longitude,
            (col(coord_cols[1]) - self.latitude) * self._stretch,
        )

    def km_to(self, coord_cols: Sequence[str] = COORDINATE_COLUMNS) -> Column:
        return self.degrees_to(coord_cols) / DEGREES_PER_KM

    def box(self, km: float, coord_cols: Sequence[str] = COORDINATE_COLUMNS) -> Column:
        """Return a bounding-box filter, slightly wider than the radius, that can be pushed down to a Parquet scan."""
        half_width = 1.001 * km * DEGREES_PER_KM
        x, y = (col(name) for name in coord_cols)
        return x.between(
            self.longitude - half_width, self.longitude + half_width
        ) & y.between(self.latitude - half_width, self.latitude + half_width)


def within_radius(
    listings: DataFrame, centre: Location, km: float, n_all: int | None = None
) -> DataFrame:
    """Return the listings within ``km`` of ``centre``, with their count and their fraction of ``n_all`` rows."""
    require_columns(listings, [*COORDINATE_COLUMNS, "price"])
    with_distance = listings.filter(centre.box(km)).withColumn(
        "distance_km", centre.km_to()
    )
    selected = with_distance.filter(col("distance_km") <= km)
    n_selected = selected.count()
    fraction = n_selected / max(listings.count() if n_all is None else n_all, 1)
    return selected.withColumns(
        {"n_selected": long_lit(n_selected), "selected_share": lit(fraction)}
    )


def nearest_to(
    listings: DataFrame, centre: Location, k: int, id_col: str = "row_id"
) -> DataFrame:
    """Return the ``k`` listings nearest to ``centre``, with their rank (``place``) and their maximum distance."""
    require_columns(listings, [*COORDINATE_COLUMNS, "price"])
    with_distance = listings.dropna(subset=list(COORDINATE_COLUMNS)).withColumn(
        "distance_km", centre.km_to()
    )
    nearest = top_rows(with_distance, ["distance_km", id_col], k)
    return nearest.withColumn(
        "furthest_km", F.max("distance_km").over(Window.partitionBy())
    )
