"""Universal Transverse Mercator (northern hemisphere) on the GRS80 ellipsoid.

Uses Krüger's series to fourth order, as given by Karney (2011), "Transverse Mercator with an accuracy
of a few nanometers". Zone 30 is EPSG:25830.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    atanh,
    cos,
    cosh,
    radians,
    sin,
    sinh,
    sqrt,
    struct,
    transform,
)

DEFAULT_ZONE = 30

_SEMI_MAJOR_AXIS = 6378137.0
_FLATTENING = 1 / 298.257222101
_SCALE = 0.9996
_FALSE_EASTING = 500000.0

_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_N = _FLATTENING / (2 - _FLATTENING)
_RADIUS = _SCALE * _SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_ALPHAS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)


def _central_meridian(zone: int) -> int:
    return 6 * zone - 183


def _to_conformal_coordinates(
    longitude: Column, latitude: Column, zone: int
) -> tuple[Column, Column]:
    delta_lon = radians(longitude - _central_meridian(zone))
    sin_lat = sin(radians(latitude))
    tan_conformal_lat = sinh(
        atanh(sin_lat) - _ECCENTRICITY * atanh(_ECCENTRICITY * sin_lat)
    )
    xi = atan2(tan_conformal_lat, cos(delta_lon))
    eta = atanh(sin(delta_lon) / sqrt(1 + F.pow(tan_conformal_lat, 2)))
    return xi.alias("xi"), eta.alias("eta")


def _to_grid_coordinates(xi: Column, eta: Column) -> tuple[Column, Column]:
    east, north = eta, xi
    for order, alpha in enumerate(_ALPHAS, start=1):
        east = east + alpha * cos(2 * order * xi) * sinh(2 * order * eta)
        north = north + alpha * sin(2 * order * xi) * cosh(2 * order * eta)
    return (_FALSE_EASTING + _RADIUS * east).alias("x"), (_RADIUS * north).alias("y")


def in_zone(longitude: Column, latitude: Column, zone: int = DEFAULT_ZONE) -> Column:
    meridian = _central_meridian(zone)
    return longitude.between(meridian - 3, meridian + 3) & latitude.between(0, 84)


def to_utm(
    longitude: Column, latitude: Column, zone: int = DEFAULT_ZONE
) -> tuple[Column, Column]:
    """Project longitude and latitude to UTM easting and northing in metres."""
    return _to_grid_coordinates(*_to_conformal_coordinates(longitude, latitude, zone))


def line_to_utm(points: Column, zone: int = DEFAULT_ZONE) -> Column:
    """Project an array of ``(x, y)`` points to UTM."""
    conformal_points = transform(
        points, lambda point: struct(*_to_conformal_coordinates(point.x, point.y, zone))
    )
    return transform(
        conformal_points,
        lambda point: struct(*_to_grid_coordinates(point.xi, point.eta)),
    )


def shape_to_utm(polygons: Column, zone: int = DEFAULT_ZONE) -> Column:
    """Project every vertex of a parsed shape to UTM."""
    return transform(
        polygons, lambda rings: transform(rings, lambda ring: line_to_utm(ring, zone))
    )
