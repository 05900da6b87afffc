"""Coordinate string parsing and distances between points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_replace, split, sqrt, when

# Degrees of longitude per kilometre at the city's latitude: 1 / (111.32 * cos 40.4168°).
DEGREES_PER_KM = 0.011798952599750912
# Degrees of latitude per kilometre.
LATITUDE_DEGREES_PER_KM = 1 / 111.32

# The last alternative is a catch-all that leaves all four capture groups empty.
_DMS_PATTERN = r"""(?s)\A(?: *([0-9]+) *° *([0-9]+) *' *(?:([0-9]+(?:\.[0-9]+)?) *(?:''|") *)?([NESWO]) *|.*)\z"""


def dms_to_degrees(text: Column | str) -> Column:
    """Decimal degrees from text like ``40°25'0.48'' N``; null for any other text.

    Seconds are optional. South, west and the Spanish ``O`` (oeste) are negative.
    """
    parts = split(regexp_replace(text, _DMS_PATTERN, "$1;$2;$3;$4"), ";")
    degrees, minutes, seconds = (get(parts, i).try_cast("double") for i in range(3))
    sign = when(get(parts, 3).isin("N", "E"), 1).otherwise(-1)
    return sign * (degrees + minutes / 60 + coalesce(seconds, lit(0.0)) / 3600)


def euclidean_norm(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm. All spatial operators use this formula so that distance ties are consistent."""
    return sqrt(dx * dx + dy * dy)
