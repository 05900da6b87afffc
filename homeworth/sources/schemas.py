"""Declared schemas of the input tables, and the column groups and row conditions that jobs share."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(**columns: str) -> StructType:
    return StructType(
        [StructField(name, _TYPES[kind]) for name, kind in columns.items()]
    )


# Columns of a listing extract: delivered name, type, and working name (None if redundant).
_LISTING_COLUMNS = (
    ("row_id", "bigint", "row_id"),
    ("assetid", "string", "listing_id"),
    ("period_ym", "int", "period_ym"),
    ("price", "double", "price"),
    ("unitprice", "double", "unit_price"),
    ("adtypologyid", "string", "typology"),
    ("adoperationid", "string", "operation"),
    ("constructedarea", "int", "area"),
    ("roomnumber", "int", "rooms"),
    ("bathnumber", "int", "baths"),
    ("hasterrace", "int", "terrace"),
    ("haslift", "int", "lift"),
    ("hasairconditioning", "int", "air_conditioning"),
    ("amenityid", "int", "furnishing"),
    ("hasparkingspace", "int", "parking"),
    ("isparkingspaceincludedinprice", "int", "parking_included"),
    ("parkingspaceprice", "double", "parking_price"),
    ("hasnorthorientation", "int", "faces_north"),
    ("hassouthorientation", "int", "faces_south"),
    ("haseastorientation", "int", "faces_east"),
    ("haswestorientation", "int", "faces_west"),
    ("hasboxroom", "int", "box_room"),
    ("haswardrobe", "int", "wardrobe"),
    ("hasswimmingpool", "int", "pool"),
    ("hasdoorman", "int", "doorman"),
    ("hasgarden", "int", "garden"),
    ("isduplex", "int", "duplex"),
    ("isstudio", "int", "studio"),
    ("isintopfloor", "int", "top_floor"),
    ("constructionyear", "int", "year_built"),
    ("floorclean", "int", "floor_number"),
    ("flatlocationid", "int", "view_code"),
    ("cadconstructionyear", "int", "cad_year_built"),
    ("cadmaxbuildingfloor", "int", "cad_floors"),
    ("caddwellingcount", "int", "cad_dwellings"),
    ("cadastralqualityid", "int", "cad_quality"),
    ("builttypeid_1", "int", "new_build"),
    ("builttypeid_2", "int", "needs_renovation"),
    ("builttypeid_3", "int", "good_condition"),
    ("distance_to_city_center", "double", "km_to_centre"),
    ("distance_to_metro", "double", "km_to_metro"),
    ("distance_to_avenue", "double", "km_to_avenue"),
    ("longitude", "double", "lon"),
    ("latitude", "double", "lat"),
    ("cityname", "string", "city"),
    ("adtypology", "string", None),
    ("adoperation", "string", None),
)

LISTINGS = _schema(**{name: kind for name, kind, _ in _LISTING_COLUMNS})
ZONES = _schema(
    locationid="string", locationname="string", zonelevelid="int", wkt="string"
)
CENSUS_SECTIONS = _schema(cusec="bigint", wkt="string")
MAP_POINTS = _schema(code="string", lng="double", lat="double")
LANDMARKS = _schema(kind="string", lon="double", lat="double")
ADDRESSES = _schema(
    cod_ndp="bigint",
    cod_via="bigint",
    via_clase="string",
    via_par="string",
    via_nombre="string",
    numero="int",
    calificador="string",
    tipo_ndp="string",
    distrito="bigint",
    barrio="double",
    cod_postal="int",
    latitud="string",
    longitud="string",
)
VALUATIONS = _schema(
    entry_id="bigint",
    run_name="string",
    target_name="string",
    row_id="bigint",
    actual="double",
    predicted="double",
    scored_at="timestamp_ntz",
)

WORKING_NAMES = {name: working for name, _, working in _LISTING_COLUMNS if working}
TEXT_COLUMNS = tuple(name for name, kind, _ in _LISTING_COLUMNS if kind == "string")
NUMERIC_COLUMNS = tuple(
    name for name, kind, _ in _LISTING_COLUMNS if kind in ("int", "double")
)
FLAGS = tuple(name for name in NUMERIC_COLUMNS if name.startswith(("has", "is")))
ORIENTATIONS = tuple(name for name in FLAGS if name.endswith("orientation"))
CONDITIONS = ("builttypeid_1", "builttypeid_2", "builttypeid_3")
COORDINATES = ("longitude", "latitude")

HAS_LOCATION = "longitude IS NOT NULL AND latitude IS NOT NULL"
# Leaves out swapped, zeroed and far southern coordinates, which would stretch a map.
IS_NEAR_CITY = "longitude IS NOT NULL AND latitude > 40"
# A logged prediction can be judged if it has a value and the true one is positive.
IS_USABLE = "actual > 0 AND predicted IS NOT NULL"

# What describes the home itself, as opposed to its price or the date of the advert.
ATTRIBUTES = tuple(
    name for name in NUMERIC_COLUMNS if name not in ("period_ym", "price", "unitprice")
)
# Every number that may explain the price; the "included" flag merely repeats hasparkingspace.
PRICE_CANDIDATES = tuple(
    name
    for name in NUMERIC_COLUMNS
    if name not in ("price", "unitprice", "isparkingspaceincludedinprice")
)
