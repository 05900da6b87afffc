"""Exploratory reports on the listings: profiles, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from homeworth.functions.columns import log_if_positive, total
from homeworth.operators import cleaning, correlation, distributions, profiling
from homeworth.sources.schemas import (
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    ORIENTATION_COLUMNS,
    CANDIDATE_PRICE_FEATURES,
    TEXT_COLUMNS,
)
from homeworth.sources.scratch import new_scratch_path
from homeworth.sources.tables import read_table
from homeworth.sources.versioned import publish_table

__all__ = [
    "approx_listing_profile",
    "area_per_room",
    "correlated_pairs",
    "correlation_matrix",
    "describe_listings",
    "flag_shares",
    "listing_histograms",
    "orientation_crosstab",
    "pair_density",
    "price_box_stats",
    "price_correlation_ranking",
    "price_density",
    "profile_listings",
    "segment_premium",
    "value_counts",
]

MAIN_VARIABLES = (
    "price",
    "unitprice",
    "constructedarea",
    "roomnumber",
    "bathnumber",
    "amenityid",
    "parkingspaceprice",
    "floorclean",
    "cadmaxbuildingfloor",
    "caddwellingcount",
    "cadastralqualityid",
    "distance_to_city_center",
    "distance_to_metro",
    "distance_to_avenue",
    "age",
)


def _read_listings(
    spark: SparkSession, data_dir: str, where: str | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "listings", where)


def _read_main_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_listings(spark, data_dir)
        .withColumn("age", cleaning.building_age())
        .select(*MAIN_VARIABLES)
    )


def profile_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column, publish the profile to the report directory and return it."""
    profile = profiling.profile(_read_listings(spark, data_dir).drop("row_id"))
    return publish_table(
        profile, f"{output_dir or new_scratch_path(spark, 'reports')}/profile"
    )


def describe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles for every numeric column."""
    return profiling.describe(_read_listings(spark, data_dir), NUMERIC_COLUMNS)


def approx_listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate single-pass profile of ``assetid`` and the numeric columns, for tables too big to sort."""
    return profiling.approximate_profile(
        _read_listings(spark, data_dir).select("assetid", *NUMERIC_COLUMNS)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value frequencies for every text column, studio rooms, single-dwelling floors and property condition."""
    sql_exprs = {
        **{name: name for name in TEXT_COLUMNS},
        "studio_rooms": "CASE WHEN isstudio = 1 THEN string(roomnumber) END",
        "single_dwelling_floor": "CASE WHEN caddwellingcount = 1 THEN string(floorclean) END",
        "condition": "concat(builttypeid_3, ',', builttypeid_2)",
    }
    columns = {name: expr(sql) for name, sql in sql_exprs.items()}
    return profiling.frequencies(
        _read_listings(spark, data_dir), columns, "tally", "value_text"
    )


def flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of listings with each amenity flag set."""
    return profiling.flag_percentages(_read_listings(spark, data_dir), FLAG_COLUMNS)


def orientation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate listings by number of orientations and interior flag."""
    listings = _read_listings(spark, data_dir).select(
        total(ORIENTATION_COLUMNS).alias("orientation_total"),
        cleaning.interior_flag().alias("interior"),
    )
    return profiling.crosstab(
        listings, "orientation_total", "interior", {1: "n_interior", 0: "n_other"}
    )


def segment_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean prices of duplexes and of studios with those of other listings."""
    return profiling.segment_means(
        _read_listings(spark, data_dir),
        ["isduplex", "isstudio"],
        ["price", "unitprice"],
    )


def area_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean floor area and mean area per room for studios and non-studios."""
    listings = _read_listings(
        spark,
        data_dir,
        "roomnumber > 0 AND constructedarea IS NOT NULL AND isstudio IN (0, 1)",
    )
    return listings.groupBy("isstudio").agg(
        count("*").alias("n_rows"),
        avg("constructedarea").alias("mean_area"),
        avg(col("constructedarea") / col("roomnumber")).alias("mean_area_per_room"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and flag nearly redundant pairs."""
    return correlation.flag_redundant(
        correlation.correlations(_read_listings(spark, data_dir), NUMERIC_COLUMNS)
    )


def correlated_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return numeric column pairs with absolute correlation above ``threshold``. A model needs only one per pair."""
    pairs = correlation.correlations(_read_listings(spark, data_dir), NUMERIC_COLUMNS)
    return pairs.filter(F.abs("r") > threshold)


def price_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate features by their signed correlation with price."""
    return correlation.rank_by_correlation(
        _read_listings(spark, data_dir), "price", CANDIDATE_PRICE_FEATURES
    )


def listing_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute a histogram of each main variable."""
    return distributions.histograms(
        _read_main_variables(spark, data_dir), MAIN_VARIABLES, bins
    )


def pair_density(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute a 2D histogram of every pair of main variables."""
    return distributions.pair_histograms(
        _read_main_variables(spark, data_dir), MAIN_VARIABLES, bins
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price and unit price across all listings."""
    return distributions.box_stats(
        _read_listings(spark, data_dir), ["price", "unitprice"]
    )


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of price, unit price and log price for each city."""
    prices = _read_listings(spark, data_dir, "cityname IS NOT NULL").withColumn(
        "logprice", log_if_positive("price")
    )
    return distributions.kernel_density(
        prices, ["price", "unitprice", "logprice"], ["cityname"]
    )
