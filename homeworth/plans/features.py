"""Standalone jobs for the cleaning, splitting, scaling and encoding steps, used to inspect model inputs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, log1p, when

from homeworth.functions.columns import log_if_positive
from homeworth.ml.stages import (
    CategoryEncoder,
    MedianImputer,
    ModeImputer,
    RangeScaler,
    StandardScaler,
)
from homeworth.operators import cleaning
from homeworth.operators.encoding import group_means, label_encode, mean_encode
from homeworth.operators.splitting import (
    SEED,
    is_held_out,
    measure_leakage,
    random_split,
    split_label,
)
from homeworth.plans.addresses import ADDRESS_CATEGORIES, address_features
from homeworth.plans.preparation import IS_COMPLETE
from homeworth.plans.quality import TRIMMED_COLUMNS
from homeworth.plans.zones import assign_listing_zones
from homeworth.sources.scratch import materialize, new_scratch_path, stage
from homeworth.sources.tables import read_table
from homeworth.sources.versioned import publish, publish_table

__all__ = [
    "encode_zone_means",
    "engineer_features",
    "impute_and_scale",
    "impute_bathrooms",
    "label_encode_streets",
    "minmax_scale",
    "one_hot_address_features",
    "split_leakage",
    "split_train_test",
    "trim_upper_tails",
]

SCALED_COLUMNS = (
    "constructedarea",
    "roomnumber",
    "bathnumber",
    "haslift",
    "parkingspaceprice",
    "constructionyear",
    "floorclean",
    "flatlocationid",
    "cadconstructionyear",
    "cadmaxbuildingfloor",
    "caddwellingcount",
    "cadastralqualityid",
    "distance_to_city_center",
    "distance_to_metro",
    "distance_to_avenue",
)


def split_train_test(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign each listing to train or test with a reproducible random split."""
    listings = read_table(spark, data_dir, "listings").select("row_id", "period_ym")
    return random_split(listings, "row_id", test_share, seed)


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per quarter, the held-out rows whose ``assetid`` also appears in the train set.

    These listings leak into training, so test metrics are optimistic in proportion to their share.
    """
    return measure_leakage(
        read_table(spark, data_dir, "listings"), "assetid", is_held_out(), "period_ym"
    )


def engineer_features(
    spark: SparkSession, data_dir: str, year: int = cleaning.VALUATION_YEAR
) -> DataFrame:
    """Return the complete resale listings with derived ``interior``, ``age`` and ``logprice`` columns."""
    complete_listings = read_table(spark, data_dir, "listings", IS_COMPLETE)
    return cleaning.build_resale_features(complete_listings, year).withColumn(
        "logprice", log_if_positive("price")
    )


def trim_upper_tails(
    spark: SparkSession, data_dir: str, probability: float = 0.995
) -> DataFrame:
    """Drop listings above the given quantile in bathrooms, rooms, area or distance to the avenue."""
    trimmed, _ = cleaning.trim_upper_tail(
        read_table(spark, data_dir, "listings"), TRIMMED_COLUMNS, probability
    )
    return trimmed


def impute_bathrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's bathroom count, imputed from floor area where it is unreported (recorded as 0)."""
    listings = read_table(spark, data_dir, "listings").select(
        "row_id",
        "constructedarea",
        "bathnumber",
        col("bathnumber").eqNullSafe(0).alias("is_estimated"),
    )
    return cleaning.RatioImputer.learn(listings, "bathnumber", "constructedarea").apply(
        listings
    )


def encode_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each listing's zone with its train mean prices, and add the log of the mean price.

    Unlike in the prepared tables, listings in zones without train prices are kept and use the global train mean.
    """
    price_columns = ["price", "unitprice"]
    global_means = {
        f"zone_mean_{name}": avg(when(~is_held_out(), col(name)))
        for name in price_columns
    }
    staged = stage(
        assign_listing_zones(spark, data_dir, *price_columns), **global_means
    )
    zone_means = group_means(
        staged.table.filter(~is_held_out()), "locationname", price_columns, "zone_mean_"
    )
    return mean_encode(
        staged.table, zone_means, "locationname", fallback=staged.measures
    ).select(
        "row_id",
        split_label(is_held_out()).alias("split"),
        "locationname",
        *global_means,
        log1p("zone_mean_price").alias("log_zone_mean_price"),
    )


def impute_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Median-impute and standardise using train statistics, and publish the fitted pipeline for reuse."""
    listings = read_table(spark, data_dir, "listings")
    listings = listings.select(
        "row_id", split_label(is_held_out()).alias("split"), *SCALED_COLUMNS
    )
    pipeline = Pipeline(
        stages=[MedianImputer(SCALED_COLUMNS), StandardScaler(SCALED_COLUMNS)]
    )
    pipeline_model = pipeline.fit(listings.filter(~is_held_out()))
    publish(
        spark,
        f"{output_dir or new_scratch_path(spark, 'features')}/scaling",
        pipeline_model.save,
    )
    return pipeline_model.transform(listings)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale price, unit price and area to the range [0, 1]."""
    columns = ["price", "unitprice", "constructedarea"]
    listings = read_table(spark, data_dir, "listings").select("row_id", *columns)
    scaled = RangeScaler(columns).fit(listings).transform(listings)
    return scaled.withColumnsRenamed({name: f"{name}_scaled" for name in columns})


def one_hot_address_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_first: bool = False,
) -> DataFrame:
    """One-hot encode street class, district and neighbourhood with an encoder fitted on the train set.

    Publishes the 0/1 indicators, and returns each row's active indicator index for each encoded column.
    """
    features = materialize(address_features(spark, data_dir).drop("numero"))
    pipeline = Pipeline(
        stages=[ModeImputer(ADDRESS_CATEGORIES), CategoryEncoder(ADDRESS_CATEGORIES)]
    )
    imputer, encoder = pipeline.fit(features.filter(~is_held_out())).stages
    imputed = imputer.transform(features).withColumn(
        "split", split_label(is_held_out())
    )
    output_path = (
        f"{output_dir or new_scratch_path(spark, 'features')}/address_indicators"
    )
    return publish_table(
        encoder.with_indicators(imputed, drop_first), output_path
    ).select(
        "row_id",
        "split",
        lit(len(encoder.indicator_names)).alias("n_indicators"),
        *[f"{name}_index" for name in ADDRESS_CATEGORIES],
    )


def label_encode_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each address's street name as a dense integer, assigned in sorted name order."""
    addresses = read_table(spark, data_dir, "addresses").select("cod_ndp", "via_nombre")
    return label_encode(addresses, "via_nombre", "street_label")
