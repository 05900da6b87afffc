"""Data quality reports on the listings: duplicates, nulls, inconsistencies and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from homeworth.operators import cleaning, distributions, profiling
from homeworth.operators.splitting import train_test_split
from homeworth.sources.schemas import (
    CONDITION_COLUMNS,
    FLAG_COLUMNS,
    ORIENTATION_COLUMNS,
)
from homeworth.sources.scratch import new_scratch_path
from homeworth.sources.tables import read_table, create_small_table
from homeworth.sources.versioned import publish_reports, publish_table

__all__ = [
    "bathroom_rule_backtest",
    "construction_year_check",
    "deduplicate_listings",
    "duplicate_key_audit",
    "duplicate_listing_rows",
    "extreme_listings",
    "flag_sum_distribution",
    "null_profile",
    "price_outliers",
    "rule_violations",
    "screen_columns",
    "tail_histograms",
]

# Each rule is a SQL predicate that matches the listings violating it.
SANITY_RULES = {
    "parking_price_without_parking": "hasparkingspace = 0 AND parkingspaceprice > 1",
    "floor_in_single_dwelling": "caddwellingcount = 1 AND floorclean IS NOT NULL",
    "condition_not_single": "builttypeid_1 + builttypeid_2 + builttypeid_3 IS DISTINCT FROM 1",
    "stray_latitude": "latitude <= 40 OR latitude IS NULL",
    "no_bathroom": "bathnumber = 0",
    "studio_with_rooms": "isstudio = 1 AND roomnumber > 0",
    "built_in_future": f"greatest(constructionyear, cadconstructionyear) > {cleaning.VALUATION_YEAR}",
}

# The columns most correlated with price, whose outliers would dominate a squared loss.
TRIMMED_COLUMNS = ("bathnumber", "roomnumber", "constructedarea", "distance_to_avenue")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ``assetid`` keys and report whether deduplicating on that key is safe."""
    return cleaning.audit_keys(
        read_table(spark, data_dir, "listings"), "assetid", "period_ym"
    )


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate ``assetid``, flagging the one that deduplication keeps."""
    listings = read_table(spark, data_dir, "listings").select(
        "row_id", "assetid", "period_ym", "price"
    )
    return cleaning.find_duplicate_rows(listings, "assetid", "row_id", "period_ym")


def deduplicate_listings(
    spark: SparkSession, data_dir: str, keep: str = "last"
) -> DataFrame:
    """Deduplicate listings on ``assetid``, keeping the ``last`` or ``first`` row by ``row_id``."""
    return cleaning.deduplicate(
        read_table(spark, data_dir, "listings"), "assetid", "row_id", keep
    )


def construction_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the completeness and plausibility of building ages from the advertiser and the cadastre."""
    ages = read_table(spark, data_dir, "listings").select(
        (cleaning.VALUATION_YEAR - col("constructionyear")).alias("advertiser"),
        cleaning.building_age().alias("cadastre"),
    )
    return (
        ages.unpivot([], None, "source", "age")
        .groupBy("source")
        .agg(
            count("age").alias("n_known"),
            count_if(col("age") < 0).alias("n_future"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each listing column that contains nulls."""
    return profiling.null_counts(read_table(spark, data_dir, "listings"))


def screen_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which columns are constant in the training set and which flags are binary.

    Both splits are published with the constant columns dropped and the binary flags marked as categorical.
    """
    train, test = train_test_split(read_table(spark, data_dir, "listings"))
    candidates = train.drop("row_id")
    screening = cleaning.screen(candidates, FLAG_COLUMNS)
    split_builders = {
        "train": lambda: screening.apply(train),
        "test": lambda: screening.apply(test),
    }
    publish_reports(
        spark, output_dir or new_scratch_path(spark, "screened"), split_builders
    )
    report_rows = [
        (
            c,
            c in screening.with_nulls,
            c in screening.constant,
            c in screening.categorical,
        )
        for c in candidates.columns
    ]
    schema = "column_name string, has_null boolean, is_constant boolean, is_categorical boolean"
    return create_small_table(spark, report_rows, schema)


def rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the listings that violate each sanity rule, and publish those rows for inspection."""
    violations = profiling.find_rule_violations(
        read_table(spark, data_dir, "listings"), SANITY_RULES
    )
    published = publish_table(
        violations, f"{output_dir or new_scratch_path(spark, 'reports')}/offending_rows"
    )
    return profiling.count_rule_violations(
        published, list(SANITY_RULES), "assetid", "row_id"
    )


def flag_sum_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by the number of condition flags set (expected to be one) and of orientation flags set."""
    flag_groups = {"condition": CONDITION_COLUMNS, "orientation": ORIENTATION_COLUMNS}
    return profiling.flag_sums(read_table(spark, data_dir, "listings"), flag_groups)


def extreme_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings at the extremes of age, dwelling count, rooms and bathrooms, for review."""
    checks = [("age", "max"), ("caddwellingcount", "max")]
    checks += [
        (name, extreme)
        for name in ("roomnumber", "bathnumber")
        for extreme in ("min", "max")
    ]
    extremes = profiling.extreme_rows(
        read_table(spark, data_dir, "listings").withColumn(
            "age", cleaning.building_age()
        ),
        checks,
    )
    return extremes.select(
        "column_name", "extreme", "row_id", "extreme_value", "assetid", "price"
    )


def price_outliers(spark: SparkSession, data_dir: str, reach: float = 10) -> DataFrame:
    """Return the listings priced more than ``reach`` times the IQR below Q1 or above Q3."""
    listings = read_table(spark, data_dir, "listings", "price IS NOT NULL")
    return cleaning.iqr_outliers(
        listings.select("row_id", "assetid", "price", "constructedarea"), "price", reach
    )


def tail_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the values that trimming at the 99.5th percentile would remove."""
    return distributions.upper_tail_histograms(
        read_table(spark, data_dir, "listings"), TRIMMED_COLUMNS
    )


def bathroom_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest imputing the bathroom count from floor area on the listings where it is known."""
    listings = read_table(spark, data_dir, "listings", "constructedarea > 0")
    return cleaning.RatioImputer.learn(
        listings, "bathnumber", "constructedarea"
    ).backtest(listings)
