"""Streaming job definitions.

No job sets a watermark: listings can arrive several quarters late and duplicate predictions can be logged days apart,
and both must be handled. State is therefore never evicted, which is why ``build_session`` uses the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from homeworth.functions.moments import (
    stddev_from_moments,
    mean_from_moments,
    aggregate_moments,
    merge_moments,
)
from homeworth.ml.experiments import Experiment
from homeworth.ml.learners import PREDICTED
from homeworth.ml.training import predict
from homeworth.operators.accuracy import regression_metrics
from homeworth.plans.zones import build_zone_index
from homeworth.sources.schemas import (
    COORDINATE_COLUMNS,
    IS_VALID_VALUATION,
    LISTINGS,
    VALUATIONS,
)
from homeworth.sources.versioned import KeyedTable
from homeworth.streaming.runner import FileStream

LISTING_KEY = ["assetid"]
ZONE_QUARTER_KEY = ["locationid", "period_ym"]
RUN_DAY_KEY = ["run_name", "scored_on"]

_PRICE_COLUMNS = ("price", "unitprice")


def track_latest_listings(stream: FileStream) -> StreamingQuery:
    """Maintain each asset's latest listing by ``row_id``, its row count, and whether its rows span several quarters."""
    listings_df = stream.read(LISTINGS)
    latest_df = listings_df.groupBy(*LISTING_KEY).agg(
        F.max("row_id").alias("row_id"),
        *[
            max_by(name, "row_id").alias(name)
            for name in ("period_ym", "price", "unitprice")
        ],
        count("*").alias("n_rows"),
        (F.min("period_ym") < F.max("period_ym")).alias("has_conflict"),
    )
    return stream.upsert(latest_df, LISTING_KEY)


def track_zone_prices(stream: FileStream, zones_df: DataFrame) -> StreamingQuery:
    """Maintain price moments per zone and quarter. Late listings update the quarter they belong to.

    Each micro-batch is joined to the zones, aggregated, and merged with the stored moments. Every stored row records
    the last batch ID applied to it, which makes replays idempotent. Read the result with ``read_zone_prices``.
    """
    zone_index = build_zone_index(zones_df)

    def merge_batch(batch_df: DataFrame, table: KeyedTable, batch_id: int) -> DataFrame:
        zoned_df = zone_index.join(batch_df)
        updates_df = zoned_df.groupBy(*ZONE_QUARTER_KEY).agg(
            count("*").alias("n_listings"),
            *[aggregate_moments(name).alias(name) for name in _PRICE_COLUMNS],
        )
        if table.exists():
            existing_df = table.read().select(
                *ZONE_QUARTER_KEY,
                struct("n_listings", *_PRICE_COLUMNS, "batch_id").alias("old"),
            )
            pending_df = updates_df.join(existing_df, ZONE_QUARTER_KEY, "left").filter(
                f"old IS NULL OR old.batch_id < {batch_id}"
            )
            updates_df = pending_df.select(
                *ZONE_QUARTER_KEY,
                expr("n_listings + coalesce(old.n_listings, 0) AS n_listings"),
                *[
                    merge_moments(col(name), col("old")[name]).alias(name)
                    for name in _PRICE_COLUMNS
                ],
            )
        return updates_df.withColumn("batch_id", lit(batch_id).cast("long"))

    listings_df = stream.read(LISTINGS).select(
        "period_ym", *_PRICE_COLUMNS, *COORDINATE_COLUMNS
    )
    return stream.merge(listings_df, ZONE_QUARTER_KEY, merge_batch)


def read_zone_prices(stream: FileStream) -> DataFrame:
    """Return the current price statistics from the table maintained by ``track_zone_prices``."""
    moments_df = stream.keyed_table(ZONE_QUARTER_KEY).read()
    return moments_df.select(
        *ZONE_QUARTER_KEY,
        "n_listings",
        *[
            mean_from_moments(col(name)).alias(f"mean_{name}")
            for name in _PRICE_COLUMNS
        ],
        stddev_from_moments(col("unitprice")).alias("unitprice_std"),
    )


def track_run_accuracy(stream: FileStream) -> StreamingQuery:
    """Maintain daily accuracy metrics for each model run, deduplicating repeated log entries."""
    valuations_df = (
        stream.read(VALUATIONS)
        .filter(IS_VALID_VALUATION)
        .drop("entry_id")
        .dropDuplicates()
    )
    dated_df = valuations_df.withColumn("scored_on", col("scored_at").cast("date"))
    return stream.upsert(
        regression_metrics(dated_df, RUN_DAY_KEY, ["n", "me", "mae", "rmse", "mape"]),
        RUN_DAY_KEY,
    )


def score_new_listings(
    stream: FileStream, experiment_dir: str, from_period: int
) -> StreamingQuery:
    """Score incoming listings from quarter ``from_period`` onwards with a saved model."""
    experiment = Experiment(stream.spark, experiment_dir)
    recent_df = stream.read(LISTINGS).filter(col("period_ym") >= from_period)
    target = experiment.summary()["model"]["target"]
    target_columns = [target] if target in recent_df.columns else []
    return stream.append(
        predict(experiment.model(), recent_df).select(
            "row_id", "assetid", *target_columns, PREDICTED
        )
    )
