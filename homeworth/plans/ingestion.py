"""Ingestion of raw inputs, and incremental table updates for new listing batches and model runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_entries,
    struct,
)

from homeworth.ml.ledgers import Ledgers
from homeworth.operators.joins import union_by_name
from homeworth.operators.profiling import distinct_counts
from homeworth.operators.ranking import first_per_group
from homeworth.session import map_concurrently
from homeworth.sources.catalog import DATASETS
from homeworth.sources.schemas import IS_VALID_VALUATION
from homeworth.sources.scratch import materialize
from homeworth.sources.versioned import KeyedTable, publish_table


def profile_catalog(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, non-null and distinct counts for every column of each dataset."""
    return union_by_name(
        distinct_counts(df).select(lit(name).alias("dataset"), "*")
        for name, df in catalog.items()
    )


def store_catalog(
    spark: SparkSession, catalog: Mapping[str, DataFrame], data_dir: str
) -> DataFrame:
    """Write the raw datasets as Parquet tables in a new data directory and profile the written tables."""

    def write_dataset(name: str) -> DataFrame:
        path = f"{data_dir}/{DATASETS[name].table}.parquet"
        catalog[name].write.parquet(path)
        return spark.read.parquet(path)

    return profile_catalog(
        dict(zip(catalog, map_concurrently(spark, write_dataset, catalog)))
    )


class AdvertTable:
    """The latest record for each advert, upserted from batches that must contain complete quarters.

    Row counts are stored per advert and quarter, so replayed or out-of-order batches produce the same
    result. A merge is atomic and writes only the affected adverts.
    """

    DETAILS = (
        "period_ym",
        "price",
        "unitprice",
        "constructedarea",
        "longitude",
        "latitude",
    )
    # Every merge reads the table, so it is compacted after a few batches.
    MAX_VERSIONS = 3

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder, self._table = base_dir, KeyedTable(
            spark, f"{base_dir}/adverts", ["assetid"], self.MAX_VERSIONS
        )

    def merge(self, batch: DataFrame) -> None:
        per_quarter = batch.groupBy("assetid", "period_ym").agg(
            F.max(struct("row_id", *self.DETAILS)).alias("last"), count("*").alias("n")
        )
        updates = per_quarter.groupBy("assetid").agg(
            F.max("last").alias("last"),
            map_from_entries(collect_list(struct("period_ym", "n"))).alias("rows"),
        )
        if self._table.exists():
            existing = self._table.read().toDF("assetid", "stored_last", "stored_rows")
            updates = updates.join(existing, "assetid", "left").selectExpr(
                "assetid",
                "if(stored_last.row_id > last.row_id, stored_last, last) AS last",
                "coalesce(map_zip_with(rows, stored_rows, (period, new, old) -> coalesce(new, old)), rows) AS rows",
            )
        self._table.upsert(updates)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "assetid",
            "last.*",
            "aggregate(map_values(rows), 0L, (total, n) -> total + n) AS n_rows",
            "bigint(size(rows)) AS n_periods",
            "array_min(map_keys(rows)) AS first_period",
        )

    def publish_repeats(self) -> DataFrame:
        """Publish the adverts that appear in multiple quarters. The table does not retain their earlier prices."""
        return publish_table(
            self.read().filter("n_periods > 1"),
            f"{self._folder}/adverts_in_several_quarters",
        )


def get_logged_runs(valuations: DataFrame) -> dict[str, DataFrame]:
    """Map each run name to its latest prediction per listing, dropping invalid ones. Runs are ordered oldest first."""
    latest = first_per_group(valuations, ["run_name", "row_id"], [desc("entry_id")])
    valid_df = materialize(
        latest.filter(IS_VALID_VALUATION).sortWithinPartitions("run_name")
    )
    start_times = (
        valid_df.groupBy("run_name")
        .agg(F.min("scored_at").alias("start"))
        .select("start", "run_name")
    )
    return {
        name: valid_df.filter(col("run_name") == name)
        for _, name in sorted(start_times.collect())
    }


def record_logged_runs(valuations: DataFrame, ledger_dir: str) -> DataFrame:
    """Record every run of a prediction log in the ledgers, and return the audited metric ledger."""
    ledgers = Ledgers(valuations.sparkSession, ledger_dir)
    runs = get_logged_runs(valuations)
    map_concurrently(valuations.sparkSession, ledgers.record, runs, runs.values())
    return audit_ledgers(ledgers)


def audit_ledgers(ledgers: Ledgers) -> DataFrame:
    """Return the metric ledger with ``ledger_rows``, each run's count of stored row errors, which should equal ``n``."""
    row_counts = (
        ledgers.row_errors.read()
        .groupBy("run_name")
        .agg(count("*").alias("ledger_rows"))
    )
    return ledgers.metrics.read().join(row_counts, "run_name", "left")
