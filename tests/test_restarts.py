"""Tests that streaming jobs and incremental merges match batch results regardless of arrival order or restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from homeworth.ml.learners import learner
from homeworth.plans.definitions import expand_sql_references
from homeworth.plans.ingestion import AdvertTable
from homeworth.sources import files
from homeworth.sources.scratch import new_scratch_path
from homeworth.sources.tables import read_table, create_small_table
from homeworth.sources.versioned import KeyedTable
from homeworth.streaming import jobs
from homeworth.streaming.runner import FileStream
from tests.support import force_large_table_mode, assert_tables_equal, run_sql


def run_with_batch_replay(
    spark, data_dir: str, table: str, base_dir: Path, start_query
) -> FileStream:
    """Stream half the rows, delete the batch's commit file to force a replay, then restart with the other half."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    stream = FileStream(spark, f"{base_dir}/inbox", f"{base_dir}/output")
    in_first_batch = xxhash64(df.columns[0]) < 0
    df.filter(in_first_batch).write.parquet(f"{base_dir}/inbox/first")
    start_query(stream).awaitTermination()
    fs, commit_path = files.resolve_hadoop_path(
        spark, f"{base_dir}/output/progress/commits/0"
    )
    assert fs.delete(commit_path, False)
    df.filter(~in_first_batch).write.parquet(f"{base_dir}/inbox/second")
    start_query(stream).awaitTermination()
    return stream


def test_latest_listings_match_batch_result_after_replay(spark, damaged_data, tmp_path):
    stream = run_with_batch_replay(
        spark, damaged_data, "listings", tmp_path, jobs.track_latest_listings
    )
    expected_sql = """
        SELECT assetid, row_id, period_ym, price, unitprice, count(*) OVER w AS n_rows,
               count(DISTINCT period_ym) OVER w > 1 AS has_conflict
        FROM listings WINDOW w AS (PARTITION BY assetid) QUALIFY row_id = max(row_id) OVER w"""
    assert_tables_equal(
        stream.keyed_table(jobs.LISTING_KEY).read(), run_sql(expected_sql, damaged_data)
    )


def test_zone_prices_match_batch_result_after_replay(spark, damaged_data, tmp_path):
    zones = read_table(spark, damaged_data, "zones")
    stream = run_with_batch_replay(
        spark,
        damaged_data,
        "listings",
        tmp_path,
        lambda stream: jobs.track_zone_prices(stream, zones),
    )
    expected_sql = """
        SELECT locationid, period_ym, count(*) AS n_listings, avg(price) AS mean_price,
               avg(unitprice) AS mean_unitprice, stddev_samp(unitprice) AS unitprice_std
        FROM $listings_in_zones GROUP BY ALL"""
    assert_tables_equal(
        jobs.read_zone_prices(stream),
        run_sql(expand_sql_references(expected_sql), damaged_data),
    )


def test_micro_batches_clean_up_scratch_tables(spark, small_data, tmp_path):
    def list_scratch_tables() -> list[str]:
        return files.glob_paths(
            spark,
            new_scratch_path(spark, "probe").rpartition("/")[0],
            "homeworth-table-*",
        )

    spark.read.parquet(f"{small_data}/listings.parquet").repartition(4).write.parquet(
        f"{tmp_path}/inbox"
    )
    stream = FileStream(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/output", files_per_batch=1
    )
    tables_before = list_scratch_tables()
    with force_large_table_mode(spark):
        jobs.track_zone_prices(
            stream, read_table(spark, small_data, "zones")
        ).awaitTermination()
    assert len(stream.keyed_table(jobs.ZONE_QUARTER_KEY).live_versions()) == 4
    # Only the zone index is retained across micro-batches.
    assert len(list_scratch_tables()) == len(tables_before) + 1


def test_run_accuracy_matches_batch_result_after_replay(spark, damaged_data, tmp_path):
    stream = run_with_batch_replay(
        spark, damaged_data, "valuations", tmp_path, jobs.track_run_accuracy
    )
    expected_sql = """
        SELECT run_name, scored_at::DATE AS scored_on, count(*) AS n, avg(e) AS me, avg(abs(e)) AS mae,
               sqrt(avg(e * e)) AS rmse, avg(ape) AS mape
        FROM (SELECT DISTINCT * EXCLUDE (entry_id) FROM $usable_valuations) GROUP BY ALL"""
    assert_tables_equal(
        stream.keyed_table(jobs.RUN_DAY_KEY).read(),
        run_sql(expand_sql_references(expected_sql), damaged_data),
    )


@pytest.mark.parametrize("order", [(3, 6), (6, 3, 6, 3), (3, 6) * 4])
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    rows = [
        ("late", 9, 3, None),
        ("late", 2, 6, 2.0),
        ("late", 1, 3, 1.0),
        ("new", 5, 6, 5.0),
    ]
    listings = create_small_table(
        spark, rows, "assetid string, row_id long, period_ym int, price double"
    )
    listings = listings.withColumns({name: lit(0) for name in AdvertTable.DETAILS[2:]})
    for period in order:
        AdvertTable(spark, str(tmp_path)).merge(
            listings.filter(col("period_ym") == period)
        )
    table = AdvertTable(spark, str(tmp_path))
    merged = table.read().drop(*AdvertTable.DETAILS[2:])
    assert sorted(map(tuple, merged.collect())) == [
        ("late", 9, 3, None, 3, 2, 3),
        ("new", 5, 6, 5.0, 1, 1, 6),
    ]
    assert [row.assetid for row in table.publish_repeats().collect()] == ["late"]
    assert (
        len(KeyedTable(spark, f"{tmp_path}/adverts", ["assetid"]).live_versions())
        <= AdvertTable.MAX_VERSIONS
    )
