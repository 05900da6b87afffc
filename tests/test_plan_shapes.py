"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from functools import partialmethod

import pytest
from pyspark.sql import DataFrameWriter

from homeworth.plans.registry import get_reports
from tests.support import force_large_table_mode, settings


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, small_data, monkeypatch):
    """Yield a function that runs a report and returns the physical plans of its writes, then of its result."""
    captured_plans = []

    def capture_and_write(writer, write_fn, *args, **options):
        captured_plans.append(get_physical_plan(writer._df))
        write_fn(writer, *args, **options)

    def get_report_plans(name: str) -> str:
        result = get_reports()[name](spark, small_data)
        return "\n".join([*captured_plans, get_physical_plan(result)])

    for fmt in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            fmt,
            partialmethod(capture_and_write, getattr(DataFrameWriter, fmt)),
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield get_report_plans


@pytest.mark.parametrize(
    "name",
    ["assign_zones", "zone_error_detail", "residual_qq_points", "street_closeness_map"],
)
def test_joins_and_ranks_avoid_cross_joins_single_partitions_and_python_udfs(
    plans, name
):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plans(name)
    )


@pytest.mark.parametrize("name", ["assign_zones", "label_encode_streets"])
def test_large_table_mode_broadcasts_only_salt_and_offset_tables(spark, plans, name):
    with force_large_table_mode(spark):
        plan = plans(name)
    assert not re.findall("Cartesian|NestedLoop|SinglePartition", plan)
    for broadcast in re.findall(r"(?s)BroadcastExchange.*?Scan[^\[]*(\[.*?\])", plan):
        assert "_salts" in broadcast or "_offset" in broadcast


@pytest.mark.parametrize("name", ["assign_zones", "tag_listings_within_zone"])
def test_zone_assignment_avoids_shuffle_when_boundaries_are_small(
    spark, small_data, name
):
    assert not re.findall(
        r"\bExchange|Aggregate",
        get_physical_plan(get_reports()[name](spark, small_data)),
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(plans):
    assert re.search(
        r"Exchange hashpartitioning\(assetid.*\n.*WindowGroupLimit.*Partial",
        plans("deduplicate_listings"),
    )


@pytest.mark.parametrize(
    ("name", "pushed", "n_columns"),
    [
        ("price_surface", "GreaterThan(latitude,40.0)", 4),
        ("macro_scores", "GreaterThan(actual,0.0)", 3),
        ("listings_within_radius", "LessThanOrEqual(longitude,", 5),
    ],
)
def test_predicate_pushdown_and_column_pruning(plans, name, pushed, n_columns):
    filters, columns = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plans(name)
    ).groups()
    assert pushed in filters and len(columns.split(",")) == n_columns


def get_scanned_columns(table: str, plan: str) -> list[set[str]]:
    """Return the columns read by each scan of an input table."""
    schemas = re.findall(rf"/{table}\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return [
        {column.partition(":")[0] for column in schema.split(",")} for schema in schemas
    ]


@pytest.mark.parametrize(
    ("name", "more"),
    [
        ("zone_error_report", ()),
        ("zone_metric_averages", ()),
        ("weakest_zones", ()),
        ("supported_zone_residuals", ()),
        ("zone_error_detail", ()),
        ("encode_zone_means", ("price", "unitprice")),
    ],
)
def test_salting_preserves_column_pruning(spark, plans, name, more):
    with force_large_table_mode(spark):
        plan = plans(name)
    assert "_salt" in plan and set().union(*get_scanned_columns("listings", plan)) == {
        "row_id",
        "longitude",
        "latitude",
        *more,
    }


@pytest.mark.parametrize(
    "name", ["profile_listings", "price_correlation_ranking", "zone_error_detail"]
)
def test_listings_are_scanned_once_without_python_udfs(plans, name):
    plan = plans(name)
    assert len(get_scanned_columns("listings", plan)) == 1 and not re.findall(
        "Python|InArrow|InPandas", plan
    )


@pytest.mark.usefixtures("plans")
def test_typical_errors_are_ranked_from_materialized_table(spark, small_data):
    assert not get_scanned_columns(
        "valuations",
        get_physical_plan(get_reports()["worst_typical_errors"](spark, small_data)),
    )


def test_multi_column_quantiles_avoid_single_partition(plans):
    assert "SinglePartition" not in plans("describe_listings")
