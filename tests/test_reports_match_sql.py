"""Tests that each report with a SQL definition matches the result of that query."""

from __future__ import annotations

import pyarrow as pa
import pytest

from homeworth.plans.definitions import has_sql_definition, load_sql_definition
from homeworth.plans.registry import get_reports
from tests.support import (
    TABLES,
    copy_data_with_overrides,
    assert_tables_equal,
    run_reports,
    run_sql,
)

SQL_DEFINED_REPORTS = [name for name in get_reports() if has_sql_definition(name)]
# These reports return one row per column, pair or rule even on empty input.
# Their SQL definitions derive those rows from the data, so they do not.
FIXED_ROW_COUNTS = {
    "correlation_matrix": 780,
    "describe_listings": 40,
    "price_correlation_ranking": 37,
    "profile_listings": 46,
    "rule_violations": 7,
    "screen_columns": 46,
    "segment_premium": 4,
}


@pytest.fixture(scope="module")
def on_small(spark, small_data):
    return run_reports(spark, SQL_DEFINED_REPORTS, small_data)


@pytest.fixture(scope="module")
def on_damaged(spark, damaged_data):
    return run_reports(spark, SQL_DEFINED_REPORTS, damaged_data)


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory):
    return copy_data_with_overrides(
        small_data,
        tmp_path_factory.mktemp("empty"),
        **{t: f"FROM {t} LIMIT 0" for t in TABLES},
    )


@pytest.fixture(scope="module")
def on_empty(spark, empty_data):
    return run_reports(spark, SQL_DEFINED_REPORTS, empty_data)


@pytest.mark.parametrize("name", SQL_DEFINED_REPORTS)
def test_report_matches_sql_on_small_tables(name, on_small, small_data):
    assert_tables_equal(
        on_small[name].result(), run_sql(load_sql_definition(name), small_data)
    )


@pytest.mark.parametrize("name", SQL_DEFINED_REPORTS)
def test_report_matches_sql_on_dirty_and_skewed_tables(name, on_damaged, damaged_data):
    expected = run_sql(load_sql_definition(name), damaged_data)
    assert expected.num_rows > 0
    assert_tables_equal(on_damaged[name].result(), expected)


@pytest.mark.parametrize("name", SQL_DEFINED_REPORTS)
def test_report_handles_empty_tables(name, on_empty, empty_data):
    if name in FIXED_ROW_COUNTS:
        assert on_empty[name].result().num_rows == FIXED_ROW_COUNTS[name]
    else:
        assert_tables_equal(
            on_empty[name].result(), run_sql(load_sql_definition(name), empty_data)
        )


@pytest.mark.parametrize(
    "other",
    [
        {"k": [1, 2], "x": [2.0, 1.0]},
        {"k": [1, 2], "x": [1.0, None]},
        {"k": [1], "x": [1.0]},
        {"k": [1, 2], "x": [1, 2]},
    ],
)
def test_assert_tables_equal_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_tables_equal(pa.table({"k": [1, 2], "x": [1.0, 2.0]}), pa.table(other))
