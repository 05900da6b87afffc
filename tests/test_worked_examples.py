"""Test accuracy reports on a small synthetic dataset against hand-calculated values."""

from __future__ import annotations

import math

import pytest

from homeworth.plans import error_geography, evaluation
from homeworth.sources.tables import create_small_table
from homeworth.sources.versioned import read_published

# Three adjacent square zones, plus a wide zone with a higher id that overlaps the first two.
ZONES = [
    (zone_id, name, f"POLYGON (({west} 0, {east} 0, {east} 1, {west} 1, {west} 0))")
    for zone_id, name, west, east in [
        ("1", "A", 0, 1),
        ("2", "B", 1, 2),
        ("3", "C", 2, 3),
        ("4", "Wide C", 0, 2),
    ]
]
# Row id, longitude, price and rooms. Homes 1 to 5 lie in A, 6 to 8 in B, 9 in C and 10 in no zone.
HOMES = [
    (row_id, x, 100.0 * row_id, row_id % 3)
    for row_id, x in enumerate([0.5] * 5 + [1.5] * 3 + [2.5, 9.0], start=1)
]
# Row id, actual and predicted. The residuals are 10, -20, 30, 0, -100 and 2; the last row is invalid (actual is 0).
VALUATION_ROWS = [
    (1, 100, 90),
    (2, 200, 220),
    (6, 100, 70),
    (7, 300, 300),
    (9, 400, 500),
    (10, 700, 698),
    (3, 0, 5),
]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("market")
    homes_df = create_small_table(
        spark, HOMES, "row_id long, longitude double, price double, roomnumber int"
    )
    valuations_df = create_small_table(
        spark, VALUATION_ROWS, "row_id long, actual double, predicted double"
    )
    tables = {
        "zones": create_small_table(
            spark, ZONES, "locationid string, locationname string, wkt string"
        ),
        "listings": homes_df.selectExpr("*", "0.5D AS latitude"),
        "valuations": valuations_df.selectExpr(
            "*", "row_id AS entry_id", "'run' AS run_name"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_rows_equal(df, *expected) -> None:
    assert sorted(map(tuple, df.drop("run_name").collect())) == list(
        map(pytest.approx, expected)
    )


def test_zone_error_report_assigns_bands_and_joins_them_to_listings(
    spark, market, tmp_path
):
    assert_rows_equal(
        error_geography.zone_error_report(spark, market, str(tmp_path)),
        ("A", 2, 2, 0.10, math.sqrt(250), 0.9, "Orange", "Green"),
        ("B", 2, 1, 0.15, math.sqrt(450), 0.955, "Red", "Green"),
        ("C", 1, 0, 0.25, 100, None, "Black", None),
    )
    graded_df = read_published(spark, f"{tmp_path}/graded_listings").select(
        "row_id", "mape_band"
    )
    assert_rows_equal(
        graded_df, (1, "Orange"), (2, "Orange"), (6, "Red"), (7, "Red"), (9, "Black")
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/overall"), (5, 0.15, 1 - 2280 / 13_600, 2280)
    )


def test_zone_metric_averages_weight_zones_equally(spark, market):
    assert_rows_equal(
        error_geography.zone_metric_averages(spark, market, min_train_rows=2),
        ("all", 3, 1, 0.5 / 3, (math.sqrt(250) + math.sqrt(450) + 100) / 3, 0.9275),
        ("supported", 1, 2, 0.1, math.sqrt(250), 0.9),
    )


def test_weakest_zones_rank_by_fewest_training_rows_and_highest_mape(spark, market):
    ranked_df = error_geography.weakest_zones(spark, market).select(
        "list_name", "place", "locationname"
    )
    assert_rows_equal(
        ranked_df,
        *[
            (name, *zone)
            for name in ("fewest_train", "worst_mape")
            for zone in enumerate("CBA", 1)
        ],
    )


def test_zone_error_detail_resolves_overlapping_zones_to_lowest_id(spark, market):
    detail_df = error_geography.zone_error_detail(spark, market, "C")
    assert_rows_equal(
        detail_df.select("entry_id", "locationname", "ape", "severity"), (9, "C", 25, 1)
    )


def test_slice_bounds_are_inclusive(spark, market):
    assert_rows_equal(
        error_geography.slice_metrics(
            spark, market, [["roomnumber", 0, 0], ["roomnumber", 1, 2], ["price", 0, 1]]
        ),
        ("roomnumber", 0, 0, 2, 750, -35, 65, 2.5, 27.5),
        ("roomnumber", 1, 2, 4, 500, -2, 8, 2 / 7 / 4, (20 + 2 / 7) / 4),
    )


def test_worst_typical_errors_exclude_skipped_rows_and_outliers(spark, market):
    # The residual quartiles are -15 and 8, which puts -100 outside the IQR fences. Once -100 and 30 are skipped, the
    # quartiles are -5 and 4, which makes -20 an outlier.
    stddev = math.sqrt(11_404 / 6 - 13**2)
    for skip, expected in ((0, [(6, 30), (2, -20)]), (2, [(1, 10), (10, 2)])):
        worst_df = evaluation.worst_typical_errors(spark, market, skip, k=2).select(
            "place", "row_id", "scaled_residual"
        )
        assert_rows_equal(
            worst_df,
            *[
                (rank, row_id, error / stddev)
                for rank, (row_id, error) in enumerate(expected, 1)
            ],
        )


def test_calibration_bins_are_closed_on_the_right(spark, market):
    assert_rows_equal(
        evaluation.calibration_table(spark, market)
        .filter("axis = 'actual'")
        .drop("axis"),
        (0, 3, 400 / 3, 380 / 3, 20 / 3, math.sqrt(1900 / 3)),
        (1, 1, 300, 300, 0, None),
        (2, 1, 400, 500, -100, None),
        (5, 1, 700, 698, 2, None),
    )


def test_error_interval_uses_requested_coverage_level(spark, market):
    report_df = evaluation.regression_report(spark, market, level=0.6)
    assert_rows_equal(report_df.select("interval_low", "interval_high"), (-20, 10))
