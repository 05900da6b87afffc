"""Test reports that have no SQL equivalent against their error bounds or a direct computation."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from homeworth.operators.profiling import PERCENTILES
from homeworth.operators.quantiles import QUARTILES
from homeworth.plans import evaluation, exploration, features, zones
from homeworth.plans.definitions import load_sql_definition
from tests.support import (
    copy_data_with_overrides,
    assert_tables_equal,
    run_sql_to_pandas,
)


def assert_ranks_within(row, values, probabilities, tolerance):
    for name, probability in probabilities.items():
        assert (values < row[name]).sum() <= (probability + tolerance) * len(values) + 1
        assert (values <= row[name]).sum() >= (probability - tolerance) * len(
            values
        ) - 1


def test_approximate_profile_is_within_error_bounds(spark, damaged_data):
    listings = run_sql_to_pandas("SELECT * FROM listings", damaged_data)
    rows = exploration.approx_listing_profile(spark, damaged_data).collect()
    assert len(rows) == 41
    for row in rows:
        values = listings[row.column_name].dropna()
        assert row.n == len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03, abs=1)
        if row.column_name == "assetid" or not row.n:
            assert {row[name] for name in PERCENTILES} == {None}
        else:
            assert_ranks_within(row, values, PERCENTILES, 0.001)


def test_approximate_quartiles_are_within_error_bounds(spark, damaged_data):
    zoned_listings = run_sql_to_pandas(
        load_sql_definition("listings_in_zones"), damaged_data
    ).dropna(subset="unitprice")
    groups = dict(iter(zoned_listings.groupby(["locationid", "period_ym"]).unitprice))
    groups |= {
        (zone, 0): values
        for zone, values in zoned_listings.groupby("locationid").unitprice
    }
    rows = zones.approx_zone_price_quartiles(spark, damaged_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        assert_ranks_within(row, groups[row[:2]], QUARTILES, 0.01)


@pytest.mark.parametrize("largest_price", ["price", "1e12"])
def test_price_density_approximates_exact_kde(
    spark, damaged_data, tmp_path, largest_price
):
    override_sql = f"SELECT * REPLACE (if(row_id = 2, {largest_price}, price) AS price) FROM listings"
    data_dir = copy_data_with_overrides(damaged_data, tmp_path, listings=override_sql)
    listings = run_sql_to_pandas(
        "SELECT *, CASE WHEN price > 0 THEN ln(price) END AS logprice FROM listings",
        data_dir,
    )
    curves = (
        exploration.price_density(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby(["cityname", "column_name"])
    )
    assert len(curves) == 6
    for (city, column), curve in curves:
        values = listings[listings.cityname == city][column].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        span = np.ptp(values)
        x = np.linspace(values.min() - span / 2, values.max() + span / 2, 1000)
        density = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.x, x, atol=1e-12 * span)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(
            curve.density, density, atol=1e-3 * density.max(), rtol=0
        )


def test_qq_points_match_sorted_residuals(spark, damaged_data, either_route):
    residual_groups = (
        run_sql_to_pandas(load_sql_definition("residual_subsets"), damaged_data)
        .groupby(["run_name", "subset_name"])
        .e
    )
    qq_groups = (
        evaluation.residual_qq_points(spark, damaged_data)
        .toPandas()
        .sort_values("place")
        .groupby(["run_name", "subset_name"])
    )
    assert len(qq_groups) == len(residual_groups)
    for key, residuals in residual_groups:
        points, n = qq_groups.get_group(key), len(residuals)
        normal_quantiles = np.array(
            [NormalDist().inv_cdf(rank / (n + 1)) for rank in range(1, n + 1)]
        )
        assert list(points.place) == list(range(1, n + 1)) and list(
            points.residual
        ) == sorted(residuals)
        np.testing.assert_allclose(points.normal_quantile, normal_quantiles, atol=1e-12)
        np.testing.assert_allclose(
            points.line_value,
            residuals.mean() + residuals.std(ddof=0) * normal_quantiles,
            atol=1e-6,
        )


def test_train_test_split_is_uniform_and_independent_of_row_order(
    spark, medium_data, tmp_path
):
    split_df = features.split_train_test(spark, medium_data)
    split_pdf = split_df.toPandas()
    assert sorted(split_pdf.row_id) == sorted(
        run_sql_to_pandas("SELECT row_id FROM listings", medium_data).row_id
    )
    for _, subset in [
        (None, split_pdf),
        *split_pdf.groupby("period_ym"),
        *split_pdf.groupby(split_pdf.row_id > split_pdf.row_id.median()),
    ]:
        assert abs((subset.split == "test").mean() - 0.2) <= 2 / math.sqrt(len(subset))
    shuffled_dir = copy_data_with_overrides(
        medium_data, tmp_path, listings="SELECT * FROM listings ORDER BY hash(row_id)"
    )
    assert_tables_equal(features.split_train_test(spark, shuffled_dir), split_df)
