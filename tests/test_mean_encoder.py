"""Test the zone mean-encoding pipeline stage and least squares with zone fixed effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from homeworth.ml.fixed_effects import fit_fixed_effects
from homeworth.sources.scratch import temporary_scratch

HOMES = [
    (0, "a", 1.0),
    (1, "a", 3.0),
    (2, "b", 8.0),
    (3, "c", None),
    (4, None, 4.0),
    (5, "b", 14.0),
]
SCHEMA = "row_id long, zone string, price double"


def collect_mean_prices(encoded_df) -> list[float | None]:
    return [row.mean_price for row in sorted(encoded_df.collect())]


def test_fixed_effects_returns_minimum_norm_slopes_for_collinear_features(spark):
    rng = np.random.default_rng(0)
    homes = pd.DataFrame(
        {"zone": rng.integers(0, 9, 200), "year": rng.normal(1970, 30, 200)}
    )
    homes["lift"] = rng.integers(0, 2, 200)
    homes = homes.assign(
        stairs=3 - 3 * homes.lift, altitude=np.log(7 + homes.zone), never=0
    )
    homes["y"] = (
        0.01 * homes.year + homes.lift + np.sin(homes.zone) + rng.normal(0, 0.1, 200)
    )
    feature_cols = ["year", "lift", "stairs", "altitude", "never"]
    model = fit_fixed_effects(
        spark.createDataFrame(homes),
        ["zone"],
        col("y"),
        {c: col(c) for c in feature_cols},
    )

    zone_means = homes.groupby("zone").mean()
    demeaned = homes - homes.groupby("zone").transform("mean")
    slopes = np.linalg.lstsq(demeaned[feature_cols], demeaned.y, rcond=1e-10)[0]
    assert list(model.slopes.values()) == pytest.approx(slopes, abs=1e-11)
    adjusted_means = (
        zone_means.y + (homes[feature_cols].mean() - zone_means[feature_cols]) @ slopes
    )
    assert {row.zone: row.adjusted for row in model.groups.collect()} == pytest.approx(
        adjusted_means.to_dict()
    )
