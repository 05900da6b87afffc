"""Tests for weight sums within a radius, checked against brute force over all site-point pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from homeworth.operators.nested_cells import AXES, sum_weights_within_radius


def test_returns_one_row_per_site_including_dense_cluster_with_no_points_in_radius(
    spark,
):
    rng = np.random.default_rng(2)
    site_coords = np.vstack(
        [rng.random((700, 3)) * 0.2, 0.9 + rng.random((700, 3)) * 1e-3]
    )
    point_coords = rng.random((1500, 3)) * 0.25
    sites = pd.DataFrame(site_coords, columns=AXES).assign(site=range(1400))
    points = pd.DataFrame(point_coords, columns=AXES).assign(
        label=rng.choice([*"éaZ"], 1500), weight=[1, 2, 5] * 500
    )
    actual = sum_weights_within_radius(
        spark.createDataFrame(sites), spark.createDataFrame(points), 0.2, cell_rows=600
    ).collect()
    assert sorted(row.site for row in actual) == list(range(1400))
    for site, labels, weights in actual:
        neighbours = points[
            np.linalg.norm(point_coords - site_coords[site], axis=1) <= 0.2
        ]
        assert list(zip(labels, weights)) == list(
            neighbours.groupby("label").weight.sum().items()
        )
