"""Test column quantiles on the large-table code path against a plain sort."""

from __future__ import annotations

import numpy as np
import pytest

from homeworth.operators import quantiles
from tests.support import force_large_table_mode

COLUMN_EXPRESSIONS = {
    "flag": "id % 2",
    "signed": "1e6 * sin(id)",
    "close": "40 + id * 1e-13",
    "gappy": "CASE id % 3 WHEN 0 THEN double('NaN') WHEN 1 THEN -id END",
    "zeros": "if(id % 2 = 0, 0D, double('-0.0'))",
    "endless": "CASE id % 5 WHEN 0 THEN double('inf') WHEN 1 THEN double('-inf') ELSE id END",
    "empty": "double(NULL)",
}


@pytest.mark.parametrize("probability", [0, 0.5, 0.995])
def test_large_table_quantiles_are_exact_without_unpivoting(
    spark, monkeypatch, probability
):
    df = spark.range(0, 400, 1, 3).selectExpr(
        *[f"{expr} AS {name}" for name, expr in COLUMN_EXPRESSIONS.items()]
    )
    expected = quantiles.column_quantile(df, list(COLUMN_EXPRESSIONS), probability)
    for name in ("melt", "_narrowed_quantiles"):
        monkeypatch.setattr(
            quantiles, name, lambda *_: pytest.fail("Made a row per value")
        )
    with force_large_table_mode(spark):
        assert (
            quantiles.column_quantile(df, list(COLUMN_EXPRESSIONS), probability)
            == expected
        )
    assert expected["signed"] == pytest.approx(
        np.quantile(1e6 * np.sin(np.arange(400)), probability)
    )
