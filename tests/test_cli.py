from __future__ import annotations

import json

import pytest

from homeworth.cli import run
from homeworth.sources.tables import read_table
from homeworth.sources.versioned import read_published


def test_prepare_respects_test_share_option(spark, small_data, tmp_path):
    run(
        spark,
        [
            "prepare",
            "--input",
            small_data,
            "--output",
            str(tmp_path),
            "--test-share",
            "0.6",
            "--seed",
            "1",
        ],
    )
    split_row = (
        read_published(spark, f"{tmp_path}/reports/funnel")
        .filter("stage = 'split'")
        .first()
    )
    assert split_row.lost_share == pytest.approx(0.6, abs=0.05)
