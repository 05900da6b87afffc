from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer

from homeworth.ml.stages import (
    CategoryEncoder,
    MedianImputer,
    ModeImputer,
    RangeScaler,
    StandardScaler,
    get_feature_names,
)
from homeworth.ml.training import MISSING_SENTINEL, build_feature_stages
from homeworth.plans import features
from homeworth.sources.tables import read_table, create_small_table
from homeworth.sources.versioned import get_current_version, read_published
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def homes(spark):
    rows = [
        (1, 7, None, "b"),
        (2, 7, None, "B"),
        (3, 7, None, "a.`x`"),
        (4, 7, None, None),
        (None, None, None, None),
    ]
    return create_small_table(spark, rows, "x int, flat int, empty int, kind string")


def column(df, name) -> list:
    return [row[name] for row in df.collect()]


def test_median_is_exact_and_mode_breaks_ties_by_smallest_value(homes):
    imputed_df = (
        Pipeline(stages=[MedianImputer(["x", "empty"]), ModeImputer(["kind"])])
        .fit(homes)
        .transform(homes)
    )
    assert tuple(imputed_df.collect()[-1]) == (2.5, None, None, "B")


def test_scalers_use_population_stddev_and_map_constants_to_zero(homes):
    columns = ["x", "flat", "empty"]
    assert StandardScaler(columns).fit(homes).transform(homes).first()[:3] == (
        pytest.approx(-1.5 / math.sqrt(1.25)),
        0,
        None,
    )
    scaled_df = RangeScaler(columns).fit(homes).transform(homes)
    assert column(scaled_df, "x") == [0, 1 / 3, 2 / 3, 1, None] and column(
        scaled_df, "flat"
    ) == [0, 0, 0, 0, None]


def test_one_hot_encoding_is_case_sensitive(spark, homes):
    encoder = CategoryEncoder(["kind"]).fit(homes)
    new_df = create_small_table(spark, zip(["b", "unseen", None]), "kind string")
    encoded_df = encoder.with_indicators(new_df)
    assert encoded_df.columns == [
        "kind",
        "kind_index",
        "kind_B",
        "kind_a.`x`",
        "kind_b#",
    ]
    assert [row[1:] for row in encoded_df.collect()] == [
        (2, 0, 0, 1),
        (None, 0, 0, 0),
        (None, 0, 0, 0),
    ]
    assert encoder.with_indicators(new_df, drop_first=True).columns[2:] == [
        "kind_a.`x`",
        "kind_b#",
    ]


def test_exceeding_max_categories_raises_instead_of_truncating(homes):
    with pytest.raises(ValueError, match="label_encode"):
        CategoryEncoder(["kind"], max_categories=2).fit(homes)


def test_saved_feature_pipeline_aligns_schema_of_new_data(spark, homes, tmp_path):
    Pipeline(stages=build_feature_stages(["x", "flat"], ["kind", "empty"])).fit(
        homes
    ).save(f"{tmp_path}/model")
    new_df = create_small_table(
        spark, [("b", "junk", 1), ("new", "3", 1)], "kind string, x string, extra int"
    )
    features_df = PipelineModel.load(f"{tmp_path}/model").transform(new_df)
    assert get_feature_names(features_df) == [
        "x",
        "flat",
        "kind_B",
        "kind_a.`x`",
        "kind_b#",
    ]
    assert [list(vector) for vector in column(features_df, "features")] == [
        [2.5, 0, 0, 0, 1],
        [3, 0, 0, 0, 0],
    ]


@pytest.mark.parametrize("own_imputer", [False, True])
def test_imputation_can_be_disabled_or_overridden(homes, own_imputer):
    impute = own_imputer and Imputer(strategy="mode", inputCols=["x"], outputCols=["x"])
    features_df = (
        Pipeline(stages=build_feature_stages(["x"], impute=impute))
        .fit(homes)
        .transform(homes)
    )
    assert column(features_df, "features")[-1][0] == (
        1 if own_imputer else MISSING_SENTINEL
    )


def test_published_scaling_model_reproduces_scaled_output(spark, small_data, tmp_path):
    scaled_df = features.impute_and_scale(spark, small_data, str(tmp_path)).drop(
        "split"
    )
    saved_model = PipelineModel.load(get_current_version(spark, f"{tmp_path}/scaling"))
    assert_tables_equal(
        saved_model.transform(read_table(spark, small_data, "listings")).select(
            scaled_df.columns
        ),
        scaled_df,
    )


def test_published_one_hot_columns_match_category_indexes(spark, small_data, tmp_path):
    n_indicators = (
        features.one_hot_address_features(spark, small_data, str(tmp_path))
        .first()
        .n_indicators
    )
    for row in read_published(spark, f"{tmp_path}/address_indicators").collect():
        indexes = [row.via_clase_index, row.district_index, row.neighbourhood_index]
        assert [i for i, flag in enumerate(row[-n_indicators:]) if flag] == [
            i for i in indexes if i is not None
        ]
        assert row.district_index is None or row[f"district_{row.district}"] == 1
