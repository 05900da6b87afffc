from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from homeworth.operators import accuracy, cleaning, profiling
from homeworth.sources.tables import create_small_table


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_deduplicate_keeps_first_or_last_and_rejects_period_conflicts(spark):
    adverts_df = create_small_table(
        spark,
        [(1, "a", 3), (2, "a", 3), (3, "b", 3), (4, "b", 6)],
        "row int, advert string, period int",
    )
    assert collect_sorted_rows(cleaning.deduplicate(adverts_df, "advert", "row")) == [
        (2, "a", 3),
        (4, "b", 6),
    ]
    assert collect_sorted_rows(
        cleaning.deduplicate(
            adverts_df.where("row < 4"), "advert", "row", "first", "period"
        )
    ) == [
        (1, "a", 3),
        (3, "b", 3),
    ]
    with pytest.raises(ValueError, match="'b' occurs in 2 periods"):
        cleaning.deduplicate(adverts_df, "advert", "row", single_period="period")


def test_screening_detects_constant_and_binary_columns(spark):
    columns = {
        "one": (1, 1, None),
        "none": (None,) * 3,
        "two": (0, 1, 1),
        "three": (0, 1, 2),
        "gappy": (0, 1, None),
    }
    df = create_small_table(
        spark, zip(*columns.values()), ", ".join(f"{name} int" for name in columns)
    )
    screening = cleaning.screen(df, [*columns, "absent"])
    assert (screening.constant, screening.categorical) == ({"one"}, {"one", "two"})
    screened_df = screening.apply(df)
    assert screened_df.columns == ["none", "two", "three", "gappy"]
    assert [
        field.name for field in screened_df.schema if "ml_attr" in field.metadata
    ] == ["two"]


def test_trim_upper_tail_computes_cutoffs_before_filtering_and_keeps_nulls(spark):
    df = create_small_table(
        spark, [(1, 9), (2, None), (3, 1), (9, 2), (None, 3)], "a int, b int"
    )
    trimmed_df, cutoffs = cleaning.trim_upper_tail(df, ["a", "b"], 0.75)
    assert cutoffs == {"a": 4.5, "b": 4.5}
    assert collect_sorted_rows(trimmed_df) == [(2, None), (3, 1), (None, 3)]


def test_iqr_bounds_are_inclusive(spark):
    df = create_small_table(spark, zip([-1.0, 2.0, 3.0, 4.0, 7.5, None]), "x double")
    assert collect_sorted_rows(cleaning.iqr_outliers(df, "x", 1.5)) == [
        (7.5, -1.0, 7.0)
    ]
    assert cleaning.iqr_outliers(df, "x", 1.5, inliers=True).count() == 4


def test_ratio_imputer_rounds_half_to_even_with_minimum_of_one(spark):
    rows = [(1, 64), (0, 32), (0, 160), (0, 224), (0, None), (None, 50)]
    df = create_small_table(spark, rows, "baths int, area int")
    imputer = cleaning.RatioImputer.learn(df, "baths", "area")
    assert imputer.ratio == 1 / 64
    assert [row.baths for row in imputer.apply(df).collect()] == [
        1,
        1,
        2,
        4,
        None,
        None,
    ]


def test_schemas_are_compared_and_aligned_by_name(spark):
    df = create_small_table(
        spark, [("x", "7", 1.5)], "extra string, b string, a double"
    )
    expected_schema = {
        "a": "double",
        "b": "int",
        "c": "int",
    }
    assert cleaning.compare_schema(df, expected_schema) == cleaning.SchemaDifference(
        ["c"], ["extra"], {"b": ("string", "int")}
    )
    aligned_df = cleaning.align_schema(df, expected_schema)
    assert collect_sorted_rows(aligned_df) == [
        (1.5, 7, 0)
    ] and not cleaning.compare_schema(aligned_df, expected_schema)


def test_profile_handles_table_without_numeric_columns(spark):
    [row] = profiling.profile(
        create_small_table(spark, zip(["b", "a", "", None]), "word string")
    ).collect()
    assert (
        row.kind,
        row.n_null,
        row.n_distinct,
        row.top_text,
        row.is_unique,
        row.mean_value,
    ) == (
        "text",
        1,
        3,
        "",
        True,
        None,
    )


def test_regression_metrics_match_worked_example(spark):
    pairs = zip([100, 170, 180, 120, 180, None], [90, 160, 190, 110, 170, 5])
    scored_df = create_small_table(spark, pairs, "actual double, predicted double")
    expected = {
        "n": 5,
        "me": 6,
        "mae": 10,
        "mpe": 4.843137,
        "mape": 7.065359,
        "error_std": 8,
        "r2": 0.910714,
    }
    expected |= {
        "interval_low": -8,
        "interval_high": 10,
        "within_10": 100,
        "under_10": 80,
        "wape": 6.666667,
    }
    assert accuracy.regression_metrics(
        scored_df, [], list(expected)
    ).first().asDict() == pytest.approx(expected)
    assert (
        accuracy.regression_metrics(scored_df, [], ["me"], overvaluation=True)
        .first()
        .me
        == -6
    )


def test_format_metrics_rounds_and_adds_thousands_separators(spark):
    metrics_df = create_small_table(
        spark, [("tree", 319574.6, 0.4049)], "model string, rmse double, r2 double"
    )
    assert collect_sorted_rows(accuracy.format_metrics(metrics_df)) == [
        ("tree", "319,575", 0.4)
    ]


def test_binary_metrics_are_zero_when_positive_class_is_absent(spark):
    confusion_df = create_small_table(
        spark,
        [("run", 2, 2, 3), ("run", 3, 2, 1)],
        "run string, true_class int, predicted_class int, n long",
    )
    assert collect_sorted_rows(
        accuracy.classification_metrics(confusion_df, ["run"])
    ) == [("run", "binary", 0.75, 0.0, 0.0, 0.0)]


def test_nulls_and_constants_are_profiled_in_a_single_scan(spark):
    rows = [
        (1, "a", None, 2.0),
        (2, "a", None, None),
        (3, None, None, 2.5),
        (4, "a", None, None),
    ]
    homes_df = create_small_table(
        spark, rows, "id int, `city.name` string, facts int, area double"
    )
    profile_df = profiling.profile_nulls_and_constants(homes_df)
    assert collect_sorted_rows(profile_df) == [
        ("area", 2, 50.0, False),
        ("city.name", 1, 25.0, True),
        ("facts", 4, 100.0, False),
        ("id", 0, 0.0, False),
    ]
    assert profile_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert collect_sorted_rows(
        profiling.profile_nulls_and_constants(homes_df.select("id").limit(0))
    ) == [("id", 0, None, False)]
