from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from homeworth.operators.joins import can_broadcast, join_lookup, union_by_name
from homeworth.operators.quantiles import column_quantile, quantiles, summarize
from homeworth.operators.ranking import (
    number_rows,
    add_group_row_number,
    quantile_classes,
    top_per_group,
)
from homeworth.session import BROADCAST_BYTES, BROADCAST_ROWS
from homeworth.sources.tables import create_small_table
from tests import support
from tests.support import force_large_table_mode, assert_tables_equal

QUANTILE_LEVELS = {"low": 0.0, "p03": 0.03, "median": 0.5, "p995": 0.995, "high": 1.0}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(3000),
            "key": rng.choice(
                ["hot", "warm", *"abcdef"], 3000, p=[0.7, 0.288, *[0.002] * 6]
            ),
            "spread": rng.lognormal(0, 6, 3000),
            "tight": np.where(
                rng.random(3000) < 0.01, -1e9, 40 + rng.random(3000) * 1e-7
            ),
            "tied": rng.integers(0, 3, 3000),
        }
    )
    return pdf, spark.createDataFrame(pdf)


def test_quantiles_match_numpy(skewed, either_route):
    pdf, df = skewed
    rows = quantiles(
        df, ["spread", "tight", "tied"], QUANTILE_LEVELS, ["key"]
    ).collect()
    assert len(rows) == 3 * pdf.key.nunique()
    for row in rows:
        values = pdf[pdf.key == row.key][row.column_name]
        assert row.n == len(values)
        assert [row[name] for name in QUANTILE_LEVELS] == pytest.approx(
            np.quantile(values, list(QUANTILE_LEVELS.values())), rel=1e-12
        )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.floats(-1e100, 1e100), min_size=12, max_size=40), st.floats(0, 1))
def test_large_table_quantile_is_exact_for_arbitrary_values(spark, values, probability):
    with force_large_table_mode(spark, task_rows=24):
        actual = column_quantile(
            create_small_table(spark, zip(values), "x double"), ["x"], probability
        )["x"]
    assert (
        np.quantile(values, probability, method="lower")
        <= actual
        <= np.quantile(values, probability, method="higher")
    )
    assert (
        actual
        == column_quantile(
            create_small_table(spark, zip(values), "x double"), ["x"], probability
        )["x"]
    )


def test_quantiles_skip_missing_values_and_keep_null_groups(spark, either_route):
    rows = (
        [(None, float(x)) for x in range(99)]
        + [(None, x) for x in (math.inf, -math.inf, math.nan)]
        + [("empty", None)]
    )
    summary = summarize(
        create_small_table(spark, rows, "key string, x double"),
        ["key"],
        {"n": count("*"), "mid": ("x", 0.5)},
    )
    assert {tuple(row) for row in summary.collect()} == {
        (None, 102, 49.0),
        ("empty", 1, None),
    }


def test_row_numbers_are_consecutive_across_partitions(spark, skewed, either_route):
    pdf, df = skewed
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        overall = (
            number_rows(df, [desc("tied"), "id"], "place")
            .toPandas()
            .sort_values("place")
        )
        per_group = add_group_row_number(
            df, ["key"], ["id"], "place", size=count("*")
        ).toPandas()
    assert list(overall.place) == list(range(1, 3001))
    assert list(overall.id) == list(
        pdf.sort_values(["tied", "id"], ascending=[False, True]).id
    )
    assert (per_group.place == per_group.groupby("key").id.rank()).all()
    assert (per_group["size"] == per_group.groupby("key").id.transform("size")).all()


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_below_and_above_window_group_limit(skewed, k):
    pdf, df = skewed
    actual = top_per_group(df, ["key"], ["spread"], k).toPandas()
    assert set(actual.id) == set(pdf.sort_values("spread").groupby("key").head(k).id)


def test_tied_scores_share_a_quantile_class(spark):
    scores = create_small_table(
        spark, enumerate([0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0]), "id int, score double"
    )
    actual = sorted(quantile_classes(scores, "score", "id", 3).collect())
    assert [row.quantile_class for row in actual] == [0, 0, 0, 0, 1, 2, 2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_route, how):
    facts = skewed[1].select("id", nullif("key", lit("warm")).alias("key"))
    lookup = create_small_table(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    assert_tables_equal(
        join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_condition_is_applied_as_join_predicate(spark, either_route, how):
    facts = create_small_table(
        spark, [("a", 1), ("a", 5), ("b", 5)], "key string, x int"
    )
    lookup = create_small_table(spark, [("a", 2), ("a", 9)], "key string, low int")
    joined = join_lookup(facts, lookup, ["key"], how, condition=col("x") > col("low"))
    unmatched = {("a", 1, None), ("b", 5, None)} if how == "left" else set()
    assert sorted(map(tuple, joined.collect())) == sorted({("a", 5, 2)} | unmatched)


def test_skewed_key_below_task_row_limit_is_salted(spark):
    facts = spark.range(300_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    with support.settings(
        spark,
        {BROADCAST_ROWS: 0, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joined = join_lookup(facts, spark.range(1).toDF("key"), ["key"])
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000 and len(partition_sizes) > 1


def test_salting_distributes_duplicate_rows(spark):
    duplicates = spark.range(0, 3200, numPartitions=32).select(lit(0).alias("key"))
    with force_large_table_mode(spark), support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = join_lookup(
            duplicates, create_small_table(spark, [(0,)], "key int"), ["key"]
        )
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 1600


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    lookup = create_small_table(spark, [("hot", 1)], "key string, value int")
    with force_large_table_mode(spark), support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            join_lookup(skewed[1], lookup, ["key"])
            .select(spark_partition_id().alias("task"))
            .toPandas()
            .task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.35


def test_union_matches_columns_by_name(spark):
    tables = [
        create_small_table(spark, [(1, 2)], schema)
        for schema in ("a int, b int", "b int, a int", "c int, a int")
    ]
    assert [tuple(row) for row in union_by_name(tables).collect()] == [
        (1, 2, None),
        (2, 1, None),
        (2, None, 1),
    ]


@pytest.mark.parametrize(
    "payload",
    [
        "repeat('x', 900)",
        "sequence(1, 200)",
        "map(1, array(struct(array(binary(repeat('x', 900))) AS `a.b`)))",
    ],
)
def test_lookup_with_few_rows_above_byte_limit_is_not_broadcast(spark, payload):
    lookup = spark.range(20).selectExpr("id", f"if(id > 0, {payload}, NULL) AS payload")
    with support.settings(spark, {BROADCAST_BYTES: 10_000}):
        assert can_broadcast(lookup.where("id < 3"), 3) and not can_broadcast(
            lookup, 20
        )
