"""Test importance weights against their definition, and Gumbel top-k against its expected sampling distribution."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, log

from homeworth.llm.importance import ImportanceModel, gumbel_top_k, resample
from tests.llm.support import make_documents_df, spaced_words, with_edge_case_rows


def test_log_weight_matches_log_likelihood_ratio(spark):
    def extract_features(text):
        return [*spaced_words(text), *pairwise(spaced_words(text))]

    def log_ratio(feature):
        smoothing = 30 / target_counts.total()
        return math.log(
            (target_counts[feature] / target_counts.total() + smoothing)
            / ((raw_counts[feature] - 1) / raw_counts.total() + smoothing)
        )

    texts = [
        "good plain words " * 900,
        "BUY!! now " * 700,
        "plain now",
        "good",
        None,
        "",
    ]
    rows, num_buckets = list(enumerate(texts)), 4096
    raw_counts = Counter(
        feature for _, text in rows for feature in extract_features(text)
    )
    target_counts = Counter(extract_features(rows[0][1]))
    docs_df = make_documents_df(spark, rows)
    model = ImportanceModel.fit(docs_df.where("doc_id = 0"), docs_df, num_buckets)
    expected = {
        doc_id: sum(map(log_ratio, extract_features(text))) if text else None
        for doc_id, text in rows
    }
    assert dict(
        docs_df.select("doc_id", model.log_weight()).collect()
    ) == pytest.approx(expected)


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    def draw_sample(num_partitions):
        docs_df = spark.range(0, 40_000, 1, num_partitions).toDF("doc_id")
        return (
            gumbel_top_k(docs_df, log(1 + 3 * (col("doc_id") % 2)), 0.025)
            .where("selected")
            .toPandas()
        )

    sample = draw_sample(2)
    assert sorted(sample.draw) == list(range(1, 1001))
    assert (sample.doc_id % 2).mean() == pytest.approx(0.8, abs=0.04)
    assert set(sample.doc_id) == set(draw_sample(5).doc_id)


def test_blank_texts_rank_last_when_target_is_empty(spark):
    rows = with_edge_case_rows([])
    docs_df = make_documents_df(spark, rows)
    non_blank_count = sum(bool(spaced_words(text)) for _, text in rows)
    sample_df = resample(docs_df, docs_df.limit(0), non_blank_count / len(rows))
    assert sample_df.columns == [*docs_df.columns, "log_weight", "draw"]
    assert [row.log_weight for row in sample_df.collect()] == pytest.approx(
        [0] * non_blank_count, abs=1e-9
    )
