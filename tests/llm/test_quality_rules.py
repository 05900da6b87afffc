"""Test rule statistics against reference counts, and the isolation forest on synthetic low-quality documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from homeworth.llm.isolation import IsolationForest, expected_path_length
from homeworth.llm.quality_rules import (
    UNCALIBRATED_THRESHOLD,
    QualityRules,
    drop_low_quality,
    compute_rule_statistics,
)
from homeworth.sources.tables import create_small_table
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    spaced_words,
    with_edge_case_rows,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_rule_counts(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, quality int")


def test_statistics_match_reference_counts(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c",
        "a b c",
        "A b c a b c",
        "x\n\n \n \nx\nx \nx\r\nx",
        "<#> é|é",
    ]
    rows = with_edge_case_rows([*texts, generate_text(0, 9000) * 25])
    stats_df = make_documents_df(spark, rows).select(
        "doc_id", compute_rule_statistics("text").alias("statistics")
    )
    actual = stats_df.select(
        "doc_id", *[f"statistics.{name}" for name in COUNT_COLUMNS]
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_rule_counts(text)) for doc_id, text in rows
    )


def test_single_outlier_is_isolated_by_first_split():
    points = np.array([[0.0, 5.0]] * 15 + [[1.0, 5.0]])
    scores = IsolationForest.grow(points, trees=10, tree_rows=256, seed=0).score(
        points[-2:]
    )
    assert scores == pytest.approx(
        2 ** -(np.array([1 + expected_path_length(15), 1]) / expected_path_length(16))
    )


def test_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
    ]
    texts = [
        (
            generate_text(n, 80 + n % 200)
            if n % 10
            else corruptions[n % 3](generate_text(n, 150))
        )
        for n in range(600)
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    rows += [(600, generate_text(0, 49)), (601, generate_text(1, 30) * 4), (602, None)]
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(
        docs_df,
        make_labels_df(
            spark, [(n, int(n % 10 > 0)) for n in range(300)] + [(7, None), (None, 0)]
        ),
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        zip([*(n for n in range(600) if n % 10), 1, None])
    )


def test_single_class_labels_fall_back_to_uncalibrated_threshold(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 60)) for doc_id in range(5)]
    )
    stats_df = docs_df.select(
        "doc_id", compute_rule_statistics("text").alias("statistics")
    )
    assert (
        QualityRules.fit(stats_df, make_labels_df(spark, [(0, 1), (1, 1)])).threshold
        == UNCALIBRATED_THRESHOLD
    )
