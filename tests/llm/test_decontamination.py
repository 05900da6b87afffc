"""Test winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from homeworth.llm.decontamination import drop_contaminated, find_contamination
from homeworth.sources.tables import create_small_table
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    lower_ascii,
    generate_text,
    with_edge_case_rows,
)


def brute_force_decontaminate(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        match_mask = np.zeros(len(words), bool)
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    match_mask[start : start + length] = True
                    matched_ids |= items_by_ngram[words[start : start + length]]
        spans = (
            np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(words), int(match_mask.sum()), spans, sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


def test_finds_all_shared_ngrams(spark, either_route):
    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["yes", "no"], k=n_words))

    rng = random.Random(0)
    question = generate_text("question", 40)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Just, three WORDS"),
        (3, "one"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, generate_text("anonymous", 12)),
        (6, "a " * 12),
        (7, generate_repetitive_text(40)),
        (7, generate_repetitive_text(7)),
    ]
    rows = with_edge_case_rows(
        [
            *[
                f"{generate_text(i, 5)} {'-'.join(question.split()[i : i + 9 + i % 3])}."
                for i in range(33)
            ],
            *[generate_repetitive_text(60) for _ in range(20)],
            f"{generate_text('long', 40_000)} {question}",
            *[
                "just three",
                "words",
                "JUST\nthree words",
                generate_text("anonymous", 12),
            ],
        ]
    )
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, list(map(list, row.spans)), row["items"])
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_decontaminate(rows, items))


def test_distinguishes_templated_items_even_in_full_benchmark_copy(spark):
    instruction = generate_text("instruction", 15)
    items = [
        (item_id, f"{instruction} {generate_text(item_id, 12)}")
        for item_id in range(300)
    ]
    item_suffix = " ".join(items[7][1].split()[8:])
    rows = list(
        enumerate(["\n".join(text for _, text in items), instruction, item_suffix])
    )
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.n_words, row.n_hit, list(map(list, row.spans)), row["items"])
        for row in actual
    )
    assert actual == sort_rows(brute_force_decontaminate(rows, items))
    assert [len(row[-1]) for row in actual] == [300, 300, 1]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = make_documents_df(spark, with_edge_case_rows([]))
    assert sort_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, [])).collect()
    ) == sort_rows(docs_df.collect())
