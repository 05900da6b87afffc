"""Test the collection index against a naive suffix sort, and span removal against a brute-force window scan."""

from __future__ import annotations

import math
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeworth.llm.burrows_wheeler import STRING_START, CollectionIndex
from homeworth.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)
from tests.support import force_large_table_mode


def brute_force_remove_spans(rows, window):
    encoded = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded, reverse=True):
        min_rank_by_window.update(
            (data[i : i + window], rank) for i in range(len(data) - window + 1)
        )
    for (doc_id, _), (rank, data) in zip(rows, encoded):
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if min_rank_by_window[data[i : i + window]] < rank:
                removed_mask[i : i + window] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


def assert_suffix_index_correct(strings, spill_dir=None):
    lengths = np.array([*map(len, strings)], int)
    index = CollectionIndex.build(
        np.frombuffer(b"".join(strings), np.uint8), lengths, spill_dir
    )
    suffixes = sorted(
        (text[offset:], string_id, offset)
        for string_id, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    suffix_bytes = [suffix for suffix, _, _ in suffixes]
    assert index.transform.tolist() == [
        strings[string_id][offset - 1] if offset else STRING_START
        for _, string_id, offset in suffixes
    ]
    assert index.common_prefixes.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffix_bytes], suffix_bytes)
    ]
    actual_rows = sorted(
        (row, string_id, length)
        for length, *ids_and_rows in index.suffix_rows()
        for string_id, row in zip(*ids_and_rows)
    )
    assert actual_rows == [
        (row, string_id, len(suffix))
        for row, (suffix, string_id, _) in enumerate(suffixes)
    ]


@settings(deadline=None)
@given(st.lists(st.text("\x00abé", max_size=12).map(str.encode), max_size=10))
def test_index_matches_naive_suffix_sort(strings):
    assert_suffix_index_correct(strings)


def test_disk_backed_build_gives_same_index_and_removes_temp_files(tmp_path):
    assert_suffix_index_correct(
        [b"banana", b"", b"ab" * 200, b"ab" * 180 + b"c", b"banana"], str(tmp_path)
    )
    assert not list(tmp_path.iterdir())


def make_corpus():
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 20_000)
    digits = "".join(f"{i:03d}" for i in range(40))
    return with_edge_case_rows(
        [
            *[
                f"{generate_text(i, 9)} {passage[i:]} {generate_text(-i, i % 3)}"
                for i in range(1, 30)
            ],
            # Boundary cases: exactly one window, one byte short, two halves that only match if concatenated, two adjacent windows.
            *[
                digits,
                f"<{digits[:50]}>",
                f"<{digits[60:109]}>",
                "p" * 30,
                "q" * 30,
                "p" * 30 + "q" * 30,
            ],
            *[
                digits[70:] + digits[:50],
                generate_text("twice", 20) * 2,
                long_text,
                long_text[5000:90_000] + long_text[:777],
                "ab" * 400,
            ],
            *[
                "x" * 51,
                "é" + "ü" * 40,
                "©" + "ü" * 40,
                digits,
                digits,
                "too short",
                "too short",
            ],
        ]
    )


def assert_spans_removed(docs_df, rows, window, **options):
    result_df = remove_repeated_spans(docs_df, window, **options)
    assert result_df.columns == [*docs_df.columns, "removed", "kept_bytes"]
    actual = [
        (row.doc_id, list(map(list, row.removed)), bytes(row.kept_bytes))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_spans(rows, window))


@pytest.mark.parametrize("rows", [make_corpus(), []], ids=["odd rows", "no rows"])
def test_span_removal_matches_brute_force(spark, rows):
    assert_spans_removed(make_documents_df(spark, rows), rows, 50)


def test_skewed_anchors_and_shuffle_joins_give_same_result(spark):
    with force_large_table_mode(spark, task_rows=2000):
        assert_spans_removed(
            make_documents_df(spark, make_corpus()),
            make_corpus(),
            23,
            external=False,
            crowded_pieces=2,
        )
