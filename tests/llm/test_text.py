"""Test vectorized tokenization, hashing and batching of texts, and shared-key detection."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from homeworth.llm.exchange import find_shared_keys
from homeworth.llm.text import (
    ALPHANUMERIC_LOWER_TABLE,
    WHITESPACE_TABLE,
    iter_text_batches,
    sliding_minimum,
)
from tests.llm.support import lower_ascii, spaced_words, make_texts

TEXTS_STRATEGY = st.lists(st.text("aAb \n\x0b\x00\x1c.é 𝔸", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_reference_tokenizers(strings):
    tokenizers = {
        WHITESPACE_TABLE: spaced_words,
        ALPHANUMERIC_LOWER_TABLE: lambda text: re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)
        ),
    }
    for translation_table, tokenize in tokenizers.items():
        words, expected = make_texts(strings).words(translation_table), [
            word for text in strings for word in tokenize(text)
        ]
        assert [
            bytes(words.data[start : start + length]).decode()
            for start, length in zip(words.starts, words.lengths)
        ] == expected
        assert words.counts.tolist() == [len(tokenize(text)) for text in strings]
        assert (
            len(set(zip(expected, words.hashes)))
            == len(set(expected))
            == len(set(words.hashes))
        )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    strings = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 999 + "b",
        "a" * 1000,
        "a",
        "a\x00",
    ]
    assert len(set(make_texts(strings).words(WHITESPACE_TABLE).hashes)) == len(strings)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_batches_contain_every_text_unsplit():
    strings = ["a" * 700_000, None, "b" * 3_000_000, "", "c" * 700_000, "d"]
    batches = list(iter_text_batches(pa.array(strings)))
    assert len(batches) > 1
    assert [text for _, texts in batches for text in texts.strings.to_pylist()] == [
        text or "" for text in strings
    ]
    assert [text for row_slice, _ in batches for text in strings[row_slice]] == strings


def test_finds_only_keys_shared_by_multiple_owners(spark):
    def emit_owner_keys(batch):
        owners = batch["id"].to_numpy()
        for keys in (
            owners + 1000,
            owners + 1000,
            np.where(owners % 3 == 0, -1, owners + 1000),
            owners % 150,
        ):
            yield owners, keys

    actual = {
        row.owner: row["keys"]
        for row in find_shared_keys(
            spark.range(0, 200, 1, 5), emit_owner_keys, 800
        ).collect()
    }
    expected = {n: {-1} if n % 3 == 0 else set() for n in range(200)}
    for owner in (*range(50), *range(150, 200)):
        expected[owner].add(owner % 150)
    assert actual == {owner: sorted(keys) for owner, keys in expected.items() if keys}
