"""Test spelling-variant matching and grouping against a brute-force pairwise comparison. All misspellings are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeworth.llm.automata import BLANK, Acceptor, find_accepted_pairs
from homeworth.llm.spelling import group_variants, find_near_pairs
from homeworth.sources.tables import create_small_table
from tests.llm.support import sort_rows


def are_spelling_neighbours(word, other):
    i = len(commonprefix([word, other]))
    suffix_pairs = (
        (word[i + 1 :], other[i + 1 :]),
        (word[i:], other[i + 1 :]),
        (word[i + 1 :], other[i:]),
    )
    return word != other and any(a == b for a, b in suffix_pairs)


def brute_force_corrections(counts):
    neighbours = {
        word: [other for other in counts if are_spelling_neighbours(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: correction
        for word, correction in top_neighbours.items()
        if counts[correction] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def build_acceptor(*groups):
    words = [
        (group_id, word) for group_id, group in enumerate(groups) for word in group
    ]
    width = max(len(word) for _, word in words)
    code_points = np.array(
        [[BLANK] * (width - len(word)) + list(map(ord, word)) for _, word in words]
    )
    return Acceptor.minimal(np.array([group_id for group_id, _ in words]), code_points)


def word_list_strategy(length):
    return st.sets(
        st.text("abc", min_size=length, max_size=length), min_size=1, max_size=40
    ).map(lambda words: sorted(f"{word}$" for word in words))


@settings(deadline=None)
@given(word_list_strategy(3), word_list_strategy(4))
def test_acceptor_has_one_state_per_suffix_set(short_words, long_words):
    suffix_sets = {
        frozenset(other[i:] for other in group if other[:i] == word[:i])
        for group in (short_words, long_words)
        for word in group
        for i in range(len(word) + 1)
    }
    assert len(build_acceptor(short_words, long_words)[0].heights) == len(suffix_sets)


@settings(deadline=None)
@given(word_list_strategy(3), word_list_strategy(4))
def test_composition_accepts_each_near_pair_once(short_words, long_words):
    acceptor, initial_states = build_acceptor(short_words, long_words)
    origins, ranks = find_accepted_pairs(
        acceptor, initial_states[[0, 0]], initial_states[[0, -1]]
    )
    actual = [
        (short_words[left_rank], (short_words, long_words)[origin][right_rank])
        for origin, (left_rank, right_rank) in zip(origins, ranks)
    ]
    assert sorted(actual) == sorted(
        (a, b)
        for a, b in combinations(short_words + long_words, 2)
        if a in short_words and are_spelling_neighbours(a, b)
    )


@pytest.mark.parametrize("partition_words", [10_000, 6])
def test_near_pairs_match_brute_force(spark, partition_words):
    rng = random.Random(0)
    words = {"".join(rng.choices("ab é𝔸\x00", k=rng.randint(0, 6))) for _ in range(900)}
    # A third of the words share a long prefix, and a few are much longer than the window width.
    words |= {
        "onecommonstart" + "".join(rng.choices("abc", k=rng.randint(4, 6)))
        for _ in range(400)
    }
    long_word = "".join(rng.choices("ab", k=200))
    words |= {
        long_word,
        long_word[1:],
        long_word[:-1],
        f"{long_word[:77]}c{long_word[78:]}",
        f"{long_word[:100]}c{long_word[100:]}",
        "z" * 100_000,
    }
    vocabulary_df = create_small_table(
        spark, [(word, 1) for word in words], "word string, n long"
    )
    actual = (
        find_near_pairs(vocabulary_df, partition_words)
        .select("word", "other")
        .collect()
    )
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    assert sort_rows(actual) == sort_rows(
        pair for pair in combinations(sorted_words, 2) if are_spelling_neighbours(*pair)
    )


def test_resolves_corrections_to_root_and_breaks_ties_lexicographically(
    spark, either_route
):
    counts = {"chain" + "s" * size: 2**size for size in range(12)}
    counts |= {
        "tiéd": 3,
        "tied": 6,
        "tiid": 6,
        "tiad": 5,
        "close": 10,
        "closer": 19,
        "alone": 1,
    }
    rows = [*counts.items(), ("alone", 4), (None, 9), ("clone", None), ("aloe", 0)]
    vocabulary_df = create_small_table(spark, rows, "word string, n int").selectExpr(
        "*", "1 AS root", "2 AS form", "3 AS width"
    )
    actual = group_variants(vocabulary_df).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_corrections(counts | {"alone": 5})
    )
    assert {("chain", "chain" + "s" * 11), ("tiéd", "tied"), ("close", "close")} <= {
        (r.word, r.root) for r in actual
    }
    with pytest.raises(ValueError, match="circle"):
        group_variants(vocabulary_df, ratio=1)
