"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from homeworth.llm import near_duplicates
from homeworth.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from homeworth.llm.sketches import SimilarityConfig
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    lower_ascii,
    generate_text,
    spaced_words,
    make_texts,
    with_edge_case_rows,
)


def brute_force_near_duplicates(rows):
    def build_shingles(text):
        words = spaced_words(lower_ascii(text))
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups[groups == groups[b]] = groups[a]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (
                rows[i][0]
                for i in np.flatnonzero(groups == group)
                if rows[i][0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, min_doc_id == doc_id


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_groups_match_brute_force(spark, either_route):
    original = generate_text("original", 160)
    long_text = generate_text("long", 30_000)
    chain_text = generate_text("chain", 400)
    boundary_text = generate_text("edge", 44)
    texts = [
        *[mutate_text(original, i % 7, i) for i in range(90)],
        *[
            " ".join(chain_text.split()[start : start + 100])
            for start in range(0, 300, 10)
        ],
        *[
            f"{generate_text(i, 8 + i)} {generate_text('footer', 70)}"
            for i in range(25)
        ],
        # Sharing 30 of 40 shingles exactly meets the Jaccard threshold; 29 of 40 falls below it.
        *[
            boundary_text,
            " ".join(boundary_text.split()[:34]),
            " ".join(boundary_text.split()[11:]),
        ],
        *[
            long_text,
            mutate_text(long_text, 700, 1),
            mutate_text(long_text, 2500, 2),
            "Two  Words",
            "two\nwords",
            "words two",
            "É",
            "é",
        ],
    ]
    rows = with_edge_case_rows(texts)
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), block_docs=8)
    actual = groups_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sort_rows(actual) == sort_rows(brute_force_near_duplicates(rows))


def test_groups_templated_pages_without_comparing_all_pairs(spark, monkeypatch):
    def spy_tiles(members_df):
        tiled_row_counts.append(members_df.count())
        return original_tiles(members_df)

    original_tiles = near_duplicates._tiles
    tiled_row_counts = []
    template = generate_text("template", 199)
    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    # The template has 195 shingles, so two pages match if they add at most 65 words in total; 24 + 41 is the boundary.
    pages = [f"{template} page{i} {generate_text(i, 39 + i % 30)}" for i in range(240)]
    near_copies = [mutate_text(page, 2, i) for i, page in enumerate(pages[5::20])]
    rows = with_edge_case_rows(
        [*pages, *near_copies, f"{template} shortest {generate_text('shortest', 23)}"]
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), block_docs=16, tiled_blocks=1
    )
    actual = groups_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sort_rows(actual) == sort_rows(brute_force_near_duplicates(rows))
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id in (31, 32)
    } == {31: 0, 32: 32}
    assert sum(tiled_row_counts) < len(pages) / 10


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text("copied", 120)
    docs_df = make_documents_df(
        spark,
        [
            (5, text),
            *[(3, mutate_text(text, 1, 0))] * 2,
            (None, text),
            (7, None),
            (8, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8]


def test_union_sketch_estimates_jaccard_similarity():
    config = SimilarityConfig()
    text = generate_text("estimated", 4000)
    shingle_sets = config.shingle_sets(
        make_texts(
            [text, mutate_text(text, 60, 0), mutate_text(text, 500, 1), "a b", "a b"]
        )
    )
    exact_jaccard = [
        [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in shingle_sets]
        for a in shingle_sets
    ]
    np.testing.assert_allclose(
        config.estimates([shingles[:128] for shingles in shingle_sets]),
        exact_jaccard,
        atol=0.1,
    )


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="large enough"):
        SimilarityConfig(sketch_size=8)
