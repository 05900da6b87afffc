"""Test the byte-level PPM and word unigram models against sequential reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from homeworth.llm import events
from homeworth.llm.events import score_texts
from homeworth.llm.partial_matching import PartialMatchModel
from homeworth.llm.word_model import WordModel
from homeworth.sources.tables import create_small_table
from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    generate_text,
    spaced_words,
    with_edge_case_rows,
)
from tests.support import force_large_table_mode

END = b"\xff"


class ReferencePPMModel:
    """Sequential prediction by partial matching (PPM) with update exclusion. Counts are frozen after training."""

    def __init__(self, texts, order, escape):
        self.order = order
        self.escape = escape
        self.seen = defaultdict(Counter)
        self.chance = cache(self.chance)
        for text in texts:
            for ngram in self.grams(text):
                for start in range(order + 1):
                    counts = self.seen[ngram[start:-1]]
                    counts[ngram[-1]] += 1
                    if counts[ngram[-1]] > 1:
                        break

    def grams(self, text):
        padded = END * self.order + (text or "").encode() + END
        return [padded[i : i + self.order + 1] for i in range(len(padded) - self.order)]

    def chance(self, ngram):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            candidates = {
                byte: n
                for byte, n in self.seen.get(ngram[start:-1], {}).items()
                if byte not in excluded
            }
            if candidates:
                weights = {
                    byte: n - 0.5 * (self.escape == "D")
                    for byte, n in candidates.items()
                }
                weights[None] = {
                    "A": 1,
                    "C": len(candidates),
                    "D": len(candidates) / 2,
                }[self.escape]
                if ngram[-1] in candidates:
                    return escape_prob * weights[ngram[-1]] / sum(weights.values())
                escape_prob *= weights[None] / sum(weights.values())
                excluded |= set(candidates)
        return escape_prob / (256 - len(excluded))

    def log10_p(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def reference_unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*spaced_words(lower_ascii(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
        )
        for freqs in counts_per_text
    ]


TRAIN_ROWS = with_edge_case_rows(
    [*(generate_text(n, 60) for n in range(12)), "abracadabra", "ABRA cadabra ÉÉ"]
)
UNSEEN_ROWS = [
    (90, generate_text("unseen", 80)),
    (91, "abracadabrz ☃ Qq"),
    (92, "unheard of " * 500),
    (92, "unheard of " * 500),
]


def assert_scores_are_exact(spark, train_rows, rows, order, escape, **options):
    train_df = make_documents_df(spark, train_rows)
    models = {
        "size": PartialMatchModel.fit(train_df, order, escape),
        "by_word": WordModel.fit(train_df),
    }
    scored = score_texts(
        make_documents_df(spark, rows),
        ["doc_id", "text", "serial", "size", "a.b"],
        **options,
        **models,
    )
    assert scored.columns == ["doc_id", "text", "serial", "a.b", "size", "by_word"]
    scored, train_texts = scored.collect(), [text for _, text in train_rows]
    assert Counter(row[:2] for row in scored) == Counter(rows)
    reference_model = ReferencePPMModel(train_texts, order, escape)
    for row, expected_word_score in zip(
        scored, reference_unigram_scores(train_texts, [row.text for row in scored])
    ):
        ngrams = reference_model.grams(row.text)
        num_seen = sum(
            ngram[-1] in reference_model.seen.get(ngram[:-1], ()) for ngram in ngrams
        )
        assert tuple(row.size) == pytest.approx(
            (len(ngrams), num_seen, reference_model.log10_p(row.text)), rel=1e-9
        )
        assert tuple(row.by_word) == pytest.approx(expected_word_score, rel=1e-9)


@pytest.mark.parametrize(
    ("order", "escape", "common_events"),
    [(5, "D", 1_000_000), (6, "A", 0), (0, "C", 5)],
)
def test_scores_match_sequential_reference(spark, order, escape, common_events):
    assert_scores_are_exact(
        spark,
        TRAIN_ROWS,
        [*TRAIN_ROWS, *UNSEEN_ROWS],
        order,
        escape,
        common_events=common_events,
    )


def test_long_text_scores_match_reference_when_trie_is_too_large_to_broadcast(spark):
    with force_large_table_mode(spark, task_rows=2000):
        rows = [*TRAIN_ROWS, *UNSEEN_ROWS, (99, generate_text("long", 200_000))]
        assert_scores_are_exact(spark, TRAIN_ROWS, rows, 2, "C", common_events=3000)


def test_untrained_model_is_uniform_over_bytes(spark):
    assert_scores_are_exact(spark, [], [(1, "four"), (2, None)], 3, "D")
    assert ReferencePPMModel([], 3, "D").log10_p("four") == pytest.approx(
        -5 * math.log10(256)
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    model = PartialMatchModel.fit(make_documents_df(spark, TRAIN_ROWS), order=3)
    contexts = [b"abr", b"zra", b"\x01\x02\x03", END * 3, b"a a"]
    ngram_rows = [
        (i, int.from_bytes([*context, byte], "little"))
        for i, context in enumerate(contexts)
        for byte in range(256)
    ]
    scored_pdf = model.price(
        create_small_table(spark, ngram_rows, "number long, key long")
    ).toPandas()
    assert (10**scored_pdf.log10_p).groupby(
        scored_pdf.number
    ).sum().tolist() == pytest.approx([1] * len(contexts))


def test_event_counts_are_complete_when_in_memory_key_limit_is_exceeded(monkeypatch):
    def extract_length_keys(texts):
        return np.array([len(text) for text in texts.strings.to_pylist()]), None

    monkeypatch.setattr(events, "_KEYS_IN_MEMORY", 40)
    rng, total_counts = random.Random(0), Counter()
    batches = [
        ["x" * rng.randrange(size) for _ in range(30)]
        for size in (10, 10, 15, 15, 15, 90, 90, 10)
    ]
    for partial_counts in events._count_partition_events(
        extract_length_keys, (pa.record_batch({"text": texts}) for texts in batches)
    ):
        total_counts.update(dict(zip(*partial_counts.to_pydict().values())))
    assert total_counts == Counter(len(text) for texts in batches for text in texts)


@pytest.mark.parametrize("options", [{"order": 7}, {"order": -1}, {"escape": "Z"}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        PartialMatchModel.fit(make_documents_df(spark, []), **options)
