"""Test Kneser-Ney models against a reference formula, and language identification on synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from homeworth.llm.kneser_ney import (
    DISCOUNT,
    UNIFORM_PROBABILITY,
    cross_entropies,
    conditional_probabilities,
)
from homeworth.llm.language_id import LanguageIdentifier
from homeworth.sources.tables import create_small_table
from tests.llm.support import make_documents_df, make_texts, with_edge_case_rows
from tests.support import assert_tables_equal

SYLLABLES = {
    "aa": "ka lo mi ne tu sa",
    "bb": "ak ol im en ut as",
    "cc": "жи ло ра ни ту ше",
    "unknown": "wy xe qo zu vi",
}


def generate_language_text(language, seed, num_words=40):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def fit(spark, samples, **options):
    return LanguageIdentifier.fit(
        make_documents_df(
            spark, [(None, *sample) for sample in samples], "lang string"
        ),
        **options,
    )


def test_cross_entropy_matches_reference_formula(spark):
    def trigrams(text):
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else UNIFORM_PROBABILITY
        )
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return lower_order_prob
        return (
            max(counts[len(ngram)][ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    counts = {3: Counter(trigrams("abracadabra cab") + trigrams("é bad cab"))}
    for length in (2, 1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    model = fit(
        spark, [("Abracadabra,  cab!", "x"), ("É bad\ncab", "x")], order=3
    ).models["x"]
    entropies, char_counts = cross_entropies(
        [model], make_texts(["", "1. A cab's zebra"]), 3
    )
    assert char_counts.tolist() == [0, 14]
    assert entropies[1, 0] == pytest.approx(
        np.mean([-math.log2(probability(ngram)) for ngram in trigrams("a cab s zebra")])
    )


def test_probabilities_sum_to_one_for_in_memory_and_distributed_models(spark):
    samples = [(generate_language_text("aa", 0, 300), "aa")]
    local_model = fit(spark, samples, order=3).models["aa"]
    distributed_models = fit(spark, samples, order=3, max_grams=70).models
    assert distributed_models.shares.count() == len(local_model.shares.keys) > 70
    contexts = ("ka", " l", "??")
    seen_chars = set(samples[0][0])
    ngrams_df = create_small_table(
        spark,
        [(context + char,) for context in contexts for char in [*seen_chars, "?"]],
        "gram string",
    )
    probabilities = {
        ngram: 2 ** -costs[0]
        for ngram, costs in distributed_models.costs(ngrams_df).collect()
    }
    for context in contexts:
        ngrams = np.array(
            [
                [*map(ord, context), code_point]
                for code_point in range(round(1 / UNIFORM_PROBABILITY))
            ],
            np.uint64,
        )
        assert conditional_probabilities([local_model], ngrams).sum() == pytest.approx(
            1
        )
        unseen_mass = (1 / UNIFORM_PROBABILITY - len(seen_chars)) * probabilities[
            f"{context}?"
        ]
        assert sum(
            probabilities[context + char] for char in seen_chars
        ) + unseen_mass == pytest.approx(1)


def test_models_too_large_to_broadcast_give_same_scores(spark, either_route):
    samples = [
        (generate_language_text(language, seed), language)
        for language in ("aa", "bb", "cc")
        for seed in range(200)
    ]
    samples += [("中文的字 𠀀𠀁𠀂 很多", "dd")]
    broadcast_identifier = fit(spark, samples)
    distributed_identifier = fit(spark, samples, max_grams=70)
    assert (
        broadcast_identifier.limits
        and distributed_identifier.limits == pytest.approx(broadcast_identifier.limits)
    )

    texts = [
        generate_language_text(language, -seed)
        for language in SYLLABLES
        for seed in range(1, 9)
    ]
    docs_df = make_documents_df(
        spark, with_edge_case_rows([*texts, "𠀀𠀁𠀂 的字", "ka", "12 + 3"])
    )
    actual_df = distributed_identifier.identify(docs_df)
    expected_df = broadcast_identifier.identify(docs_df)
    assert actual_df.columns == expected_df.columns
    compared_columns = [
        "doc_id",
        "text",
        "language",
        "best_language",
        "bits_per_char",
        "confidence",
    ]
    assert_tables_equal(
        actual_df.select(compared_columns), expected_df.select(compared_columns)
    )


def test_identifies_known_languages_and_rejects_unknown(spark):
    known_languages = ("aa", "bb", "cc")
    samples = [
        (generate_language_text(language, seed), language)
        for language in known_languages
        for seed in range(400)
    ]
    identifier = fit(
        spark, [*samples, (None, "dd"), ("123", "ee"), ("stray words", None)]
    )
    assert list(identifier.models) == sorted(identifier.limits) == list(known_languages)

    rows = [
        (seed, generate_language_text(language, -seed), language)
        for language in SYLLABLES
        for seed in range(1, 60)
    ]
    rows += [(None, text, "none") for text in (None, "", "12 + 3", "12 + 3")]
    rows += [
        (
            0,
            f"{generate_language_text('aa', 0, 2000)} {generate_language_text('cc', 0, 200_000).upper()}",
            "long",
        )
    ]
    result_pdf = identifier.identify(
        make_documents_df(spark, rows, "truth string")
    ).toPandas()
    known_pdf = result_pdf[result_pdf.truth.isin(known_languages)]
    assert (
        known_pdf.best_language == known_pdf.truth
    ).all() and known_pdf.confidence.min() > 0.99
    assert (known_pdf.language == known_pdf.truth).mean() > 0.9
    assert set(result_pdf.language[result_pdf.truth == "unknown"]) == {"und"}
    assert (
        result_pdf[result_pdf.truth == "none"][
            ["best_language", "confidence"]
        ].values.tolist()
        == [["und", 0]] * 4
    )
    assert result_pdf.best_language[result_pdf.truth == "long"].tolist() == ["cc"]


@pytest.mark.parametrize(
    ("samples", "expected"),
    [([], ("und", 0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, samples, expected):
    identified_df = fit(spark, samples).identify(
        make_documents_df(spark, [(1, "same")])
    )
    assert tuple(identified_df.select("language", "confidence").first()) == expected
