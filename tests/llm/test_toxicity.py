"""Test the network's gradients against finite differences, and held-out accuracy on synthetic insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from homeworth.llm.recurrent import RecurrentNetwork
from homeworth.llm.text import ALPHANUMERIC_LOWER_TABLE
from homeworth.llm.toxicity import fit_toxicity, score_toxicity
from homeworth.llm.toxicity_model import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    ToxicityModel,
    _HashedFeatures,
)
from homeworth.sources.tables import create_small_table
from tests.llm.support import (
    make_documents_df,
    generate_text,
    make_texts,
    with_edge_case_rows,
)

VOCABULARY = generate_text("vocabulary", 400).split()
# Synthetic insults share a stem, so variants with unseen suffixes can only be detected by character-level features.
TOXIC_STEM = "zorblax"


def remark(seed, insults=0, words=70, endings=("", "er", "ing", "ish")):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=words)
    for i in rng.sample(range(words), insults):
        tokens[i] = TOXIC_STEM + rng.choice(endings)
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = RecurrentNetwork(
        *[
            weights.astype(float)
            for weights in RecurrentNetwork.random(3, 4, rng).weights
        ]
    )
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 2, 4]
    batch = (inputs, mask, np.array([0, 0, 2]), np.array([1, 0, 0]))
    _, d_weights, d_inputs = network.gradients(*batch)
    for array, gradient in zip([*network.weights, inputs], [*d_weights, d_inputs]):
        perturbation = 1e-6 * rng.normal(size=array.shape)
        array += perturbation
        loss_plus = network.gradients(*batch)[0]
        array -= 2 * perturbation
        loss_minus = network.gradients(*batch)[0]
        array += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_detects_unseen_insult_variants_at_any_position(spark):
    train_rows = with_edge_case_rows([remark(i, 3 * (i % 4 == 0)) for i in range(400)])
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(408)] + [
        (0, 1),
        (4, 0),
        (5, None),
        (None, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, train_rows), make_labels_df(spark, labels)
    )

    rows = [
        (
            n,
            remark(-n, 2 * (n % 2), endings=("ly", "ian")),
            "toxic" if n % 2 else "clean",
        )
        for n in range(1, 100)
    ]
    rows += [(None, text, "wordless") for text in (None, "", "...", "...")]
    rows += [(200, f"{remark(-200, words=1000)} {remark(0, 8, 8)}", "toxic")]
    rows += [(201, remark(-201, words=60_000), "clean")]
    scored_df = score_toxicity(
        make_documents_df(spark, rows, "truth string"), model
    ).select("doc_id", "truth", "toxicity.*")
    scored_pdf = scored_df.toPandas()
    scores = scored_pdf.groupby("truth").score
    assert (
        1
        >= scores.max()["toxic"]
        >= scores.min()["toxic"]
        > 0.5
        > scores.max()["clean"]
    )
    assert scores.get_group("wordless").tolist() == [0] * 4
    assert scored_pdf.focus_word[scored_pdf.doc_id == 200].item() >= 995


def test_toxic_sentence_is_not_diluted_by_long_clean_text():
    labels = (np.arange(400) % 4 == 0).astype(int)
    train_texts = pa.array(
        [remark(i, 3 * label) for i, label in enumerate(labels.tolist())]
    )
    model = ToxicityModel.train(train_texts, labels, odds=1 / 3, updates=200, seed=0)

    passage = f"{remark(-1, words=34)} {remark(-2, 2, 12)} {remark(-3, words=34)}"
    num_clean_words = 4000 * STRIDE_WORDS
    clean_text = remark(-4, words=num_clean_words)
    passage_only, combined, clean_only = model.score(
        make_texts([passage, f"{clean_text} {passage} {clean_text}", clean_text])
    ).to_pylist()
    assert combined["score"] == pytest.approx(passage_only["score"])
    assert combined["score"] > 0.5 > clean_only["score"]
    assert combined["focus_word"] == num_clean_words + passage_only["focus_word"]


def reference_toxicity_score(model, text):
    """Return the maximum window score, running the bidirectional GRU one word and one direction at a time."""
    network, scores = model.network, []
    inputs = [
        model._embed(
            _HashedFeatures.of(make_texts([word]).words(ALPHANUMERIC_LOWER_TABLE))
        )[0]
        for word in text.split()
    ]
    for start in range(
        0, max(len(inputs) - WINDOW_WORDS, 0) + STRIDE_WORDS, STRIDE_WORDS
    ):
        window = [embedding for embedding, _ in inputs[start : start + WINDOW_WORDS]]
        padded = window + [inputs[0][1]] * (WINDOW_WORDS - len(window))
        outputs = np.zeros((WINDOW_WORDS, 2))
        for direction, positions in enumerate(
            [range(WINDOW_WORDS), reversed(range(WINDOW_WORDS))]
        ):
            state = np.zeros(network.heads.shape[1])
            for position in positions:
                input_proj = padded[position] @ network.from_input[direction]
                state_proj = state @ network.from_state[direction]
                reset_gate, update_gate = 1 / (
                    1 + np.exp(-input_proj[:2] - state_proj[:2])
                )
                state = update_gate * state + (1 - update_gate) * np.tanh(
                    input_proj[2] + reset_gate * state_proj[2]
                )
                outputs[position] += state @ network.heads[direction]
        attention, logits = outputs[: len(window)].T
        scores.append(
            1
            / (
                1
                + np.exp(
                    -np.average(logits, weights=np.exp(attention)) - network.bias[0]
                )
            )
        )
    return max(scores)


def test_scores_match_sequential_reference():
    labels = np.arange(40) % 2
    model = ToxicityModel.train(
        pa.array([remark(n, 3 * (n % 2)) for n in range(40)]),
        labels,
        1.0,
        updates=5,
        seed=0,
    )
    texts = [
        remark(-num_words, num_words % 2, num_words)
        for num_words in (1, 31, 32, 33, 56, 57, 300)
    ]
    scores = model.score(make_texts(texts)).field("score").to_pylist()
    assert scores == pytest.approx(
        [reference_toxicity_score(model, text) for text in texts], rel=1e-5
    )


def test_trains_on_very_long_texts_and_embeds_every_repeated_feature(spark):
    rare_text = generate_text("rare", 20_000)
    toxic_texts = [f"{'.' * 300_000} {remark(i, 6)}" for i in range(20)]
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*toxic_texts, rare_text, f"{rare_text} again", *map(remark, range(22, 80))]
        ),
    )
    model = fit_toxicity(
        docs_df,
        make_labels_df(spark, [(doc_id, int(doc_id < 20)) for doc_id in range(80)]),
        updates=60,
    )
    toxic_score, clean_score = (
        model.score(make_texts([remark(-1, 6), remark(-2)])).field("score").to_pylist()
    )
    assert toxic_score > 0.5 > clean_score
    assert model.rows[
        _HashedFeatures.of(
            make_texts([rare_text]).words(ALPHANUMERIC_LOWER_TABLE)
        ).slots
    ].all()
    assert len(model.embeddings) > 100_000


def test_single_class_labels_fall_back_to_smoothed_prior(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, remark(doc_id)) for doc_id in range(9)]
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(doc_id, 0) for doc_id in range(9)])
    )
    assert [
        row.toxicity.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([0.5 / 10.5] * 9)
