"""Toxicity classifier: a recurrent network applied to overlapping sliding windows of a text.

Each word's input concatenates its word embedding with the sum of its character n-gram embeddings, so unseen variants
of a known word are recognised. Labels are document-level, although only a few words cause them. Embeddings are thus
initialised from each feature's association with the label, so even a few dozen toxic examples can train the network.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from homeworth.llm.recurrent import Adam, RecurrentNetwork, sigmoid
from homeworth.llm.text import (
    ALPHANUMERIC_LOWER_TABLE,
    TextBatch,
    WordBatch,
    to_struct_array,
    counts_to_offsets,
    distinct,
    enumerate_groups,
    leading_bytes,
    iter_text_batches,
    mark_run_starts,
    mix64,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 24

_NGRAM_BYTES = (4, 7)
_SLOT_BITS = 22
_EMBEDDING, _HIDDEN = 6, 12
_WINDOW_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 16
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.05
# A feature's initial weight ramps up from zero at this likelihood-ratio statistic to full at twice the value.
_SIGNIFICANCE_THRESHOLD = 10.0
# Document frequency at which a feature's learning rate is halved. Rare features would otherwise overfit.
_SHRINKAGE_DOC_COUNT = 20


@dataclass(frozen=True)
class _HashedFeatures:
    """Hash slots for each distinct word in a batch: the whole-word slot followed by its n-gram slots."""

    forms: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    bags: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> _HashedFeatures:
        unique_idx, word_ids = distinct(words.hashes)
        # Include the space on each side of a word so that n-grams capture word boundaries.
        data = np.concatenate([words.data[-1:], words.data])
        starts = words.starts[unique_idx]
        lengths = words.lengths[unique_idx] + 2
        counts = 1 + len(_NGRAM_BYTES) * np.maximum(lengths - min(_NGRAM_BYTES) + 1, 1)
        word_id, position = enumerate_groups(counts)
        offset, size_idx = np.divmod(np.maximum(position - 1, 0), len(_NGRAM_BYTES))
        ngram_bytes = np.minimum(
            np.take(_NGRAM_BYTES, size_idx), lengths[word_id] - offset
        )
        keys = leading_bytes(data, starts[word_id] + offset, ngram_bytes)
        keys[position == 0] = words.hashes[unique_idx]
        return cls(
            word_ids,
            counts,
            (mix64(keys) >> 64 - _SLOT_BITS).view(np.int64),
            2 * word_id + (position > 0),
        )


def _build_windows(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, the word positions (step, window), and a mask of non-padding positions."""
    extra_windows = -(-np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS)
    text_ids, window_idx = enumerate_groups((words.counts > 0) + extra_windows)
    positions = (
        words.bounds[text_ids]
        + window_idx * STRIDE_WORDS
        + np.arange(WINDOW_WORDS)[:, None]
    )
    mask = positions < words.bounds[text_ids + 1]
    return text_ids, positions * mask, mask


@dataclass(frozen=True)
class ToxicityModel:
    """``rows`` maps a hash slot to its row in ``embeddings``. Row 0 is for out-of-vocabulary features and stays 0."""

    rows: np.ndarray
    embeddings: np.ndarray
    network: RecurrentNetwork

    @classmethod
    def train(
        cls, strings: pa.Array, labels: np.ndarray, odds: float, updates: int, seed: int
    ) -> ToxicityModel:
        """Train on class-balanced mini-batches, then correct the bias to match the true prior ``odds``."""
        rng = np.random.default_rng(seed)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        slot_rows, embeddings, lr_scale = _build_vocabulary(strings, class_indices, rng)
        model = cls(
            slot_rows,
            embeddings,
            RecurrentNetwork.random(2 * _EMBEDDING + 1, _HIDDEN, rng),
        )
        if all(map(len, class_indices)):
            optimiser = Adam(model.network.weights)
            for step in range(updates):
                batch = np.concatenate(
                    [
                        rng.choice(indices, _TRAIN_BATCH_SIZE // 2)
                        for indices in class_indices
                    ]
                )
                unique, inverse = np.unique_inverse(batch)
                model._learn(
                    TextBatch(strings.take(unique)),
                    inverse,
                    labels[batch],
                    optimiser,
                    1 - step / updates,
                    lr_scale,
                )
        else:
            model.network.heads[:] = 0
        model.network.bias[:] += np.log(odds)
        return model

    def score(self, texts: TextBatch) -> pa.Array:
        """Return each text's top window ``score`` and ``focus_word``, the index of that window's most attended word."""
        words = texts.words(ALPHANUMERIC_LOWER_TABLE)
        features, (text_ids, positions, mask) = _HashedFeatures.of(
            words
        ), _build_windows(words)
        vectors = self._embed(features)[0]
        word_ids = np.where(mask, features.forms[positions], len(vectors) - 1)
        attention, window_logits = self._read(vectors, word_ids, mask)
        logits, top = self.network.logits(window_logits, text_ids, len(texts))

        focus = np.zeros(len(texts), np.int64)
        focus[text_ids[top]] = (
            positions[attention[:, top].argmax(axis=0), top]
            - words.bounds[text_ids[top]]
        )
        is_empty = words.counts == 0
        return to_struct_array(
            score=np.where(is_empty, 0, sigmoid(logits)),
            focus_word=pa.array(focus, mask=is_empty),
        )

    def _read(
        self, vectors: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass in batches and return the attention weights and logit of every window."""
        attention, step_logits = np.empty((2, *word_ids.shape))
        for start in range(0, word_ids.shape[1], _WINDOW_BATCH_SIZE):
            batch = np.s_[:, start : start + _WINDOW_BATCH_SIZE]
            steps = self.network.steps(vectors.take(word_ids[batch], axis=0))
            attention[batch], step_logits[batch] = self.network.attend(
                steps, mask[batch]
            )
        return attention, self.network.window_logits(attention, step_logits)

    def _embed(
        self, features: _HashedFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an input vector per distinct word (padding last), and the rows and bags of in-vocabulary features."""
        rows = self.rows[features.slots].astype(np.intp)
        rows, bags = rows[rows > 0], features.bags[rows > 0]
        sums = [
            np.bincount(bags, column[rows], 2 * len(features.counts) + 2)
            for column in self.embeddings.T
        ]
        vectors = np.tanh(np.column_stack(sums), dtype=np.float32).reshape(
            -1, 2 * _EMBEDDING
        )
        return np.pad(vectors, ((0, 0), (0, 1)), constant_values=1), rows, bags

    def _learn(
        self,
        texts: TextBatch,
        sample_idx: np.ndarray,
        labels: np.ndarray,
        optimiser: Adam,
        decay: float,
        lr_scale: np.ndarray,
    ) -> None:
        """Run one training step on the texts at ``sample_idx``. Only each text's top-scoring window has a gradient."""
        words = texts.words(ALPHANUMERIC_LOWER_TABLE)
        features, (text_ids, positions, mask) = _HashedFeatures.of(
            words
        ), _build_windows(words)
        vectors, rows, bags = self._embed(features)
        word_ids = np.where(mask, features.forms[positions], len(vectors) - 1)
        top = self.network.logits(
            self._read(vectors, word_ids, mask)[1], text_ids, len(texts)
        )[1][sample_idx]
        word_ids, mask = word_ids[:, top], mask[:, top]
        _, gradients, d_inputs = self.network.gradients(
            vectors[word_ids], mask, np.arange(len(sample_idx)), labels
        )
        optimiser.update(gradients, decay * _NETWORK_RATE)

        d_vectors = [
            np.bincount(word_ids.ravel(), grad.ravel(), len(vectors))
            for grad in np.moveaxis(d_inputs, -1, 0)
        ]
        d_sums = (np.column_stack(d_vectors) * (1 - vectors**2))[:, :-1].reshape(
            -1, _EMBEDDING
        )
        for column, d_column in zip(self.embeddings.T, d_sums.T):
            column -= (
                decay
                * _EMBEDDING_RATE
                * lr_scale
                * np.bincount(rows, d_column[bags], len(column))
            )


def _count_document_frequencies(strings: pa.Array) -> np.ndarray:
    """Count the texts in which each hash slot occurs."""
    counts = np.zeros(1 << _SLOT_BITS, np.int32)
    for _, texts in iter_text_batches(strings):
        words = texts.words(ALPHANUMERIC_LOWER_TABLE)
        features = _HashedFeatures.of(words)
        unique_idx = distinct(words.owners << 32 | features.forms)[0]
        group, position = enumerate_groups(features.counts[features.forms[unique_idx]])
        slots = features.slots[
            counts_to_offsets(features.counts)[features.forms[unique_idx]][group]
            + position
        ]
        pairs = np.sort(words.owners[unique_idx][group] << _SLOT_BITS | slots)
        np.add.at(counts, pairs[mark_run_starts(pairs)] & len(counts) - 1, np.int32(1))
    return counts


def _build_vocabulary(
    strings: pa.Array, class_indices: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return the row index, initial embedding and learning-rate scale of each feature found in more than one text."""
    clean_freq, toxic_freq = (
        _count_document_frequencies(strings.take(indices)) for indices in class_indices
    )
    # Under the null hypothesis, common features scale with each class's text count and rare ones with its total length.
    base_odds = max(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1),
        (toxic_freq.sum() + 1) / (clean_freq.sum() + 1),
    )
    slots = np.flatnonzero(clean_freq + toxic_freq > 1)
    clean = clean_freq[slots] + 0.5 / (1 + base_odds)
    toxic = toxic_freq[slots] + 0.5 * base_odds / (1 + base_odds)
    expected_clean = (clean + toxic) / (1 + base_odds)
    g_stat = 2 * (
        clean * np.log(clean / expected_clean)
        + toxic * np.log(toxic / expected_clean / base_odds)
    )
    evidence = np.maximum(np.log(toxic / clean / base_odds) - 1, 0) * np.clip(
        g_stat / _SIGNIFICANCE_THRESHOLD - 1, 0, 1
    )

    rows = np.zeros(len(clean_freq), np.uint32)
    rows[slots] = np.arange(1, len(slots) + 1)
    lr_scale = np.append(0, (clean + toxic) / (clean + toxic + _SHRINKAGE_DOC_COUNT))
    embeddings = rng.normal(0, 0.01, (len(slots) + 1, _EMBEDDING)) * lr_scale[:, None]
    embeddings[1:, 0] = 0.2 * evidence
    return rows, np.asfortranarray(embeddings), lr_scale
