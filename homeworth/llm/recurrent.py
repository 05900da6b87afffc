"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The network processes windows of input vectors. At each time step, the hidden states of both directions are projected
to an attention score and a value. A window's logit is the mean of its values, weighted by the softmax of their
attention scores. Window logits are max-pooled per document, so no amount of other text can dilute a high-scoring
passage.

Axes are named s (step), d (direction), g (gate: reset, update, candidate), w (window), i (input) and h (hidden).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class RecurrentStep(NamedTuple):
    """The hidden ``state`` after one time step, plus the activations cached for backpropagation."""

    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class RecurrentNetwork:
    """GRU parameters: input weights (d, g, i, h), recurrent weights (d, g, h, h) and attention/value heads (d, h, 2)."""

    from_input: np.ndarray
    from_state: np.ndarray
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> RecurrentNetwork:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        matrices = (
            init_weights(2, 3, input_size, hidden_size),
            init_weights(2, 3, hidden_size, hidden_size),
            init_weights(2, hidden_size, 2),
        )
        return cls(*matrices, np.zeros(1, np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.from_input, self.from_state, self.heads, self.bias]

    def steps(self, inputs: np.ndarray) -> Iterator[RecurrentStep]:
        """Run the GRU over ``inputs`` (s, w, i) in both directions at once, yielding each time step."""
        state = np.zeros((2, inputs.shape[1], self.heads.shape[1]), inputs.dtype)
        for step_inputs in _stack_directions(inputs):
            input_proj = step_inputs[:, None] @ self.from_input
            hidden_proj = state[:, None] @ self.from_state
            gates = sigmoid(input_proj[:, :2] + hidden_proj[:, :2])
            candidate = np.tanh(input_proj[:, 2] + gates[:, 0] * hidden_proj[:, 2])
            step = RecurrentStep(
                state,
                gates,
                hidden_proj[:, 2],
                candidate,
                candidate + gates[:, 1] * (state - candidate),
            )
            state = step.state
            yield step

    def attend(
        self, steps: Iterator[RecurrentStep] | list[RecurrentStep], mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unnormalized attention weights and values (s, w). Positions where ``mask`` is false get zero weight."""
        attention, values = np.moveaxis(
            _sum_directions(np.array([step.state @ self.heads for step in steps])),
            -1,
            0,
        )
        return np.exp(attention, dtype=np.float64) * mask, values

    def window_logits(self, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Apply attention pooling to ``values`` (s, w), returning one logit per window."""
        return (weights * values).sum(axis=0) / weights.sum(axis=0) + self.bias

    def logits(
        self, window_logits: np.ndarray, doc_indices: np.ndarray, num_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's max logit and the argmax window indices. Documents without windows get the bias."""
        order = np.lexsort((-window_logits, doc_indices))
        top_windows = order[np.diff(doc_indices[order], prepend=-1) > 0]
        logits = np.full(num_docs, self.bias, np.float64)
        logits[doc_indices[top_windows]] = window_logits[top_windows]
        return logits, top_windows

    def gradients(
        self,
        inputs: np.ndarray,
        mask: np.ndarray,
        doc_indices: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[float, list[np.ndarray], np.ndarray]:
        """Return the mean log loss over documents and its gradients with respect to ``weights`` and ``inputs``."""
        steps = list(self.steps(inputs))
        weights, values = self.attend(steps, mask)
        logits, top_windows = self.logits(
            self.window_logits(weights, values), doc_indices, len(labels)
        )
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_values = np.zeros_like(weights)
        d_values[:, top_windows] = (
            d_logits[doc_indices[top_windows]]
            * weights[:, top_windows]
            / weights[:, top_windows].sum(axis=0)
        )
        d_attention = d_values * (values + self.bias - logits[doc_indices])
        d_outputs = _stack_directions(
            np.stack([d_attention, d_values], axis=-1).astype(inputs.dtype)
        )

        d_from_input, d_from_state, d_heads, _ = map(np.zeros_like, self.weights)
        d_state, d_inputs = 0.0, []
        for step, step_inputs, d_output in zip(
            steps[::-1], _stack_directions(inputs)[::-1], d_outputs[::-1]
        ):
            reset, update = step.gates[:, 0], step.gates[:, 1]
            d_heads += step.state.mT @ d_output
            d_state = d_state + d_output @ self.heads.mT
            d_candidate = d_state * (1 - update) * (1 - step.candidate**2)
            d_reset = d_candidate * step.recalled * reset * (1 - reset)
            d_update = (
                d_state * (step.previous - step.candidate) * update * (1 - update)
            )
            d_input_proj = np.stack([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)
            d_from_input += step_inputs[:, None].mT @ d_input_proj
            d_from_state += step.previous[:, None].mT @ d_hidden_proj
            d_inputs.append((d_input_proj @ self.from_input.mT).sum(axis=1))
            d_state = d_state * update + (d_hidden_proj @ self.from_state.mT).sum(
                axis=1
            )

        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        d_weights = [d_from_input, d_from_state, d_heads, d_logits.sum(keepdims=True)]
        return loss, d_weights, _sum_directions(np.array(d_inputs[::-1]))


class Adam:
    """Adam optimizer (Kingma and Ba 2015). Updates weights in place."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self._weights, self._updates = weights, 0
        self._means, self._squares = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )

    def update(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._updates += 1
        learning_rate *= (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        for param, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _stack_directions(values: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse along a new direction axis: (s, ...) to (s, d, ...)."""
    return np.stack([values, values[::-1]], axis=1)


def _sum_directions(values: np.ndarray) -> np.ndarray:
    """Align both directions by position and sum them: (s, d, ...) to (s, ...)."""
    return values[:, 0] + values[::-1, 1]
