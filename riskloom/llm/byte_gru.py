"""A bidirectional GRU that labels every byte in a window of text.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014) for the cell, and Kocmi and
Bojar, "LanideNN: Multilingual Language Identification on Character Window" (2017) for its application.

Inputs are token IDs with shape (position, window). Each time step is vectorized across windows and both directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. Its input weights stay zero, so the reverse direction's
# hidden state is still zero when it reaches the text.
PADDING_ID = 256
VOCAB_SIZE = 257

_RESET, _UPDATE, _CANDIDATE = range(3)
_ADAM_BETAS = 0.9, 0.99


class _StepActivations(NamedTuple):
    """Activations for one time step, indexed by (direction, window, unit).

    ``recalled`` is the previous hidden state's contribution to the candidate, before the reset gate is applied.
    """

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class ByteGru(NamedTuple):
    """Model weights, or gradients of the same shape.

    ``inputs`` is indexed by (gate, token in either direction, unit), ``recurrent`` by (gate, direction, unit, unit),
    ``readout`` by (direction, label, unit) and ``bias`` by label.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(0, 0.2, (3, 2 * VOCAB_SIZE, hidden_size))
        inputs[_UPDATE] += np.linspace(
            -0.5, 2, hidden_size
        )  # Spread memory timescales from one step to a text line.
        inputs[:, PADDING_ID::VOCAB_SIZE] = 0
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        readout = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, readout, np.zeros((num_labels, 1)))
            )
        )

    def probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window); zero at padded positions."""
        return self._label(token_ids, self._steps(token_ids))

    def gradient(self, token_ids: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute the gradient of the mean log loss over unpadded positions using backpropagation through time.

        Each window has a single label.
        """
        steps = list(self._steps(token_ids))
        d_logits = self._label(token_ids, steps)
        d_logits[:, labels, np.arange(len(labels))] -= token_ids != PADDING_ID
        d_logits /= np.count_nonzero(token_ids != PADDING_ID)

        d_recurrent = np.zeros_like(self.recurrent)
        d_readout = np.zeros_like(self.readout)
        d_hidden = np.zeros_like(steps[0].before)
        gate_grads = []
        for step, d_step_logits in zip(
            steps[::-1], np.stack([d_logits[::-1], d_logits], axis=1)
        ):
            reset, update, candidate = step.gates
            d_readout += d_step_logits @ step.after
            d_hidden += d_step_logits.swapaxes(1, 2) @ self.readout
            d_candidate = d_hidden * (1 - update) * (1 - candidate * candidate)
            d_update = (
                d_hidden * (step.before - candidate) * (2 * update * (1 - update))
            )
            d_reset = d_candidate * step.recalled * (2 * reset * (1 - reset))
            gate_grads.append(np.stack([d_reset, d_update, d_candidate]))

            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += step.before.swapaxes(1, 2) @ d_hidden_proj
            d_hidden = d_hidden * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        d_inputs = self._sum_by_symbol(
            _to_bidirectional(token_ids), np.stack(gate_grads[::-1], axis=1)
        )
        return ByteGru(
            d_inputs, d_recurrent, d_readout, d_logits.sum(axis=(0, 2))[:, None]
        )

    def _steps(self, token_ids: np.ndarray) -> Iterator[_StepActivations]:
        hidden = np.zeros(
            (2, token_ids.shape[1], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_tokens in _to_bidirectional(token_ids):
            gates = self.inputs.take(step_tokens, axis=1)
            hidden_proj = hidden @ self.recurrent
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, the fastest form in NumPy.
            sigmoid_gates = gates[:_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5

            candidate = gates[_CANDIDATE]
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            next_hidden = hidden - candidate
            next_hidden *= gates[_UPDATE]
            next_hidden += candidate
            yield _StepActivations(hidden, gates, hidden_proj[_CANDIDATE], next_hidden)
            hidden = next_hidden

    def _label(
        self, token_ids: np.ndarray, steps: Iterable[_StepActivations]
    ) -> np.ndarray:
        direction_logits = np.array(
            [self.readout @ step.after.swapaxes(1, 2) for step in steps]
        )
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            exp_logits * ((token_ids != PADDING_ID) / exp_logits.sum(axis=1))[:, None]
        )

    def _sum_by_symbol(
        self, token_ids: np.ndarray, gate_grads: np.ndarray
    ) -> np.ndarray:
        hidden_size = self.inputs.shape[2]
        flat_indices = (
            token_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        sums = np.array(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in gate_grads
            ],
            self.inputs.dtype,
        )
        sums = sums.reshape(self.inputs.shape)
        sums[:, PADDING_ID::VOCAB_SIZE] = 0
        return sums


def _to_bidirectional(token_ids: np.ndarray) -> np.ndarray:
    return np.stack([token_ids, token_ids[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)


def train(
    model: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> ByteGru:
    """Run ``steps`` Adam updates (Kingma and Ba, 2015), decaying ``learning_rate`` linearly over the second half."""
    model = ByteGru(*map(np.copy, model))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in _ADAM_BETAS
    )
    beta1, beta2 = _ADAM_BETAS
    for step, (token_ids, labels) in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate * min(2 * (steps + 1 - step) / steps, 1) / (1 - beta1**step)
        )
        for weights, grad, m, v in zip(
            model, model.gradient(token_ids, labels), first_moments, second_moments
        ):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad * grad - v)
            weights -= step_size * m / (np.sqrt(v / (1 - beta2**step)) + 1e-6)
    return model
