"""A bidirectional GRU that predicts class probabilities for every byte of a text.

Both directions are computed together in the same arrays. Axes are named G for the three gates
(update, reset, candidate), D for the two directions, T for time, B for the batch, H for the hidden
state and C for the classes. The activation is softsign, x / (1 + |x|), as it is far cheaper than tanh.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ratingscope.llm.arrays import lengths_to_offsets, concat_ranges

# The hidden state is reset for each window, so a single long text can fill a whole batch.
WINDOW_SIZE = 96
# Padding token for short windows. Its input weights stay zero, so it leaves the initial state unchanged.
PAD = 256

_VOCAB_SIZE = PAD + 1
_TRAINING_BATCH_SIZE = 48
_INFERENCE_BATCH_SIZE = 768
_LEARNING_RATE = 0.08


class ByteGru(NamedTuple):
    """The weights of the network, or their gradients."""

    inputs: np.ndarray  # (G, D * vocabulary size, H)
    recurrent: np.ndarray  # (G, D, H, H)
    output: np.ndarray  # (D, C, H)

    @classmethod
    def random(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Create a network with randomly initialised weights."""
        inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
        # Give the update gates a negative bias to retain long-range context early in training.
        inputs[0] -= 1.5
        inputs[:, PAD::_VOCAB_SIZE] = 0
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        output = rng.normal(0, 0.1, (2, num_classes, hidden_size))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, output))
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities (T, C, B) at every position of `windows` (T, B)."""
        states = (state for state, _, _ in self._steps(_bidirectional_indices(windows)))
        return _softmax(np.stack([self.output @ state.mT for state in states]))

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean-pool per-byte probabilities for each text in a byte buffer, returning (texts, C)."""
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_SIZE)
        text_indices = np.repeat(np.arange(len(lengths)), window_counts)
        starts = offsets[text_indices] + WINDOW_SIZE * concat_ranges(0, window_counts)
        prob_sums = np.zeros((len(lengths), self.output.shape[1]))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            masked_probs = self.label(windows) * (windows != PAD)[:, None]
            np.add.at(prob_sums, text_indices[batch], masked_probs.sum(axis=0).T)
        return prob_sums / np.maximum(lengths, 1)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        states, gates, recurrent_terms = map(np.stack, zip(*self._steps(input_ids)))
        prev_states = np.concatenate((np.zeros_like(states[:1]), states[:-1]))

        grad_logits = _softmax(self.output @ states.mT)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= (windows != PAD)[:, None] / np.count_nonzero(windows != PAD)
        grad_logits = np.stack((grad_logits, grad_logits[::-1]), axis=1)
        grad_states = grad_logits.mT @ self.output

        # Partial derivatives of the state with respect to each gate's input and recurrent term.
        update, reset, candidate = gates.swapaxes(0, 1)
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_update = (candidate - prev_states) * 2 * np.minimum(update, 1 - update) ** 2
        d_reset = d_candidate * recurrent_terms * 2 * np.minimum(reset, 1 - reset) ** 2
        d_input = np.stack((d_update, d_reset, d_candidate))
        d_recurrent = np.stack((d_update, d_reset, d_candidate * reset), axis=1)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.mT)
        for t in range(len(windows) - 1, 0, -1):
            grad_via_gates = (
                grad_states[t] * d_recurrent[t] @ recurrent_transposed
            ).sum(axis=0)
            grad_states[t - 1] += grad_states[t] * (1 - update[t]) + grad_via_gates

        hidden_size = states.shape[-1]
        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_inputs = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in d_input * grad_states
            ]
        ).reshape(self.inputs.shape)
        grad_inputs[:, PAD::_VOCAB_SIZE] = 0
        grad_recurrent = (
            prev_states.mT[:, None] @ (grad_states[:, None] * d_recurrent)
        ).sum(axis=0)
        return ByteGru(grad_inputs, grad_recurrent, (grad_logits @ states).sum(axis=0))

    def _steps(
        self, input_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's state (D, B, H), gates (G, D, B, H) and pre-reset recurrent term."""
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            recurrent_terms = state @ self.recurrent
            update_reset, candidate = gates[:2], gates[2]
            update_reset += recurrent_terms[:2]
            _apply_activation(update_reset)
            update_reset += 1
            update_reset *= 0.5
            candidate += update_reset[1] * recurrent_terms[2]
            _apply_activation(candidate)
            delta = candidate - state
            delta *= update_reset[0]
            state = np.add(state, delta, out=delta)
            yield state, gates, recurrent_terms[2]


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    seed: int,
) -> ByteGru:
    """Train with Adam on random windows of non-empty `texts`, oversampling rare classes."""
    rng = np.random.default_rng(seed)
    network = ByteGru.random(labels.max() + 1, hidden_size, rng)
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    sample_weights = np.bincount(labels)[labels] ** -0.5
    max_starts = np.maximum(np.diff(offsets) - WINDOW_SIZE, 0)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, num_steps + 1):
        batch_indices = rng.choice(
            len(texts), _TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        starts = offsets[batch_indices] + rng.integers(max_starts[batch_indices] + 1)
        # Truncate about half of the windows so the network generalises to short texts.
        ends = np.minimum(
            offsets[batch_indices + 1],
            starts + rng.integers(4, 2 * WINDOW_SIZE, len(batch_indices)),
        )
        gradients = network.gradients(
            extract_windows(data, starts, ends), labels[batch_indices]
        )
        clip_divisor = max(
            1.0, sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / num_steps))
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(gradient / clip_divisor) - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            weights -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return network


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract windows (T, B) from `data` at `starts`, padding positions at or beyond `ends`."""
    positions = starts + np.arange(WINDOW_SIZE)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.intp(PAD))


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return input weight row indices (T, D, B) for the forward and backward directions."""
    return np.stack((windows, windows[::-1] + _VOCAB_SIZE), axis=1)


def _apply_activation(values: np.ndarray) -> None:
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Sum the scores (T, D, C, B) of both directions and return probabilities (T, C, B)."""
    logits = scores[:, 0] + scores[::-1, 1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
