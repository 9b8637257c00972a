"""A small bidirectional GRU that predicts class probabilities for each byte in a window.

Windows are stored as the columns of an integer array (time-major layout), so each time step
processes the same position across the whole batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

PADDING = 256

_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = slice(None), slice(None, None, -1)
# Adam's default decay rates for the first and second moment estimates (beta1, beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def to_windows(
    texts: Sequence[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded, non-overlapping windows and return them with their text indices."""
    text_lengths = np.fromiter(map(len, texts), np.int64)
    window_counts = -(-text_lengths // window_size)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    ) * window_size
    byte_mask = np.arange(window_size) < (text_lengths[text_indices] - offsets)[:, None]
    windows = np.full(byte_mask.shape, PADDING, np.int16)
    windows[byte_mask] = np.frombuffer(b"".join(texts), np.uint8)
    return windows.T, text_indices


def _forward_pass(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    windows: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Compute the hidden states for one direction, starting from a zero initial state.

    If `tape` is given, each step's activations are appended to it for backpropagation.
    """
    states = np.empty(
        (len(windows) + 1, windows.shape[1], input_weights.shape[-1]),
        input_weights.dtype,
    )
    states[0] = 0
    for byte_ids, state, next_state in zip(windows, states, states[1:]):
        input_proj = input_weights.take(byte_ids, axis=1)
        hidden_proj = state @ recurrent_weights
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=next_state)
        next_state *= gates[_UPDATE]
        next_state += state
        if tape is not None:
            tape.append((state, gates, candidate, hidden_proj[_CANDIDATE]))
    return states[1:]


def _backpropagate(
    recurrent_weights: np.ndarray,
    windows: np.ndarray,
    tape: list,
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the input and recurrent weight gradients."""
    grad_input_proj = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_recurrent = np.zeros_like(recurrent_weights)
    grad_hidden = 0
    for step in reversed(range(len(tape))):
        state, gates, candidate, candidate_hidden_proj = tape[step]
        grad_hidden = grad_hidden + grad_states[step]
        grad_candidate = grad_hidden * gates[_UPDATE] * (1 - candidate**2)
        grad_proj = np.stack(
            [
                grad_candidate * candidate_hidden_proj,
                grad_hidden * (candidate - state),
                grad_candidate,
            ]
        )
        grad_proj[:_CANDIDATE] *= 2 * gates * (1 - gates)
        grad_input_proj[:, step] = grad_proj
        grad_proj[_CANDIDATE] *= gates[_RESET]
        grad_recurrent += state.T @ grad_proj
        grad_hidden = grad_hidden * (1 - gates[_UPDATE]) + (
            grad_proj @ recurrent_weights.mT
        ).sum(axis=0)
    hidden_size = grad_states.shape[-1]
    flat_indices = (
        windows.astype(np.int64)[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_inputs = [
        np.bincount(flat_indices, grad.ravel(), (PADDING + 1) * hidden_size)
        for grad in grad_input_proj
    ]
    return (
        np.reshape(grad_inputs, (3, -1, hidden_size)).astype(grad_states.dtype),
        grad_recurrent,
    )


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level GRU with per-byte gate inputs, recurrent and output weights for each direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        """Initialise random weights. Padding zeroes the update gate, leaving the state unchanged."""
        input_weights = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        input_weights[:, _UPDATE] -= np.linspace(-0.5, 1.5, hidden_size)
        input_weights[:, _UPDATE, PADDING] = -1e4
        recurrent_weights = rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        )
        output_weights = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (input_weights, recurrent_weights, output_weights)
            )
        )

    def weights(self) -> list[np.ndarray]:
        """Return the trainable weights, in the same order as `gradients`."""
        return [self.inputs, self.recurrent, self.output]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (class, position, window). Padded positions are zero."""
        return self._softmax(self._states(windows, (None, None)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, using each window's label for all of its bytes."""
        tapes, byte_mask = ([], []), windows != PADDING
        states = self._states(windows, tapes)
        grad_logits = self._softmax(states, windows)
        grad_logits[labels, :, np.arange(len(labels))] -= byte_mask.T
        grad_logits /= byte_mask.sum()
        grads_by_direction = []
        for direction, order in enumerate(_DIRECTIONS):
            grads_by_position = grad_logits.swapaxes(0, 1)
            grad_states = (grads_by_position.mT @ self.output[direction])[order]
            gru_grads = _backpropagate(
                self.recurrent[direction], windows[order], tapes[direction], grad_states
            )
            grads_by_direction.append(
                [*gru_grads, (grads_by_position @ states[direction]).sum(axis=0)]
            )
        return [np.stack(pair) for pair in zip(*grads_by_direction)]

    def _states(
        self, windows: np.ndarray, tapes: Sequence[list | None]
    ) -> list[np.ndarray]:
        return [
            _forward_pass(
                self.inputs[direction],
                self.recurrent[direction],
                windows[order],
                tapes[direction],
            )[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]

    def _softmax(self, states: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
        logits = (
            self.output[0] @ states[0].mT + self.output[1] @ states[1].mT
        ).swapaxes(0, 1)
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=0))


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> ByteNetwork:
    """Train a network on windows with zero-based labels, using Adam with gradient clipping."""
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(labels.max() + 1, hidden_size, rng)
    moments = [
        np.zeros((2, *weights.shape), np.float32) for weights in network.weights()
    ]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        gradients = network.gradients(windows[:, batch_indices], labels[batch_indices])
        clip_divisor = max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / num_steps)
        for weights, gradient, (mean, mean_square) in zip(
            network.weights(), gradients, moments
        ):
            mean += (1 - _MEAN_DECAY) * (gradient / clip_divisor - mean)
            mean_square += (1 - _SQUARE_DECAY) * (
                (gradient / clip_divisor) ** 2 - mean_square
            )
            weights -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
    return network
