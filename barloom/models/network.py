"""A small LSTM (Hochreiter and Schmidhuber 1997) that predicts price changes: per-task numerics and serialization."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Gradients vanish during backpropagation through time, and CPUs are many times slower on subnormal floats.
# Every few steps, values far too small to affect the gradient are flushed to zero.
_FADED, _FADING_STEPS = 1e-22, 4
_CACHE_LINE_BYTES = 64


class ForwardCache(NamedTuple):
    """Per-step values cached for the backward pass.

    ``signals`` holds the tanh activations of the input, forget and output gates and the cell candidate. ``states``
    holds the cell state, its tanh, and the hidden state.
    """

    signals: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class LstmNetwork:
    """LSTM architecture and training hyperparameters. Weights are one flat vector, which makes them easy to average.

    Each epoch is one pass over all samples, during which weights are averaged across partitions ``syncs`` times.
    """

    n_inputs: int
    seq_len: int
    n_hidden: int = 8
    epochs: int = 3
    syncs: int = 4
    batch_size: int = 256
    learning_rate: float = 0.01
    largest_move: float = 4
    seed: int = 42

    def initial_weights(self) -> np.ndarray:
        """Return random gate weights and a zeroed output layer, so the untrained network predicts no change."""
        n_gate_weights = 4 * self.n_hidden * (self.n_inputs + self.n_hidden + 1)
        gates = np.random.default_rng(self.seed).uniform(
            -1, 1, n_gate_weights
        ) / np.sqrt(self.n_inputs + self.n_hidden)
        return np.concatenate([gates, np.zeros(self.n_hidden + 1)]).astype(np.float32)

    def forward(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        cache: ForwardCache | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs and the final hidden state for sequences shaped (step, input, sample).

        If ``cache`` is given, every step is recorded in it. Otherwise all steps reuse a single buffer.
        """
        gate_weights, output_weights = self._unpack(weights)
        step_input, gates, cell = self._scratch(sequences.shape[2], weights.dtype)
        (input_gate, forget_gate, output_gate), hidden = gates, cell
        step_buffers = cycle(
            zip(
                *(cache or self.new_trace(sequences.shape[2], weights.dtype, n_steps=1))
            )
        )
        for inputs, (activations, states) in zip(sequences, step_buffers):
            step_input[: self.n_inputs], step_input[self.n_inputs : -1] = inputs, hidden
            np.dot(
                gate_weights, step_input, out=activations.reshape(len(gate_weights), -1)
            )
            np.tanh(activations, out=activations)
            np.add(activations[:3], 1, out=gates)
            gates *= 0.5
            input_gate *= activations[3]
            forget_gate *= cell
            cell = np.add(forget_gate, input_gate, out=states[0])
            hidden = np.multiply(
                output_gate, np.tanh(cell, out=states[1]), out=states[2]
            )
        return output_weights[:-1] @ hidden + output_weights[-1], hidden

    def gradient(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        targets: np.ndarray,
        buffer: ForwardCache | None = None,
    ) -> np.ndarray:
        """Compute the gradient of the mean squared error using backpropagation through time.

        If ``buffer`` was allocated for the same batch size, it is overwritten, which avoids almost all allocation.
        """
        (gate_weights, output_weights), n_samples = self._unpack(weights), len(targets)
        cache = (
            buffer
            if buffer and buffer.states.shape[-1] == n_samples
            else self.new_trace(n_samples, weights.dtype)
        )
        outputs, last_hidden = self.forward(weights, sequences, cache)
        d_outputs = 2 * (outputs - targets) / n_samples

        step_input, gates, d_cell = self._scratch(n_samples, weights.dtype)
        d_activations, tanh_grads, (d_hidden, *initial_states) = _aligned_zeros(
            (3, 4, *d_cell.shape), weights.dtype
        )
        d_gate_weights = np.zeros_like(gate_weights)
        d_preactivations = d_activations.reshape(len(gate_weights), -1)
        # Each gate is (tanh + 1) / 2, so its derivative has a factor of 0.5, which is applied outside the loop.
        scale = np.repeat(
            np.array([[0.5], [0.5], [0.5], [1]], weights.dtype), self.n_hidden, axis=0
        )
        recurrent, (input_gate, forget_gate, output_gate) = (gate_weights * scale)[
            :, self.n_inputs : -1
        ].T, gates
        d_hidden[:] = np.outer(output_weights[:-1], d_outputs)
        for step in reversed(range(len(sequences))):
            activations = cache.signals[step]
            tanh_cell = cache.states[step, 1]
            prev_states = cache.states[step - 1] if step else initial_states
            step_input[: self.n_inputs], step_input[self.n_inputs : -1] = (
                sequences[step],
                prev_states[2],
            )
            np.add(activations[:3], 1, out=gates)
            gates *= 0.5
            output_gate *= d_hidden
            output_gate *= _tanh_derivative(tanh_cell, tanh_grads[0])
            d_cell += output_gate
            np.multiply(d_cell, activations[3], out=d_activations[0])
            np.multiply(d_cell, prev_states[0], out=d_activations[1])
            np.multiply(d_hidden, tanh_cell, out=d_activations[2])
            np.multiply(d_cell, input_gate, out=d_activations[3])
            d_activations *= _tanh_derivative(activations, tanh_grads)
            d_gate_weights += d_preactivations @ step_input.T
            np.matmul(recurrent, d_preactivations, out=d_hidden)
            d_cell *= forget_gate
            if step % _FADING_STEPS == 0:
                d_hidden[np.abs(d_hidden) < _FADED] = d_cell[
                    np.abs(d_cell) < _FADED
                ] = 0
        return np.concatenate(
            [
                (d_gate_weights * scale).ravel(),
                last_hidden @ d_outputs,
                [d_outputs.sum()],
            ]
        )

    def new_trace(
        self, n_samples: int, dtype: np.dtype, n_steps: int | None = None
    ) -> ForwardCache:
        """Allocate the cache for a forward pass over ``n_samples`` sequences."""
        shapes = (
            (n_steps or self.seq_len, n_components, self.n_hidden, n_samples)
            for n_components in (4, 3)
        )
        return ForwardCache(*(_aligned_zeros(shape, dtype) for shape in shapes))

    def _scratch(
        self, n_samples: int, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Allocate buffers for one step's input (features, hidden state, bias of 1), its gates and a zeroed cell."""
        step_input = _aligned_zeros(
            (self.n_inputs + self.n_hidden + 1, n_samples), dtype
        )
        step_input[-1] = 1
        state = _aligned_zeros((4, self.n_hidden, n_samples), dtype)
        return step_input, state[:3], state[3]

    def _unpack(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            weights[: -self.n_hidden - 1].reshape(4 * self.n_hidden, -1),
            weights[-self.n_hidden - 1 :],
        )

    def sequences(
        self, rows: pa.StructArray, end_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, sequences) mini-batches for the sequences that end at ``end_indices``."""
        vectors = (
            rows.field("vector")
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.n_inputs)
        )
        for start in range(0, len(end_indices), self.batch_size):
            batch = end_indices[start : start + self.batch_size]
            yield batch, vectors.take(
                batch + np.arange(1 - self.seq_len, 1)[:, None], axis=0
            ).transpose(0, 2, 1)

    def pack(self, weights: np.ndarray) -> list[bytes]:
        return [json.dumps(asdict(self)).encode(), weights.astype("<f4").tobytes()]


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, so that SIMD loads do not span two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _tanh_derivative(activations: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute the derivative of tanh from its output values."""
    return np.subtract(1, np.square(activations, out=out), out=out)


def unpack_network(parts: Sequence[bytes]) -> tuple[LstmNetwork, np.ndarray]:
    return LstmNetwork(**json.loads(parts[0])), np.frombuffer(parts[1], "<f4")


def predict_sequences(parts: Sequence[bytes], inputs: np.ndarray) -> np.ndarray:
    """Predict the next close. Each row holds the last close, the price change scale, then each step's features."""
    network, weights = unpack_network(parts)
    sequences = (
        inputs[:, 2:]
        .astype(np.float32)
        .reshape(len(inputs), network.seq_len, network.n_inputs)
    )
    return (
        inputs[:, 0]
        + inputs[:, 1] * network.forward(weights, sequences.transpose(1, 2, 0))[0]
    )
