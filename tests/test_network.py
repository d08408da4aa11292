"""Tests for the LSTM network's memory usage and for which rows end a sequence."""

import tracemalloc

import numpy as np
from barloom.models.network import LstmNetwork
from tests.helpers import column

NETWORK = LstmNetwork(n_inputs=25, seq_len=60)


def make_mini_batch(seed, n_samples=256):
    shapes = NETWORK.initial_weights().shape, (60, 25, n_samples), (n_samples,)
    return [
        np.random.default_rng(seed).normal(0, 0.3, shape).astype(np.float32)
        for shape in shapes
    ]


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_inference_keeps_only_current_time_step_in_memory():
    weights, sequences, _ = make_mini_batch(0)
    assert (
        measure_peak_memory(NETWORK.forward, weights, sequences) < sequences.nbytes / 4
    )


def test_mini_batches_reuse_trace_buffer_without_leaking_state():
    weights, sequences, targets = make_mini_batch(0)
    trace_buffer = NETWORK.new_trace(256, weights.dtype)
    assert (
        measure_peak_memory(NETWORK.gradient, weights, sequences, targets, trace_buffer)
        < sequences.nbytes / 4
    )
    for batch in (make_mini_batch(1), make_mini_batch(2, n_samples=9)):
        np.testing.assert_array_equal(
            NETWORK.gradient(*batch, trace_buffer), NETWORK.gradient(*batch)
        )
