"""A small bidirectional LSTM for sequence labelling, implemented in NumPy.

Inputs pass through a dense layer and then an LSTM in each direction; the output layer reads all three. Batches
are packed by time step, longest sequence first, so no padding is needed and each step is one matrix product.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from carereach.functions.arrays import expand_counts
from carereach.llm.linear import sigmoid


class Network(NamedTuple):
    """Network weights. The gate weights (input, forget, output, candidate) have a leading direction axis."""

    dense: np.ndarray
    dense_bias: np.ndarray
    gates_input: np.ndarray
    gates_state: np.ndarray
    gates_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations cached for backpropagation. `rows[d]` holds the input row indices in packed order for direction d."""

    rows: np.ndarray
    steps: list[tuple[slice, slice]]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    summary: np.ndarray
    log_odds: np.ndarray


def init_network(
    n_inputs: int, n_dense: int, n_hidden: int, rng: np.random.Generator
) -> Network:
    """Initialise a network with random weights and zero biases."""

    def init_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    return Network(
        dense=2 * init_weights(n_inputs, n_dense),
        dense_bias=np.zeros(n_dense, np.float32),
        gates_input=init_weights(2, n_dense, 4 * n_hidden),
        gates_state=init_weights(2, n_hidden, 4 * n_hidden),
        gates_bias=np.zeros((2, 1, 4 * n_hidden), np.float32),
        readout=init_weights(n_dense + 2 * n_hidden, 1).ravel(),
        readout_bias=np.zeros(1, np.float32),
    )


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the time-major row order for each direction, and the (current, previous) slices for each time step.

    The first step's previous slice points to extra slots after the last row, which hold the zero initial states.
    """
    seq_ids, time_steps = expand_counts(lengths)
    forward = np.lexsort((seq_ids, -lengths[seq_ids], time_steps))
    backward = forward + (lengths[seq_ids] - 1 - 2 * time_steps)[forward]
    bounds = [0, *np.bincount(time_steps).cumsum().tolist()]
    prev_starts = [len(seq_ids), *bounds]
    steps = [
        (slice(a, b), slice(start, start + b - a))
        for (a, b), start in zip(pairwise(bounds), prev_starts)
    ]
    return np.stack([forward, backward]), steps


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    n_hidden = gates.shape[-1] // 4
    return [
        gates[..., start : start + n_hidden]
        for start in range(0, 4 * n_hidden, n_hidden)
    ]


def _forward(
    network: Network, inputs: np.ndarray, lengths: np.ndarray
) -> _ForwardCache:
    rows, steps = _pack_sequences(lengths)
    n_hidden = network.gates_state.shape[1]
    embedded = np.maximum(inputs @ network.dense + network.dense_bias, 0)
    gates = embedded[rows] @ network.gates_input + network.gates_bias
    cells, states = np.zeros((2, 2, len(inputs) + len(lengths), n_hidden), gates.dtype)
    input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
    for curr, prev in steps:
        preactivations = gates[:, curr] + states[:, prev] @ network.gates_state
        gates[:, curr] = sigmoid(preactivations)
        candidate[:, curr] = np.tanh(preactivations[..., 3 * n_hidden :])
        cells[:, curr] = (
            forget_gate[:, curr] * cells[:, prev]
            + input_gate[:, curr] * candidate[:, curr]
        )
        states[:, curr] = output_gate[:, curr] * np.tanh(cells[:, curr])
    features = np.hstack(
        [
            embedded,
            *(states[direction, rows[direction].argsort()] for direction in range(2)),
        ]
    )
    logits = features @ network.readout + network.readout_bias
    return _ForwardCache(rows, steps, embedded, gates, cells, states, features, logits)


def predict(network: Network, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positive-class logit for each row of `inputs`, a concatenation of sequences of the given `lengths`."""
    return _forward(network, inputs, lengths).log_odds


def compute_gradients(
    network: Network, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    cache = _forward(network, inputs, lengths)
    d_logits = ((sigmoid(cache.log_odds) - labels) / len(labels)).astype(inputs.dtype)
    d_embedded, d_lstm_outputs = np.split(
        np.outer(d_logits, network.readout), [len(network.dense_bias)], axis=1
    )
    d_states = np.zeros_like(cache.states)
    d_cells = np.zeros_like(cache.cells)
    d_gates = np.empty_like(cache.gates)
    for direction, d_lstm_output in enumerate(np.split(d_lstm_outputs, 2, axis=1)):
        d_states[direction, : len(inputs)] = d_lstm_output[cache.rows[direction]]

    input_gate, forget_gate, output_gate, candidate = _split_gates(cache.gates)
    gate_derivs = cache.gates * (1 - cache.gates)
    tanh_cells = np.tanh(cache.cells)
    _split_gates(gate_derivs)[3][:] = 1 - candidate**2
    prev_states = np.empty_like(input_gate)
    for curr, prev in reversed(cache.steps):
        d_state = d_states[:, curr]
        d_cell = d_cells[:, curr] + d_state * output_gate[:, curr] * (
            1 - tanh_cells[:, curr] ** 2
        )
        d_input = d_cell * candidate[:, curr]
        d_forget = d_cell * cache.cells[:, prev]
        d_output = d_state * tanh_cells[:, curr]
        d_candidate = d_cell * input_gate[:, curr]
        d_gates[:, curr] = (
            np.concatenate([d_input, d_forget, d_output, d_candidate], axis=2)
            * gate_derivs[:, curr]
        )
        d_cells[:, prev] = d_cell * forget_gate[:, curr]
        d_states[:, prev] += d_gates[:, curr] @ network.gates_state.mT
        prev_states[:, curr] = cache.states[:, prev]

    for rows, d_lstm_input in zip(cache.rows, d_gates @ network.gates_input.mT):
        d_embedded[rows] += d_lstm_input
    d_embedded *= cache.embedded > 0
    return Network(
        dense=inputs.T @ d_embedded,
        dense_bias=d_embedded.sum(axis=0),
        gates_input=cache.embedded[cache.rows].mT @ d_gates,
        gates_state=prev_states.mT @ d_gates,
        gates_bias=d_gates.sum(axis=1, keepdims=True),
        readout=d_logits @ cache.summary,
        readout_bias=d_logits.sum(keepdims=True),
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, ...]],
    n_steps: int,
    learning_rate: float,
) -> Network:
    """Run `n_steps` of Adam with learning rate decay over batches of (inputs, lengths, labels)."""
    network = Network(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, n_steps + 1), batches):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (n_steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, compute_gradients(network, *batch), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-7)
    return network
