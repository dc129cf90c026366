"""A bidirectional LSTM in NumPy that outputs one logit per sequence element.

Variable-length sequences are batched without padding: at each time step, the rows of the
sequences that are still active form one matrix.
"""

from collections.abc import Iterable

import numpy as np

from shelfpulse.llm.arrays import lengths_to_offsets

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def init_weights(n_inputs: int, n_hidden: int, seed: int) -> Weights:
    """Initialize small random weights, with the forget gate biases set to 1."""
    rng = np.random.default_rng(seed)
    weights = {"output_bias": np.zeros(1)}
    for direction in _DIRECTIONS:
        weights |= {
            f"{direction}_input": rng.normal(
                0, n_inputs**-0.5, (n_inputs, 4 * n_hidden)
            ),
            f"{direction}_state": rng.normal(
                0, n_hidden**-0.5, (n_hidden, 4 * n_hidden)
            ),
            f"{direction}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], n_hidden),
            f"{direction}_output": rng.normal(0, n_hidden**-0.5, n_hidden),
        }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute one logit per row of ``inputs``, a concatenation of sequences of ``lengths``."""
    passes = (
        _LstmPass(weights, direction, inputs, lengths) for direction in _DIRECTIONS
    )
    return weights["output_bias"] + sum(lstm_pass.logits for lstm_pass in passes)


def gradients(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    forward, backward = (
        _LstmPass(weights, direction, inputs, lengths) for direction in _DIRECTIONS
    )
    probs = _sigmoid(weights["output_bias"] + forward.logits + backward.logits)
    d_logits = (probs - labels) / len(labels)
    return {
        "output_bias": d_logits.sum(keepdims=True),
        **forward.gradients(d_logits),
        **backward.gradients(d_logits),
    }


def train_weights(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Weights:
    """Run one Adam step per ``(inputs, lengths, labels)`` batch and return the updated weights."""
    weights = dict(weights)
    moment1 = dict.fromkeys(weights, 0.0)
    moment2 = dict.fromkeys(weights, 0.0)
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for name, gradient in gradients(weights, *batch).items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
            moment2[name] = 0.99 * moment2[name] + 0.01 * gradient**2
            denom = np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-6
            weights[name] = weights[name] - lr * moment1[name] / (1 - 0.9**step) / denom
    return weights


class _LstmPass:
    """A single-direction pass over all sequences that caches activations for backpropagation."""

    def __init__(
        self, weights: Weights, direction: str, inputs: np.ndarray, lengths: np.ndarray
    ):
        self._direction, self._inputs = direction, inputs
        self._recurrent = weights[f"{direction}_state"]
        self._output = weights[f"{direction}_output"]
        self._steps = _rows_per_step(lengths, backward=direction == "backward")
        self._gates = (
            inputs @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
        )
        n_hidden = len(self._output)
        self._cells, self._states = np.zeros(
            (2, len(inputs), n_hidden), self._gates.dtype
        )
        cell = state = np.zeros((len(lengths), n_hidden), self._gates.dtype)
        for rows in self._steps:
            gates = self._gates[rows] + state[: len(rows)] @ self._recurrent
            gates[:, :-n_hidden] = _sigmoid(gates[:, :-n_hidden])
            gates[:, -n_hidden:] = np.tanh(gates[:, -n_hidden:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell[: len(rows)] + input_gate * candidate
            state = output_gate * np.tanh(cell)
            self._gates[rows], self._cells[rows], self._states[rows] = (
                gates,
                cell,
                state,
            )
        self.logits = self._states @ self._output

    def gradients(self, d_logits: np.ndarray) -> Weights:
        prev_cells = np.zeros_like(self._cells)
        prev_states = np.zeros_like(self._states)
        for prev_rows, rows in zip(self._steps, self._steps[1:]):
            prev_cells[rows] = self._cells[prev_rows[: len(rows)]]
            prev_states[rows] = self._states[prev_rows[: len(rows)]]
        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        tanh_cells = np.tanh(self._cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        # Local derivative of each gate; the loop scales it by the cell or hidden state gradient.
        d_gates = np.hstack(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cells * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ]
        )
        d_state_next = d_cell_next = self._cells[:0]
        for rows in reversed(self._steps):
            d_state = d_logits[rows, None] * self._output
            d_state[: len(d_state_next)] += d_state_next
            d_cell = d_state * d_state_d_cell[rows]
            d_cell[: len(d_cell_next)] += d_cell_next
            d_gates[rows] *= np.hstack([d_cell, d_cell, d_state, d_cell])
            d_state_next = d_gates[rows] @ self._recurrent.T
            d_cell_next = d_cell * forget_gate[rows]
        return {
            f"{self._direction}_input": self._inputs.T @ d_gates,
            f"{self._direction}_state": prev_states.T @ d_gates,
            f"{self._direction}_bias": d_gates.sum(axis=0),
            f"{self._direction}_output": d_logits @ self._states,
        }


def _rows_per_step(lengths: np.ndarray, backward: bool) -> list[np.ndarray]:
    """Return row indices per time step, longest sequence first so active ones form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    starts, stride = (
        (offsets[1:][order] - 1, -1) if backward else (offsets[:-1][order], 1)
    )
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + stride * step for step, count in enumerate(batch_sizes)]


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
