"""A bidirectional LSTM in NumPy for binary sequence labelling.

Variable-length sequences are packed into a batch without padding: they are sorted by length, and
timestep t processes those that have a t-th element. Axis 0 of the recurrent arrays is the direction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

HIDDEN_UNITS = 16
N_STEPS = 800

_EMBEDDING_UNITS = 32
_BATCH_SIZE = 24
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02

Weights = dict[str, np.ndarray]


class _ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, cached for backpropagation."""

    inputs: np.ndarray
    embedded: np.ndarray
    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    cells_before: np.ndarray
    states_before: np.ndarray
    joined: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense embedding, an LSTM in each direction, and a logistic output layer over all three."""

    weights: Weights

    @classmethod
    def initial(
        cls, n_features: int, hidden_units: int = HIDDEN_UNITS, seed: int = 0
    ) -> Self:
        rng = np.random.default_rng(seed)
        embedding_units = _EMBEDDING_UNITS
        shapes = {
            "embedding": (n_features, embedding_units),
            "input": (2, embedding_units, 4 * hidden_units),
            "recurrent": (2, hidden_units, 4 * hidden_units),
            "output": (embedding_units + 2 * hidden_units, 1),
        }
        weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        # Gate order is input, forget, output, candidate. A forget bias of 1 helps retain cell state.
        weights["gate_bias"] = np.tile(np.repeat([0, 1, 0, 0], hidden_units), (2, 1, 1))
        weights |= {
            "embedding_bias": np.zeros(embedding_units),
            "output_bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    @classmethod
    def fit(
        cls,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        n_steps: int = N_STEPS,
        seed: int = 0,
    ) -> Self:
        """Minimise cross-entropy using Adam with weight decay and learning rate decay."""
        model = cls.initial(sequences[0].shape[1], seed=seed)
        rng = np.random.default_rng(seed)
        first_moment = {
            name: np.zeros_like(value) for name, value in model.weights.items()
        }
        second_moment = dict(first_moment)
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(sequences), size=_BATCH_SIZE)
            gradients = model.gradients(
                [sequences[i] for i in batch], [labels[i] for i in batch]
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (n_steps + 1 - step) / n_steps)
            for name, gradient in gradients.items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
                scale = (1 - 0.9**step) * (
                    np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-7
                )
                weight = model.weights[name]
                weight -= learning_rate * (
                    first_moment[name] / scale + _WEIGHT_DECAY * weight
                )
        return model

    def log_odds(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class log-odds of every element, concatenated in sequence order."""
        return self._forward(sequences)[0]

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy using backpropagation through time."""
        weights, (log_odds, cache) = self.weights, self._forward(sequences)
        error = ((_sigmoid(log_odds) - np.concatenate(labels)) / len(log_odds))[:, None]
        d_embedded, d_hidden = np.split(
            error @ weights["output"].T, [_EMBEDDING_UNITS], axis=1
        )
        d_states = np.stack(
            [d[idx] for d, idx in zip(np.split(d_hidden, 2, axis=1), cache.order)]
        )
        d_gates = self._backward_through_time(cache, d_states)
        for d_inputs, idx in zip(d_gates @ weights["input"].mT, cache.order):
            d_embedded[idx] += d_inputs
        d_embedded *= cache.embedded > 0
        return {
            "embedding": cache.inputs.T @ d_embedded,
            "embedding_bias": d_embedded.sum(axis=0),
            "input": cache.embedded[cache.order].mT @ d_gates,
            "recurrent": cache.states_before.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": cache.joined.T @ error,
            "output_bias": error.sum(axis=0),
        }

    def _forward(
        self, sequences: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, _ForwardCache]:
        weights = self.weights
        inputs = np.concatenate(sequences)
        order, steps = _index_by_timestep(
            np.array([len(sequence) for sequence in sequences])
        )
        embedded = np.maximum(
            inputs @ weights["embedding"] + weights["embedding_bias"], 0
        )
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        states, cells, states_before, cells_before = (
            np.zeros_like(input_gate) for _ in range(4)
        )
        n_sigmoid = 3 * input_gate.shape[2]
        prev_step = None
        for step in steps:
            if prev_step is not None:
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                states_before[:, step] = states[:, prev_active]
                cells_before[:, step] = cells[:, prev_active]
            preactivations = (
                gates[:, step] + states_before[:, step] @ weights["recurrent"]
            )
            gates[:, step, :n_sigmoid] = _sigmoid(preactivations[..., :n_sigmoid])
            candidate[:, step] = np.tanh(preactivations[..., n_sigmoid:])
            cell = (
                forget_gate[:, step] * cells_before[:, step]
                + input_gate[:, step] * candidate[:, step]
            )
            cells[:, step], states[:, step], prev_step = (
                cell,
                output_gate[:, step] * np.tanh(cell),
                step,
            )
        unpacked_states = [state[np.argsort(idx)] for state, idx in zip(states, order)]
        joined = np.concatenate([embedded, *unpacked_states], axis=1)
        cache = _ForwardCache(
            inputs,
            embedded,
            order,
            steps,
            gates,
            cells,
            cells_before,
            states_before,
            joined,
        )
        return (joined @ weights["output"] + weights["output_bias"])[:, 0], cache

    def _backward_through_time(
        self, cache: _ForwardCache, d_states: np.ndarray
    ) -> np.ndarray:
        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        tanh_cells = np.tanh(cache.cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        gate_derivatives = [
            candidate * input_gate * (1 - input_gate),
            cache.cells_before * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=2)
        d_cells = np.zeros_like(d_states)
        for prev_step, step in reversed(list(zip([None, *cache.steps], cache.steps))):
            d_cell = d_cells[:, step] + d_states[:, step] * d_state_d_cell[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_states[:, step], d_cell], axis=2
            )
            if prev_step is not None:
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                d_cells[:, prev_active] = d_cell * forget_gate[:, step]
                d_states[:, prev_active] += (
                    d_gates[:, step] @ self.weights["recurrent"].mT
                )
        return d_gates


def _index_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return time-major element indices for each direction, and the slice for each timestep."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    offsets = np.concatenate([[0], np.cumsum(batch_sizes)])
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    sequence_idx = longest_first[np.arange(len(timesteps)) - offsets[timesteps]]
    end = np.cumsum(lengths)[sequence_idx]
    order = np.stack([end - lengths[sequence_idx] + timesteps, end - 1 - timesteps])
    return order, list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
