"""A bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated and processed as a packed batch, longest first, so no padding is
computed and one very long sequence costs no more than its own time steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from soilbreath.llm.arrays import concatenated_ranges, lengths_to_offsets, sigmoid
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_SEQUENCES = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


class _ForwardCache(NamedTuple):
    """Values cached by the forward pass. 3-D arrays have axes (direction, packed step, unit)."""

    logits: np.ndarray
    embedded: np.ndarray
    rows: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """An embedding layer, one LSTM per direction and an output layer connected to all three."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, n_inputs: int, n_embedded: int = 32, n_hidden: int = 16
    ) -> "BiLstm":
        rng = np.random.default_rng(0)
        shapes = {
            "embedding": (n_inputs, n_embedded),
            "embedding_bias": (n_embedded,),
            "input": (2, n_embedded, 4 * n_hidden),
            "recurrent": (2, n_hidden, 4 * n_hidden),
            "gate_bias": (2, 1, 4 * n_hidden),
            "context": (2, n_hidden, 1),
            "direct": (n_embedded,),
        }
        initial_weights = {
            name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()
        }
        return cls(
            {
                name: weight.astype(np.float32)
                for name, weight in initial_weights.items()
            }
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of concatenated sequences with the given lengths."""
        return self._forward(inputs, lengths).logits

    def fit(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], n_epochs: int
    ) -> None:
        """Train in place with Adam on per-sequence (inputs, labels). Training is deterministic."""
        rng = np.random.default_rng(0)
        n_updates = n_epochs * len(examples) // _BATCH_SEQUENCES
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for update in range(1, n_updates + 1):
            batch_indices = rng.integers(len(examples), size=_BATCH_SEQUENCES)
            inputs, labels = zip(*(examples[i] for i in batch_indices))
            lengths = np.array([len(sequence) for sequence in labels])
            inputs = np.concatenate(inputs, dtype=np.float32)
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - update / (n_updates + 1)))
            for name, gradient in self.gradients(
                inputs, lengths, np.concatenate(labels)
            ).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                scale = np.sqrt(second_moments[name] / (1 - 0.99**update)) + 1e-7
                step = first_moments[name] / (1 - 0.9**update) / scale
                self.weights[name] -= learning_rate * (
                    step + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        weights = self.weights
        cache = self._forward(inputs, lengths)
        d_logits = ((sigmoid(cache.logits) - labels) / len(labels)).astype(inputs.dtype)
        d_packed = d_logits[cache.rows][..., None]
        d_hidden = d_packed * weights["context"].mT
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.empty_like(cache.gates)
        d_recurrent = np.zeros_like(weights["recurrent"])
        for t, current in reversed(list(enumerate(cache.steps))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                cache.gates[:, current]
            )
            d_input, d_forget, d_output, d_candidate = _split_gates(d_gates[:, current])
            cell_tanh = np.tanh(cache.cells[:, current])
            d_cell = d_cells[:, current] + d_hidden[:, current] * output_gate * (
                1 - cell_tanh**2
            )
            d_input[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_output[:] = (
                d_hidden[:, current] * cell_tanh * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            d_forget[:] = 0
            if t:
                previous = _active_slice(cache.steps[t - 1], current)
                d_forget[:] = (
                    d_cell * cache.cells[:, previous] * forget_gate * (1 - forget_gate)
                )
                d_cells[:, previous] = d_cell * forget_gate
                d_hidden[:, previous] += d_gates[:, current] @ weights["recurrent"].mT
                d_recurrent += cache.hidden[:, previous].mT @ d_gates[:, current]
        d_embedded = np.outer(d_logits, weights["direct"])
        for rows, d_rows in zip(cache.rows, d_gates @ weights["input"].mT):
            d_embedded[rows] += d_rows
        d_embedded *= 1 - cache.embedded**2
        return {
            "embedding": inputs.T @ d_embedded,
            "embedding_bias": d_embedded.sum(axis=0),
            "input": cache.embedded[cache.rows].mT @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "context": cache.hidden.mT @ d_packed,
            "direct": d_logits @ cache.embedded,
        }

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights = self.weights
        rows, steps = _pack_sequences(lengths)
        embedded = np.tanh(inputs @ weights["embedding"] + weights["embedding_bias"])
        gates = embedded[rows] @ weights["input"] + weights["gate_bias"]
        n_hidden = gates.shape[-1] // 4
        cells, hidden = np.zeros((2, 2, len(inputs), n_hidden), gates.dtype)
        for t, current in enumerate(steps):
            # The first time step reads its own state, which is still zero, as the initial state.
            previous = _active_slice(steps[max(t - 1, 0)], current)
            preactivations = (
                gates[:, current] + hidden[:, previous] @ weights["recurrent"]
            )
            gates[:, current, :-n_hidden] = sigmoid(preactivations[..., :-n_hidden])
            gates[:, current, -n_hidden:] = np.tanh(preactivations[..., -n_hidden:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, current]
            )
            cells[:, current] = (
                forget_gate * cells[:, previous] + input_gate * candidate
            )
            hidden[:, current] = output_gate * np.tanh(cells[:, current])
        logits = embedded @ weights["direct"]
        for direction_rows, direction_logits in zip(rows, hidden @ weights["context"]):
            logits[direction_rows] += direction_logits[:, 0]
        return _ForwardCache(logits, embedded, rows, steps, gates, cells, hidden)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return each direction's input row indices in packed order, and each time step's slice."""
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_indices = longest_first[
        concatenated_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    rows = np.stack(
        [offsets[seq_indices] + time_steps, offsets[seq_indices + 1] - 1 - time_steps]
    )
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    return rows, list(map(slice, step_offsets, step_offsets[1:]))


def _active_slice(previous: slice, current: slice) -> slice:
    """Return the slice of the previous step for the sequences still active at the current step."""
    return slice(previous.start, previous.start + current.stop - current.start)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-1] // 4
    return [gates[..., start : start + size] for start in range(0, 4 * size, size)]
