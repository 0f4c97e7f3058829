"""A GRU language model with a class-factored softmax, vectorized over batches of sequences.

Sequences are concatenated into one stream and reshaped to (time steps, lanes), where a lane is one batch column. Each
sequence ends with ``END``, which is also the next sequence's first input and resets the hidden state. Logits are in
base 2.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from shelfcast.llm.kernels.descent import Adam, Shapes, unflatten_weights, zero_weights

END = 0

MAX_LANES = 512

# The start of each lane is scored twice, so lanes should be much longer than the model's effective context.
_MIN_LANE_STEPS = 1024
# Tolerance for treating two hidden states as equal, in multiples of machine epsilon.
_ROUNDINGS = 64


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Unit ``u`` is member ``u % class_size`` of class ``u // class_size``."""

    n_classes: int = 64
    class_size: int = 64
    embedding_size: int = 8
    hidden_size: int = 16
    window: int = 16

    @property
    def n_units(self) -> int:
        return self.n_classes * self.class_size

    @property
    def shapes(self) -> Shapes:
        return {
            "embedding": (self.n_units, self.embedding_size),
            "from_input": (3 * self.hidden_size, self.embedding_size),
            "from_state": (3 * self.hidden_size, self.hidden_size),
            "gate_bias": (3 * self.hidden_size, 1),
            "to_class": (self.n_classes, self.hidden_size),
            "class_bias": (self.n_classes, 1),
            "to_member": (self.n_classes, self.class_size, self.hidden_size),
            "member_bias": (self.n_classes, self.class_size, 1),
        }

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict the unigram distribution, so training only has to learn the context."""
        weights = zero_weights(self.shapes)
        rng = np.random.default_rng(seed)
        parts = unflatten_weights(weights, self.shapes)
        for matrix in (parts.embedding, parts.from_input, parts.from_state):
            matrix[:] = rng.normal(0, 0.5 / np.sqrt(matrix.shape[1]), matrix.shape)
        # A negative update gate bias helps the hidden state retain information over many steps.
        parts.gate_bias[self.hidden_size : 2 * self.hidden_size] = -1
        unigram_probs = (
            frequencies.reshape(self.n_classes, self.class_size, 1) / frequencies.sum()
        )
        parts.class_bias[:] = np.log2(unigram_probs.sum(axis=1))
        parts.member_bias[:] = np.log2(
            unigram_probs / unigram_probs.sum(axis=1, keepdims=True)
        )
        return weights

    def log2_likelihoods(self, weights: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the log2 likelihood of each sequence in ``units``, carrying state across windows and lanes.

        Each lane must start from the previous lane's final state, which is initially unknown. Lanes are therefore
        rerun from the latest final states, each only until it converges to the states cached on an earlier pass. A
        model with short memory needs just over one pass regardless of sequence length. The worst case is one pass
        per lane.
        """
        parts = unflatten_weights(weights, self.shapes)
        n_lanes = min(len(units) // _MIN_LANE_STEPS + 1, MAX_LANES)
        inputs = _batchify(np.roll(units, 1), n_lanes)
        targets = _batchify(units, n_lanes)
        starts = range(0, len(targets), self.window)
        tolerance = _ROUNDINGS * np.finfo(weights.dtype).eps
        cached_states = np.full(
            (len(starts), self.hidden_size, n_lanes), np.inf, weights.dtype
        )
        final_states = np.zeros(cached_states.shape[1:], weights.dtype)
        log_probs = np.empty(targets.shape, weights.dtype)

        for first_unconverged in range(n_lanes):
            lanes = np.arange(first_unconverged, n_lanes)
            state = final_states[:, lanes - 1]
            for start, cached_state in zip(starts, cached_states, strict=True):
                is_stale = (
                    np.abs(state - cached_state[:, lanes]).max(axis=0) > tolerance
                )
                lanes, state = lanes[is_stale], state[:, is_stale]
                if not len(lanes):
                    return _sum_by_sequence(log_probs, units)
                window = slice(start, start + self.window), lanes
                states = _Recurrence(parts, inputs[window], state).states
                log_probs[window] = _FactoredSoftmax(
                    parts, states, targets[window]
                ).log2_probabilities()
                cached_state[:, lanes], state = state, states[-1]
            final_states[:, lanes] = state
        return _sum_by_sequence(log_probs, units)

    def train(
        self, optimiser: Adam, units: np.ndarray, rate: float, n_lanes: int
    ) -> None:
        """Run one pass of truncated backpropagation through time. State carries across windows; gradients do not."""
        for gradient in self.gradients(optimiser.weights, _batchify(units, n_lanes)):
            optimiser.step(gradient, rate)

    def gradients(
        self, weights: np.ndarray, targets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the gradient of each window's mean loss in bits. ``weights`` may be updated between windows."""
        parts = unflatten_weights(weights, self.shapes)
        gradient = np.zeros_like(weights)
        grads = unflatten_weights(gradient, self.shapes)
        inputs = np.insert(targets[:-1], 0, END, axis=0)
        state = np.zeros((self.hidden_size, targets.shape[1]), weights.dtype)
        for start in range(0, len(targets), self.window):
            steps = slice(start, start + self.window)
            recurrence = _Recurrence(parts, inputs[steps], state)
            state = recurrence.states[-1]
            recurrence.backward(
                _FactoredSoftmax(parts, recurrence.states, targets[steps]).backward(
                    grads
                ),
                grads,
            )
            yield gradient / targets[steps].size


def _batchify(stream: np.ndarray, n_lanes: int) -> np.ndarray:
    """Reshape the stream to (steps, lanes), padding the end by wrapping around to the start."""
    return np.resize(stream, (n_lanes, -(-len(stream) // n_lanes))).T.copy()


def _sum_by_sequence(values: np.ndarray, units: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        values.T.ravel()[: len(units)],
        np.flatnonzero(np.roll(units, 1) == END),
        dtype=np.float64,
    )


class _Recurrence:
    """GRU forward and backward passes over one window. Arrays are indexed by (step, feature, lane)."""

    def __init__(self, parts: SimpleNamespace, inputs: np.ndarray, state: np.ndarray):
        self.parts, self.inputs = parts, inputs
        self.embedded = parts.embedding.take(inputs, axis=0)
        self.goes_on = (inputs != END).astype(state.dtype)
        gates = parts.from_input @ self.embedded.transpose(0, 2, 1)
        gates += parts.gate_bias
        split = 2 * len(state)
        self.reset, self.update, self.candidate = np.split(gates, 3, axis=1)
        self.previous, self.recalled, self.states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )

        for step, (sigmoid_gates, candidate) in enumerate(
            zip(gates[:, :split], self.candidate, strict=True)
        ):
            prev_state = np.multiply(state, self.goes_on[step], out=self.previous[step])
            hidden_proj = parts.from_state @ prev_state
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is cheaper to compute.
            sigmoid_gates += hidden_proj[:split]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(
                self.reset[step], hidden_proj[split:], out=self.recalled[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(candidate, prev_state, out=self.states[step])
            state *= self.update[step]
            state += prev_state

    def backward(self, grad_states: np.ndarray, grads: SimpleNamespace) -> None:
        """Backpropagate the hidden state gradients, writing the GRU weight and embedding gradients to ``grads``."""
        n_steps, hidden_size, n_lanes = grad_states.shape
        carry_gate = 1 - self.update
        candidate_deriv = self.update * (1 - self.candidate * self.candidate)
        grad_gates = np.empty((n_steps, 3, hidden_size, n_lanes), grad_states.dtype)
        np.multiply(
            candidate_deriv * self.recalled, 2 - 2 * self.reset, out=grad_gates[:, 0]
        )
        np.multiply(self.states - self.previous, 2 * carry_gate, out=grad_gates[:, 1])
        np.multiply(candidate_deriv, self.reset, out=grad_gates[:, 2])
        grad_stacked = grad_gates.reshape(n_steps, 3 * hidden_size, n_lanes)

        grad_next = 0
        for step in reversed(range(n_steps)):
            grad_state = grad_states[step]
            grad_state += grad_next
            grad_gates[step] *= grad_state
            grad_next = self.parts.from_state.T @ grad_stacked[step]
            grad_next += grad_state * carry_gate[step]
            grad_next *= self.goes_on[step]

        grads.from_state[:] = (grad_stacked @ self.previous.transpose(0, 2, 1)).sum(
            axis=0
        )
        # The input's contribution to the candidate state bypasses the reset gate.
        np.multiply(candidate_deriv, grad_states, out=grad_gates[:, 2])
        grads.from_input[:] = (grad_stacked @ self.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = grad_stacked.sum(axis=0).sum(axis=1)
        grad_embedded = self.parts.from_input.T @ grad_stacked
        inputs = self.inputs.ravel().astype(np.intp)
        for feature, column in enumerate(grads.embedding.T):
            column[:] = np.bincount(
                inputs, grad_embedded[:, feature].ravel(), len(column)
            )


class _Softmax:
    """Column-wise softmax with one target row index per column. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self.chosen = targets * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        self.chosen_logits = logits.take(self.chosen)
        self.odds = np.exp2(logits, out=logits)
        self.totals = self.odds.sum(axis=0)

    def log2_probabilities(self) -> np.ndarray:
        return self.chosen_logits - np.log2(self.totals)

    def errors(self) -> np.ndarray:
        grad_logits = self.odds * (1 / self.totals)
        grad_logits.ravel()[self.chosen] -= 1
        return grad_logits


class _FactoredSoftmax:
    """Class-factored softmax: P(unit) = P(class) * P(unit | class). Only members of the target class are scored."""

    def __init__(self, parts: SimpleNamespace, states: np.ndarray, targets: np.ndarray):
        self.parts, self.grid = parts, targets.shape
        n_classes, class_size, hidden_size = parts.to_member.shape
        sort_order = np.argsort(targets, axis=None, kind="stable")
        self.unsorted = np.empty_like(sort_order)
        self.unsorted[sort_order] = np.arange(len(sort_order))
        classes, members = np.divmod(
            targets.take(sort_order).astype(np.intp), class_size
        )
        self.spans = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(classes, range(n_classes + 1)).tolist()
            )
        ]
        self.states = (
            states.transpose(0, 2, 1).reshape(-1, hidden_size).take(sort_order, axis=0)
        )

        member_logits = np.empty((class_size, targets.size), states.dtype)
        for span, matrix, bias in zip(
            self.spans, parts.to_member, parts.member_bias, strict=True
        ):
            np.add(matrix @ self.states[span].T, bias, out=member_logits[:, span])
        self.of_class = _Softmax(
            parts.to_class @ self.states.T + parts.class_bias, classes
        )
        self.of_member = _Softmax(member_logits, members)

    def log2_probabilities(self) -> np.ndarray:
        log_probs = (
            self.of_class.log2_probabilities() + self.of_member.log2_probabilities()
        )
        return log_probs[self.unsorted].reshape(self.grid)

    def backward(self, grads: SimpleNamespace) -> np.ndarray:
        """Write the output layer gradients to ``grads`` and return the hidden state gradients."""
        grad_class_logits = self.of_class.errors()
        grad_member_logits = self.of_member.errors()
        grads.to_class[:] = grad_class_logits @ self.states
        grads.class_bias[:, 0] = grad_class_logits.sum(axis=1)
        grad_states = grad_class_logits.T @ self.parts.to_class
        for class_id, span in enumerate(self.spans):
            grad_logits = grad_member_logits[:, span]
            grads.to_member[class_id] = grad_logits @ self.states[span]
            grads.member_bias[class_id, :, 0] = grad_logits.sum(axis=1)
            grad_states[span] += grad_logits.T @ self.parts.to_member[class_id]
        return (
            grad_states.take(self.unsorted, axis=0)
            .reshape(*self.grid, -1)
            .transpose(0, 2, 1)
            .copy()
        )
