"""Gradient descent on weights stored in a single flat vector, which makes them easy to serialize and average."""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from shelfcast.llm.kernels.batches import lengths_to_offsets, to_lists

Shapes = Mapping[str, tuple[int, ...]]

WEIGHT_CHUNKS_SCHEMA = "chunk_no long, n_examples double, weights array<float>"

_CHUNK_LENGTH = 4096


def zero_weights(shapes: Shapes) -> np.ndarray:
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def unflatten_weights(flat_weights: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Return writable views into a flat weight vector, with one attribute per entry in ``shapes``."""
    views = np.split(
        flat_weights,
        lengths_to_offsets([math.prod(shape) for shape in shapes.values()])[1:-1],
    )
    return SimpleNamespace(
        **{
            name: view.reshape(shapes[name])
            for name, view in zip(shapes, views, strict=True)
        }
    )


def to_weight_chunks(weights: np.ndarray, n_examples: int) -> pa.RecordBatch:
    """Split one task's weights into rows matching ``WEIGHT_CHUNKS_SCHEMA``."""
    starts = np.arange(0, len(weights), _CHUNK_LENGTH)
    return pa.record_batch(
        {
            "chunk_no": np.arange(len(starts)),
            "n_examples": np.full(len(starts), float(n_examples)),
            "weights": to_lists(weights, np.append(starts, len(weights))),
        }
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._n_steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self._n_steps += 1
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self.SQUARE_DECAY**self._n_steps) / (
            1 - self.MEAN_DECAY**self._n_steps
        )
        self.weights -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-8)
        )
