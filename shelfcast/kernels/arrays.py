"""Conversions between Arrow columns and NumPy arrays. Nulls map to NaN and vice versa."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert lists of ``width`` doubles to a matrix with one row per list."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_vectors(list_array: pa.Array) -> list[np.ndarray]:
    """Convert variable-length numeric lists to NumPy arrays. A null list becomes an empty array."""
    values = list_array.values.to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in pairwise(list_array.offsets.to_numpy())]


def from_vectors(vectors: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, vectors)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate([[], *vectors]), from_pandas=True)
    )


def map_lists(
    func: Callable[[np.ndarray], np.ndarray], list_array: pa.Array
) -> pa.Array:
    """Apply ``func`` to each list of doubles."""
    return from_vectors([func(vector) for vector in to_vectors(list_array)])
