"""Gram matrix accumulation and projection of centred vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfcast.llm.kernels.batches import (
    lists_to_matrix,
    to_sparse_batch,
    iter_chunks,
    matrix_to_lists,
)


def sum_products(
    batches: Iterable[pa.RecordBatch], origin: np.ndarray, axes: np.ndarray | None
) -> Iterator:
    """Yield the upper triangle of the Gram matrix of the rows ``(1, vector - origin)``.

    If ``axes`` is given, the centred vectors are projected onto it first.
    """
    gram = np.zeros((len(origin) + 1, len(origin) + 1))
    for batch in batches:
        for (vectors,) in iter_chunks(batch["vector"]):
            centred = lists_to_matrix(vectors, len(origin)) - origin
            augmented = np.column_stack(
                [np.ones(len(centred)), centred if axes is None else centred @ axes]
            )
            gram += augmented.T @ augmented
    yield to_sparse_batch(np.triu(gram))


def project(
    vectors: pa.Array, origin: np.ndarray, offset: np.ndarray, axes: np.ndarray
) -> pa.Array:
    return matrix_to_lists(
        (lists_to_matrix(vectors, len(origin)) - origin - offset) @ axes
    )
