"""Reduce the edges within a task, similar to a partial aggregation before a shuffle."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_BATCHES_PER_PASS = 64


def spanning_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges ``(a, b)`` with one edge per node to the lowest-ranked node of its local connected component."""
    batches = iter(batches)
    while buffered_batches := list(islice(batches, _BATCHES_PER_PASS)):
        edges = pa.Table.from_batches(buffered_batches)
        ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
        _, first_indices, endpoints = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
        roots = nodes[_find_roots(endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _find_roots(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots
