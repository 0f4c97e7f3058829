"""Hashed character n-grams as sparse matrices."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.kernels.batches import (
    PIECE_BYTES,
    lengths_to_offsets,
    lengths_to_segment_ids,
    reduce_segments,
    segments_in_window,
)

WINDOW_CHARS = PIECE_BYTES

_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseCounts(NamedTuple):
    """A row-major sparse count matrix. Each column index is repeated once per occurrence in a row."""

    sizes: np.ndarray
    columns: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return reduce_segments(
            np.add, vector.take(self.columns), self.sizes, np.float64
        )

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, np.repeat(vector, self.sizes), n_columns)


def hashed_ngrams(
    strings: Sequence[str], orders: Sequence[int], bits: int
) -> Iterator[tuple[slice, SparseCounts]]:
    """Hash n-grams into ``2 ** bits`` buckets, yielding a (row slice, counts) chunk per window and n-gram order.

    The strings are processed in overlapping windows, so chunk size is bounded regardless of string length.
    """
    joined = "".join(strings)
    offsets = lengths_to_offsets([len(string) for string in strings])
    for start in range(0, len(joined), WINDOW_CHARS):
        code_points = np.frombuffer(
            joined[start : start + WINDOW_CHARS + max(orders) - 1].encode("utf-32-le"),
            np.uint32,
        )
        rows, window_offsets = segments_in_window(offsets, start, len(code_points))
        row_ids = lengths_to_segment_ids(np.diff(window_offsets))
        hashes = np.full(len(code_points), _MULTIPLIER)
        for order in range(1, max(orders) + 1):
            last_chars = code_points[order - 1 :][:WINDOW_CHARS]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * _MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            if order in orders:
                valid_hashes = hashes[
                    row_ids[: len(hashes)] == row_ids[order - 1 :][:WINDOW_CHARS]
                ]
                buckets = valid_hashes * _MULTIPLIER >> np.uint32(32 - bits)
                sizes = (
                    np.minimum(window_offsets[1:] - order + 1, WINDOW_CHARS)
                    - window_offsets[:-1]
                )
                yield rows, SparseCounts(np.maximum(sizes, 0), buckets.astype(np.intp))
