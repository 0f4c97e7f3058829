"""Utilities for chunking Arrow batches and converting between Arrow columns and flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text; at this chunk size they still fit in CPU cache.
PIECE_BYTES = 1 << 18

_BYTES_PER_ROW = 64


def iter_chunks(
    *columns: pa.Array, size: int = PIECE_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield one or more chunks of whole rows, each with about ``size`` text bytes or list elements across columns."""
    lengths = np.full(len(columns[0]), _BYTES_PER_ROW)
    for column in columns:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        lengths += length_fn(column).fill_null(0).to_numpy()
    for row_slice in slice_by_size(lengths, size):
        yield tuple(column[row_slice] for column in columns)


def slice_by_size(lengths: Sequence[int] | np.ndarray, size: int) -> list[slice]:
    """Return one or more slices of consecutive items, each with a total length of about ``size``."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // size)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(lengths)])
    ]


def segments_in_window(
    offsets: np.ndarray, start: int, length: int
) -> tuple[slice, np.ndarray]:
    """Return the slice of contiguous segments that overlap a window, and their offsets relative to that window."""
    segments = slice(
        np.searchsorted(offsets, start, "right") - 1,
        np.searchsorted(offsets, start + length),
    )
    return segments, np.clip(
        offsets[segments.start : segments.stop + 1] - start, 0, length
    )


def map_chunks(
    kernel: Callable[..., pa.Array], *columns: pa.Array, size: int = PIECE_BYTES
) -> pa.Array:
    return pa.concat_arrays(
        [kernel(*chunk) for chunk in iter_chunks(*columns, size=size)]
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches by a sorted numeric or boolean column, streaming each group instead of buffering it."""

    def split_on_key_change() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(np.diff(batch[key].to_numpy(zero_copy_only=False))) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(split_on_key_change(), lambda batch: batch[key][0].as_py())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc`` (e.g. sum or minimum). Empty segments yield 0."""
    results = np.zeros(len(lengths), dtype or values.dtype)
    is_nonempty = lengths > 0
    results[is_nonempty] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=results.dtype
    )
    return results


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a float64 matrix, truncating or zero-padding each row to ``width``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if lengths.max(initial=0) > width:
        values = values[
            np.arange(len(values)) - lengths_to_offsets(lengths)[:-1].repeat(lengths)
            < width
        ]
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    """Encode the non-zero entries of a task's partial sum as rows of ``cell`` (flat index) and ``value``."""
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"cell": indices, "value": values.ravel()[indices].astype(np.float64)}
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the length of each string. The input must not contain nulls."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings) or data_buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings), np.int32)
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings, and invalid UTF-8 becomes the replacement character."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, np.fromiter(map(len, strings), np.int64, len(strings))
