"""Dictionary-encode the words in a batch of texts for exact, vectorised comparison."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import lengths_to_offsets, lengths_to_segment_ids

NO_WORD = -1
WINDOWS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace. ``ids`` holds their indices into ``distinct``, concatenated in text order."""

    distinct: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        # Splitting an empty text would give one empty word, whereas a null gives none.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pc.list_value_length(word_lists).fill_null(0).to_numpy(),
        )

    def windows(
        self, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Iterate over sliding windows of ``width`` words as (text IDs, starts in ``ids``, word IDs per position).

        Windows never span texts. A text with fewer words, but at least one, has one window padded with ``NO_WORD``.
        Large inputs are split into partitions, with identical windows always in the same partition.
        """
        n_windows = np.maximum(self.per_text - width + 1, self.per_text > 0)
        text_ids = lengths_to_segment_ids(n_windows)
        shifts = (
            lengths_to_offsets(self.per_text) - lengths_to_offsets(n_windows)
        ).astype(np.int32)
        starts = np.arange(len(text_ids), dtype=np.int32) + shifts[text_ids]
        padded = np.append(self.ids, np.full(width, NO_WORD, np.int32))

        def iter_word_columns(partition: np.ndarray | slice) -> Iterator[np.ndarray]:
            text_lengths = self.per_text[text_ids[partition]]
            window_starts = starts[partition]
            return (
                np.where(offset < text_lengths, padded[offset:][window_starts], NO_WORD)
                for offset in range(width)
            )

        partitions = [slice(None)]
        if (n_partitions := -(-len(text_ids) // WINDOWS_AT_ONCE)) > 1:
            partition_ids = sum(iter_word_columns(slice(None))) % n_partitions
            partitions = (
                np.flatnonzero(partition_ids == partition_id)
                for partition_id in range(n_partitions)
            )
        return (
            (text_ids[partition], starts[partition], list(iter_word_columns(partition)))
            for partition in partitions
        )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct row of 32-bit integers, in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by :func:`factorize_rows`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
