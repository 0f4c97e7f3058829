"""MinHash keys, hashes and exact overlap counts for sets of word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import (
    PIECE_BYTES,
    to_flat_bytes,
    lengths_to_offsets,
    reduce_segments,
    matrix_to_lists,
    segments_in_window,
    to_lists,
    to_struct,
)
from shelfcast.llm.kernels.words import Words, is_first_occurrence, factorize_rows

PARITY_WORDS = 16


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers that decorrelates similar inputs."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def _hash_words(words: pa.Array) -> np.ndarray:
    data, lengths = to_flat_bytes(words)
    hashes = np.zeros(len(words), np.uint64)
    offsets = lengths_to_offsets(lengths)
    for start in range(0, len(data), PIECE_BYTES):
        window = data[start : start + PIECE_BYTES]
        rows, window_offsets = segments_in_window(offsets, start, len(window))
        positions = np.arange(start, start + len(window)) - np.repeat(
            offsets[rows], np.diff(window_offsets)
        )
        hashes[rows] += reduce_segments(
            np.add,
            _splitmix64((positions << 8 | window).view(np.uint64)),
            np.diff(window_offsets),
        )
    return hashes


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each text's distinct shingles, sorted by text index."""
    hashes, text_indices = map(
        np.concatenate, zip(*_iter_distinct_shingles(texts, width), strict=True)
    )
    order = np.argsort(text_indices, kind="stable")
    return hashes[order], text_indices[order]


def _iter_distinct_shingles(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = Words.of(pc.ascii_lower(texts))
    # Append a hash for the padding token used when a text is shorter than one shingle.
    word_hashes = np.append(_hash_words(words.distinct), np.uint64(0))
    hashes_by_position = [
        _splitmix64(word_hashes + np.uint64(position)) for position in range(width)
    ]
    for text_indices, _, word_ids in words.windows(width):
        hashes = sum(
            lookup[ids]
            for lookup, ids in zip(hashes_by_position, word_ids, strict=True)
        )
        is_first = is_first_occurrence(factorize_rows(text_indices, *word_ids))
        yield _splitmix64(hashes[is_first]), text_indices[is_first]


def sketch(
    texts: pa.Array, width: int, n_halves: int, hashes_per_half: int, seed: int
) -> pa.Array:
    """Return each text's distinct shingle count, 128-bit set fingerprint, and left and right MinHash half keys."""
    hashes, text_indices = _distinct_shingles(texts, width)
    sizes = np.bincount(text_indices, minlength=len(texts))
    hashes_32 = hashes.astype(np.uint32)
    half_keys = np.repeat(
        _splitmix64(np.arange(2 * n_halves, dtype=np.uint64))[:, None],
        len(texts),
        axis=1,
    )
    for factors in np.random.default_rng(seed).integers(
        1 << 32, size=(hashes_per_half, len(half_keys)), dtype=np.uint32
    ):
        # Multiplying by an odd number permutes the 32-bit integers.
        min_hashes = [
            reduce_segments(np.minimum, hashes_32 * factor, sizes)
            for factor in factors | np.uint32(1)
        ]
        half_keys = _splitmix64(half_keys ^ np.array(min_hashes))
    fingerprints = np.stack(
        [
            reduce_segments(np.add, values, sizes)
            for values in (hashes, _splitmix64(hashes))
        ],
        axis=1,
    )
    left, right = np.split(half_keys.view(np.int64), 2)
    return to_struct(
        n_shingles=sizes,
        set_key=pa.array([row.tobytes().hex() for row in fingerprints], pa.string()),
        left=matrix_to_lists(left.T),
        right=matrix_to_lists(right.T),
    )


def hashed_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's shingle hashes and a parity bitmap in which each hash toggles one bit.

    Shared shingles toggle the same bits, so the Hamming distance between two bitmaps is a lower bound on the size
    of the symmetric difference of their sets.
    """
    hashes, text_indices = _distinct_shingles(texts, width)
    n_bits = 64 * PARITY_WORDS
    bit_indices = (
        text_indices.astype(np.int64) * n_bits + hashes.view(np.int64) % n_bits
    )
    flip_counts = np.bincount(bit_indices, minlength=len(texts) * n_bits)
    return to_struct(
        shingles=to_lists(
            hashes.view(np.int64),
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        ),
        parity=matrix_to_lists(
            np.packbits(flip_counts & 1)
            .view(np.int64)
            .reshape(len(texts), PARITY_WORDS)
        ),
    )


def overlap(left_texts: pa.Array, right_texts: pa.Array, width: int) -> pa.Array:
    """Return the exact intersection and union sizes of each pair's shingle sets, comparing words, not hashes."""
    n_pairs = len(left_texts)
    n_intersection, n_union = np.zeros((2, n_pairs), np.int64)
    for text_indices, _, word_ids in Words.of(
        pc.ascii_lower(pa.concat_arrays([left_texts, right_texts]))
    ).windows(width):
        sides, pair_indices = np.divmod(text_indices, max(n_pairs, 1))
        shingle_ids = factorize_rows(pair_indices, *word_ids)
        pair_by_shingle = pair_indices[is_first_occurrence(shingle_ids)]
        is_on_side = np.zeros((2, len(pair_by_shingle)), bool)
        is_on_side[sides, shingle_ids] = True
        n_intersection += np.bincount(
            pair_by_shingle[is_on_side.all(axis=0)], minlength=n_pairs
        )
        n_union += np.bincount(pair_by_shingle, minlength=n_pairs)
    return to_struct(n_common=n_intersection, n_either=n_union)
