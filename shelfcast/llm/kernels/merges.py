"""Vectorized byte-level byte-pair encoding (BPE) for batches of text."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import (
    to_code_points,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    slice_by_size,
    to_lists,
    to_strings,
)

# Character classes for pre-tokenization. A run of characters in the same class forms a word.
OTHER, LETTER, NUMBER, SPACE = range(4)

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN = -1

STRETCH_CHARS = 2 << 20
_END_OF_WORD = re.compile(r"\S(?=[ \t\n\r])")


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary and its merge rules, stored as arrays for vectorized lookup.

    ``pair_keys`` holds the sorted keys ``left * len(token_bytes) + right`` of all merges, followed by a larger
    sentinel. ``pair_ranks`` holds the corresponding ranks. ``can_join`` marks byte pairs that are adjacent in at
    least one token.
    """

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    id_of_rank: np.ndarray
    can_join: np.ndarray
    character_kinds: np.ndarray
    added_ids: Mapping[str, int]

    def encode(self, texts: pa.Array) -> pa.Array:
        added_tokens = sorted(self.added_ids, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})")
        text_segments = [
            [chunk for part in pattern.split(text) for chunk in self._stretches(part)]
            for text in to_strings(texts)
        ]
        segments = [segment for chunks in text_segments for segment in chunks]
        batch_slices = slice_by_size(
            [len(segment) for segment in segments], STRETCH_CHARS
        )
        ids = pa.concat_arrays(
            [
                self._encode_with_added_tokens(segments[batch_slice])
                for batch_slice in batch_slices
            ]
        )
        return to_lists(
            ids.values,
            ids.offsets.to_numpy()[
                lengths_to_offsets([len(chunks) for chunks in text_segments])
            ],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        data, lengths = to_flat_bytes(self.token_bytes.take(valid_ids).fill_null(b""))
        offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        return pa.array(to_strings(from_flat_bytes(data, offsets)), pa.string())

    def encode_and_verify(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["token_ids", "round_trips"]
        )

    def _stretches(self, segment: str) -> Iterator[str]:
        """Split a long segment into chunks at the start of a whitespace run, which is always a word boundary."""
        start = 0
        while segment not in self.added_ids and (
            match := _END_OF_WORD.search(segment, start + STRETCH_CHARS)
        ):
            yield segment[start : match.end()]
            start = match.end()
        yield segment[start:]

    def _encode_with_added_tokens(self, segments: Sequence[str]) -> pa.Array:
        # Encode each added token as a single-byte placeholder, then substitute its real ID.
        ids, offsets = self._encode_segments(
            [" " if segment in self.added_ids else segment for segment in segments]
        )
        for segment, start in zip(segments, offsets, strict=False):
            if segment in self.added_ids:
                ids[start] = self.added_ids[segment]
        return to_lists(ids, offsets)

    def _encode_segments(
        self, segments: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-segment offsets. Each distinct word is encoded only once."""
        code_points, lengths = to_code_points(segments)
        segment_offsets = lengths_to_offsets(lengths)
        word_offsets = _find_word_boundaries(
            code_points, self.character_kinds[code_points], segment_offsets
        )
        data = np.frombuffer("".join(segments).encode(), np.uint8)
        char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        words = from_flat_bytes(
            data, char_byte_offsets[word_offsets]
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy().copy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, segment_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, lengths = to_flat_bytes(words)
        offsets = lengths_to_offsets(lengths)
        # No merge spans bytes that are never adjacent in a token. Splitting there saves iterations on long words.
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self.can_join[data[:-1], data[1:]]
        is_start[offsets[:-1]] = True
        token_ids = self._merge(self.byte_ids[data], is_start)
        return to_lists(
            token_ids[token_ids >= 0], lengths_to_offsets(token_ids >= 0)[offsets]
        )

    def _merge(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the token ID starting at each byte, or -1. Each iteration merges every word's lowest-ranked pair."""
        token_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), _UNKNOWN, np.int32)
        while len(symbols):
            unranked = np.flatnonzero(ranks == _UNKNOWN)
            successors = (unranked + 1) % len(symbols)
            ranks[unranked] = np.where(
                is_start[successors],
                NO_MERGE,
                self._ranks(symbols[unranked], symbols[successors]),
            )

            starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != NO_MERGE
            token_ids[positions[~is_active]] = symbols[~is_active]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self.id_of_rank[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts - 1] = _UNKNOWN
            is_active[pair_starts + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols, is_start, positions, ranks = (
                column[remaining] for column in (symbols, is_start, positions, ranks)
            )
        return token_ids

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) * len(self.token_bytes) + right_ids
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (such as a repeated symbol)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


def _find_word_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start offset of each word under byte-level pre-tokenization, plus the final end offset.

    A word is a contraction or a run of characters in the same class. When a word follows whitespace, the last
    whitespace character is split off and, if it is a space, becomes that word's prefix.
    """
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    precedes_word = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
        precedes_word & (code_points[:-1] == ord(" "))
    )
    is_boundary[: len(precedes_word)] |= precedes_word

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1] = False
        is_boundary[starts + len(contraction)] = True
    return np.flatnonzero(is_boundary)
