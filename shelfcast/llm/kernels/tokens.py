"""Batch kernels for the language model: tokenization, token counts, unit encoding, training and scoring."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import (
    to_flat_bytes,
    from_flat_bytes,
    map_chunks,
    lengths_to_offsets,
    lengths_to_segment_ids,
    iter_chunks,
    reduce_segments,
    to_lists,
    to_strings,
    to_struct,
)
from shelfcast.llm.kernels.descent import Adam, to_weight_chunks
from shelfcast.llm.kernels.gru import NetworkConfig

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

UNIT_DTYPE = np.dtype("<u2")

_MAX_UNHASHED_BYTES = 96


def tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into ASCII-lowercased words, followed by ``END_TOKEN``.

    A long word is replaced with its prefix, a space and its SHA-256 digest. This keeps every token small enough to
    broadcast while keeping distinct words distinct.
    """
    # Append a space: splitting on trailing whitespace produces the empty end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()).fill_null(""), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    is_long = pc.greater(pc.binary_length(token_lists.values), _MAX_UNHASHED_BYTES)
    if not (long_words := to_strings(token_lists.values.filter(is_long))):
        return token_lists
    digests = pa.array(
        [
            f"{word[:8]} {hashlib.sha256(word.encode()).hexdigest()}"
            for word in long_words
        ]
    )
    return pa.ListArray.from_arrays(
        token_lists.offsets, pc.replace_with_mask(token_lists.values, is_long, digests)
    )


def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the tokens in each batch's ``text`` column, yielding one row per distinct token per batch."""
    for batch in batches:
        counts = pc.value_counts(
            pa.chunked_array(
                [tokenize(texts).flatten() for (texts,) in iter_chunks(batch["text"])]
            )
        )
        yield pa.record_batch(
            {
                "token": counts.field("values").cast(batch["text"].type),
                "n": counts.field("counts"),
            }
        )


@dataclass(frozen=True)
class Lexicon:
    """The network's output units: ``tokens``, then ``prefixes`` of other words, then one catch-all unit.

    The first token is ``END_TOKEN``. ``masses`` holds each unit's smoothed count.
    """

    tokens: pa.Array
    prefixes: pa.Array
    prefix_length: int
    masses: np.ndarray

    def passages(self, texts: pa.Array, length: int) -> pa.Array:
        """Encode each text as unit IDs, packed into binary passages of at most ``length`` units."""
        token_lists = tokenize(texts)
        units = self.units_of(token_lists.flatten())
        n_units = pc.list_value_length(token_lists).to_numpy()
        n_passages = -(-n_units // length)
        text_ids = lengths_to_segment_ids(n_passages)
        offsets = lengths_to_offsets(n_passages)
        starts = (
            lengths_to_offsets(n_units)[text_ids]
            + (np.arange(len(text_ids)) - offsets[text_ids]) * length
        )
        return to_lists(
            from_flat_bytes(
                units.view(np.uint8),
                np.append(starts, len(units)) * UNIT_DTYPE.itemsize,
            ),
            offsets,
        )

    def units_of(self, tokens: pa.Array) -> np.ndarray:
        prefixes = pc.utf8_slice_codeunits(tokens, 0, self.prefix_length)
        prefix_units = pc.index_in(prefixes, self.prefixes).fill_null(
            len(self.prefixes)
        ).to_numpy() + len(self.tokens)
        token_units = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.masses)).to_numpy()
        )
        return np.minimum(token_units, prefix_units).astype(UNIT_DTYPE)


def train_on(
    batches: Iterable[pa.RecordBatch],
    network: NetworkConfig,
    weights: np.ndarray,
    rate: float,
    n_lanes: int,
    n_planned: int,
) -> Iterator[pa.RecordBatch]:
    """Resume training from ``weights`` on passages totalling about ``n_planned`` units, and yield the updated weights.

    Batch boundaries do not affect the result. The input is only split into chunks if it far exceeds ``n_planned``.
    """
    optimiser = Adam(weights.copy())
    buffer = np.zeros(0, UNIT_DTYPE)
    n_units = 0
    for batch in batches:
        units = to_flat_bytes(batch["passage"])[0].view(UNIT_DTYPE)
        buffer = np.append(buffer, units)
        n_units = n_units + len(units)
        while len(buffer) > 3 * n_planned:
            chunk, buffer = np.split(buffer, [2 * n_planned])
            network.train(optimiser, chunk, rate, n_lanes)
    if n_units:
        network.train(optimiser, buffer, rate, n_lanes)
        yield to_weight_chunks(optimiser.weights, n_units)


@dataclass(frozen=True)
class Scorer:
    """Compute a partial score for each text, and list the rare tokens whose counts are not available in the task."""

    lexicon: Lexicon
    network: NetworkConfig
    weights: np.ndarray
    common_tokens: pa.Array
    common_log_counts: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        token_stats = map_chunks(self._look_up, texts, size=1 << 22)
        units = token_stats.field("units").flatten().to_numpy()
        log_likelihoods = self.network.log2_likelihoods(self.weights, units) * np.log10(
            2
        )
        return to_struct(
            **{
                name: token_stats.field(name)
                for name in ("n_tokens", "log_counts", "rare_tokens")
            },
            log_scale=log_likelihoods - token_stats.field("log_masses").to_numpy(),
        )

    def _look_up(self, texts: pa.Array) -> pa.Array:
        token_lists = tokenize(texts)
        tokens = token_lists.flatten()
        lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
        units = self.lexicon.units_of(tokens)
        common_indices = (
            pc.index_in(tokens, self.common_tokens).fill_null(-1).to_numpy()
        )
        is_rare = common_indices < 0
        return to_struct(
            n_tokens=lengths,
            log_counts=reduce_segments(
                np.add, np.append(self.common_log_counts, 0.0)[common_indices], lengths
            ),
            rare_tokens=to_lists(
                tokens.filter(is_rare),
                lengths_to_offsets(reduce_segments(np.add, is_rare, lengths, np.int64)),
            ),
            units=to_lists(units, lengths_to_offsets(lengths)),
            log_masses=reduce_segments(
                np.add, np.log10(self.lexicon.masses)[units], lengths
            ),
        )
