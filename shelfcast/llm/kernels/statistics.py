"""Per-text word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import to_flat_bytes, reduce_segments, to_struct
from shelfcast.llm.kernels.words import Words, is_first_occurrence, factorize_rows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def text_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    word_bytes, byte_lengths = to_flat_bytes(words.distinct)
    symbol_counts = reduce_segments(
        np.add, np.isin(word_bytes, list(SYMBOLS), kind="sort"), byte_lengths, np.int64
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, words.per_text, np.int64)

    return to_struct(
        n_words=words.per_text.astype(np.int64),
        word_chars=sum_per_text(pc.utf8_length(words.distinct).to_numpy()[words.ids]),
        n_symbols=sum_per_text(symbol_counts[words.ids]),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=sum_per_text(_is_in_repeated_ngram(words)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_ids = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    is_duplicate = ~is_first_occurrence(
        factorize_rows(text_ids, lines.dictionary_encode().indices.to_numpy())
    )
    return np.bincount(text_ids[has_word & is_duplicate], minlength=len(texts))


def _is_in_repeated_ngram(words: Words) -> np.ndarray:
    is_covered = np.zeros(len(words.ids), bool)
    for text_ids, starts, word_columns in words.windows(REPEAT_WINDOW):
        ngram_codes = factorize_rows(text_ids, *word_columns)
        repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
        is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
