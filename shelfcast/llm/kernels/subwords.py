"""Binary softmax classifier over the mean embedding of a text's hashed character n-grams.

Mean pooling and the output layer are both linear, so each bucket's embedding is first projected onto the logit gap
(the difference between the two logits). Tasks then only need one scalar per bucket.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import (
    to_sparse_batch,
    lengths_to_segment_ids,
    iter_chunks,
    reduce_segments,
    to_lists,
    to_strings,
    to_struct,
)
from shelfcast.llm.kernels.descent import Shapes, unflatten_weights
from shelfcast.llm.kernels.ngrams import SparseCounts, hashed_ngrams
from shelfcast.llm.kernels.words import Words

FEATURES_SCHEMA = "columns array<int>, shares array<double>"


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Convert texts to bags of character n-grams, after lowercasing each word and stripping surrounding punctuation.

    Every mean includes ``smoothing`` extra zero vectors, so one spurious match cannot dominate a short text.
    """

    orders: tuple[int, ...] = (3, 4, 5)
    bits: int = 18
    smoothing: float = 100.0

    def means(self, texts: pa.Array, bucket_values: np.ndarray) -> np.ndarray:
        """Return the smoothed mean of ``bucket_values`` over each text's n-grams."""
        word_counts, words, ngram_weights = self._split(texts)
        word_sums = np.zeros(len(words))
        for rows, ngram_counts in hashed_ngrams(words, self.orders, self.bits):
            word_sums[rows] += ngram_counts.times(bucket_values)
        return word_counts.times(word_sums) * ngram_weights

    def count_by_class(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count bucket occurrences in ``text`` for each ``label``, counting each word once per text."""
        counts = np.zeros((2, 1 << self.bits))
        for batch in batches:
            for label, class_counts in enumerate(counts):
                for (texts,) in iter_chunks(
                    batch["text"].filter(pc.equal(batch["label"], bool(label))),
                    size=1 << 21,
                ):
                    word_counts, words, _ = self._split(texts)
                    doc_freqs = np.bincount(
                        _count_text_word_pairs(word_counts, len(words))[1],
                        minlength=len(words),
                    )
                    for rows, ngram_counts in hashed_ngrams(
                        words, self.orders, self.bits
                    ):
                        class_counts += ngram_counts.transposed_times(
                            doc_freqs[rows], len(class_counts)
                        )
        yield to_sparse_batch(counts)

    def features(self, texts: pa.Array, buckets: np.ndarray) -> pa.Array:
        """Return a sparse vector per text: ``columns`` index into ``buckets``, ``shares`` are their pooling weights."""
        word_counts, words, ngram_weights = self._split(texts)
        bucket_to_column = np.full(1 << self.bits, -1)
        width = len(buckets) + 1
        bucket_to_column[buckets] = np.arange(len(buckets))
        hits = [np.zeros(0, np.int64)]
        for rows, ngram_counts in hashed_ngrams(words, self.orders, self.bits):
            columns = bucket_to_column[ngram_counts.columns]
            hits.append(
                (
                    np.arange(rows.start, rows.stop).repeat(ngram_counts.sizes) * width
                    + columns
                )[columns >= 0]
            )
        hit_words, hit_columns = np.divmod(np.sort(np.concatenate(hits)), width)
        word_columns = to_lists(
            hit_columns, np.searchsorted(hit_words, np.arange(len(words) + 1))
        )

        text_ids, word_ids, pair_counts = _count_text_word_pairs(
            word_counts, len(words)
        )
        pair_columns = word_columns.take(word_ids)
        pair_ids = pc.list_parent_indices(pair_columns).to_numpy()
        cells, inverse = np.unique(
            text_ids[pair_ids] * width + pair_columns.flatten().to_numpy(),
            return_inverse=True,
        )
        cell_text_ids, columns = np.divmod(cells, width)
        offsets = np.searchsorted(cell_text_ids, np.arange(len(texts) + 1))
        return to_struct(
            columns=to_lists(columns.astype(np.int32), offsets),
            shares=to_lists(
                np.bincount(inverse, pair_counts[pair_ids])
                * ngram_weights[cell_text_ids],
                offsets,
            ),
        )

    def _split(self, texts: pa.Array) -> tuple[SparseCounts, list[str], np.ndarray]:
        """Return word counts per text, the vocabulary with boundary markers, and the weight of an n-gram per text."""
        words = Words.of(texts)
        vocab = [
            f"<{word.lower().strip(string.punctuation)}>"
            for word in to_strings(words.distinct)
        ]
        lengths = np.fromiter(map(len, vocab), np.int64, len(vocab))
        word_counts = SparseCounts(words.per_text, words.ids)
        n_ngrams = word_counts.times(
            sum(np.maximum(lengths - order + 1, 0) for order in self.orders)
        )
        return word_counts, vocab, 1 / np.maximum(n_ngrams + self.smoothing, 1)


def _count_text_word_pairs(
    word_counts: SparseCounts, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text IDs, word IDs and counts of the distinct (text, word) pairs."""
    pairs = (
        lengths_to_segment_ids(word_counts.sizes).astype(np.int64) * n_words
        + word_counts.columns
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs, max(n_words, 1)), counts


def bucket_significance(
    negatives: np.ndarray, positives: np.ndarray, n_standard_errors: float
) -> np.ndarray:
    """Score each bucket by how far its absolute log frequency ratio exceeds ``n_standard_errors`` standard errors."""
    positive_rate = (positives.sum() + 1) / (positives.sum() + negatives.sum() + 2)
    log_ratio = np.log(
        (positives / positive_rate + 1) / (negatives / (1 - positive_rate) + 1)
    )
    standard_error = np.sqrt(
        1 / (positives + positive_rate) + 1 / (negatives + 1 - positive_rate)
    )
    return np.round(
        3 * np.maximum(np.abs(log_ratio) - n_standard_errors * standard_error, 0) ** 2,
        1,
    )


@dataclass(frozen=True)
class Layers:
    """An embedding table with ``n_buckets`` rows and the output layer, stored in one flat weight vector."""

    n_buckets: int
    embedding_size: int

    @property
    def shapes(self) -> Shapes:
        return {
            "embedding": (self.n_buckets, self.embedding_size),
            "to_class": (2, self.embedding_size),
            "bias": (2,),
        }

    def initial_weights(self, positive_rate: float, seed: int) -> np.ndarray:
        """Return initial weights that predict ``positive_rate`` for every text."""
        direction = np.random.default_rng(seed).normal(0, 0.5, self.embedding_size)
        embedding = np.zeros(self.n_buckets * self.embedding_size)
        return np.concatenate(
            [
                embedding,
                -direction,
                direction,
                np.log([1 - positive_rate, positive_rate]),
            ]
        )

    def gaps(self, weights: np.ndarray) -> np.ndarray:
        """Return each bucket's contribution to the logit gap, followed by that of the bias."""
        params = unflatten_weights(weights, self.shapes)
        return np.append(
            params.embedding @ (params.to_class[1] - params.to_class[0]),
            params.bias[1] - params.bias[0],
        )

    def gradient(self, weights: np.ndarray, gap_grads: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient with respect to :meth:`gaps` to all weights."""
        gradient = np.empty_like(weights)
        params = unflatten_weights(weights, self.shapes)
        grads = unflatten_weights(gradient, self.shapes)
        grads.embedding[:] = np.outer(
            gap_grads[:-1], params.to_class[1] - params.to_class[0]
        )
        grads.to_class[:] = np.outer([-1, 1], gap_grads[:-1] @ params.embedding)
        grads.bias[:] = -gap_grads[-1], gap_grads[-1]
        return gradient


def sum_slopes(
    batches: Iterable[pa.RecordBatch], gaps: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the cross-entropy gradients with respect to ``gaps`` over rows with ``FEATURES_SCHEMA`` and a ``label``."""
    gap_grads = np.zeros_like(gaps)
    for batch in batches:
        sizes = pc.list_value_length(batch["columns"]).to_numpy()
        columns, values = (
            batch[name].flatten().to_numpy() for name in ("columns", "shares")
        )
        probabilities = _sigmoid(
            reduce_segments(np.add, gaps[columns] * values, sizes) + gaps[-1]
        )
        errors = probabilities - batch["label"].to_numpy(zero_copy_only=False)
        gap_grads += np.append(
            np.bincount(columns, values * errors.repeat(sizes), len(gaps) - 1),
            errors.sum(),
        )
    yield to_sparse_batch(gap_grads)


def predict(
    texts: pa.Array, subwords: SubwordFeaturizer, gap_of_bucket: np.ndarray, bias: float
) -> pa.Array:
    """Return the softmax probability of class 1 for each text."""
    return pa.array(_sigmoid(subwords.means(texts, gap_of_bucket) + bias))


def _sigmoid(gaps: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -gaps))
