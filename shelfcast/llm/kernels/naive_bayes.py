"""Counting and scoring for multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import iter_chunks, to_strings, to_struct
from shelfcast.llm.kernels.ngrams import SparseCounts, hashed_ngrams

UNDETERMINED = "und"


def _extract_features(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> Iterator[tuple[slice, SparseCounts]]:
    return hashed_ngrams(
        [f" {text.lower()} " if text else "" for text in to_strings(texts)],
        orders,
        bits,
    )


def count_ngrams(
    batches: Iterable[pa.RecordBatch], orders: Sequence[int], bits: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of ``lang`` and ``text`` into n-gram counts per language and hash bucket."""
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << bits, np.int64)
            for (texts,) in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for _, features in _extract_features(texts, orders, bits):
                    counts += np.bincount(features.columns, minlength=len(counts))
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes language classifier. ``log_likelihoods`` has shape (languages, hash buckets)."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    orders: Sequence[int]
    bits: int

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return to_struct(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for rows, features in _extract_features(texts, self.orders, self.bits):
            log_joint[:, rows] += [
                features.times(log_probs) for log_probs in self.log_likelihoods
            ]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return to_struct(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=0)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )
