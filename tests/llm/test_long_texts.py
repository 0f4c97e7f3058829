"""Test that kernels process long texts in chunks, bounding memory usage without changing results."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import bpe
from shelfcast.llm.kernels import merges, ngrams, shingles, words
from shelfcast.llm.kernels.naive_bayes import NaiveBayes
from shelfcast.llm.kernels.statistics import text_statistics
from shelfcast.llm.kernels.subwords import SubwordFeaturizer, predict
from tests.llm.corpus import EDGE_CASE_ROWS, random_text

KERNELS = ("statistics", "sketch", "overlap", "language", "toxicity", "bpe")


@pytest.fixture(scope="module")
def kernels(spark):
    # Use integer-valued weights so floating-point sums do not depend on summation order.
    weights = np.random.default_rng(0).integers(-2, 3, (2, 1 << 10)).astype(float)
    return {
        "statistics": text_statistics,
        "sketch": partial(
            shingles.sketch, width=5, n_halves=3, hashes_per_half=2, seed=0
        ),
        "overlap": lambda texts: shingles.overlap(texts, texts[::-1], 5),
        "language": NaiveBayes(["a", "b"], np.zeros(2), weights, (1, 2, 3), 10).predict,
        "toxicity": partial(
            predict,
            subwords=SubwordFeaturizer(bits=10),
            gap_of_bucket=weights[0],
            bias=0,
        ),
        "bpe": bpe.load_tokenizer(spark).encode,
    }


def set_chunk_size(monkeypatch, n_chars):
    monkeypatch.setattr(words, "WINDOWS_AT_ONCE", n_chars)
    monkeypatch.setattr(ngrams, "WINDOW_CHARS", n_chars)
    monkeypatch.setattr(shingles, "PIECE_BYTES", n_chars)
    monkeypatch.setattr(merges, "STRETCH_CHARS", n_chars)


@pytest.mark.parametrize("name", KERNELS)
@pytest.mark.parametrize("n_chars", [1, 7, 100])
def test_results_are_independent_of_chunk_size(kernels, monkeypatch, name, n_chars):
    edge_case_text = (
        f"it's  we'll \n\n x<|endoftext|> {'z' * 40}\r\n{random_text(1, 12)} " * 3
    )
    texts = pa.array(
        [
            edge_case_text,
            *(text or "" for _, text, _ in EDGE_CASE_ROWS[:9]),
            "two words",
            edge_case_text[:90],
        ]
    )
    expected = kernels[name](texts).to_pylist()
    set_chunk_size(monkeypatch, n_chars)
    assert kernels[name](texts).to_pylist() == expected


@pytest.mark.parametrize("name", KERNELS)
def test_peak_memory_is_bounded_by_small_multiple_of_text_size(
    kernels, monkeypatch, name
):
    text = " ".join(
        np.random.default_rng(0).choice(random_text(0, 2_000).split(), 200_000)
    )
    texts = pa.array([text, ""])
    set_chunk_size(monkeypatch, 10_000)
    tracemalloc.start()
    try:
        kernels[name](texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * len(text) * (2 if name == "overlap" else 1)
