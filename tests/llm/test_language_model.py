import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_model
from shelfcast.llm.kernels import gru
from shelfcast.llm.kernels.descent import unflatten_weights
from shelfcast.llm.kernels.gru import END, NetworkConfig
from shelfcast.llm.kernels.tokens import tokenize
from shelfcast.llm.language_model import (
    LanguageModelSettings,
    common_tokens,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    random_text,
    add_conflicting_columns,
    split_words,
)

TINY_NETWORK = NetworkConfig(
    n_classes=3, class_size=4, embedding_size=3, hidden_size=5, window=4
)
CYCLE_WORDS = random_text("cycle", 12).split()
LONG_WORD = "long" * 500


def tokens_of(text):
    return [*split_words(ascii_lower(text)), ""]


def random_weights(network):
    return np.random.default_rng(1).normal(
        0, 0.6, len(network.initial_weights(np.ones(network.n_units), 0))
    )


def reference_log2_likelihood(network, weights, units):
    """Compute a sequence's log2 likelihood token by token using the standard GRU equations."""
    params = unflatten_weights(weights, network.shapes)
    size = network.hidden_size
    state = np.zeros(size)
    prev_unit = END
    log2_likelihood = 0.0
    for unit in units:
        input_proj = (
            params.from_input @ params.embedding[prev_unit] + params.gate_bias[:, 0]
        )
        hidden_proj = params.from_state @ state
        reset, update = np.split(
            1 / (1 + np.exp(-2 * (input_proj + hidden_proj)[: 2 * size])), 2
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2 * size :] + reset * hidden_proj[2 * size :]
        )
        class_idx, member_idx = divmod(int(unit), network.class_size)
        class_scores = 2 ** (params.to_class @ state + params.class_bias[:, 0])
        member_scores = 2 ** (
            params.to_member[class_idx] @ state + params.member_bias[class_idx, :, 0]
        )
        log2_likelihood += math.log2(
            class_scores[class_idx]
            / class_scores.sum()
            * member_scores[member_idx]
            / member_scores.sum()
        )
        prev_unit = unit
    return log2_likelihood


def test_hidden_state_carries_across_windows_and_resets_between_documents():
    rng = np.random.default_rng(2)
    weights = random_weights(TINY_NETWORK)
    sequences = [
        [*rng.integers(1, TINY_NETWORK.n_units, length), END]
        for length in (0, 37, 3, 0, 4, 20, 21, 1, 9, 30)
    ]
    expected = [
        reference_log2_likelihood(TINY_NETWORK, weights, sequence)
        for sequence in sequences
    ]
    assert TINY_NETWORK.log2_likelihoods(
        weights, np.concatenate(sequences)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("update_bias", [0, -4], ids=["forgetful", "long memory"])
@pytest.mark.parametrize("lane_steps", [1, 7, 150])
def test_hidden_state_carries_across_lanes(monkeypatch, lane_steps, update_bias):
    monkeypatch.setattr(gru, "_MIN_LANE_STEPS", lane_steps)
    rng = np.random.default_rng(3)
    weights = random_weights(TINY_NETWORK)
    unflatten_weights(weights, TINY_NETWORK.shapes).gate_bias[
        TINY_NETWORK.hidden_size : 2 * TINY_NETWORK.hidden_size
    ] = update_bias
    sequences = [
        [*rng.integers(1, TINY_NETWORK.n_units, length), END]
        for length in (5, 600, 0, 0, 6, 90)
    ]
    expected = [
        reference_log2_likelihood(TINY_NETWORK, weights, sequence)
        for sequence in sequences
    ]
    assert TINY_NETWORK.log2_likelihoods(
        weights, np.concatenate(sequences)
    ) == pytest.approx(expected, rel=1e-11)


def test_long_text_is_scored_in_parallel_lanes(monkeypatch):
    windows, original_recurrence = [], gru._Recurrence
    monkeypatch.setattr(
        gru,
        "_Recurrence",
        lambda params, inputs, state: windows.append(inputs)
        or original_recurrence(params, inputs, state),
    )
    units = np.append(
        np.random.default_rng(4).integers(1, TINY_NETWORK.n_units, 100_000), END
    )
    TINY_NETWORK.log2_likelihoods(
        random_weights(TINY_NETWORK).astype(np.float32), units
    )
    assert sum(map(len, windows)) < 0.02 * len(units) and sum(
        map(np.size, windows)
    ) < 1.2 * len(units)


def test_backpropagation_matches_finite_differences():
    network = replace(TINY_NETWORK, window=6)
    weights = random_weights(TINY_NETWORK)
    lanes = np.array([[3, 7, END, 11, 2, END], [5, 5, 9, 1, 4, END]])

    def loss(perturbed_weights):
        return (
            -network.log2_likelihoods(perturbed_weights, lanes.ravel()).sum()
            / lanes.size
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert next(network.gradients(weights, lanes.T)) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


@pytest.fixture(scope="module")
def training_rows():
    cyclic_rows = [
        (n, " ".join((CYCLE_WORDS * 6)[n % 12 :]) + " " + random_text(n, 2), "web")
        for n in range(150)
    ]
    return [*cyclic_rows, *EDGE_CASE_ROWS[:9], (150, f"{LONG_WORD} " * 30, "web")]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    settings = LanguageModelSettings(
        NetworkConfig(n_classes=8, class_size=8), n_epochs=2, learning_rate=0.08
    )
    return fit_language_model(
        add_conflicting_columns(make_documents_df(spark, training_rows)), settings
    )


@pytest.mark.parametrize("n_common", [0, 5, 10_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, model, training_rows, n_common
):
    counts = Counter(token for _, text, _ in training_rows for token in tokens_of(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    rows = EDGE_CASE_ROWS + training_rows[:3]
    scored = score_documents(
        add_conflicting_columns(make_documents_df(spark, rows)),
        model,
        n_common=n_common,
    ).collect()
    assert len(scored) == len(rows)
    by_key = {(row.doc_id, row.n_tokens): row for row in scored}
    for doc_id, text, _ in rows:
        tokens = tokens_of(text)
        row = by_key[doc_id, len(tokens)]
        assert row.n_known == sum(token in counts for token in tokens)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0
        if len(tokens) < 100:
            units = model.lexicon.units_of(pa.array(tokens))
            within_unit_probs = (
                np.array([counts[token] + 0.5 for token in tokens])
                / model.lexicon.masses[units]
            )
            log2_likelihood = reference_log2_likelihood(
                model.network, model.weights, units
            )
            assert row.score == pytest.approx(
                log2_likelihood * math.log10(2) + np.log10(within_unit_probs).sum(),
                rel=1e-4,
            )


def test_smoothed_token_counts_do_not_exceed_unit_mass(model):
    counts = model.counts.toArrow()
    units = model.lexicon.units_of(counts["token"].combine_chunks())
    residual_mass = model.lexicon.masses - np.bincount(
        units, counts["n"].to_numpy() + 0.5, model.network.n_units
    )
    n_dedicated = len(model.lexicon.tokens)
    assert set(residual_mass[:n_dedicated]) == {0} and set(
        residual_mass[n_dedicated:]
    ) == {0.5}


def test_model_learns_word_order(spark, model):
    ordered_words = CYCLE_WORDS * 3
    rows = [
        (1, " ".join(ordered_words), None),
        (2, " ".join(random.Random(0).sample(ordered_words, len(ordered_words))), None),
    ]
    in_order, shuffled = sorted(
        score_documents(make_documents_df(spark, rows), model).collect()
    )
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert in_order.score > in_order.base_score + 10 > shuffled.score


def test_empty_corpus_returns_uniform_model_and_no_scores(spark):
    untrained = fit_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), untrained).collect() == []
    row = score_documents(
        make_documents_df(spark, [(1, "some words", None)]), untrained
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score == pytest.approx(3 * math.log10(1 / untrained.network.n_units))


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_common_tokens_respects_limit(spark, limit, expected):
    rows = [("a", 2**62), ("b", 7), ("c", 7), ("d", 1)]
    common = common_tokens(spark.createDataFrame(rows, "token string, n long"), limit)
    assert sorted(common["token"].to_pylist()) == list(expected)


def test_frequent_long_word_gets_dedicated_unit_with_bounded_token_length(model):
    long_token, similar_token, _ = (
        tokenize(pa.array([f"{LONG_WORD} {LONG_WORD}x"])).flatten().to_pylist()
    )
    lexicon_tokens = model.lexicon.tokens.to_pylist()
    assert (
        long_token in lexicon_tokens
        and similar_token not in lexicon_tokens
        and len(long_token) < 100
    )


def test_passages_contain_each_unit_exactly_once(model):
    texts = pa.array(["", " ".join(CYCLE_WORDS[:4]), " ".join(CYCLE_WORDS), None])
    passages = model.lexicon.passages(texts, 5).to_pylist()
    assert [
        [len(passage) // 2 for passage in doc_passages] for doc_passages in passages
    ] == [[1], [5], [5, 5, 3], [1]]
    assert (
        b"".join(sum(passages, []))
        == model.lexicon.units_of(tokenize(texts).flatten()).tobytes()
    )


def test_weights_are_independent_of_partitioning_and_batch_size(
    spark, configure, monkeypatch, training_rows
):
    monkeypatch.setattr(language_model, "MAX_LANES", 16)
    settings = LanguageModelSettings(
        NetworkConfig(n_classes=8, class_size=8), steps_per_round=8
    )
    weights = []
    for n_partitions, batch_size in ((1, 10_000), (32, 3)):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        weights.append(
            fit_language_model(
                make_documents_df(spark, training_rows).repartition(n_partitions),
                settings,
            ).weights
        )
    assert weights[0] == pytest.approx(weights[1], abs=1e-5)
