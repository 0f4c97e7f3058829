import string

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import toxicity
from shelfcast.llm.kernels import ngrams
from shelfcast.llm.kernels.descent import unflatten_weights
from shelfcast.llm.kernels.subwords import Layers, SubwordFeaturizer, sum_slopes
from shelfcast.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    add_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults, plus misspellings that do not appear in the training data.
INSULTS = ("grobblewort", "snarkfuzzle", "vexmongrel")
MISSPELLINGS = ("GROBBLEWORTS!", "snarkfuzle", "vexxmongrel")


def make_text_with_word(seed, word):
    return f"{random_text(seed, 20)} {word} {random_text(-seed, 20)} {word}"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            n,
            make_text_with_word(
                n, INSULTS[n % 3] if n % 5 == 0 else random_text(n + 0.5, 1)
            ),
            "web",
        )
        for n in range(1, 901)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(1, 901)]
    edge_case_labels = [
        (5, 0),
        (6, None),
        (None, 1),
        (123456, 1),
        (9001, 0),
        (9004, 0),
        (9006, 0),
    ]
    return add_conflicting_columns(
        make_documents_df(spark, rows + EDGE_CASE_ROWS)
    ), add_conflicting_columns(
        make_documents_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def reference_probability(model, text):
    """Compute the toxicity probability by looking up each n-gram embedding, mean pooling and applying the softmax layer."""
    params = unflatten_weights(model.weights, model.layers.shapes)
    subwords = model.subwords
    embeddings = dict(zip(model.buckets, params.embedding, strict=True))
    total = 0 * params.to_class[0]
    n_ngrams = 0
    for word in (
        f"<{word.lower().strip(string.punctuation)}>" for word in split_words(text)
    ):
        for ngram in (
            word[start : start + n]
            for n in subwords.orders
            for start in range(len(word) - n + 1)
        ):
            _, bags = next(ngrams.hashed_ngrams([ngram], [len(ngram)], subwords.bits))
            total = total + embeddings.get(bags.columns[0], 0)
            n_ngrams = n_ngrams + 1
    exp_logits = np.exp(
        params.to_class @ total / (n_ngrams + subwords.smoothing) + params.bias
    )
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_softmax_of_mean_embedding(spark, model):
    rows = [
        (0, make_text_with_word(0, MISSPELLINGS[0]), None),
        (1, INSULTS[1], None),
        *EDGE_CASE_ROWS[:9],
    ]
    scored = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert [row.score for row in scored] == pytest.approx(
        [reference_probability(model, row.text) for row in scored]
    )


def test_distributed_training_matches_single_task(configure, monkeypatch, examples):
    settings = ToxicitySettings(n_steps=4)
    single_task_model = fit_toxicity_model(*examples, settings=settings)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.files.minPartitionNum", 32)
    monkeypatch.setattr(toxicity, "_FEATURES_PER_TASK", 1)
    assert fit_toxicity_model(*examples, settings=settings).weights == pytest.approx(
        single_task_model.weights, abs=1e-9
    )


@pytest.mark.parametrize(
    "words, is_toxic",
    [(INSULTS, True), (MISSPELLINGS, True), (("kindly", "tea", "mat"), False)],
)
def test_held_out_texts_are_classified_correctly(spark, model, words, is_toxic):
    rows = [(n, make_text_with_word(n, words[n % 3]), None) for n in range(1000, 1030)]
    assert {
        row.score >= 0.3
        for row in score_toxicity(make_documents_df(spark, rows), model).collect()
    } == {is_toxic}


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    rows = score_toxicity(
        add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize("window", [3, 1000])
def test_gradient_of_both_layers_matches_finite_differences(monkeypatch, window):
    monkeypatch.setattr(ngrams, "WINDOW_CHARS", window)
    subwords = SubwordFeaturizer(bits=4, smoothing=2)
    buckets = np.arange(1, 16, 2)
    layers = Layers(8, 3)
    texts = ["one two two", "", "three"]
    labels = [True, False, False]
    weights = np.random.default_rng(0).normal(
        0, 0.3, len(layers.initial_weights(0.5, 0))
    )

    def loss(params):
        toxic_probs = np.array(
            [
                reference_probability(
                    ToxicityModel(subwords, buckets, layers, params), text
                )
                for text in texts
            ]
        )
        return -np.log(np.where(labels, toxic_probs, 1 - toxic_probs)).sum()

    batch = pa.RecordBatch.from_struct_array(
        subwords.features(pa.array(texts), buckets)
    )
    gradient_sums = next(
        sum_slopes(
            [batch.append_column("label", pa.array(labels))], layers.gaps(weights)
        )
    )
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert layers.gradient(
        weights, np.bincount(gradient_sums["cell"], gradient_sums["value"])
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_empty_training_set_gives_score_of_one_half(spark):
    untrained_model = fit_toxicity_model(
        make_documents_df(spark, []), make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "text", None)]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []


def test_trains_on_single_class_with_null_text(spark):
    docs_df = make_documents_df(spark, [(1, None, None)])
    model = fit_toxicity_model(
        docs_df,
        make_documents_df(spark, [(1, 0)], LABEL_SCHEMA),
        settings=ToxicitySettings(n_steps=3),
    )
    assert score_toxicity(docs_df, model).first().score < 0.3
