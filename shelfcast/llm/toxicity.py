"""Bag-of-subwords toxicity classifier: averaged n-gram embeddings followed by a linear softmax layer.

Each word is represented as the sum of its character n-gram embeddings, so a misspelling or inflection that is absent
from the training data still shares most of its embeddings with a known word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, size

from shelfcast.functions.csv_fields import column_named
from shelfcast.functions.stats import total
from shelfcast.llm.averaging import sum_arrays
from shelfcast.llm.kernels.descent import Adam, unflatten_weights
from shelfcast.llm.kernels.subwords import (
    FEATURES_SCHEMA,
    Layers,
    SubwordFeaturizer,
    bucket_significance,
    predict,
    sum_slopes,
)
from shelfcast.llm.labelled import sample_labelled_docs
from shelfcast.llm.text import kernel_udf, text_or_empty
from shelfcast.sources.scratch import materialize, scratch_scope

_FEATURES_PER_TASK = 1 << 22
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. A hash bucket is embedded only if its class frequencies differ by over ``n_standard_errors``."""

    subwords: SubwordFeaturizer = SubwordFeaturizer()
    embedding_size: int = 8
    n_steps: int = 50
    rate: float = 0.15
    penalty: float = 0.02
    n_standard_errors: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted classifier. ``weights`` has an embedding row per entry of ``buckets``; other buckets are zero vectors."""

    subwords: SubwordFeaturizer
    buckets: np.ndarray
    layers: Layers
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of up to ``max_labelled`` documents; see :mod:`~shelfcast.llm.labelled` for edge cases.

    Training updates a single global model. The feature selection counts and each step's gradient are summed
    across all tasks, so the training procedure does not depend on partitioning or document length.
    Other columns are ignored. With no training examples, every score is 0.5.
    """
    featurizer = settings.subwords
    is_toxic = column_named(label_col).cast("boolean")
    with scratch_scope():
        sample = sample_labelled_docs(
            docs, labels, is_toxic, max_labelled, settings.seed, id_col, text_col
        )
        counts = sum_arrays(
            sample, featurizer.count_by_class, (2, 1 << featurizer.bits)
        )
        prior_scales = bucket_significance(*counts, settings.n_standard_errors)
        buckets = np.flatnonzero(prior_scales)

        features_udf = kernel_udf(
            docs.sparkSession,
            partial(featurizer.features, buckets=buckets),
            FEATURES_SCHEMA,
            _CHUNK_BYTES,
        )
        examples = materialize(
            sample.select("label", features_udf("text").alias("found")).select(
                "label", "found.*"
            )
        )
        layers = Layers(len(buckets), settings.embedding_size)
        return ToxicityModel(
            featurizer,
            buckets,
            layers,
            _run_gradient_descent(examples, layers, prior_scales[buckets], settings),
        )


def _run_gradient_descent(
    examples: DataFrame,
    layers: Layers,
    bucket_scales: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Jointly fit the embeddings and the output layer with a Gaussian prior (L2 regularization).

    Buckets outnumber documents, so each bucket's prior is scaled by the evidence that it discriminates between the
    classes.
    """
    n_docs, n_toxic, n_features = examples.agg(
        count("*"), count_if("label"), total(size("columns"))
    ).first()
    examples = examples.coalesce(n_features // _FEATURES_PER_TASK + 1)
    optimiser = Adam(
        layers.initial_weights((n_toxic + 1) / (n_docs + 2), settings.seed)
    )
    weights = optimiser.weights
    prior_scales = np.ones_like(optimiser.weights)
    unflatten_weights(prior_scales, layers.shapes).embedding[:] = bucket_scales[:, None]
    l2_penalty = settings.penalty / prior_scales**2
    unflatten_weights(l2_penalty, layers.shapes).bias[:] = 0

    for _ in range(settings.n_steps if n_docs else 0):
        logit_diffs = layers.gaps(weights)
        logit_diff_grads = sum_arrays(
            examples, partial(sum_slopes, gaps=logit_diffs), logit_diffs.shape
        )
        optimiser.step(
            (layers.gradient(weights, logit_diff_grads) + l2_penalty * weights)
            / n_docs,
            settings.rate * prior_scales,
        )
    return weights


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the probability that the full text is toxic.

    Null or empty text is scored from the output layer's bias alone. Empty input produces empty output.
    """
    logit_diffs = model.layers.gaps(model.weights)
    bucket_logit_diffs = np.zeros(1 << model.subwords.bits)
    bucket_logit_diffs[model.buckets] = logit_diffs[:-1]
    kernel = partial(
        predict,
        subwords=model.subwords,
        gap_of_bucket=bucket_logit_diffs,
        bias=logit_diffs[-1],
    )
    score_udf = kernel_udf(docs.sparkSession, kernel, "double", _CHUNK_BYTES)
    return docs.withColumn("score", score_udf(text_or_empty(text_col)))
