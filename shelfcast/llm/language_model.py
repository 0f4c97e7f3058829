"""Score full documents with a GRU language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token per text. The vocabulary is open and grows with the
corpus, so the network predicts *units*: each frequent token has its own unit, and the remaining words share
units by prefix. Within a unit, a word's probability is proportional to its smoothed corpus count::

    P(token | history) = P(class | history) * P(unit | class, history) * (count + 0.5) / mass of the unit

Every shared unit reserves a count of 0.5 for an unseen word, so the probabilities sum to 1.

Training runs in rounds with the same number of steps, doubling the batch size each round: first by adding lanes
(parallel sequences) to one task, then by adding tasks whose weights are averaged. A larger corpus therefore follows
the schedule of a smaller one with extra rounds. Text is assigned to rounds and tasks by a seeded hash alone.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    length,
    log10,
    log2,
    posexplode,
    substring,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.functions.stats import total
from shelfcast.llm.averaging import average_weights
from shelfcast.llm.groups import numbered, deterministic_uniform
from shelfcast.llm.kernels.descent import WEIGHT_CHUNKS_SCHEMA
from shelfcast.llm.kernels.gru import MAX_LANES, NetworkConfig
from shelfcast.llm.kernels.tokens import (
    END_TOKEN,
    UNIT_DTYPE,
    Lexicon,
    Scorer,
    count_tokens,
    train_on,
)
from shelfcast.llm.text import kernel_udf, map_batches, text_or_empty
from shelfcast.operators.joins import salted_join, shuffle_join
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.scratch import materialize, scratch_scope

SMOOTHING = 0.5

_INITIAL_BATCH_SIZE = 16
_PASSAGE_TOKENS = 2048
# Counts are 64-bit integers, so their histogram has at most 4,096 bins.
_BINS_PER_DOUBLING = 64

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, log_counts double, rare_tokens array<string>, log_scale double"
)


@dataclass(frozen=True)
class LanguageModelSettings:
    """``word_share`` is the fraction of units used for whole tokens; ``learning_rate`` decays to 25% by the end."""

    network: NetworkConfig = NetworkConfig()
    word_share: float = 0.9
    prefix_length: int = 2
    n_epochs: int = 1
    steps_per_round: int = 128
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` has ``token`` and ``n`` for the ``n_distinct`` distinct tokens in the ``n_tokens`` training tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    network: NetworkConfig
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    settings: LanguageModelSettings = LanguageModelSettings(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network on all of them, without sampling.

    The model depends on the rows and the seed, not on file layout, partitioning or core count. A null or empty text
    contributes only the end token, long texts are split into passages, and duplicate rows are all counted. IDs are only
    used to shuffle identical texts independently, and other columns are ignored. Empty input gives a uniform model.
    """
    if settings.network.n_units > np.iinfo(UNIT_DTYPE).max:
        raise ValueError(
            f"The network may have {np.iinfo(UNIT_DTYPE).max} units at most"
        )
    texts = docs.select(
        column_named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    partial_counts = map_batches(texts.drop("id"), count_tokens, "token string, n long")
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    n_tokens, n_distinct = counts.agg(total("n"), count("*")).first()
    lexicon = _build_lexicon(counts, n_tokens + SMOOTHING * n_distinct, settings)
    with scratch_scope():
        weights = _train(texts, n_tokens, lexicon, settings)
    return LanguageModel(
        counts, n_tokens, n_distinct, lexicon, settings.network, weights
    )


def _train(
    texts: DataFrame, n_tokens: int, lexicon: Lexicon, settings: LanguageModelSettings
) -> np.ndarray:
    """Hash passages into equal shards (the 1-based ``lot`` column) and train in rounds on shards 1, 2-3, 4-7, etc."""
    network = settings.network
    shard_tokens = _INITIAL_BATCH_SIZE * network.window * settings.steps_per_round
    n_rounds = math.ceil(n_tokens / shard_tokens).bit_length()
    encode_udf = kernel_udf(
        texts.sparkSession,
        partial(lexicon.passages, length=_PASSAGE_TOKENS),
        "array<binary>",
        1 << 22,
    )
    passages = materialize(
        texts.select(
            xxhash64("id", "text").alias("row_hash"),
            encode_udf("text").alias("passages"),
        )
        .select("row_hash", posexplode("passages").alias("passage_no", "passage"))
        .select(
            "passage",
            deterministic_uniform(settings.seed, "row_hash", "passage_no").alias(
                "draw"
            ),
        )
        .withColumn("lot", floor(col("draw") * (2**n_rounds - 1)) + 1)
        .withColumn("round_no", length(F.bin("lot")) - 1),
        by=["round_no"],
    )

    weights = network.initial_weights(lexicon.masses, settings.seed)
    rounds = [*range(n_rounds)] * settings.n_epochs
    for round_no, decay_factor in zip(
        rounds, np.geomspace(1, 4, len(rounds)).tolist(), strict=True
    ):
        n_tasks = max((_INITIAL_BATCH_SIZE << round_no) // MAX_LANES, 1)
        shards_per_task = (1 << round_no) // n_tasks
        hyperparams = {
            "rate": settings.learning_rate / decay_factor,
            "n_lanes": _INITIAL_BATCH_SIZE * shards_per_task,
        }
        train_fn = partial(
            train_on,
            network=network,
            weights=weights,
            n_planned=shard_tokens * shards_per_task,
            **hyperparams,
        )
        round_passages = (
            passages.filter(col("round_no") == round_no)
            .repartitionById(n_tasks, (col("lot") % n_tasks).cast("int"))
            .sortWithinPartitions("draw", "passage")
        )
        weights = average_weights(
            map_batches(
                round_passages.select("passage"), train_fn, WEIGHT_CHUNKS_SCHEMA
            ),
            weights,
        )
    return weights


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_common: int = 1 << 18,
) -> DataFrame:
    """Return the ID, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each input row.

    ``score`` is the model's log10 probability of the full text, without truncation, and ``base_score`` is the
    smoothed unigram baseline. A null or empty text is scored as its end token; rows with null or duplicate
    IDs are scored independently. Other columns are ignored, and empty input gives empty output.

    Counts for up to ``n_common`` of the most frequent tokens are broadcast. The rest are looked up with a salted
    join, which handles skew from tokens that were rare in training but are frequent in ``docs``. ``n_common`` does
    not affect the result.
    """
    common_counts = common_tokens(model.counts, n_common)
    log_counts = np.log10(common_counts["n"].to_numpy() + SMOOTHING)
    scorer = Scorer(
        model.lexicon,
        model.network,
        model.weights,
        _to_string_array(common_counts["token"]),
        log_counts,
    )
    score_udf = kernel_udf(
        docs.sparkSession, scorer, _PARTIAL_SCORE_SCHEMA, piece_size=1 << 25
    )
    partial_scores = docs.select(
        column_named(id_col).alias("id"),
        score_udf(text_or_empty(text_col)).alias("found"),
    )
    partial_scores = numbered(partial_scores.select("id", "found.*"))

    rare_tokens = partial_scores.select("row_no", explode("rare_tokens").alias("token"))
    rare_token_stats = (
        salted_join(rare_tokens, model.counts, ["token"], "left")
        .groupBy("row_no")
        .agg(
            count_if(isnull("n")).alias("n_unknown"),
            F.sum(log10(zeroifnull("n") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    log_count_sum = col("log_counts") + zeroifnull("rare_log_counts")
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return shuffle_join(partial_scores, rare_token_stats, ["row_no"], "left").select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
        (log_count_sum - col("n_tokens") * log_total).alias("base_score"),
        (log_count_sum + col("log_scale")).alias("score"),
    )


def common_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent tokens with their counts, excluding ties at the cutoff.

    The cutoff comes from a histogram of the counts. Sorting would send ``limit`` rows from every task to a single one.
    """
    bin_no = floor(log2("n") * _BINS_PER_DOUBLING)
    histogram = sorted(counts.groupBy(bin_no).count().collect(), reverse=True)
    cumulative_sizes = accumulate(n_tokens for _, n_tokens in histogram)
    cutoff_bin = next(
        (
            row[0]
            for row, size in zip(histogram, cumulative_sizes, strict=True)
            if size > limit
        ),
        -1,
    )
    return counts.filter(bin_no > cutoff_bin).toArrow()


def _build_lexicon(
    counts: DataFrame, total_mass: float, settings: LanguageModelSettings
) -> Lexicon:
    n_units = settings.network.n_units
    is_end = col("token") == END_TOKEN
    top_tokens = _collect_most_frequent(
        counts, max(int(n_units * settings.word_share), 1), first=is_end
    ).to_pylist()
    token_masses = {END_TOKEN: SMOOTHING} | {
        row["token"]: row["n"] + SMOOTHING for row in top_tokens
    }

    lexicon_tokens = broadcast(
        create_local_dataframe(counts.sparkSession, zip(token_masses), "token string")
    )
    prefix_counts = (
        counts.join(lexicon_tokens, "token", "left_anti")
        .groupBy(substring("token", 1, settings.prefix_length).alias("token"))
        .agg(F.sum(col("n") + SMOOTHING).alias("n"))
    )
    prefixes = _collect_most_frequent(prefix_counts, n_units - len(token_masses) - 1)
    shared_masses = prefixes["n"].to_pylist()
    shared_masses.append(
        max(total_mass - sum(token_masses.values()) - sum(shared_masses), 0)
    )

    # A small corpus may leave units unused; these keep only the smoothing mass of an unseen word.
    masses = np.full(n_units, SMOOTHING)
    masses[: len(token_masses)] = list(token_masses.values())
    masses[len(token_masses) : len(token_masses) + len(shared_masses)] += shared_masses
    return Lexicon(
        pa.array(list(token_masses)),
        _to_string_array(prefixes["token"]),
        settings.prefix_length,
        masses,
    )


def _collect_most_frequent(
    counts: DataFrame, limit: int, first: Column | None = None
) -> pa.Table:
    sort_keys = (
        [desc("n"), "token"] if first is None else [first.desc(), desc("n"), "token"]
    )
    return counts.orderBy(*sort_keys).limit(limit).toArrow()


def _to_string_array(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks().cast(pa.string())
