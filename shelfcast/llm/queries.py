"""Predefined queries that apply each operator to a full corpus.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding) from ``<name>.parquet`` in ``data_dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from shelfcast.llm import bpe, mixing, url_filter
from shelfcast.llm.exact_dedup import exact_duplicate_groups
from shelfcast.llm.language_id import fit_language_identifier, identify_languages
from shelfcast.llm.language_model import fit_language_model, score_documents
from shelfcast.llm.near_dedup import NearDuplicateSettings, near_duplicate_groups
from shelfcast.llm.neighbours import build_index, nearest_neighbours
from shelfcast.llm.page_outcomes import fit_outcome_model, extract_visible_text
from shelfcast.llm.quality import apply_quality_rules
from shelfcast.llm.rows import ROW_KEY
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.text import text_or_empty
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.sources.scratch import materialize

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3

# Manual overrides of host reputation, keyed by host and path prefix.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Always false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def recurrent_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a recurrent model and a unigram baseline, with a 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(1, 5)
    model = fit_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    tokenizer = bpe.load_tokenizer(spark)
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), tokenizer
    ).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight stratified shards of equal row count, reporting each document's size and checksum."""
    text = text_or_empty("text")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    # Adding a shard requires a full reshard to keep row counts equal, so grown_shard is always null.
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(materialize(manifest), N_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def fair_queue_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words selected per document, with cyclic source weights 5, 2, 1 and at most three epochs per source."""
    docs = read_corpus_table(spark, data_dir)
    schedule = mixing.schedule_mixture(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mixing.count_selected_words(schedule).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by a matching URL rule, falling back to its host's bad-page rate.

    The bad-page classifier is trained on the documents' quality labels.
    """
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    is_bad = fit_outcome_model(docs, labels).is_bad(extract_visible_text(col("html")))
    verdicts = url_filter.filter_urls(pages, is_bad, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        fit_language_identifier(docs.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, share of per-source boilerplate, and quality filter result."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    verdicts = apply_quality_rules(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    return verdicts.select(
        "doc_id", *stat_cols, "base_failed", "kept", n_removed_lines, "removed_share"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.8."""
    settings = NearDuplicateSettings(shingle_words=4)
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), settings
    ).drop(ROW_KEY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    is_held_out = _in_fold(2, 4)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and flag the one to keep in each group."""
    return exact_duplicate_groups(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop(ROW_KEY)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding itself, of each embedding whose ``vec_id`` is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0)
    )
