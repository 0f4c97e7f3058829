"""Pipeline that turns a raw corpus into a source-weighted stream of token IDs.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Null texts are treated as empty and filtered out by the first stage, null sources are
grouped as one source, IDs may be null or duplicated, and an empty corpus yields an empty result. Texts are never
truncated. Extra columns pass through regardless of name, except that the first stage recomputes ``n_chars`` and
the last overwrites any column that has the same name as one of its outputs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from shelfcast.llm import bpe, mixing
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.quality import clean_documents
from shelfcast.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from shelfcast.sources.scratch import materialize_with_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or left with too little text."""
    cleaned_df = clean_documents(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the document with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources according to their weights. Each document appears zero to three times."""
    return mixing.build_mixed_documents(
        docs, mixing.schedule_mixture(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` flag for lossless decoding."""
    encoded_df = bpe.encode_and_verify(docs, bpe.load_tokenizer(spark))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
