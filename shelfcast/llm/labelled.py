"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.text import text_or_empty
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    max_labelled: int,
    seed: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the full ``text`` and boolean ``label`` for a seeded sample of at most ``max_labelled`` IDs.

    Null labels, null IDs and labels without a matching document are dropped. An ID with multiple labels is
    positive if any of them is true. The result is deduplicated on (text, label).
    """
    doc_id = column_named(id_col).alias("id")
    sampled_labels = materialize(
        labels.select(doc_id, label.alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(max_labelled)
    )
    texts = docs.select(doc_id, text_or_empty(text_col).alias("text"))
    return materialize(
        lookup_join(texts, sampled_labels, ["id"]).select("text", "label").distinct()
    )
