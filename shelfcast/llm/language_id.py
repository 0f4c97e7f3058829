"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.kernels.naive_bayes import NaiveBayes, count_ngrams
from shelfcast.llm.rows import with_fields
from shelfcast.llm.text import kernel_udf, map_batches, text_or_empty

# Maximum number of float32 cells in the broadcast log-likelihood matrix.
MAX_MATRIX_CELLS = 1 << 24


def fit_language_identifier(
    docs: DataFrame,
    orders: Sequence[int] = (1, 2, 3),
    bits: int = 16,
    smoothing: float = 0.1,
    text_col: str = "text",
    lang_col: str = "lang",
) -> NaiveBayes:
    """Fit the model by counting the lowercased n-grams of all labelled texts in ``2 ** bits`` buckets per language.

    Rows with a null language are dropped, and duplicate rows are all counted. With no labelled rows, the model
    predicts ``und`` for every text. Raises ``ValueError`` if the matrix would exceed ``MAX_MATRIX_CELLS``.
    """
    labelled = docs.select(
        column_named(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.filter(isnotnull("lang"))
    max_languages = MAX_MATRIX_CELLS >> bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{lang_col} has more than {max_languages} values; use fewer than {bits} bits"
        )

    count_fn = partial(count_ngrams, orders=orders, bits=bits)
    partial_counts = map_batches(labelled, count_fn, "lang string, bucket long, n long")
    bucket_counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.full((len(doc_counts), 1 << bits), float(smoothing))
    lang_indices = pc.index_in(
        bucket_counts["lang"], pa.array(list(doc_counts), bucket_counts["lang"].type)
    )
    counts[
        lang_indices.to_numpy(), bucket_counts["bucket"].to_numpy()
    ] += bucket_counts["n"].to_numpy()

    log_priors = np.log([n / sum(doc_counts.values()) for n in doc_counts.values()])
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return NaiveBayes(list(doc_counts), log_priors, log_likelihoods, orders, bits)


def identify_languages(
    docs: DataFrame, model: NaiveBayes, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score`` to every row.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that sorts first.
    Existing columns with these names are overwritten and all others are preserved. Empty input gives empty output.
    """
    predict_udf = kernel_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return with_fields(docs, predict_udf(text_or_empty(text_col)))
