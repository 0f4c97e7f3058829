"""Labelling the pages of a crawl as good or bad, with built-in functions only.

A crawl comes without labels, so they are learned from documents that have some. The model is naive Bayes over the
terms whose presence tells the classes apart beyond doubt. Those are few, so it is an expression and needs no join.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_position,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    from_json,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    when,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.labelled import sample_labelled_docs
from shelfcast.sources.scratch import scratch_scope

# A run of letters and digits, or a run of symbols.
_TERM_PATTERN = r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&#?\w+;"


@dataclass(frozen=True)
class OutcomeModel:
    """The log odds of a bad text are ``prior`` plus the ``log_odds`` of each of these terms that it has."""

    prior: float
    log_odds: Mapping[str, float]

    def is_bad(self, text: Column) -> Column:
        """Whether the whole text is likelier bad than good; null for a null or blank one."""
        terms = split(lit(" ".join(self.log_odds)), " ")
        weights = from_json(lit(str(list(self.log_odds.values()))), "array<double>")

        def add(log_odds: Column, term: Column) -> Column:
            return log_odds + element_at(
                weights, array_position(terms, term).cast("int")
            )

        present = array_intersect(_extract_terms(text), terms)
        return when(text.rlike(r"\S"), aggregate(present, lit(self.prior), add) > 0)


def extract_visible_text(html: Column) -> Column:
    """A page without its scripts, styles, tags and entities."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def fit_outcome_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_terms: int = 512,
    n_deviations: float = 6.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> OutcomeModel:
    """Learn from at most ``max_labelled`` documents, of which those with label 0 are bad.

    A term counts if the number of bad texts that have it is ``n_deviations`` from what chance would give; the
    ``max_terms`` furthest are kept, and of equal ones the first by code point. See :mod:`~shelfcast.llm.labelled` for
    odd labels. Other columns are ignored, and without examples no text is bad.
    """
    with scratch_scope():
        is_bad = ~column_named(label_col).cast("boolean")
        sample = sample_labelled_docs(
            docs, labels, is_bad, max_labelled, seed, id_col, text_col
        )
        n_texts, n_bad_texts = sample.agg(count("*"), count_if("label")).first()
        bad_share = (n_bad_texts + 1) / (n_texts + 2)
        prior = math.log(bad_share / (1 - bad_share))

        # Every term starts from one text that is as bad as the average.
        n = count("*") + 1
        n_bad = count_if("label") + bad_share
        deviation = F.abs(n_bad - n * bad_share) / sqrt(n * bad_share * (1 - bad_share))
        telling = (
            sample.select(
                "label",
                explode(array_distinct(_extract_terms(col("text")))).alias("term"),
            )
            .groupBy("term")
            .agg(
                (log(n_bad / (n - n_bad)) - prior).alias("log_odds"),
                deviation.alias("deviation"),
            )
            .filter(col("deviation") > n_deviations)
            .orderBy(desc("deviation"), "term")
        )
        return OutcomeModel(
            prior, {row.term: row.log_odds for row in telling.take(max_terms)}
        )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
