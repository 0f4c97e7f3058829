"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Every source is a queue of its shuffled documents, gone through up to ``max_repeats`` times. A document's
virtual finish time is the words that its queue has delivered with it, divided by the source's target. In
that order all sources advance in proportion, so the stream has the mixture wherever it is cut.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.functions.stats import total
from shelfcast.llm.groups import null_safe_key, numbered, with_running_sum
from shelfcast.llm.rows import (
    ROW_KEY,
    join_selected_docs,
    row_key,
    make_unique_column_name,
)
from shelfcast.llm.text import text_or_empty, word_count
from shelfcast.operators.joins import lookup_join, shuffle_join
from shelfcast.sources.scratch import materialize, materialize_with_cleanup

_SHUFFLE_ORDER = ("draw", ROW_KEY, "row_no")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, null last, take the weights of ``cycle`` in turn."""
    sources = materialize(
        docs.select(column_named(source_col).alias("source")).distinct()
    )
    ranked = with_running_sum(sources, lit(1), [null_safe_key(col("source"))])
    turn = (col("sum_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit([float(weight) for weight in cycle]), turn).alias("weight")
    )


def schedule_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Queue every document ``max_repeats`` times, and take whole documents while they fit the budget.

    ``weights`` has ``source`` and ``weight``. ``budget`` is in words, by default those of the corpus. It is
    shared by weight; no ``target`` exceeds ``max_repeats`` times its ``source_size``, and what is cut off
    is shared again among the others. Returns a row per document and ``epoch`` with those two, the document's
    ``id`` and ``size``, its ``word_offset`` in the stream, and whether it ``is_taken``.

    Null is a source like any other. One without a positive weight or without words gets nothing, and a source
    that is listed twice has the sum of its weights. A null text has size 0; a text is never cut, so each source
    misses its target by about a document. Rows with null or equal identifiers, and repeated rows, are separate
    documents. Ties follow the shuffle, so the result depends only on the rows and the seed. Other columns only tell
    rows apart, whatever their names, and an empty table has an empty schedule.
    """
    if max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")

    def schedule() -> DataFrame:
        rows = numbered(
            docs.select(
                row_key(docs),
                column_named(id_col).alias("id"),
                null_safe_key(column_named(source_col)).alias("source"),
                word_count(text_or_empty(text_col)).alias("size"),
                xxhash64(lit(seed), column_named(id_col)).alias("draw"),
            )
        )
        n_words = rows.agg(total("size")).first()[0] if budget is None else budget
        queued = with_running_sum(rows, col("size"), _SHUFFLE_ORDER, within=["source"])
        delivered = col("epoch") * col("source_size") + col("sum_before") + col("size")
        copies = (
            lookup_join(
                queued,
                _allocate_budget(rows, weights, n_words, max_repeats),
                ["source"],
            )
            .withColumn("epoch", explode(sequence(lit(0), lit(max_repeats - 1))))
            .withColumn(
                "finish", coalesce(try_divide(delivered, "target"), lit(math.inf))
            )
        )
        stream = with_running_sum(
            copies, col("size"), ["finish", *_SHUFFLE_ORDER, "epoch"]
        )
        is_taken = (col("target") > 0) & (col("sum_before") + col("size") <= n_words)
        placed = stream.withColumns(
            {"word_offset": col("sum_before"), "is_taken": is_taken}
        )
        columns = (
            "id",
            "size",
            "source_size",
            "target",
            "epoch",
            "word_offset",
            "is_taken",
        )
        return placed.select(ROW_KEY, "row_no", *columns)

    return materialize_with_cleanup(docs.sparkSession, schedule)


def count_selected_words(schedule: DataFrame) -> DataFrame:
    """Per document: ``id``, ``size``, ``source_size``, ``target``, and the words ``taken``, repeats counted."""
    taken = total(when(col("is_taken"), col("size"))).alias("taken")
    return (
        schedule.groupBy("row_no", "id", "size", "source_size", "target")
        .agg(taken)
        .drop("row_no")
    )


def build_mixed_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """The stream in order: a document's row, unchanged, for every time that it is taken."""
    offset = make_unique_column_name("word_offset", docs)
    taken = schedule.filter("is_taken").select(
        ROW_KEY, col("word_offset").alias(offset)
    )
    return join_selected_docs(docs, taken).orderBy(offset).drop(offset)


def _allocate_budget(
    rows: DataFrame, weights: DataFrame, budget: int, max_repeats: int
) -> DataFrame:
    """Water-filling: each source gets ``level * weight`` words or its cap, at the level that uses the budget up.

    Sources reach their caps in the order of cap over weight. Supposing that just those before some source do
    gives a level that is never too high, and right for one of them, so the level is the largest of these.
    """
    weight_of_source = (
        weights.filter(nanvl(col("weight").cast("double"), lit(0.0)) > 0)
        .groupBy(null_safe_key(col("source")).alias("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(shuffle_join(sizes, weight_of_source, ["source"], "left"))

    cap = col("source_size") * max_repeats
    order = [cap / col("weight"), "source"]
    with_caps = with_running_sum(sources.filter(isnotnull("weight")), cap, order)
    with_weights = with_running_sum(
        with_caps.withColumnRenamed("sum_before", "caps_before"), col("weight"), order
    )
    other_weight = greatest(col("sum_of_all") - col("sum_before"), "weight")
    level = (
        with_weights.agg(F.max((budget - col("caps_before")) / other_weight)).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least(cap, level * zeroifnull("weight")).alias("target"),
    )
