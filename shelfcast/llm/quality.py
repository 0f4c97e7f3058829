"""Quality rules: remove boilerplate lines repeated across a host's documents and filter out low-content documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.kernels.statistics import text_statistics
from shelfcast.llm.rows import ROW_KEY, join_annotations, row_key, with_fields
from shelfcast.llm.text import WHITESPACE_PATTERN, kernel_udf, text_or_empty
from shelfcast.operators.joins import lookup_join, make_unique_column_name
from shelfcast.sources.scratch import materialize, materialize_with_cleanup

_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualitySettings:
    """A line is boilerplate if it occurs in more than both ``max_line_docs`` and ``max_line_share`` of a host's docs.

    A document is rejected if boilerplate makes up more than ``max_removed_share`` of its characters.
    """

    max_line_docs: int = 4
    max_line_share: float = 0.01
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Evaluate the quality rules on every row, adding these columns:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in a repeated trigram)
      are computed on the original text. ``base_failed`` is true if that text is too short or too repetitive.
    * ``clean_text`` is the text with boilerplate lines removed. ``removed_lines`` holds their 0-based positions and
      ``removed_share`` their fraction of the characters.
    * ``kept`` is true unless ``base_failed`` is true or ``removed_share`` exceeds ``max_removed_share``.

    Lines are compared after normalizing case, digits and whitespace, and blank lines are never removed. Identical
    texts count as one document, so duplicates do not cause their own lines to be flagged as boilerplate. A null host
    is treated like any other host, IDs may be null, and a null or empty text has no words and fails. Texts are never
    truncated. Existing columns with the same names as the output columns are overwritten and all others are preserved.
    Empty input returns an empty result.
    """
    text = text_or_empty(text_col)
    key = row_key(docs, [id_col, host_col, text_col])
    keyed = docs.select(
        key, xxhash64(column_named(host_col)).alias("host"), text.alias("text")
    )
    boilerplate = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_boilerplate_lines(keyed, settings)
    )

    with_stats = with_fields(
        docs, kernel_udf(docs.sparkSession, text_statistics, _STATISTICS_SCHEMA)(text)
    )
    is_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    rule_columns = {
        "base_failed": (col("n_words") < settings.min_words) | is_repetitive,
        "removed_lines": coalesce("removed_lines", array()),
        "removed_share": zeroifnull("removed_share"),
    }
    result_columns = {
        "clean_text": _remove_lines(text, col("removed_lines")),
        "kept": ~col("base_failed")
        & (col("removed_share") <= settings.max_removed_share),
    }
    return (
        join_annotations(with_stats, boilerplate, key)
        .withColumns(rule_columns)
        .withColumns(result_columns)
    )


def clean_documents(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with cleaned text and all other columns unchanged."""
    passthrough_col = make_unique_column_name("original", docs)
    passthrough_struct = struct(*map(column_named, docs.drop(text_col).columns)).alias(
        passthrough_col
    )
    packed = docs.select(
        *map(column_named, (id_col, text_col, host_col)), passthrough_struct
    )
    evaluated = apply_quality_rules(packed, settings, id_col, text_col, host_col)
    output_columns = [
        col("clean_text") if name == text_col else col(passthrough_col)[name]
        for name in docs.columns
    ]
    return evaluated.filter("kept").select(*output_columns).toDF(*docs.columns)


def _find_boilerplate_lines(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    """Return ``removed_lines`` and ``removed_share`` for documents with boilerplate. Lines are shuffled only as hashes."""
    normalized_line = regexp_replace(lower("line"), "[0-9]+", "0")
    lines = materialize(
        docs.withColumn("text_hash", xxhash64("text"))
        .select(
            ROW_KEY,
            "host",
            "text_hash",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .withColumn(
            "line", trim(regexp_replace(normalized_line, WHITESPACE_PATTERN, " "))
        )
        .withColumns({"line": xxhash64("line"), "length": length("line")})
    )
    first_lines = lines.filter(col("position") == 0)
    non_blank_lines = lines.filter(col("length") > 0)
    host_counts = materialize(
        first_lines.groupBy("host").agg(count_distinct("text_hash").alias("host_docs"))
    )
    line_counts = non_blank_lines.groupBy("host", "line").agg(
        count_distinct("text_hash").alias("n_docs")
    )
    frequent_lines = materialize(
        lookup_join(
            line_counts.filter(col("n_docs") > settings.max_line_docs),
            host_counts,
            ["host"],
        )
        .filter(col("n_docs") > settings.max_line_share * col("host_docs"))
        .select("host", "line", lit(True).alias("is_frequent"))
    )
    return (
        lookup_join(
            non_blank_lines.drop("text_hash"), frequent_lines, ["host", "line"], "left"
        )
        .groupBy(ROW_KEY)
        .agg(
            sort_array(collect_set(when(col("is_frequent"), col("position")))).alias(
                "removed_lines"
            ),
            (F.sum(when(col("is_frequent"), col("length"))) / F.sum("length")).alias(
                "removed_share"
            ),
        )
        .filter(isnotnull("removed_share"))
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining, lambda position: get(lines, position)), "\n"
        )

    # Wrap the lines in a single-element array so the text is split once instead of once per line.
    return when(
        size(positions) > 0,
        transform(array(split(text, "\n")), join_remaining_lines)[0],
    ).otherwise(text)
