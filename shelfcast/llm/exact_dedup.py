"""Sort-based exact text deduplication using only built-in Spark functions.

Normalised texts are range-partitioned on sampled bounds, each task sorts its range, and every text is compared
in full with the previous one, so hash collisions cannot affect the result. To handle skew, a range bound may
fall inside a duplicate group, spreading even the largest group over many tasks. The partial groups are then
merged in a second, small sort over their first rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    first,
    get,
    isnotnull,
    lag,
    lit,
    ntile,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    split,
    substring,
    when,
    xxhash64,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.functions.stats import unbounded_window
from shelfcast.llm.rows import ROW_KEY, join_selected_docs, row_key
from shelfcast.llm.text import WHITESPACE_PATTERN, text_or_empty
from shelfcast.operators.joins import lookup_join
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

# The number of ranges scales with the corpus, capped to keep the range bounds within a few megabytes.
_ROWS_PER_RANGE, _MAX_RANGES = 32_768, 32_768
_SAMPLE_ROWS_PER_RANGE = 50
_SORT_PREFIX_BYTES = 32


def exact_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each input row's ID, ``row_key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null equals empty.
    Exactly one row per group is ``kept``, even among fully identical rows: the one with the smallest ID, with nulls
    last and ``row_key`` as the tiebreaker. Texts are compared in full regardless of length. Other columns may have
    any name and are only used to distinguish rows. Empty input produces no groups.
    """
    content = regexp_replace(text_or_empty(text_col), WHITESPACE_PATTERN, " ").alias(
        "content"
    )
    n_docs = docs.count()
    n_ranges = max(
        get_shuffle_partitions(docs.sparkSession),
        min(n_docs // _ROWS_PER_RANGE, _MAX_RANGES),
    )

    def with_keys(df: DataFrame) -> DataFrame:
        return _with_sort_key(
            df.select(column_named(id_col).alias("id"), row_key(docs), content)
        )

    sample = docs.sample(
        min(_SAMPLE_ROWS_PER_RANGE * n_ranges / max(n_docs, 1), 1.0), seed=0
    )
    runs = materialize(
        _find_duplicate_runs(
            with_keys(docs), _compute_range_bounds(with_keys(sample), n_ranges)
        )
    )

    def resolve_group_column(name: str) -> Column:
        return coalesce(f"whole_{name}", name).alias(name)

    return lookup_join(
        runs.drop("cut_content"),
        materialize(_merge_boundary_runs(runs)),
        ["range_no", "run_no"],
        "left",
    ).select(
        col("id").alias(id_col),
        ROW_KEY,
        resolve_group_column("keep_id"),
        resolve_group_column("group_size"),
        (col("is_head") & coalesce("is_first_part", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the input rows that :func:`exact_duplicate_groups` marks as ``kept``, unchanged."""
    return join_selected_docs(
        docs,
        exact_duplicate_groups(docs, id_col, text_col).filter("kept").select(ROW_KEY),
    )


def _with_sort_key(df: DataFrame) -> DataFrame:
    """Add a short ``sort_key`` prefixed with ``stem``, which depends only on the content.

    Using the full text would make the range bounds arbitrarily large. The stem holds the leading bytes plus a hash
    that separates texts with a common prefix. The rest of the key acts as a salt to spread out duplicates.
    """
    prefix = F.hex(substring(col("content").cast("binary"), 1, _SORT_PREFIX_BYTES))
    with_stem = df.withColumn(
        "stem", concat_ws("-", prefix, F.hex(xxhash64("content")), lit(""))
    )
    return with_stem.withColumn(
        "sort_key", concat("stem", ROW_KEY, spark_partition_id().cast("string"))
    )


def _compute_range_bounds(sample: DataFrame, n_ranges: int) -> list[str]:
    bucketed = sample.select(
        "sort_key", ntile(n_ranges).over(Window.orderBy("sort_key")).alias("tile")
    )
    return sorted(
        key
        for _, key in bucketed.filter(col("tile") > 1)
        .groupBy("tile")
        .agg(F.min("sort_key"))
        .collect()
    )


def _find_duplicate_runs(df: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Sort each range and number its duplicate runs. Runs that may cross a bound keep content in their first row."""
    bounds = (
        split(lit(",".join(range_bounds)), ",")
        if range_bounds
        else array().cast("array<string>")
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            get(bounds, index + step - 1) <= col("sort_key"), index + step
        ).otherwise(index)

    def may_cross_bound(bound_index: Column) -> Column:
        return get(bounds, bound_index).startswith(col("stem"))

    step_sizes = lit(
        [1 << bit for bit in range(len(range_bounds).bit_length(), -1, -1)]
    )
    binary_search = aggregate(step_sizes, lit(0), advance_search)
    range_window = Window.partitionBy("range_no").orderBy(
        "content", asc_nulls_last("id"), ROW_KEY
    )
    run_window = Window.partitionBy("range_no", "run_no")
    is_head = col("is_head")
    on_boundary = may_cross_bound(col("range_no") - 1) | may_cross_bound(
        col("range_no")
    )
    return (
        df.withColumn("range_no", binary_search)
        .repartitionById(len(range_bounds) + 1, "range_no")
        .withColumn(
            "is_head", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .withColumn("position", row_number().over(range_window))
        .select(
            "id",
            ROW_KEY,
            "range_no",
            "position",
            "is_head",
            when(is_head, sha2("content", 256)).alias("text_sha256"),
            when(is_head & on_boundary, col("content")).alias("cut_content"),
        )
        .withColumn(
            "run_no",
            count_if(is_head).over(Window.partitionBy("range_no").orderBy("position")),
        )
        .withColumns(
            {
                "keep_id": F.min("id").over(run_window),
                "group_size": count("*").over(run_window),
                "text_sha256": F.max("text_sha256").over(run_window),
            }
        )
        .drop("position")
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Compute group-level aggregates for runs that may cross a range bound (about two per range)."""
    group_window = Window.partitionBy("cut_content").orderBy(
        asc_nulls_last("id"), ROW_KEY, "range_no"
    )
    return runs.filter(isnotnull("cut_content")).select(
        "range_no",
        "run_no",
        first("id").over(group_window).alias("whole_keep_id"),
        F.sum("group_size")
        .over(unbounded_window(group_window))
        .alias("whole_group_size"),
        (row_number().over(group_window) == 1).alias("is_first_part"),
    )
