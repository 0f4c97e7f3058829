"""Join strategies for large lookup tables and skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.functions.dates import month_index
from shelfcast.functions.stats import total
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

MAX_BROADCAST_BYTES_KEY = "spark.shelfcast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32
_HASHABLE_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    TimestampType,
)


def get_max_broadcast_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of scalar and array-of-scalar columns from the actual value lengths.

    Spark's own estimate is based on compressed file sizes and ignores generators such as ``explode``,
    so it can be too low by orders of magnitude.
    """
    row_size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += zeroifnull(octet_length(column_named(field.name)))
        elif isinstance(field.dataType, ArrayType):
            row_size += (
                zeroifnull(array_size(column_named(field.name))) * _BYTES_PER_FIELD
            )
            if isinstance(field.dataType.elementType, StringType):
                row_size += octet_length(concat_ws("", column_named(field.name)))
    return df.agg(total(row_size)).first()[0]


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a lookup table with an inner, left, semi or anti join.

    The lookup's size is measured first, so it is computed twice; materialize it if that is expensive.
    A small lookup is broadcast, and a large one uses :func:`salted_join`.
    """
    if measure_size_bytes(lookup) <= get_max_broadcast_bytes(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def even_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, but skip hot key detection. Use only when ``facts`` cannot be skewed."""
    strategy = (
        "broadcast"
        if measure_size_bytes(lookup) <= get_max_broadcast_bytes(lookup)
        else "merge"
    )
    return facts.join(lookup.hint(strategy), list(keys), how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``facts`` to spread their rows across tasks.

    A key is hot if it has more rows than a quarter of an average task. Hot keys are split into salt buckets
    of that size, and only their lookup rows are replicated. There are at most four hot keys per shuffle
    partition, which bounds the size of the broadcast. Without hot keys, this falls back to a plain shuffle
    join, so a side already partitioned by the join keys is not reshuffled. Temporary column names never
    collide with input columns.
    """
    temp_cols = (
        make_unique_column_name(name, facts, lookup)
        for name in ("key_rows", "hot_key", "n_pieces", "salt")
    )
    count_col, hot_key_col, n_buckets_col, salt_col = temp_cols
    key_counts = materialize(facts.groupBy(*keys).agg(count("*").alias(count_col)))
    n_rows, max_key_rows = key_counts.agg(
        total(count_col), zeroifnull(F.max(count_col))
    ).first()
    rows_per_bucket = max(
        math.ceil(n_rows / (4 * get_shuffle_partitions(facts.sparkSession))), 1
    )
    if max_key_rows <= rows_per_bucket:
        return shuffle_join(facts, lookup, keys, how)
    hot_keys = key_counts.filter(col(count_col) > rows_per_bucket).select(
        struct(*keys).alias(hot_key_col),
        ceil(col(count_col) / rows_per_bucket).alias(n_buckets_col),
    )
    n_buckets = coalesce(n_buckets_col, lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        # Struct equality also matches null keys, which are often the most skewed.
        joined = df.join(broadcast(hot_keys), struct(*keys) == col(hot_key_col), "left")
        return joined.withColumn(salt_col, salt_expr).drop(hot_key_col, n_buckets_col)

    # Hash the partition ID to spread exact duplicates. Unlike a random number, it is stable across task retries.
    hashable_cols = [
        column_named(field.name)
        for field in facts.schema
        if _is_hashable(field.dataType)
    ]
    salted_facts = add_salt(
        facts, pmod(xxhash64(spark_partition_id(), *hashable_cols), n_buckets)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_buckets - 1)))
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    return isinstance(data_type, _HASHABLE_TYPES)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the SKU count, on keys that no two SKUs share.

    Neither side is safe to broadcast, even if its file size suggests otherwise.
    """
    return left.join(right.hint("merge"), list(keys), how)


def attach_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each group's summary columns to its rows. Without ``keys``, ``summary`` must be a single global row."""
    if keys:
        return lookup_join(df, summary, keys)
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("summary", summary_struct).select(*df.columns, "summary.*")


def join_days_to_ranges(
    df: DataFrame, date_col: str, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row of ``df`` to the date ranges that contain its date, with inclusive bounds.

    Ranges are exploded into calendar months to turn the range join into an equi-join. Ranges with null
    or reversed bounds match nothing.
    """
    range_months = ranges.filter(col(start_col) <= col(end_col)).withColumn(
        "month_index", explode(sequence(month_index(start_col), month_index(end_col)))
    )
    joined = df.withColumn("month_index", month_index(date_col)).join(
        range_months, "month_index"
    )
    return joined.filter(col(date_col).between(col(start_col), col(end_col))).drop(
        "month_index"
    )
