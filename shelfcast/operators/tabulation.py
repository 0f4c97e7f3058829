"""Dense report tables, with a row for every weekday, month or bin whether or not it has data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfcast.operators.joins import attach_summary
from shelfcast.sources.scratch import materialize


def densify(
    df: DataFrame, keys: Sequence[str], column: str, domain: range
) -> DataFrame:
    """Return one row per group and ``domain`` value, with null measures for missing combinations.

    ``df`` must have at most one row per group and value. If ``keys`` is empty, the whole domain is
    returned even when ``df`` has no rows.
    """
    measure_cols = [name for name in df.columns if name not in (*keys, column)]
    map_entry = struct(col(column).cast("int"), struct(*measure_cols))
    return (
        df.groupBy(*keys)
        .agg(map_from_entries(collect_list(map_entry)).alias("cells"))
        .withColumn(column, explode(sequence(lit(domain[0]), lit(domain[-1]))))
        .withColumn("cell", try_element_at("cells", col(column)))
        .select(*keys, column, "cell.*")
    )


def histogram(
    df: DataFrame, value_col: str, n_bins: int, count_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count each group's non-null values in equal-width bins between its minimum and maximum.

    Empty bins are kept, and the last bin includes its upper edge. If all values are equal, the range
    is padded by 0.5 on each side.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    value_counts = materialize(
        non_null_df.groupBy(*keys, value_col).agg(count("*").alias("n_equal"))
    )
    padding = when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    bounds = value_counts.groupBy(*keys).agg(
        (F.min(value_col) - padding).alias("lo"),
        (F.max(value_col) + padding).alias("hi"),
    )

    low = col("lo")
    range_width = col("hi") - col("lo")
    bin_no = least(
        floor(try_divide(n_bins * (col(value_col) - low), range_width)) + 1, lit(n_bins)
    )
    bin_counts = (
        attach_summary(value_counts, bounds, keys)
        .groupBy(*keys, "lo", "hi", bin_no.alias("bin_no"))
        .agg(F.sum("n_equal").alias(count_col))
    )
    return densify(
        bin_counts, [*keys, "lo", "hi"], "bin_no", range(1, n_bins + 1)
    ).select(
        *keys,
        "bin_no",
        (low + range_width * (col("bin_no") - 1) / n_bins).alias("bin_low"),
        (low + range_width * col("bin_no") / n_bins).alias("bin_high"),
        coalesce(count_col, lit(0)).alias(count_col),
    )
