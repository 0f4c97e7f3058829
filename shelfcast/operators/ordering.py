"""Distributed ranking and exact quantiles for groups of any size.

A window function processes each group in a single task. These operators range-partition a group into
consecutive blocks instead, and give each block an offset: the number of rows that precede it.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    when,
)

from shelfcast.functions.stats import unbounded_window
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

BLOCK_COLUMN = "block"

# At this sample size, the quantile bracket misses the true median with a probability below one in a million.
_MEDIAN_SAMPLE_ROWS = 50_000
_MEDIAN_BRACKET_QUANTILES = (0.485, 0.515)


def _range_partition_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled and may differ between runs, so materialize the result to keep block IDs stable.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def with_key_blocks(df: DataFrame, key: str, n_blocks: int | None = None) -> DataFrame:
    """Add a ``block`` ID that increases with the string column ``key``, without repartitioning ``df``.

    Creates at most ``n_blocks`` blocks, by default one per shuffle partition. Only the minimum key of each
    block is collected to the driver. Null keys are assigned to block 0.
    """
    n_blocks = n_blocks or get_shuffle_partitions(df.sparkSession)
    distinct_keys = df.select(key).dropna().distinct().repartitionByRange(n_blocks, key)
    min_keys = (
        distinct_keys.withColumn(BLOCK_COLUMN, spark_partition_id())
        .groupBy(BLOCK_COLUMN)
        .agg(F.min(key))
        .collect()
    )
    bounds = [min_key for _, min_key in sorted(min_keys)[1:]]
    df = df.withColumn(BLOCK_COLUMN, lit(0))
    bounds_array = lit(bounds)
    # Binary search over the block boundaries, with one projection per step.
    for power in reversed(range(len(bounds).bit_length())):
        candidate = col(BLOCK_COLUMN) + 2**power
        df = df.withColumn(
            BLOCK_COLUMN,
            when(get(bounds_array, candidate - 1) <= col(key), candidate).otherwise(
                col(BLOCK_COLUMN)
            ),
        )
    return df


def _sum_preceding(weight: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _compute_block_offsets(
    blocks: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``block_weight``, ``offset`` (weight of preceding blocks) and ``group_weight`` per group and block."""
    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    return (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.sum(weight).alias("block_weight"))
        .withColumn("offset", _sum_preceding("block_weight", group_window))
        .withColumn(
            "group_weight", F.sum("block_weight").over(unbounded_window(group_window))
        )
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_name: str
) -> DataFrame:
    """Add a global 1-based row number in the given sort order."""
    blocks = _range_partition_into_blocks(df, order_by)
    rank = col("offset") + row_number().over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(*order_by)
    )
    offsets = _compute_block_offsets(blocks, [], lit(1))
    return blocks.join(offsets, BLOCK_COLUMN).select(
        *df.columns, rank.cast("int").alias(rank_name)
    )


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """For each of ``totals``, add its running sum over the group's preceding rows and its group total ``all_<name>``.

    The ``keys`` columns must not contain nulls.
    """
    blocks = _range_partition_into_blocks(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    offsets = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(unbounded_window(group_window))
                for name in totals
            }
        )
        .withColumns({name: _sum_preceding(name, group_window) for name in totals})
    )
    with_offsets = blocks.join(offsets.hint("merge"), [*keys, BLOCK_COLUMN])
    return with_offsets.withColumns(
        {
            name: col(name) + _sum_preceding(value, block_window)
            for name, value in totals.items()
        }
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_name: str
) -> DataFrame:
    """Return the first ``n`` rows in the given sort order, with a 1-based rank."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_name, row_number().over(Window.orderBy(*order_by)))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and the named, linearly interpolated quantiles of each group's non-null values.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This uses cumulative
    counts to find the blocks that contain the target positions, and sorts only those blocks.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
    )
    blocks = _range_partition_into_blocks(value_counts, [*keys, value_col])

    def quantile_position(q: float) -> Column:
        return (col("group_weight") - 1) * q

    def contains_position(start_col: str, length_col: str, position: Column) -> Column:
        return (position >= col(start_col)) & (
            position < col(start_col) + col(length_col)
        )

    def value_at(position: Column) -> Column:
        return F.max(
            when(contains_position("n_smaller", "n_equal", position), col(value_col))
        )

    def interpolate_quantile(q: float) -> Column:
        lower = value_at(floor(quantile_position(q)))
        upper = value_at(ceil(quantile_position(q)))
        return lower + (upper - lower) * (
            quantile_position(q) - floor(quantile_position(q))
        )

    positions = array(
        *[
            round_fn(quantile_position(q))
            for q in quantiles.values()
            for round_fn in (floor, ceil)
        ]
    )
    target_blocks = _compute_block_offsets(blocks, keys, col("n_equal")).filter(
        exists(
            positions,
            lambda position: contains_position("offset", "block_weight", position),
        )
    )
    n_smaller = col("offset") + _sum_preceding(
        "n_equal", Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(value_col)
    )
    return (
        blocks.join(target_blocks, [*keys, BLOCK_COLUMN])
        .withColumn("n_smaller", n_smaller)
        .groupBy(*keys, "group_weight")
        .agg(*[interpolate_quantile(q).alias(name) for name, q in quantiles.items()])
        .withColumnRenamed("group_weight", "n_values")
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column that has non-null values. Scans ``df`` more than once.

    Bounds for each median are estimated from a sample, which avoids shuffling most values. Sampling does
    not affect the result: a median outside its bounds is recomputed from all values.
    """
    sample = df.sample(min(_MEDIAN_SAMPLE_ROWS / max(df.count(), 1), 1.0), seed=0)
    estimated_bounds = dict(
        zip(
            columns,
            sample.approxQuantile(list(columns), _MEDIAN_BRACKET_QUANTILES, 0.002),
            strict=True,
        )
    )
    return medians_from_estimates(
        df,
        {
            name: bounds or (-math.inf, math.inf)
            for name, bounds in estimated_bounds.items()
        },
    )


def medians_from_estimates(
    df: DataFrame, estimated_bounds: Mapping[str, Sequence[float]]
) -> dict[str, float]:
    """Compute the exact median of each column, with a second pass for any that fall outside their estimated bounds."""
    medians = _medians_within_bounds(df, estimated_bounds)
    retry_bounds = {
        name: (-math.inf, math.inf)
        for name, median in medians.items()
        if not math.isfinite(median)
    }
    return (
        medians | _medians_within_bounds(df, retry_bounds) if retry_bounds else medians
    )


def _medians_within_bounds(
    df: DataFrame, bounds: Mapping[str, Sequence[float]]
) -> dict[str, float]:
    """Compute medians after collapsing out-of-bounds values to +/-infinity. An out-of-bounds median is non-finite."""
    collapsed_cols = [
        when(col(name) < low, -math.inf)
        .when(col(name) > high, math.inf)
        .otherwise(col(name))
        for name, (low, high) in bounds.items()
    ]
    unpivoted = df.select(
        posexplode(array(*collapsed_cols)).alias("column_no", "value")
    )
    medians = exact_quantiles(
        unpivoted, ["column_no"], "value", {"median": 0.5}
    ).collect()
    return {list(bounds)[row["column_no"]]: row["median"] for row in medians}
