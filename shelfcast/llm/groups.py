"""Skew-resistant alternatives to window functions, for groups too large to process in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shelfcast.operators.joins import shuffle_join
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize


def null_safe_key(value: Column) -> Column:
    """Return a null-safe join key for ``value`` that sorts by code point with nulls last."""
    return coalesce(concat(lit("0"), value.cast("string")), lit("1"))


def numbered(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` to distinguish duplicate rows, and materialize so it is stable across retries."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()))


def deterministic_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash ``seed`` and ``cols`` to a uniform value in [0, 1) that is independent of partitioning and retries."""
    return pmod(xxhash64(lit(seed), *cols), lit(1 << 53)) / (1 << 53)


def salt_column(df: DataFrame, salt_by: str) -> Column:
    """Return a salt that spreads a group's rows over one bucket per shuffle partition by hashing ``salt_by``."""
    return pmod(
        xxhash64(lit("salt"), salt_by), lit(get_shuffle_partitions(df.sparkSession))
    )


def with_running_sum(
    df: DataFrame,
    weight: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``sum_before``, the exclusive running sum of ``weight`` per group, and ``sum_of_all``, the group total.

    Rows are range-partitioned into blocks, and each block is offset by the total weight of the preceding blocks.
    The ``within`` columns must not contain nulls.
    """
    # Range bounds are sampled and may differ between runs, so materialize to fix the block assignment.
    blocks = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "block", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*within)
    offsets = (
        blocks.groupBy(*within, "block")
        .agg(F.sum(weight).alias("block_sum"))
        .select(
            *within,
            "block",
            _exclusive_running_sum(
                col("block_sum"), group_window.orderBy("block")
            ).alias("sum_before"),
            F.sum("block_sum").over(group_window).alias("sum_of_all"),
        )
    )
    local_sum = _exclusive_running_sum(
        weight, Window.partitionBy(*within, "block").orderBy(*order_by)
    )
    joined = shuffle_join(
        blocks.drop("sum_before", "sum_of_all"), offsets, [*within, "block"]
    )
    return joined.withColumn("sum_before", col("sum_before") + local_sum).drop("block")


def with_group_minima(
    df: DataFrame, key: str, salt_by: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add the minimum of each of ``values`` per ``key``, salting on ``salt_by`` to split skewed groups."""
    salted = df.withColumn("salt", salt_column(df, salt_by))
    minima = (
        salted.groupBy(key, "salt")
        .agg(*[F.min(value).alias(name) for name, value in values.items()])
        .withColumns(
            {name: F.min(name).over(Window.partitionBy(key)) for name in values}
        )
    )
    return shuffle_join(salted, minima, [key, "salt"]).drop("salt")


def _exclusive_running_sum(weight: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
