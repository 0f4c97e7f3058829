"""Daily demand time series at the total, category and SKU levels.

All series share one long-format table: ``series_level``, ``series_id``, ``sale_date`` and ``qty``, so an
analysis is written once and runs on any number of series in parallel. Sales are aggregated per day before
partitioning by series, so even the total series has only one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfcast.functions.stats import total, unbounded_window
from shelfcast.operators.spans import spread_by
from shelfcast.operators.tallies import count_rows

TOTAL, CATEGORY, SKU = "total", "category", "sku"
SERIES_KEYS = ("series_level", "series_id")

_KEY_COLUMN_BY_LEVEL = {CATEGORY: "category", SKU: "sku_id"}


def series_date_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by date.

    ``series_id`` comes first because Spark sorts fastest on a high-cardinality leading key.
    """
    return Window.partitionBy("series_id", "series_level", *extra_keys).orderBy(
        "sale_date"
    )


def drop_undated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(isnotnull("sale_date"))


def aggregate_by_level(
    sales: DataFrame,
    levels: Sequence[str],
    group_col: Column | str,
    *aggregates: Column
) -> DataFrame:
    """Aggregate sales with a non-null date by series and ``group_col``, for all ``levels`` in a single scan."""
    series_ids = [
        lit("all") if level == TOTAL else col(_KEY_COLUMN_BY_LEVEL[level])
        for level in levels
    ]
    return (
        drop_undated_sales(sales)
        .select("*", posexplode(array(*series_ids)).alias("level_no", "series_id"))
        .filter(isnotnull("series_id"))
        .groupBy("level_no", "series_id", group_col)
        .agg(*aggregates)
        .select(get(lit(list(levels)), "level_no").alias("series_level"), "*")
        .drop("level_no")
    )


def aggregate_observed_days(
    sales: DataFrame, levels: Sequence[str] = (TOTAL,)
) -> DataFrame:
    """Aggregate sales into sparse daily series, omitting dates without sales rows."""
    return aggregate_by_level(
        sales, levels, "sale_date", total("quantity").alias("qty")
    )


def build_observed_series(
    sales: DataFrame, levels: Sequence[str] = (TOTAL,)
) -> DataFrame:
    """Return :func:`aggregate_observed_days` partitioned by series, for analyses that process rows in date order."""
    return spread_by(aggregate_observed_days(sales, levels), *SERIES_KEYS)


def resample_daily(series: DataFrame) -> DataFrame:
    """Zero-fill missing dates between each series' first and last date; ``is_filled`` flags the added rows.

    Each row is exploded to fill the gap after it, so no join to a date spine is needed and the dense result
    preserves the partitioning of the sparse input.
    """
    is_filled = col("offset") > 0
    return (
        series.withColumn("gap", coalesce(_gap_days_to_next_row(), lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "gap")))
        .withColumn("sale_date", date_add("sale_date", "offset"))
        .withColumns(
            {"qty": when(is_filled, 0.0).otherwise(col("qty")), "is_filled": is_filled}
        )
        .drop("gap", "offset")
    )


def _gap_days_to_next_row() -> Column:
    return datediff(lead("sale_date").over(series_date_window()), "sale_date") - 1


def build_dense_series(sales: DataFrame, levels: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Build zero-filled series with one row for every day between each series' first and last date."""
    return resample_daily(build_observed_series(sales, levels)).drop("is_filled")


def daily_total_sales(sales: DataFrame) -> DataFrame:
    """Compute the total quantity and sales row count per trading day."""
    aggregates = total("quantity").alias("total_qty"), count_rows(sales).alias("n_rows")
    return drop_undated_sales(sales).groupBy("sale_date").agg(*aggregates)


def missing_dates(series: DataFrame) -> DataFrame:
    """List the missing dates within each observed series, with the series' total count of missing days."""
    return (
        series.withColumn("gap", _gap_days_to_next_row())
        .filter(col("gap") > 0)
        .withColumn(
            "missing_days", F.sum("gap").over(unbounded_window(series_date_window()))
        )
        .withColumn("offset", explode(sequence(lit(1), "gap")))
        .select(
            *SERIES_KEYS,
            date_add("sale_date", "offset").alias("missing_date"),
            "missing_days"
        )
    )
