"""Rolling statistics and period-over-period changes of demand series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    dayofyear,
    isnotnull,
    lag,
    stddev_samp,
    try_divide,
)

from shelfcast.functions.stats import trailing_agg, unbounded_window
from shelfcast.operators.rankings import top_by_row_count
from shelfcast.operators.series import (
    SERIES_KEYS,
    SKU,
    build_dense_series,
    series_date_window,
)


def moving_averages(
    series: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Add a trailing ``mean_<n>`` column for each window size, plus the expanding mean."""
    rolling_means = {
        f"mean_{n}": trailing_agg(avg, "qty", series_date_window(), n)
        for n in window_sizes
    }
    return series.withColumns(
        {**rolling_means, "expanding_mean": avg("qty").over(series_date_window())}
    )


def rolling_volatility(series: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Add the short-window standard deviation, plus the long-window mean and standard deviation to assess stationarity."""
    return series.withColumns(
        {
            f"std_{short}": trailing_agg(
                stddev_samp, "qty", series_date_window(), short
            ),
            f"mean_{long}": trailing_agg(avg, "qty", series_date_window(), long),
            f"std_{long}": trailing_agg(stddev_samp, "qty", series_date_window(), long),
        }
    )


def _with_previous_qty(series: DataFrame) -> DataFrame:
    return series.withColumn(
        "previous_qty", lag("qty").over(series_date_window())
    ).filter(isnotnull("previous_qty"))


def first_difference(series: DataFrame) -> DataFrame:
    """Add the change from the previous value, dropping the first row of each series."""
    return (
        _with_previous_qty(series)
        .withColumn("qty_change", col("qty") - col("previous_qty"))
        .drop("previous_qty")
    )


def daily_pct_change(series: DataFrame) -> DataFrame:
    """Add the percentage change from the previous value, or null if that was 0. Rows where both are 0 are dropped."""
    return (
        _with_previous_qty(series)
        .filter((col("qty") != 0) | (col("previous_qty") != 0))
        .withColumn("pct_change", (try_divide("qty", "previous_qty") - 1) * 100)
    )


def year_over_year(
    dense_series: DataFrame, n_years: int = 3, n_days: int = 7
) -> DataFrame:
    """Return each series' latest calendar years by day of year, with a moving average that resets every year."""
    year = F.year("sale_date")
    return (
        dense_series.withColumns(
            {
                "year_no": year,
                "last_year": F.max(year).over(unbounded_window(series_date_window())),
            }
        )
        .filter(col("year_no") > col("last_year") - n_years)
        .select(
            *SERIES_KEYS,
            "year_no",
            dayofyear("sale_date").alias("day_of_year"),
            "qty",
            trailing_agg(avg, "qty", series_date_window("year_no"), n_days).alias(
                f"mean_{n_days}"
            ),
        )
    )


def top_sku_trends(
    sales: DataFrame, n_skus: int = 5, longer_than_days: int = 30
) -> DataFrame:
    """Return daily demand and its 7-day moving average for the most frequently sold SKUs, excluding short histories."""
    top_skus = broadcast(
        top_by_row_count(sales, "sku_id", n_skus, "sku_rank").drop("n_rows")
    )
    return (
        build_dense_series(sales.join(top_skus, "sku_id", "left_semi"), [SKU])
        .withColumn("mean_7", trailing_agg(avg, "qty", series_date_window(), 7))
        .withColumn("n_days", count("*").over(unbounded_window(series_date_window())))
        .filter(col("n_days") > longer_than_days)
        .withColumnRenamed("series_id", "sku_id")
        .join(top_skus, "sku_id")
        .select("sku_id", "sale_date", "sku_rank", "qty", "mean_7")
    )
