"""Weekly and yearly seasonality of demand."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    isnotnull,
    lit,
    median,
    month,
    try_divide,
    weekofyear,
    when,
    year,
)

from shelfcast.functions import dates
from shelfcast.functions.dates import MONTHS, WEEKDAYS
from shelfcast.functions.stats import agg_over_complete_window, total, unbounded_window
from shelfcast.operators.joins import attach_summary
from shelfcast.operators.series import (
    SERIES_KEYS,
    TOTAL,
    aggregate_by_level,
    daily_total_sales,
    series_date_window,
)
from shelfcast.operators.tabulation import densify, histogram
from shelfcast.operators.tallies import count_rows
from shelfcast.sources.scratch import materialize

MIN_DECOMPOSITION_DAYS = 14


def _total_and_date_range_aggregates() -> list[Column]:
    return [
        total("quantity").alias("total_qty"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ]


def _with_daily_mean(
    totals: DataFrame,
    keys: Sequence[str],
    date_part_col: str,
    domain: range,
    count_days: Callable[..., Column],
) -> DataFrame:
    """Densify weekday or month totals and divide each by its number of days in the group's date range.

    Day counts are derived from the first and last date. Days without sales therefore count as 0 without
    being generated, and the shuffle carries about a dozen rows per series instead of one per day.
    """
    group_window = Window.partitionBy(*keys)
    date_bounds = {
        "first_date": F.min("first_date").over(group_window),
        "last_date": F.max("last_date").over(group_window),
    }
    n_days = count_days(col(date_part_col), col("first_date"), col("last_date"))
    return (
        densify(totals, keys, date_part_col, domain)
        .withColumns(date_bounds)
        .withColumn(
            "mean_daily_qty", try_divide(coalesce("total_qty", lit(0.0)), n_days)
        )
    )


def weekday_profile(sales: DataFrame, levels: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Compute total and mean daily demand per weekday. The total is null for a weekday without sales rows."""
    totals = aggregate_by_level(
        sales,
        levels,
        F.weekday("sale_date").alias("day_of_week"),
        *_total_and_date_range_aggregates(),
    )
    return _with_daily_mean(
        totals, SERIES_KEYS, "day_of_week", WEEKDAYS, dates.count_weekday
    ).select(
        *SERIES_KEYS,
        "day_of_week",
        dates.day_name("day_of_week").alias("day_name"),
        "total_qty",
        "mean_daily_qty",
    )


def month_profile(sales: DataFrame, levels: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Compute total and mean daily demand per calendar month across all years; 0 for months without data."""
    totals = aggregate_by_level(
        sales,
        levels,
        month("sale_date").alias("month_no"),
        *_total_and_date_range_aggregates(),
    )
    profile = _with_daily_mean(
        totals, SERIES_KEYS, "month_no", MONTHS, dates.count_days_in_month
    ).select(
        *SERIES_KEYS,
        "month_no",
        dates.month_name("month_no").alias("month_name"),
        "total_qty",
        "mean_daily_qty",
    )
    return profile.fillna(0.0, ["total_qty", "mean_daily_qty"])


def category_weekday_profile(sales: DataFrame, n_categories: int = 5) -> DataFrame:
    """Compute mean daily demand per weekday for the top categories by row count, including rows with null dates."""
    totals = (
        sales.filter(isnotnull("category"))
        .groupBy(
            "category", coalesce(F.weekday("sale_date"), lit(-1)).alias("day_of_week")
        )
        .agg(count_rows(sales).alias("n_rows"), *_total_and_date_range_aggregates())
    )
    undated_and_weekdays = range(-1, 7)
    return (
        _with_daily_mean(
            totals,
            ["category"],
            "day_of_week",
            undated_and_weekdays,
            dates.count_weekday,
        )
        .withColumn("n_rows", F.sum("n_rows").over(Window.partitionBy("category")))
        .filter(col("day_of_week") >= 0)
        .select("category", "day_of_week", "n_rows", "mean_daily_qty")
        .orderBy(desc("n_rows"), "category", "day_of_week")
        .limit(n_categories * len(WEEKDAYS))
    )


def calendar_heatmap(dense_series: DataFrame) -> DataFrame:
    """Sum demand by weekday and ISO week across all years, for every weekday and week present in the series."""
    totals = dense_series.groupBy(
        *SERIES_KEYS,
        F.weekday("sale_date").alias("day_of_week"),
        weekofyear("sale_date").alias("iso_week"),
    ).agg(F.sum("qty").alias("total_qty"))
    return (
        densify(totals, [*SERIES_KEYS, "iso_week"], "day_of_week", WEEKDAYS)
        .withColumn(
            "n_weeks",
            count("total_qty").over(Window.partitionBy(*SERIES_KEYS, "day_of_week")),
        )
        .filter(col("n_weeks") > 0)
        .select(
            *SERIES_KEYS,
            "day_of_week",
            "iso_week",
            coalesce("total_qty", lit(0.0)).alias("total_qty"),
        )
    )


def monthly_sales_by_year(dense_series: DataFrame) -> DataFrame:
    """Sum demand by year and month. The total is null for months outside the series' date range."""
    grouped = dense_series.groupBy(
        *SERIES_KEYS,
        year("sale_date").alias("year_no"),
        month("sale_date").alias("month_no"),
    )
    return densify(
        grouped.agg(F.sum("qty").alias("total_qty")),
        [*SERIES_KEYS, "year_no"],
        "month_no",
        MONTHS,
    )


def daily_sales_histogram(sales: DataFrame, n_bins: int = 50) -> DataFrame:
    """Build a histogram of total quantity per trading day, with the mean and exact median."""
    daily_totals = materialize(daily_total_sales(sales))
    summary = daily_totals.agg(
        avg("total_qty").alias("mean_qty"), median("total_qty").alias("median_qty")
    )
    return attach_summary(
        histogram(daily_totals, "total_qty", n_bins, "n_days"), summary
    )


def seasonal_decomposition(dense_series: DataFrame) -> DataFrame:
    """Decompose each series of at least two weeks into ``trend``, weekly ``seasonal`` and ``residual`` components.

    The trend is a centred seven-day moving average. The seasonal component is the mean detrended value per
    weekday, centred so that the seven effects sum to 0. All window functions share one sort of each series.
    """
    full_window = unbounded_window(series_date_window())
    weekday = F.weekday("sale_date")
    detrended = col("qty") - col("trend")
    effects = {
        f"effect_{day}": avg(when(weekday == day, detrended)).over(full_window)
        for day in WEEKDAYS
    }
    mean_effect = reduce(add, map(col, effects)) / len(effects)
    return (
        dense_series.withColumn(
            "trend", agg_over_complete_window(avg, "qty", series_date_window(), -3, 3)
        )
        .withColumns({**effects, "n_days": count("*").over(full_window)})
        .filter(col("n_days") >= MIN_DECOMPOSITION_DAYS)
        .withColumn("seasonal", get(array(*effects), weekday) - mean_effect)
        .withColumn("residual", detrended - col("seasonal"))
        .drop(*effects, "n_days")
    )
