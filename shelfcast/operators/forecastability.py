"""Forecastability metrics for demand series: variability, missing days, zero demand and autocorrelation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from shelfcast.functions.dates import inclusive_day_count
from shelfcast.functions.stats import (
    adjusted_skewness,
    exceeds_threshold,
    pearson,
    percent,
)
from shelfcast.operators.rankings import top_by_row_count
from shelfcast.operators.series import (
    SERIES_KEYS,
    SKU,
    series_date_window,
    aggregate_observed_days,
)

# A flag is set when its metric exceeds the threshold.
WEEKLY_CORRELATION_THRESHOLD = 0.5
MONTHLY_CORRELATION_THRESHOLD = 0.3
HIGH_ZERO_SHARE_THRESHOLD = 0.1
VOLATILE_CV_THRESHOLD = 1.0
RIGHT_SKEW_THRESHOLD = 0.5
INTERMITTENT_ZERO_SHARE_THRESHOLD = 0.5
ERRATIC_CV_SQUARED_THRESHOLD = 0.49

# Series with fewer observations than this are flagged as short.
FULL_HISTORY_DAYS = 365


def _basic_stat_aggregates() -> list[Column]:
    return [
        count("*").alias("n_days"),
        avg("qty").alias("mean_qty"),
        var_samp("qty").alias("variance"),
        count_if(col("qty") == 0).alias("zero_days"),
        (
            inclusive_day_count(F.min("sale_date"), F.max("sale_date")) - count("*")
        ).alias("missing_days"),
    ]


def _compute_series_stats(series: DataFrame, lags: tuple[int, ...]) -> DataFrame:
    return (
        series.withColumns(
            {f"lag_{k}": lag("qty", k).over(series_date_window()) for k in lags}
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *_basic_stat_aggregates(),
            adjusted_skewness("qty").alias("skew"),
            *[pearson("qty", f"lag_{k}").alias(f"corr_lag_{k}") for k in lags],
        )
        .withColumn("std_qty", sqrt("variance"))
    )


def forecastability_stats(series: DataFrame) -> DataFrame:
    """Compute the mean, dispersion, skewness, missing and zero days, and autocorrelation of each series.

    In an observed series, a day without sales counts as missing. Pass resampled series to count it as zero.
    """
    return _compute_series_stats(series, lags=(1, 7)).select(
        *SERIES_KEYS,
        "n_days",
        "mean_qty",
        "std_qty",
        percent("std_qty", "mean_qty").alias("cv_pct"),
        "skew",
        "missing_days",
        "zero_days",
        percent("zero_days", "n_days").alias("zero_pct"),
        "corr_lag_1",
        "corr_lag_7",
    )


def forecastability_flags(series: DataFrame) -> DataFrame:
    """Flag the properties of each series that affect modelling. A flag is false if its metric is undefined."""
    return _compute_series_stats(series, lags=(7, 30)).select(
        *SERIES_KEYS,
        exceeds_threshold(col("corr_lag_7"), WEEKLY_CORRELATION_THRESHOLD).alias(
            "is_weekly"
        ),
        exceeds_threshold(col("corr_lag_30"), MONTHLY_CORRELATION_THRESHOLD).alias(
            "is_monthly"
        ),
        exceeds_threshold(
            col("zero_days") / col("n_days"), HIGH_ZERO_SHARE_THRESHOLD
        ).alias("has_many_zeros"),
        exceeds_threshold(
            try_divide("std_qty", "mean_qty"), VOLATILE_CV_THRESHOLD
        ).alias("is_volatile"),
        exceeds_threshold(col("skew"), RIGHT_SKEW_THRESHOLD).alias("is_right_skewed"),
        (col("n_days") < FULL_HISTORY_DAYS).alias("is_short"),
    )


def _compute_sku_stats(sales: DataFrame) -> DataFrame:
    return (
        aggregate_observed_days(sales, [SKU])
        .groupBy(col("series_id").alias("sku_id"))
        .agg(*_basic_stat_aggregates())
    )


def _cv_squared(variance: Column, mean: Column) -> Column:
    return when(mean > 0, try_divide(variance, mean * mean)).otherwise(0.0)


def intermittent_demand(sales: DataFrame) -> DataFrame:
    """Compute each SKU's zero-day percentage and squared coefficient of variation over days with sales rows."""
    top_skus = broadcast(top_by_row_count(sales, "sku_id", n=5))
    return (
        _compute_sku_stats(sales)
        .join(top_skus, "sku_id", "left")
        .select(
            "sku_id",
            "n_days",
            percent("zero_days", "n_days").alias("zero_pct"),
            _cv_squared(col("variance"), col("mean_qty")).alias("cv_squared"),
            isnotnull("rank").alias("is_top_five"),
        )
    )


def classify_demand(sales: DataFrame) -> DataFrame:
    """Classify each SKU as smooth, erratic or intermittent, treating missing days in its date range as zero demand.

    Missing days are pooled into the observed mean and variance analytically, so no rows are generated for them.
    """
    observed_days = col("n_days")
    missing_days = col("missing_days")
    observed_mean = col("mean_qty")
    n_days = observed_days + missing_days
    zero_days = col("zero_days") + missing_days
    sum_squares_within = coalesce("variance", lit(0.0)) * (observed_days - 1)
    sum_squares_between = (
        observed_mean * observed_mean * observed_days * missing_days / n_days
    )
    variance = (sum_squares_within + sum_squares_between) / greatest(n_days - 1, lit(1))
    cv_squared = _cv_squared(variance, observed_mean * observed_days / n_days)
    demand_class = (
        when(zero_days > n_days * INTERMITTENT_ZERO_SHARE_THRESHOLD, "intermittent")
        .when(exceeds_threshold(cv_squared, ERRATIC_CV_SQUARED_THRESHOLD), "erratic")
        .otherwise("smooth")
    )
    return _compute_sku_stats(sales).select(
        "sku_id",
        n_days.alias("n_days"),
        zero_days.alias("zero_days"),
        cv_squared.alias("cv_squared"),
        demand_class.alias("demand_class"),
    )
