"""Time series queries on demand: gaps, trends, seasonality, autocorrelation and forecastability."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    correlation,
    forecastability,
    seasonality,
    series,
    trends,
)
from shelfcast.operators.series import (
    CATEGORY,
    SERIES_KEYS,
    SKU,
    TOTAL,
    build_dense_series,
    build_observed_series,
)
from shelfcast.queries.shop import ShopDataset

_TOTAL_AND_SKU_LEVELS = (TOTAL, SKU)


def _load_observed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_observed_series(
        ShopDataset(spark, data_dir).sales, _TOTAL_AND_SKU_LEVELS
    )


def _load_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dense_series(ShopDataset(spark, data_dir).sales, _TOTAL_AND_SKU_LEVELS)


def daily_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity sold on each trading day."""
    return series.daily_total_sales(ShopDataset(spark, data_dir).sales)


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily series for the shop, each category and each SKU, each over its own date range."""
    return series.resample_daily(
        build_observed_series(
            ShopDataset(spark, data_dir).sales, (TOTAL, CATEGORY, SKU)
        )
    )


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with no sales rows, overall and per SKU."""
    return series.missing_dates(_load_observed_series(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with its 7-day, 30-day and expanding means, overall and per SKU."""
    return trends.moving_averages(_load_dense_series(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling standard deviation over 7 and 30 trading days and the mean over 30, overall and per SKU."""
    return trends.rolling_volatility(_load_observed_series(spark, data_dir))


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day change in demand, overall and per SKU."""
    return trends.first_difference(_load_dense_series(spark, data_dir))


def daily_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage change between consecutive trading days, overall and per SKU."""
    return trends.daily_pct_change(_load_observed_series(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three years of smoothed demand by day of year, overall and per category."""
    return trends.year_over_year(
        build_dense_series(ShopDataset(spark, data_dir).sales, (TOTAL, CATEGORY))
    )


def top_sku_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed daily demand for the five most frequently sold SKUs."""
    return trends.top_sku_trends(ShopDataset(spark, data_dir).sales)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean daily demand by day of week, overall and per SKU."""
    return seasonality.weekday_profile(
        ShopDataset(spark, data_dir).sales, _TOTAL_AND_SKU_LEVELS
    )


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean daily demand by calendar month, overall and per SKU."""
    return seasonality.month_profile(
        ShopDataset(spark, data_dir).sales, _TOTAL_AND_SKU_LEVELS
    )


def category_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by day of week for the five categories with the most sales rows."""
    return seasonality.category_weekday_profile(ShopDataset(spark, data_dir).sales)


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total demand by day of week and ISO week, aggregated across years."""
    return seasonality.calendar_heatmap(
        build_dense_series(ShopDataset(spark, data_dir).sales)
    ).drop(*SERIES_KEYS)


def monthly_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total demand by year and month."""
    return seasonality.monthly_sales_by_year(
        build_dense_series(ShopDataset(spark, data_dir).sales)
    ).drop(*SERIES_KEYS)


def daily_sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of daily sales totals, with their mean and median."""
    return seasonality.daily_sales_histogram(ShopDataset(spark, data_dir).sales)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily demand into trend, weekly seasonality and residual, overall and per SKU."""
    return seasonality.seasonal_decomposition(_load_dense_series(spark, data_dir))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autocorrelation of demand and its first difference up to lag 40, overall and per SKU."""
    return correlation.autocorrelation(_load_observed_series(spark, data_dir))


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial autocorrelation of demand and its first difference up to lag 40, overall and per SKU."""
    return correlation.partial_autocorrelation(_load_observed_series(spark, data_dir))


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of demand with its lags of 1 to 90 trading days, overall and per SKU."""
    return correlation.lag_correlation(_load_observed_series(spark, data_dir))


def forecastability_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, dispersion, skewness, missing and zero-demand days and lag correlations, overall and per SKU."""
    return forecastability.forecastability_stats(_load_observed_series(spark, data_dir))


def forecastability_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekly and monthly seasonality, frequent zeros, volatility, skew and short history, overall and per SKU."""
    return forecastability.forecastability_flags(_load_observed_series(spark, data_dir))


def intermittent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's percentage of zero-demand days and its variability, over the days with sales rows."""
    return forecastability.intermittent_demand(ShopDataset(spark, data_dir).sales)


def demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU's demand as smooth, erratic or intermittent."""
    return forecastability.classify_demand(ShopDataset(spark, data_dir).sales)
