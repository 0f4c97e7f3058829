"""Queries on holidays and fasting periods and their impact on demand."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import calendars, events, impact
from shelfcast.operators.series import (
    CATEGORY,
    SKU,
    TOTAL,
    build_dense_series,
    aggregate_observed_days,
)
from shelfcast.queries.shop import ShopDataset


def events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar events per month of the year."""
    return events.events_by_month(ShopDataset(spark, data_dir).events)


def event_holiday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of holiday and non-holiday events."""
    return events.event_holiday_share(ShopDataset(spark, data_dir).events)


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest events, with truncated names."""
    return events.event_timeline(ShopDataset(spark, data_dir).events)


def period_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each fasting period."""
    return events.period_durations(ShopDataset(spark, data_dir).periods)


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that all other queries treat as holidays."""
    return calendars.get_holiday_dates(ShopDataset(spark, data_dir).events)


def holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total demand for each holiday that had sales."""
    shop = ShopDataset(spark, data_dir)
    return impact.holiday_sales(shop.sales, shop.events)


def holiday_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily demand on holidays and non-holidays, overall and per SKU."""
    shop = ShopDataset(spark, data_dir)
    return impact.holiday_mean_sales(
        aggregate_observed_days(shop.sales, (TOTAL, SKU)), shop.events
    )


def weekday_holiday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean demand on holidays and non-holidays by weekday, per sale and per day."""
    shop = ShopDataset(spark, data_dir)
    return impact.weekday_holiday_means(shop.sales, shop.events)


def holiday_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand profile from three days before a holiday to three days after, overall and per category."""
    shop = ShopDataset(spark, data_dir)
    return impact.holiday_event_study(
        build_dense_series(shop.sales, (TOTAL, CATEGORY)), shop.events
    )


def period_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily demand in each fasting period, overall and per category."""
    shop = ShopDataset(spark, data_dir)
    return impact.period_mean_sales(
        aggregate_observed_days(shop.sales, (TOTAL, CATEGORY)), shop.periods
    )


def period_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fasting period's demand uplift over the preceding days, overall and per category."""
    shop = ShopDataset(spark, data_dir)
    return impact.period_uplift(
        build_dense_series(shop.sales, (TOTAL, CATEGORY)), shop.periods
    )
