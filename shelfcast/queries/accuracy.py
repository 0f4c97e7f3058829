"""Accuracy queries that compare planners' issued forecasts with actual demand, using only each model's latest run."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import comparison, error_analysis
from shelfcast.operators.features import Splits, build_label_rows
from shelfcast.operators.forecastability import classify_demand
from shelfcast.operators.sketches import approx_quantiles
from shelfcast.plans import evaluation
from shelfcast.queries.shop import ShopDataset
from shelfcast.sources import tables
from shelfcast.sources.store import Store


def _build_comparison_store(shop: ShopDataset, grain: str) -> Store:
    store = shop.store_with(shop.splits.test)
    evaluation.compare_forecasts(store, grains=[grain], forecasts=shop.forecasts)
    return store


def monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-period demand per SKU and month, whether or not it was forecast."""
    return comparison.aggregate_monthly_actuals(
        ShopDataset(spark, data_dir).test_labels
    )


def compare_forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily forecast with actual demand."""
    return (
        _build_comparison_store(ShopDataset(spark, data_dir), "daily")
        .read(tables.DAILY_COMPARISON)
        .drop("horizon_days")
    )


def compare_forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with full-month actual demand, per SKU and month."""
    store = _build_comparison_store(ShopDataset(spark, data_dir), "monthly")
    return store.read(tables.MONTHLY_COMPARISON).drop("horizon_days")


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's monthly errors overall, by month, by category, for the top SKUs and for one sample SKU."""
    store = _build_comparison_store(ShopDataset(spark, data_dir), "monthly")
    return evaluation.report_forecast_errors(store).drop("horizon_days")


def compare_matched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly forecasts with actuals, using only the days that have both."""
    return comparison.compare_matched_days(ShopDataset(spark, data_dir).pairs())


def _daily_and_monthly_comparisons(shop: ShopDataset) -> tuple[DataFrame, DataFrame]:
    return shop.pairs(), comparison.compare_monthly(shop.forecasts, shop.test_labels)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily and monthly MAE, MAPE and WAPE."""
    daily, monthly = _daily_and_monthly_comparisons(ShopDataset(spark, data_dir))
    return comparison.forecast_metrics(daily, "daily").unionByName(
        comparison.forecast_metrics(monthly, "monthly")
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's daily and monthly scatter plots, with their counts."""
    return error_analysis.actual_vs_predicted(
        *_daily_and_monthly_comparisons(ShopDataset(spark, data_dir))
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each model's daily absolute errors."""
    return error_analysis.error_histogram(ShopDataset(spark, data_dir).pairs())


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error and bias by forecast horizon in days."""
    shop = ShopDataset(spark, data_dir)
    forecasts_with_step = error_analysis.with_step_no(shop.forecasts)
    return error_analysis.error_by_horizon(
        comparison.compare_daily(forecasts_with_step, shop.test_labels)
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by demand class and day type (holiday, fasting or ordinary)."""
    shop = ShopDataset(spark, data_dir)
    demand_classes = classify_demand(shop.sales)
    return error_analysis.error_by_segment(
        shop.pairs(), demand_classes, shop.calendar, shop.splits.test.days
    )


def best_model_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each SKU's most accurate model, scored on the days that all of its models forecast."""
    return error_analysis.best_model_per_sku(ShopDataset(spark, data_dir).pairs())


def forecast_skill_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model, per category, with a seasonal naive baseline that repeats the last training week."""
    shop = ShopDataset(spark, data_dir)
    last_train_week = build_label_rows(
        shop.gathered_sales, Splits(shop.splits.train.days.newest(7))
    )
    return error_analysis.forecast_skill_vs_naive(shop.pairs(), last_train_week)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of daily absolute error per model and category."""
    daily_comparison = ShopDataset(spark, data_dir).pairs()
    quantiles = approx_quantiles(
        daily_comparison, ["model_type", "category"], ["abs_error"], (50, 90, 99)
    ).drop("column_name")
    return quantiles.withColumnsRenamed(
        {"n_values": "n_pairs", "approx_value": "approx_abs_error"}
    )
