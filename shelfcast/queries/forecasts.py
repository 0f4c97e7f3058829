"""Scoring and forecast queries that use the saved models in the input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from shelfcast.defaults import (
    LABEL,
    LINEAR_MODEL_TYPE,
    MIN_BACKTEST_ROWS,
    SPLIT_DATE,
    TREE_MODEL_TYPE,
)
from shelfcast.models import recursion, scoring
from shelfcast.models.saved import load_model
from shelfcast.operators import comparison
from shelfcast.operators.features import Splits
from shelfcast.operators.panel import SALE_DATE_SOURCE, get_sales_span
from shelfcast.operators.spans import Span
from shelfcast.plans import evaluation, forecasting, nightly
from shelfcast.queries.shop import ShopDataset
from shelfcast.sources import tables
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import Store

HORIZON_DAYS_BY_MODEL = {TREE_MODEL_TYPE: 150, LINEAR_MODEL_TYPE: 90}

# The first day of each month from March 2023 through February 2024.
BACKTEST_ORIGINS = tuple(
    date(2023 + month // 12, month % 12 + 1, 1) for month in range(2, 14)
)


def score_linear_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with the linear model, which imputes missing features."""
    shop = ShopDataset(spark, data_dir)
    model = load_model(shop.inputs, LINEAR_MODEL_TYPE)
    return scoring.score_rows(shop.model_inputs(shop.splits.test), model)


def walk_forward_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every eligible test day one day ahead with the tree model."""
    shop = ShopDataset(spark, data_dir)
    model = load_model(shop.inputs, TREE_MODEL_TYPE)
    scores = scoring.walk_forward_scores(shop.model_inputs(shop.splits.test), model)
    # Every SKU has a row for every training day, so either all SKUs are eligible or none are.
    return scores.filter(lit(len(shop.splits.train.days) >= MIN_BACKTEST_ROWS))


def walk_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and monthly MAE, MAPE and WAPE for the one-day-ahead backtest."""
    daily_scores = materialize(walk_forward_daily(spark, data_dir))
    return comparison.walk_forward_metrics(
        daily_scores, comparison.aggregate_walk_forward_monthly(daily_scores)
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the walk-forward backtest and compare predicted with actual demand per SKU and month."""
    shop = ShopDataset(spark, data_dir)
    return evaluation.walk_forward_backtest(
        shop.store_with(shop.splits), TREE_MODEL_TYPE, shop.inputs
    )


def backtest_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backtest errors overall, by month, by category, for the top SKUs and for one sample SKU."""
    shop = ShopDataset(spark, data_dir)
    store = shop.store_with(shop.splits)
    evaluation.walk_forward_backtest(store, TREE_MODEL_TYPE, shop.inputs)
    return evaluation.report_backtest_errors(store)


def forecast_seed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's initial forecast state: its latest 28 labels, one per row, and its fixed target encoding."""
    shop = ShopDataset(spark, data_dir)
    seeds = recursion.seeds_from_train(
        shop.store_with(shop.splits.train).read(tables.TRAIN)
    ).rows
    return seeds.select(
        "sku_id",
        "last_date",
        "category_te",
        posexplode("history").alias("position", LABEL),
    )


def _build_forecast_store(shop: ShopDataset, splits: Splits, model_type: str) -> Store:
    store = shop.store_with(splits)
    forecasting.forecast_test_period(
        store,
        shop.calendar,
        model_type,
        [HORIZON_DAYS_BY_MODEL[model_type]],
        shop.inputs,
    )
    return store


def _build_forecast_table(
    shop: ShopDataset, model_type: str, table: tables.Table
) -> DataFrame:
    return (
        _build_forecast_store(shop, shop.splits.train, model_type)
        .read(table)
        .drop(*forecasting.FORECAST_RUN)
    )


def recursive_forecast_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast 150 days from the end of the training period with the tree model."""
    return _build_forecast_table(
        ShopDataset(spark, data_dir), TREE_MODEL_TYPE, tables.DAILY_FORECAST
    )


def recursive_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast 90 days from the end of the training period with the linear model."""
    return _build_forecast_table(
        ShopDataset(spark, data_dir), LINEAR_MODEL_TYPE, tables.DAILY_FORECAST
    )


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the recursive linear forecast by SKU and month."""
    return _build_forecast_table(
        ShopDataset(spark, data_dir), LINEAR_MODEL_TYPE, tables.MONTHLY_FORECAST
    )


def recursive_monthly_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recursive linear forecast with actual demand per SKU and month."""
    shop = ShopDataset(spark, data_dir)
    store = _build_forecast_store(shop, shop.splits, LINEAR_MODEL_TYPE)
    evaluation.compare_forecasts(store, [LINEAR_MODEL_TYPE], ["monthly"])
    return store.read(tables.MONTHLY_COMPARISON).drop(*forecasting.FORECAST_RUN)


def forecast_beyond_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 30 days after the latest sale with the linear model, aligning features as in training."""
    shop = ShopDataset(spark, data_dir)
    store = Store.temporary(spark)
    daily = forecasting.forecast_coming_days(
        shop.sales, shop.calendar, store, LINEAR_MODEL_TYPE, models=shop.inputs
    )
    return daily.drop("model_type")


def recursive_backtest_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's error at each forecast step in a rolling-origin backtest over twelve months."""
    shop = ShopDataset(spark, data_dir)
    model = load_model(shop.inputs, LINEAR_MODEL_TYPE)
    return recursion.backtest_by_origin(
        shop.sales, shop.calendar, model, BACKTEST_ORIGINS
    )


def nightly_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay nightly next-day tree forecasts on point-in-time sales for the test period and join final actuals."""
    shop = ShopDataset(spark, data_dir)
    store = Store.temporary(spark)
    run_span = Span(
        SPLIT_DATE, get_sales_span(shop.sales).with_a_future(SALE_DATE_SOURCE).last
    ).widened(after=-1)
    nightly.run_nightly_forecasts(
        shop.inputs.read(tables.RECEIVED_SALES),
        shop.calendar,
        store,
        run_span,
        models=shop.inputs,
    )
    return nightly.join_forecast_log_with_actuals(shop.sales, store)
