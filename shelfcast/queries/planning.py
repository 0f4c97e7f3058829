"""Queries for demand history cleaning, cold-start forecasting and hierarchical forecast reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import TREE_MODEL_TYPE
from shelfcast.plans import forecasting, planning
from shelfcast.queries.forecasts import HORIZON_DAYS_BY_MODEL
from shelfcast.queries.shop import ShopDataset
from shelfcast.sources.store import Store


def clean_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand over each SKU's active period, with probable stock-outs imputed and one-off spikes capped."""
    shop = ShopDataset(spark, data_dir)
    return planning.clean_demand_history(
        shop.sales, shop.events, Store.temporary(spark)
    )


def forecast_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 150 days for each unsold product as the mean tree forecast of its five nearest neighbours by price."""
    shop = ShopDataset(spark, data_dir)
    store = shop.store_with(shop.splits.train)
    forecasting.forecast_test_period(
        store,
        shop.calendar,
        TREE_MODEL_TYPE,
        [HORIZON_DAYS_BY_MODEL[TREE_MODEL_TYPE]],
        shop.inputs,
    )
    return planning.forecast_new_products(shop.products, shop.sales, store)


def reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's current SKU forecasts with day-of-week forecasts at category and shop level."""
    shop = ShopDataset(spark, data_dir)
    return planning.reconcile_forecasts(
        shop.store_with(shop.splits.train), shop.forecasts
    )
