"""Queries for the SKU-day panel, the calendar and the features derived from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.defaults import BASE_FEATURES, FEATURES
from shelfcast.operators import encoding, panel
from shelfcast.operators.sketches import approx_quantiles
from shelfcast.operators.spans import Span
from shelfcast.plans import features as jobs
from shelfcast.queries.shop import ShopDataset
from shelfcast.sources.store import Store
from shelfcast.sources.tables import RECEIVED_SALES

MAX_HORIZON_DAYS = 150
LAST_BUILD_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def sku_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories each SKU was sold under, flagging SKUs with more than one."""
    return panel.sku_category_map(ShopDataset(spark, data_dir).sales)


def daily_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and row count by date, SKU and category, omitting days without sales."""
    return panel.daily_sku_sales(ShopDataset(spark, data_dir).sales)


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand for every SKU and day in the sales period. Write rejected SKUs to a table named in the log."""
    sales = ShopDataset(spark, data_dir).gathered_sales
    with Store.temporary(spark).transaction() as txn:
        span = jobs.record_categories(txn, sales)
    return panel.build_dense_panel(sales, span)


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weekday, holiday and fasting features from the first sale through the maximum forecast horizon."""
    shop = ShopDataset(spark, data_dir)
    sales_span = Span.of(shop.sales).with_a_future(panel.SALE_DATE_SOURCE)
    return shop.calendar.days(sales_span.widened(after=MAX_HORIZON_DAYS))


def build_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the train and test tables: twelve features and the next-day label per SKU and day."""
    shop = ShopDataset(spark, data_dir)
    store = Store.temporary(spark)
    jobs.build_feature_splits(shop.sales, shop.calendar, store)
    return jobs.read_both_splits(store.current())


def refresh_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh splits built at the start of 2024 with sales received since, and return the changed rows."""
    shop = ShopDataset(spark, data_dir)
    store = Store.temporary(spark)
    sales = shop.inputs.read(RECEIVED_SALES)
    sales_at_last_build = sales.filter(col("received_at") < lit(LAST_BUILD_TIME))
    jobs.build_feature_splits(sales_at_last_build, shop.calendar, store, by_month=True)
    return jobs.refresh_feature_splits(
        sales, shop.calendar, store, LAST_BUILD_TIME
    ).select(
        "sku_id",
        "sale_date",
        "change_type",
        "split_name",
        "daily_qty",
        "qty_lag_1",
        "qty_roll_14",
        "target_qty",
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fifteen features and the label, processing each split independently."""
    shop = ShopDataset(spark, data_dir)
    return shop.model_inputs(shop.splits)


def leak_free_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28-day statistics and target encoding across splits, excluding same-day labels to avoid leakage."""
    shop = ShopDataset(spark, data_dir)
    return encoding.build_leak_free_model_inputs(
        shop.gathered_sales, shop.calendar
    ).drop(*BASE_FEATURES, "is_complete")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each feature per split, for drift detection."""
    quantiles = approx_quantiles(
        model_inputs(spark, data_dir), ["split_name"], FEATURES, (25, 50, 75, 99)
    )
    return quantiles.withColumnRenamed("column_name", "feature")
