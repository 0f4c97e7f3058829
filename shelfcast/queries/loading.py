"""Ingestion, merge, publishing and streaming queries. Each runs a job and returns its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from shelfcast.operators import running
from shelfcast.plans import forecasting, ingest
from shelfcast.sources import tables
from shelfcast.sources.lines import read_lines
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Table
from shelfcast.streaming import jobs as streams

# Sales received before this date form the initial load; later sales are delivered in monthly batches.
FIRST_MONTHLY_DELIVERY = date(2024, 1, 1)


def _read_export_lines(
    spark: SparkSession, data_dir: str, export_table: Table
) -> DataFrame:
    return read_lines(
        spark, Inputs(spark, data_dir).location(export_table), export_table
    )


def quarantine_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines from the sales exports with their file name, line number and rejection reason."""
    store = Store.temporary(spark)
    ingest.ingest_sales(_read_export_lines(spark, data_dir, tables.SALES_EXPORT), store)
    return store.read(tables.SALES_QUARANTINE).drop("origin_path")


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product export line with its ``load_status`` and, if the status is ``ok``, its parsed values."""
    store = Store.temporary(spark)
    ingest.ingest_products(
        _read_export_lines(spark, data_dir, tables.PRODUCT_EXPORT), store
    )
    accepted = store.read(tables.LOADED_PRODUCTS)
    rejected = store.read(tables.PRODUCT_QUARANTINE)
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    status = coalesce("reason", lit("ok")).alias("load_status")
    return lines.select("file_name", "line_no", status, *tables.PRODUCTS.columns)


def merge_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivery batches, including late-arriving rows, and return daily SKU sales."""
    store = Store.temporary(spark)
    ingest.merge_monthly_deliveries(
        Inputs(spark, data_dir).read(tables.RECEIVED_SALES),
        store,
        FIRST_MONTHLY_DELIVERY,
    )
    return running.MERGED_SALES.read(store.current())


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each issued forecast run in order and return the resulting monthly forecasts."""
    store = Store.temporary(spark)
    forecasting.publish_forecasts(
        Inputs(spark, data_dir).read(tables.ISSUED_FORECASTS), store
    )
    return store.current().read_or_empty(tables.PUBLISHED_MONTHLY)


def stream_daily_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return daily SKU totals with their late-arriving quantity."""
    store = Store.temporary(spark)
    streams.maintain_daily_sales(
        Inputs(spark, data_dir).location(tables.SALES), store
    ).awaitTermination()
    return running.STREAMED_SALES.read(store.current())


def stream_latest_sku_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the latest lag and rolling features for each SKU."""
    store = Store.temporary(spark)
    streams.maintain_latest_features(
        Inputs(spark, data_dir).location(tables.SALES), store
    ).awaitTermination()
    return running.LATEST_FEATURES.read(store.current()).drop("recent_qty")


def stream_forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and compare them with each model's monthly forecast."""
    inputs = Inputs(spark, data_dir)
    store = Store.temporary(spark)
    issued_forecasts = inputs.read(tables.ISSUED_FORECASTS)
    streams.track_forecasts(
        inputs.location(tables.SALES), issued_forecasts, store
    ).awaitTermination()
    return running.FORECAST_TRACKING.read(store.current())
