"""Streaming job entry points. Each starts and returns a ``StreamingQuery``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import running
from shelfcast.operators.comparison import get_latest_runs
from shelfcast.plans.ingest import load_sales_lines
from shelfcast.sources import tables
from shelfcast.sources.lines import number_lines, scan_text
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import Store, Transaction
from shelfcast.streaming.runner import Pace, start_stream_to_store, read_parquet_stream


def ingest_sales_files(
    input_dir: str, store: Store, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Ingest incoming sales CSV files into the sales, quarantine and file ledger tables.

    The stream reads each path only once. Use the batch load for files that are modified in place.
    """

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        load_sales_lines(txn, number_lines(batch_df, input_dir))

    return start_stream_to_store(
        scan_text(trigger_config.reader(store.spark), input_dir),
        store,
        tables.LOADED_SALES.name,
        load_batch,
        trigger_config,
    )


def maintain_daily_sales(
    sales_path: str, store: Store, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Maintain daily sales per SKU. Late-arriving rows update the total for their sale date, however old."""
    table = tables.STREAMED_SALES

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        running.STREAMED_SALES.upsert(txn, running.daily_sums_with_late(batch_df))

    sales_stream = read_parquet_stream(
        store.spark, sales_path, tables.RECEIVED_SALES, trigger_config
    )
    return start_stream_to_store(
        sales_stream, store, table.name, upsert_batch, trigger_config
    )


def maintain_latest_features(
    sales_path: str, store: Store, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Maintain one row per SKU with its latest lag and rolling features for scoring."""
    table = tables.LATEST_FEATURES

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        running.LATEST_FEATURES.upsert(txn, running.latest_features(batch_df))

    sales_stream = read_parquet_stream(
        store.spark, sales_path, tables.SALES, trigger_config
    )
    return start_stream_to_store(
        sales_stream, store, table.name, upsert_batch, trigger_config
    )


def track_forecasts(
    sales_path: str, issued_df: DataFrame, store: Store, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Track sales against each model's monthly forecast and flag the SKUs that exceed it.

    Forecasts are snapshotted when the stream first starts, so all sales are compared with the same values.
    To track a newer run, use a new store.
    """
    table = tables.FORECAST_TRACKING
    if not store.current().has(tables.TRACKED_FORECASTS):
        with store.transaction() as txn:
            forecasts_df = running.forecasts_to_track(get_latest_runs(issued_df))
            txn.replace_parts(tables.TRACKED_FORECASTS, forecasts_df, col("year_month"))

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        is_tracked = col("year_month").isin(list(txn.folders(tables.TRACKED_FORECASTS)))
        daily_sales_df = materialize(
            running.sales_by_forecast_date(batch_df).filter(is_tracked)
        )
        months = [
            month
            for (month,) in daily_sales_df.select("year_month").distinct().collect()
        ]
        updates_df = running.sales_against_forecasts(
            daily_sales_df, txn.read(tables.TRACKED_FORECASTS, months)
        )
        running.FORECAST_TRACKING.upsert(txn, updates_df)

    sales_stream = read_parquet_stream(
        store.spark, sales_path, tables.SALES, trigger_config
    )
    return start_stream_to_store(
        sales_stream, store, table.name, upsert_batch, trigger_config
    )
