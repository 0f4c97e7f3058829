"""Nightly next-day forecast jobs: log point-in-time predictions and join them with actuals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from shelfcast.defaults import TREE_MODEL_TYPE
from shelfcast.functions.errors import clip_negative
from shelfcast.models.saved import load_model
from shelfcast.operators.as_of import build_inputs_as_of
from shelfcast.operators.calendars import Calendar
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.panel import drop_null_key_sales
from shelfcast.operators.spans import Span
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import Store
from shelfcast.sources.tables import FORECAST_LOG, SETTLED_FORECASTS


def run_nightly_forecasts(
    sales: DataFrame,
    calendar: Calendar,
    store: Store,
    run_dates: date | Span,
    model_type: str = TREE_MODEL_TYPE,
    models: Inputs | None = None,
) -> None:
    """Log every SKU's next-day forecast for each run date, using only the sales received before that date.

    The log is partitioned by run date. A rerun overwrites only its own partition.
    """
    run_span = run_dates if isinstance(run_dates, Span) else Span(run_dates, run_dates)
    with store.transaction() as txn:
        predicted_qty = clip_negative(
            load_model(models or txn, model_type).prediction()
        ).alias("predicted_qty")
        forecasts = build_inputs_as_of(sales, calendar, run_span).select(
            "run_date", "sku_id", predicted_qty
        )
        txn.create(FORECAST_LOG)
        rerun_partitions = [
            run
            for run in txn.folders(FORECAST_LOG)
            if run_span.first <= date.fromisoformat(run) <= run_span.last
        ]
        txn.drop_parts(FORECAST_LOG, rerun_partitions)
        # Rebalancing splits a large run date across tasks without making every task write a file per partition.
        txn.replace_parts(
            FORECAST_LOG, forecasts.hint("rebalance", "run_date"), col("run_date")
        )


def join_forecast_log_with_actuals(sales: DataFrame, store: Store) -> DataFrame:
    """Write the forecast log with ``actual_qty``: the forecast day's sales, including late arrivals, or 0 if none."""
    with store.transaction() as txn:
        run_dates = list(map(date.fromisoformat, txn.folders(FORECAST_LOG)))
        forecast_span = Span.between(
            min(run_dates, default=None), max(run_dates, default=None)
        ).widened(before=-1, after=1)
        actuals = (
            drop_null_key_sales(sales)
            .filter(forecast_span.contains("sale_date"))
            .groupBy(date_sub("sale_date", 1).alias("run_date"), "sku_id")
            .agg(F.sum("quantity").alias("actual_qty"))
        )
        log_with_actuals = shuffle_join(
            txn.read(FORECAST_LOG), actuals, ["run_date", "sku_id"], "left"
        )
        return txn.replace(
            SETTLED_FORECASTS, log_with_actuals.fillna({"actual_qty": 0.0})
        )
