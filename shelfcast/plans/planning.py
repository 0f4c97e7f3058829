"""Jobs that turn sales and forecasts into inputs for order planning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.defaults import SPLIT_DATE, TREE_MODEL_TYPE
from shelfcast.models.new_products import (
    PeerSettings,
    forecast_from_peers,
    find_nearest_peers,
    split_new_and_established,
)
from shelfcast.models.reconciliation import reconcile
from shelfcast.operators.cleaning import CleaningSettings, clean_demand
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.panel import materialize_sales_by_sku
from shelfcast.plans.reporting import log_rows
from shelfcast.sources import tables
from shelfcast.sources.store import MissingOutputError, Snapshot, Store


def clean_demand_history(
    sales: DataFrame,
    events: DataFrame,
    store: Store,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Overwrite the cleaned demand history; see :func:`~shelfcast.operators.cleaning.clean_demand`."""
    with store.transaction() as txn:
        cleaned = txn.replace(
            tables.CLEANED_DEMAND,
            clean_demand(materialize_sales_by_sku(sales), events, settings),
        )
    added_qty = F.sum(col("cleaned_qty") - col("daily_qty")).alias("added_qty")
    log_rows(
        "Demand history",
        cleaned.groupBy("day_status").agg(count("*").alias("n_days"), added_qty),
    )
    return cleaned


def read_longest_forecasts(
    snapshot: Snapshot, model_type: str | None = None
) -> DataFrame:
    """Read the longest-horizon daily forecast for one or all model types. Shorter horizons are prefixes of it."""
    if model_type is not None and model_type not in snapshot.folders(
        tables.DAILY_FORECAST
    ):
        raise MissingOutputError(
            f"{snapshot.root} has no forecast of the {model_type} model yet"
        )
    forecasts = snapshot.read(
        tables.DAILY_FORECAST, None if model_type is None else [model_type]
    )
    max_horizons = forecasts.groupBy("model_type").agg(
        F.max("horizon_days").alias("horizon_days")
    )
    return lookup_join(forecasts, max_horizons, max_horizons.columns, "left_semi")


def forecast_new_products(
    products: DataFrame,
    sales: DataFrame,
    store: Store,
    model_type: str = TREE_MODEL_TYPE,
    start: date = SPLIT_DATE,
    settings: PeerSettings = PeerSettings(),
) -> DataFrame:
    """Extend a model's stored forecast to products with no sales before ``start``, and write their nearest peers."""
    with store.transaction() as txn:
        forecasts = read_longest_forecasts(txn, model_type)
        new, established = split_new_and_established(
            products, sales, forecasts, start, settings.min_days_on_sale
        )
        peers = txn.replace(
            tables.NEW_PRODUCT_PEERS,
            find_nearest_peers(new, established, settings.n_peers),
        )
        return txn.replace(
            tables.NEW_PRODUCT_FORECAST, forecast_from_peers(peers, forecasts)
        )


def reconcile_forecasts(store: Store, forecasts: DataFrame | None = None) -> DataFrame:
    """Overwrite the forecast reconciled across SKU, category and shop levels; see :mod:`shelfcast.models.reconciliation`.

    ``forecasts`` holds daily SKU forecasts with one run per model type, and defaults to the stored forecasts.
    """
    with store.transaction() as txn:
        forecasts = read_longest_forecasts(txn) if forecasts is None else forecasts
        return txn.replace(
            tables.RECONCILED_FORECAST, reconcile(forecasts, txn.read(tables.TRAIN))
        )
