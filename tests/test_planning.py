"""Tests for demand cleaning, new-product forecasts and reconciliation against hand-computed and brute-force results."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.defaults import LABEL, SPLIT_DATE
from shelfcast.models.new_products import find_nearest_peers
from shelfcast.models.reconciliation import reconcile
from shelfcast.operators.cleaning import clean_demand
from shelfcast.queries.accuracy_sql import LATEST_RUNS
from shelfcast.sources import tables
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.store import Store
from tests.builders import make_calendar, nth_day, make_sales_df
from tests.expectations import run_duckdb_query

FORECAST_SCHEMA = (
    "model_type string, sku_id string, forecast_date date, predicted_qty long"
)
LABEL_SCHEMA = "sku_id string, category string, sale_date date, target_qty double"


@pytest.fixture(scope="module")
def store(spark, awkward_shop, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("planning"))
    forecast_command = f"forecast --horizon 3 9 --models {awkward_shop}"
    for command in ("features", forecast_command, "forecast-new", "reconcile --issued"):
        assert (
            cli.main([*command.split(), "--data", awkward_shop, "--output", output_dir])
            == 0
        )
    return Store(spark, output_dir)


def test_clean_demand_imputes_stock_outs_and_caps_spikes(spark):
    demand = [None] + [10 + n // 7 for n in range(70)] + [0, -1]
    demand[29:33] = [None, 0, None, None]
    demand[10], demand[50], demand[60], demand[65], demand[66] = 0, 500, 500, -3, 0
    sales_df = make_sales_df(spark, A=demand, once=[0, 2], never=[0, -1])
    rows = clean_demand(sales_df, make_calendar(spark, [64]).events).collect()

    actual = {
        (row.sku_id, (row.sale_date - nth_day(1)).days): (
            row.day_status,
            row.cleaned_qty,
        )
        for row in rows
    }
    q1, q3 = np.quantile([qty for qty in demand if (qty or 0) > 0], [0.25, 0.75])
    expected = {("A", n): ("normal", demand[n]) for n in range(1, 71)} | {
        ("once", 1): ("normal", 2)
    }
    expected["A", 50] = "spike", q3 + 3 * (q3 - q1)
    for n in range(29, 33):
        same_weekdays = [day for day in range(n - 28, 71, 7) if day not in (n, 50)][:8]
        expected["A", n] = "stock_out", np.mean([demand[day] for day in same_weekdays])
    assert actual == expected


def reference_peers(product: tuple, established: list[tuple]) -> list[str]:
    _, category, price = product
    candidates = [peer for peer in established if peer[1] == category] or established
    return [
        sku_id
        for _, sku_id in sorted(
            (abs(peer_price - price), sku_id) for sku_id, _, peer_price in candidates
        )[:5]
    ]


def test_nearest_peers_match_brute_force(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    prices = (
        [9.5] * 60
        + [rng.randint(1, 40) / 2 for _ in range(150)]
        + [0.3 + n * 1e-16 for n in range(12)]
    )
    established = [(f"E{rng.random()}", "Tea", price) for price in prices] + [
        ("few", "", 3.0),
        ("two", "", 90.0),
    ]
    # At a price of 1e300, all price differences round to the same float.
    new_prices = [0.01, 0.2, 9.5, 9.5, 9.75, 14.0, 50.0, 1e300]
    new_products = [
        (f"N{category}{n}", category, price)
        for category in ("Tea", "", "Unknown")
        for n, price in enumerate(new_prices)
    ]

    peers_df = find_nearest_peers(
        *(
            create_local_dataframe(spark, rows, tables.PRODUCTS.schema)
            for rows in (new_products, established)
        ),
        5,
    )
    expected = [
        (product[0], rank, peer)
        for product in new_products
        for rank, peer in enumerate(reference_peers(product, established), start=1)
    ]
    assert sorted(peers_df.drop("price_gap").collect()) == sorted(expected)


def assert_matches_peer_forecast(
    actual: pd.DataFrame, forecasts: pd.DataFrame, data_dir: str
) -> None:
    products_sql = """
        SELECT sku_id, product_category, price,
               (SELECT min(sale_date) FROM sku_sales s WHERE s.sku_id = p.sku_id AND quantity > 0)
        FROM products p WHERE sku_id IS NOT NULL AND product_category IS NOT NULL AND price > 0
        QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY price, product_category) = 1
    """
    products = [
        tuple(row.values())
        for row in run_duckdb_query(products_sql, data_dir).to_pylist()
    ]
    daily_qty = forecasts.pivot(
        index="forecast_date", columns="sku_id", values="predicted_qty"
    )
    established = [
        row[:3]
        for row in products
        if row[3] and row[3] <= SPLIT_DATE - timedelta(90) and row[0] in daily_qty
    ]
    peers_by_sku = {
        row[0]: reference_peers(row[:3], established)
        for row in products
        if not row[3] or row[3] >= SPLIT_DATE
    }
    expected = [
        (sku_id, forecast_date, len(peer_ids), peer_ids[0], quantity)
        for sku_id, peer_ids in peers_by_sku.items()
        for forecast_date, quantity in daily_qty[peer_ids].mean(axis=1).items()
    ]
    assert expected and sorted(actual.itertuples(index=False, name=None)) == sorted(
        expected
    )


def test_new_product_forecast_is_mean_of_peer_forecasts(store, awkward_shop):
    forecasts = store.read(tables.DAILY_FORECAST).where("horizon_days = 9").toPandas()
    assert_matches_peer_forecast(
        store.read(tables.NEW_PRODUCT_FORECAST).toPandas(), forecasts, awkward_shop
    )


def assert_kkt_conditions(
    reconciled: pd.DataFrame, forecasts: pd.DataFrame, train: pd.DataFrame
) -> None:
    """Assert that reconciled forecasts are coherent and satisfy the Karush-Kuhn-Tucker (KKT) optimality conditions."""
    history = (
        train.pivot(index="sku_id", columns="sale_date", values=LABEL)
        .fillna(0)
        .iloc[:, -28:]
    )
    category_by_sku = train.groupby("sku_id").category.last()
    group_keys = ["model_type", "forecast_date"]
    base_groups = forecasts[forecasts.sku_id.isin(history.index)].groupby(group_keys)
    assert base_groups.groups.keys() == reconciled.groupby(group_keys).groups.keys()
    for key, group in reconciled.groupby(group_keys):
        sku_qty = base_groups.get_group(key).set_index("sku_id").predicted_qty
        category_masks = {
            ("category", name): category_by_sku[sku_qty.index] == name
            for name in set(category_by_sku[sku_qty.index])
        }
        agg_matrix = np.array([*category_masks.values(), np.ones(len(sku_qty))], float)
        group = group.set_index(["series_level", "series_id"], verify_integrity=True)
        assert len(group) == len(sku_qty) + len(agg_matrix)
        group = group.loc[
            [
                *(("sku", sku_id) for sku_id in sku_qty.index),
                *category_masks,
                ("total", "all"),
            ]
        ]

        summing_matrix = np.vstack([np.eye(len(sku_qty)), agg_matrix])
        series = summing_matrix @ history.loc[sku_qty.index].to_numpy()
        same_weekday_qty = series[
            len(sku_qty) :,
            [day.weekday() == key[1].weekday() for day in history.columns],
        ]
        base_qty = np.concatenate(
            [sku_qty, same_weekday_qty.sum(axis=1) / max(same_weekday_qty.shape[1], 1)]
        )
        reconciled_qty = group.reconciled_qty.to_numpy()
        np.testing.assert_allclose(group.base_qty, base_qty, atol=1e-9)
        np.testing.assert_allclose(
            reconciled_qty, summing_matrix @ reconciled_qty[: len(sku_qty)], atol=1e-8
        )

        variance = np.maximum(series.var(axis=1), 1)
        scaled_gradient = (
            summing_matrix.T
            @ ((reconciled_qty - base_qty) / variance)
            * variance[: len(sku_qty)]
        )
        assert reconciled_qty.min() >= 0
        np.testing.assert_allclose(
            np.minimum(reconciled_qty[: len(sku_qty)], scaled_gradient), 0, atol=1e-7
        )


def test_reconciliation_of_issued_forecasts_is_optimal(store, awkward_shop):
    reconciled, train = (
        store.read(table).toPandas()
        for table in (tables.RECONCILED_FORECAST, tables.TRAIN)
    )
    assert_kkt_conditions(
        reconciled, run_duckdb_query(LATEST_RUNS, awkward_shop).to_pandas(), train
    )


def test_reconciliation_enforces_non_negativity_for_skus_and_categories(spark):
    rng = np.random.default_rng(2)
    sku_specs = {
        f"S{n}": (f"C{n % 3}", -50 if n % 3 == 2 else 1.3**n) for n in range(18)
    }
    train = [
        (sku, category, nth_day(n), rng.uniform(1, 2) * scale)
        for sku, (category, scale) in sku_specs.items()
        for n in range(5)
    ]
    forecasts = [
        ("m", sku, nth_day(n), int(rng.integers(0, 20)))
        for sku in [*sku_specs, "unknown"]
        for n in range(7, 14)
    ]
    input_dfs = create_local_dataframe(
        spark, forecasts[3:], FORECAST_SCHEMA
    ), create_local_dataframe(spark, train[2:], LABEL_SCHEMA)
    reconciled = reconcile(*input_dfs).toPandas()
    assert set(reconciled[reconciled.reconciled_qty == 0].series_level) >= {
        "sku",
        "category",
    }
    assert_kkt_conditions(reconciled, *(df.toPandas() for df in input_dfs))
