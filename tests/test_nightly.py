"""Tests for nightly forecasts: point-in-time correctness and idempotent log writes across reruns and interruptions."""

from datetime import UTC, date, datetime, time, timedelta

import pandas as pd
import pytest

from shelfcast.cli import main
from shelfcast.defaults import FEATURES, SPLIT_DATE
from shelfcast.operators.as_of import build_inputs_as_of
from shelfcast.operators.spans import Span
from shelfcast.plans.nightly import run_nightly_forecasts
from shelfcast.queries.forecasts import nightly_forecast_runs
from shelfcast.queries.shop import ShopDataset
from shelfcast.sources import files, tables
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.store import Store
from tests.awkward_shop import make_tree_rows, write_edge_case_dataset
from tests.builders import make_calendar, nth_day, fail_on_nth_commit
from tests.expectations import assert_tables_equal
from tests.tree_walks import reference_ensemble_predictions

KEY_COLUMNS = ["run_date", "sku_id"]


def build_history_as_of(run_date: date, sales: pd.DataFrame) -> pd.DataFrame:
    """Recompute per-SKU history features from sales dated and received before `run_date`."""
    known_sales = sales[(sales.sale_date < run_date) & (sales.received_on < run_date)]
    valid_sales = known_sales[
        known_sales.groupby("sku_id").category.transform("nunique") == 1
    ]
    lookback_dates = [run_date - timedelta(lag) for lag in range(1, 29)]
    daily_qty = (
        valid_sales.groupby(["sku_id", "sale_date"])
        .quantity.sum()
        .unstack(fill_value=0.0)
    )
    recent_qty = daily_qty.reindex(columns=lookback_dates, fill_value=0.0)
    mean_qty = daily_qty.sum(axis=1) / (run_date - known_sales.sale_date.min()).days
    features = {
        **{f"qty_lag_{k}": recent_qty.iloc[:, k - 1] for k in (1, 7, 14)},
        **{f"qty_roll_{n}": recent_qty.iloc[:, :n].mean(axis=1) for n in (7, 14)},
        "sku_avg_28d": recent_qty.mean(axis=1),
        "sku_std_28d": recent_qty.std(axis=1),
        "category_te": mean_qty.groupby(
            valid_sales.groupby("sku_id").category.first()
        ).transform("mean"),
    }
    return pd.DataFrame(features).reset_index().assign(run_date=run_date)


@pytest.fixture(scope="module")
def settled(spark, awkward_shop):
    return nightly_forecast_runs(spark, awkward_shop)


def test_each_nightly_run_matches_full_recompute(spark, awkward_shop, settled):
    shop = ShopDataset(spark, awkward_shop)
    sales = pd.read_parquet(f"{awkward_shop}/sku_sales.parquet").dropna(
        subset=["sale_date", "sku_id", "category"]
    )
    sales["received_on"] = sales.received_at.dt.date
    run_dates = Span(SPLIT_DATE, sales.sale_date.max() - timedelta(1))
    history = pd.concat(
        build_history_as_of(run_dates.first + timedelta(n), sales)
        for n in range(len(run_dates))
    )
    expected = (
        history.merge(shop.calendar.days(run_dates, "run_date").toPandas())
        .set_index(KEY_COLUMNS)
        .sort_index()
    )

    inputs = build_inputs_as_of(
        shop.inputs.read(tables.RECEIVED_SALES), shop.calendar, run_dates
    ).toPandas()
    pd.testing.assert_frame_equal(
        inputs.set_index(KEY_COLUMNS).sort_index(),
        expected[list(FEATURES)],
        check_dtype=False,
    )

    result = settled.toPandas().set_index(KEY_COLUMNS).sort_index()
    demand = sales.groupby(["sale_date", "sku_id"]).quantity.sum().to_dict()
    assert result.index.equals(expected.index)
    assert result.predicted_qty.tolist() == pytest.approx(
        reference_ensemble_predictions(make_tree_rows(), expected).clip(0)
    )
    assert result.actual_qty.tolist() == [
        demand.get((run_date + timedelta(1), sku), 0) for run_date, sku in result.index
    ]


def test_skus_are_added_and_rejected_based_on_arrival_time(spark):
    def make_sale(
        sale_day: int,
        sku_id: str,
        category: str,
        quantity: float | None,
        received_day: int,
    ) -> tuple:
        return (
            nth_day(sale_day),
            sku_id,
            category,
            quantity,
            datetime.combine(nth_day(received_day), time(23, 59), UTC),
        )

    rows = [
        make_sale(9, "A", "Tea", 6.0, received_day=9),
        make_sale(4, "A", "Tea", 8.0, received_day=10),
        make_sale(11, "B", "Tea", None, received_day=2),
        make_sale(9, "A", "Milk", 1.0, received_day=12),
    ]
    sales_df = create_local_dataframe(spark, rows, tables.RECEIVED_SALES.schema)
    inputs_df = build_inputs_as_of(
        sales_df, make_calendar(spark), Span(nth_day(9), nth_day(13))
    )
    assert sorted(
        map(
            tuple,
            inputs_df.select(
                *KEY_COLUMNS, "qty_lag_1", "qty_lag_7", "category_te"
            ).collect(),
        )
    ) == [
        (nth_day(10), "A", 6, 0, 6),
        (nth_day(11), "A", 0, 8, 14 / 7),
        (nth_day(12), "A", 0, 0, 14 / 16),
        (nth_day(12), "B", 0, 0, 14 / 16),
        (nth_day(13), "B", 0, 0, 0),
    ]


def test_interrupted_and_repeated_runs_log_each_forecast_exactly_once(
    spark, awkward_shop, settled, monkeypatch
):
    shop = ShopDataset(spark, awkward_shop)
    store = Store.temporary(spark)
    sales_df = shop.inputs.read(tables.RECEIVED_SALES)
    run_nightly_forecasts(
        sales_df,
        shop.calendar,
        store,
        Span(date(2023, 11, 1), date(2023, 11, 2)),
        models=shop.inputs,
    )
    original_partition = store.current().folders(tables.FORECAST_LOG)["2023-11-01"]

    monkeypatch.setattr(files, "create_text", fail_on_nth_commit(1))
    with pytest.raises(InterruptedError):
        run_nightly_forecasts(
            sales_df, shop.calendar, store, date(2023, 11, 3), models=shop.inputs
        )
    path_args = [
        "--data",
        awkward_shop,
        "--models",
        awkward_shop,
        "--output",
        store.root,
    ]
    assert main(["nightly", "2023-11-02", "--through", "2023-11-03", *path_args]) == 0

    expected_df = settled.where("run_date BETWEEN '2023-11-01' AND '2023-11-03'").drop(
        "actual_qty"
    )
    assert_tables_equal(store.read(tables.FORECAST_LOG), expected_df)
    assert (
        store.current().folders(tables.FORECAST_LOG)["2023-11-01"] == original_partition
    )


def test_empty_sales_produce_empty_forecast_log(spark, tmp_path):
    assert nightly_forecast_runs(
        spark, write_edge_case_dataset(tmp_path, sku_sales=[])
    ).isEmpty()
