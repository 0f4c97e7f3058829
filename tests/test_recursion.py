"""Tests for recursive forecasts against a Python reference implementation and hand-computed results."""

import statistics
from datetime import timedelta

import pytest

from shelfcast.defaults import TREE_MODEL_TYPE
from shelfcast.operators.features import build_feature_rows
from shelfcast.queries.features_sql import CALENDAR_DAYS
from shelfcast.queries.forecasts import recursive_forecast_trees
from shelfcast.sources import tables
from shelfcast.sources.scratch import materialize
from tests.awkward_shop import make_tree_rows
from tests.builders import make_calendar, nth_day, make_sales_df
from tests.expectations import run_duckdb_query


def reference_leaf_value(nodes, features):
    node = nodes[0]
    while "feature" in node:
        value = features[node["feature"]]
        node = nodes[
            (
                node["left_pos"]
                if value is not None and value <= node["threshold"]
                else node["right_pos"]
            )
        ]
    return node["leaf_value"]


def test_tree_forecast_matches_reference_implementation(
    spark, awkward_shop, expected_inputs
):
    calendar = {
        row["calendar_date"]: row
        for row in run_duckdb_query(CALENDAR_DAYS, awkward_shop).to_pylist()
    }
    trees, expected = make_tree_rows(), []
    for sku_id, sku_rows in expected_inputs.query(
        "split_name == 'train' and is_complete"
    ).groupby("sku_id"):
        history = list(sku_rows.target_qty)
        for step in range(1, 151):
            forecast_date = sku_rows.sale_date.max() + timedelta(step)
            features = {
                **calendar[forecast_date],
                **{f"qty_lag_{k}": history[-k] for k in (1, 7, 14)},
                **{f"qty_roll_{n}": statistics.fmean(history[-n:]) for n in (7, 14)},
                "is_weekend": forecast_date.weekday() in (5, 6),
                "sku_avg_28d": statistics.fmean(history[-28:]),
                "sku_std_28d": statistics.stdev(history[-28:]) or 1e-6,
                "category_te": sku_rows.category_te.iloc[-1],
            }
            history.append(
                max(
                    round(
                        sum(reference_leaf_value(nodes, features) for _, nodes in trees)
                    ),
                    0,
                )
            )
            expected.append(
                (sku_id, forecast_date, history[-1], f"{forecast_date:%Y-%m}")
            )

    assert len({row[2] for row in expected}) > 3
    assert sorted(
        map(tuple, recursive_forecast_trees(spark, awkward_shop).collect())
    ) == sorted(expected)


@pytest.fixture(scope="module")
def ramp(spark):
    """Return training rows for days 15 to 100 for two SKUs: one sells n units on day n, the other a constant 9."""
    return materialize(
        build_feature_rows(
            make_sales_df(spark, ramp=range(1, 102), flat=[9] * 101),
            make_calendar(spark),
        )
    )
