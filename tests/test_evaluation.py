"""Test error metrics against manual calculations, and the comparison and publishing jobs."""

import json

import pytest
from pyspark.sql.functions import avg, date_add, lit

from shelfcast.functions.errors import ZeroPolicy, error_columns
from shelfcast.operators import comparison, error_analysis
from shelfcast.operators.forecastability import classify_demand
from shelfcast.operators.spans import Span
from shelfcast.sources import tables
from shelfcast.sources.readers import create_local_dataframe
from tests.awkward_shop import utc_datetime
from tests.builders import make_calendar, collect_column, nth_day, make_sales_df


def issued(spark, *runs):
    """Build forecasts of one unit per day from (model type, issue hour, SKU, number of days) tuples."""
    rows = [
        (sku, nth_day(n), 1, model, utc_datetime(nth_day(0), hour))
        for model, hour, sku, n_days in runs
        for n in range(n_days)
    ]
    return create_local_dataframe(spark, rows, tables.ISSUED_FORECASTS.schema)


@pytest.mark.parametrize(
    "policy, mean",
    [(ZeroPolicy.ZERO, 10), (ZeroPolicy.SKIP, 20), (ZeroPolicy.FLOOR, 110)],
)
def test_percentage_error_with_zero_demand(spark, policy, mean):
    df = create_local_dataframe(spark, [(0.0, 2.0), (10.0, 8.0)], "y double, p double")
    assert (
        df.withColumns(error_columns("y", "p", policy)).agg(avg("pct_error")).first()[0]
        == mean
    )


def test_partial_forecast_is_evaluated_on_full_month_or_matched_days(spark):
    labels = [("A", nth_day(n), "Food", 1.0) for n in range(31)]
    test_df = create_local_dataframe(
        spark,
        labels,
        "sku_id string, sale_date date, category string, target_qty double",
    )
    forecasts_df = issued(spark, ("m", 1, "A", 10))
    assert collect_column(
        comparison.compare_monthly(forecasts_df, test_df), "abs_error"
    ) == [21]
    assert collect_column(
        comparison.compare_matched_days(
            comparison.compare_daily(forecasts_df, test_df)
        ),
        "abs_error",
    ) == [0]


def test_category_error_weights_skus_equally_and_sample_sku_is_configurable(spark):
    monthly_errors = [
        ("A", "2023-01", 10.0),
        ("A", "2023-02", 30.0),
        ("B", "2023-01", 50.0),
    ]
    rows = [
        (sku_id, month, 1.0, 1.0, 0.0, pct_error)
        for sku_id, month, pct_error in monthly_errors
    ]
    monthly_df = create_local_dataframe(spark, rows, tables.BACKTEST_MONTHLY.schema)
    test_df = create_local_dataframe(
        spark, [("A", "Food"), ("B", "Food")], "sku_id string, category string"
    )
    assert collect_column(
        error_analysis.error_by_category(monthly_df, test_df), "pct_error"
    ) == [35]
    assert collect_column(
        error_analysis.sku_monthly_view(monthly_df, sku_id="B"), "pct_error"
    ) == [50]


def test_latest_runs_when_model_count_exceeds_filter_limit(spark):
    n_models = comparison.MAX_MODELS_IN_FILTER + 1
    runs = [
        (f"model {n}", hour, f"of hour {hour}", 1)
        for n in range(n_models)
        for hour in (1, 2)
    ]
    assert (
        collect_column(comparison.get_latest_runs(issued(spark, *runs)), "sku_id")
        == ["of hour 2"] * n_models
    )


@pytest.fixture
def pairs(spark):
    """Join daily actuals (A: 4, 6; B: 0, 2) to forecasts from models m (A: 5, 3; B: 1, 2) and n (A: 2, first day only)."""
    actuals = [("A", 8, 4.0), ("A", 9, 6.0), ("B", 8, 0.0), ("B", 9, 2.0)]
    labels = [(sku, nth_day(n), "Food", quantity) for sku, n, quantity in actuals]
    predictions = [
        ("m", "A", 1, 5),
        ("m", "A", 2, 3),
        ("m", "B", 1, 1),
        ("m", "B", 2, 2),
        ("n", "A", 1, 2),
    ]
    forecasts_df = create_local_dataframe(
        spark,
        predictions,
        "model_type string, sku_id string, step_no int, predicted_qty long",
    )
    test_df = create_local_dataframe(
        spark,
        labels,
        "sku_id string, sale_date date, category string, target_qty double",
    )
    return comparison.compare_daily(
        forecasts_df.withColumn("forecast_date", date_add(lit(nth_day(7)), "step_no")),
        test_df,
    )


def test_error_by_horizon_matches_manual_calculation(pairs):
    errors_df = (
        error_analysis.error_by_horizon(pairs)
        .filter("model_type = 'm'")
        .drop("model_type")
    )
    assert sorted(errors_df.collect()) == [
        (1, 2, 1, 1, 50, 50),
        (2, 2, 1.5, -1.5, 37.5, pytest.approx(500 / 12)),
    ]


def test_error_by_segment_matches_manual_calculation(spark, pairs):
    classes_df = create_local_dataframe(
        spark, [("A", "smooth"), ("B", "smooth")], "sku_id string, demand_class string"
    )
    calendar = make_calendar(spark, holidays=[9], periods=[(9, 10)])
    segments_df = error_analysis.error_by_segment(
        pairs.filter("model_type = 'm'"),
        classes_df,
        calendar,
        Span(nth_day(8), nth_day(9)),
    )
    assert sorted(row[2:] for row in segments_df.collect()) == [
        ("fasting", 2, 2, 1.5, 37.5),
        ("holiday", 2, 2, 1, 50),
    ]


def test_best_model_matches_manual_calculation(pairs):
    best_models_df = error_analysis.best_model_per_sku(pairs)
    assert sorted(best_models_df.collect()) == [
        ("A", 2, 1, "m", 1, 2),
        ("B", 1, 2, "m", 0.5, None),
    ]


def test_skill_vs_seasonal_naive_matches_manual_calculation(spark, pairs):
    labels = [
        ("A", nth_day(-6), 99.0),
        ("A", nth_day(1), 2.0),
        ("A", nth_day(2), 6.0),
        ("B", nth_day(1), -3.0),
        ("B", nth_day(2), 10.0),
    ]
    train_df = create_local_dataframe(
        spark, labels, "sku_id string, sale_date date, target_qty double"
    )
    skill_df = error_analysis.forecast_skill_vs_naive(pairs, train_df)
    assert sorted(skill_df.collect()) == [
        ("m", "Food", 4, 1.25, 2.5, 0.5),
        ("n", "Food", 1, 2, 2, 1),
    ]


def test_demand_classes_match_manual_calculation(spark):
    classes_df = classify_demand(
        make_sales_df(
            spark, even=[4, 5, 6], jumpy=[1, 1, 10], rare=[5, None, 0, None, 5]
        )
    )
    assert sorted(classes_df.collect()) == [
        ("even", 3, 0, pytest.approx(1 / 25), "smooth"),
        ("jumpy", 3, 0, pytest.approx(27 / 16), "erratic"),
        ("rare", 5, 3, pytest.approx(7.5 / 4), "intermittent"),
    ]
