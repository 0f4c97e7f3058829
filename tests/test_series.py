"""Tests for time series analyses, covering hand-computed cases and queries with no SQL equivalent."""

import numpy as np
import pytest

from shelfcast.operators.forecastability import forecastability_stats
from shelfcast.operators.impact import holiday_event_study, period_uplift
from shelfcast.operators.seasonality import seasonal_decomposition
from shelfcast.operators.series import build_dense_series, build_observed_series
from shelfcast.operators.tabulation import histogram
from shelfcast.operators.trends import daily_pct_change
from shelfcast.queries.series import partial_autocorrelation
from shelfcast.queries.series_sql import build_resampled_series_sql
from tests.builders import make_calendar, collect_column, make_sales_df
from tests.expectations import run_duckdb_query


def yule_walker_pacf(values, order):
    if np.ptp(values) == 0:
        return None
    centred = values - values.mean()
    acf = np.correlate(centred, centred, "full")[len(values) - 1 :] / (
        centred @ centred
    )
    lag_matrix = np.abs(np.subtract.outer(range(order), range(order))).astype(int)
    return np.linalg.solve(acf[lag_matrix], acf[1 : order + 1])[-1] if order else 1.0


def test_partial_autocorrelation_matches_yule_walker(spark, awkward_shop):
    daily_series = (
        run_duckdb_query(build_resampled_series_sql("total", "sku"), awkward_shop)
        .to_pandas()
        .sort_values("sale_date")
    )
    expected = {}
    for key, quantities in daily_series.groupby(["series_level", "series_id"]).qty:
        for transform, values in (
            ("level", quantities.to_numpy()),
            ("difference", np.diff(quantities)),
        ):
            for lag in range(min(41, (len(values) + 1) // 2)):
                confidence_band = 1.96 / len(values) ** 0.5
                expected[*key, transform, lag] = pytest.approx(
                    (yule_walker_pacf(values, lag), confidence_band), abs=1e-9
                )

    rows = partial_autocorrelation(spark, awkward_shop).collect()
    assert len(rows) == len(expected)
    assert {row[:4]: row[4:] for row in rows} == expected


def test_decomposition_recovers_trend_and_weekly_seasonality(spark):
    seasonality = [3, -1, -2, 0, 4, -5, 1] * 4
    components_df = seasonal_decomposition(
        build_dense_series(
            make_sales_df(spark, A=[10 + n + seasonality[n] for n in range(28)])
        )
    )
    rows = components_df.orderBy("sale_date").collect()
    assert [row.trend for row in rows] == pytest.approx(
        [None] * 3 + list(range(13, 35)) + [None] * 3
    )
    assert [row.seasonal for row in rows] == pytest.approx(seasonality)
    assert [row.residual for row in rows[3:-3]] == pytest.approx([0] * 22)


def test_pct_change_handles_zero_values(spark):
    changes_df = daily_pct_change(
        build_observed_series(make_sales_df(spark, A=[0, 0, 3, None, 0]))
    )
    assert collect_column(changes_df, "pct_change", "sale_date") == [None, -100]


def test_missing_dates_count_as_zeros_only_after_resampling(spark):
    sales_df = make_sales_df(spark, A=[4, None, None, 4])
    assert forecastability_stats(build_observed_series(sales_df)).select(
        "zero_pct", "missing_days"
    ).first() == (0, 2)
    assert forecastability_stats(build_dense_series(sales_df)).select(
        "zero_pct", "missing_days"
    ).first() == (50, 0)


def test_uplift_baseline_window_is_one_day_shorter_than_period(spark):
    dense_df = build_dense_series(make_sales_df(spark, A=[100, 10, 10, 15, 15, 15]))
    assert collect_column(
        period_uplift(dense_df, make_calendar(spark, periods=[(4, 6)]).periods),
        "uplift_pct",
    ) == [50]


def test_event_study_keeps_offsets_aligned_at_series_start(spark):
    study_df = holiday_event_study(
        build_dense_series(make_sales_df(spark, A=[2, 4, 6])),
        make_calendar(spark, [0, 2]).events,
    )
    assert collect_column(study_df, "mean_ratio", "day_offset") == [
        None,
        None,
        0.5,
        1,
        1.5,
        None,
        None,
    ]


def test_histogram_handles_constant_and_empty_input(spark):
    bins = (
        histogram(make_sales_df(spark, A=[3, 3]), "quantity", 2, "n")
        .orderBy("bin_no")
        .collect()
    )
    assert bins == [(1, 2.5, 3, 0), (2, 3, 3.5, 2)]
    assert histogram(make_sales_df(spark), "quantity", 2, "n").collect() == []
