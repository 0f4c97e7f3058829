"""Tests for every SQL-expressible query against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.operators.joins import MAX_BROADCAST_BYTES_KEY
from shelfcast.queries import (
    accuracy,
    accuracy_sql,
    calendars,
    calendars_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    loading,
    loading_sql,
    planning,
    planning_sql,
    profiles,
    profiles_sql,
    series,
    series_sql,
)
from tests.expectations import assert_tables_equal, run_duckdb_query

REFERENCE_SQL = {
    features.sku_category_map: features_sql.SKU_CATEGORY_MAP,
    features.daily_sku_sales: features_sql.DAILY_SKU_SALES,
    features.dense_panel: features_sql.DENSE_PANEL,
    features.calendar_days: features_sql.CALENDAR_DAYS,
    features.build_feature_splits: features_sql.FEATURE_SPLITS,
    features.refresh_feature_splits: features_sql.FEATURE_CHANGES,
    features.model_inputs: features_sql.MODEL_INPUTS,
    features.leak_free_model_inputs: features_sql.LEAK_FREE_MODEL_INPUTS,
    forecasts.score_linear_holdout: forecasts_sql.LINEAR_HOLDOUT_SCORES,
    forecasts.walk_forward_daily: forecasts_sql.WALK_FORWARD_DAILY,
    forecasts.walk_forward_metrics: forecasts_sql.WALK_FORWARD_METRICS,
    forecasts.walk_forward_backtest: forecasts_sql.WALK_FORWARD_MONTHLY,
    forecasts.backtest_error_report: forecasts_sql.BACKTEST_ERROR_REPORT,
    forecasts.recursive_forecast_linear: forecasts_sql.LINEAR_FORECAST,
    forecasts.forecast_seed_state: forecasts_sql.FORECAST_SEEDS,
    forecasts.monthly_forecast: forecasts_sql.MONTHLY_LINEAR_FORECAST,
    forecasts.recursive_monthly_vs_actual: forecasts_sql.MONTHLY_LINEAR_COMPARISON,
    forecasts.forecast_beyond_sales: forecasts_sql.FORECAST_BEYOND_SALES,
    forecasts.recursive_backtest_by_origin: forecasts_sql.ERROR_BY_ORIGIN,
    accuracy.monthly_actuals: accuracy_sql.MONTHLY_ACTUALS,
    accuracy.compare_forecast_daily: accuracy_sql.DAILY_COMPARISON,
    accuracy.compare_forecast_monthly: accuracy_sql.MONTHLY_COMPARISON,
    accuracy.forecast_error_report: accuracy_sql.FORECAST_ERROR_REPORT,
    accuracy.compare_matched_days: accuracy_sql.MATCHED_DAYS_COMPARISON,
    accuracy.forecast_metrics: accuracy_sql.FORECAST_METRICS,
    accuracy.actual_vs_predicted: accuracy_sql.ACTUAL_VS_PREDICTED,
    accuracy.error_histogram: accuracy_sql.ERROR_HISTOGRAM,
    accuracy.error_by_horizon: accuracy_sql.ERROR_BY_HORIZON,
    accuracy.error_by_segment: accuracy_sql.ERROR_BY_SEGMENT,
    accuracy.best_model_per_sku: accuracy_sql.BEST_MODEL_PER_SKU,
    accuracy.forecast_skill_vs_naive: accuracy_sql.SKILL_VS_NAIVE,
    series.daily_total_sales: series_sql.DAILY_TOTAL_SALES,
    series.resample_daily: series_sql.RESAMPLED_SERIES,
    series.missing_dates: series_sql.MISSING_DATES,
    series.moving_averages: series_sql.MOVING_AVERAGES,
    series.rolling_volatility: series_sql.ROLLING_VOLATILITY,
    series.first_difference: series_sql.FIRST_DIFFERENCE,
    series.daily_pct_change: series_sql.DAILY_PCT_CHANGE,
    series.year_over_year: series_sql.YEAR_OVER_YEAR,
    series.top_sku_trends: series_sql.TOP_SKU_TRENDS,
    series.weekday_profile: series_sql.WEEKDAY_PROFILE,
    series.month_profile: series_sql.MONTH_PROFILE,
    series.category_weekday_profile: series_sql.CATEGORY_WEEKDAY_PROFILE,
    series.calendar_heatmap: series_sql.CALENDAR_HEATMAP,
    series.monthly_sales_by_year: series_sql.MONTHLY_SALES_BY_YEAR,
    series.daily_sales_histogram: series_sql.DAILY_SALES_HISTOGRAM,
    series.seasonal_decomposition: series_sql.SEASONAL_DECOMPOSITION,
    series.autocorrelation: series_sql.AUTOCORRELATION,
    series.lag_correlation: series_sql.LAG_CORRELATION,
    series.forecastability_stats: series_sql.FORECASTABILITY_STATS,
    series.forecastability_flags: series_sql.FORECASTABILITY_FLAGS,
    series.intermittent_demand: series_sql.INTERMITTENT_DEMAND,
    series.demand_classes: series_sql.DEMAND_CLASSES,
    calendars.events_by_month: calendars_sql.EVENTS_BY_MONTH,
    calendars.event_holiday_share: calendars_sql.EVENT_HOLIDAY_SHARE,
    calendars.event_timeline: calendars_sql.EVENT_TIMELINE,
    calendars.period_durations: calendars_sql.PERIOD_DURATIONS,
    calendars.holiday_dates: calendars_sql.HOLIDAY_DATES,
    calendars.holiday_sales: calendars_sql.HOLIDAY_SALES,
    calendars.holiday_mean_sales: calendars_sql.HOLIDAY_MEAN_SALES,
    calendars.weekday_holiday_means: calendars_sql.WEEKDAY_HOLIDAY_MEANS,
    calendars.holiday_event_study: calendars_sql.HOLIDAY_EVENT_STUDY,
    calendars.period_mean_sales: calendars_sql.PERIOD_MEAN_SALES,
    calendars.period_uplift: calendars_sql.PERIOD_UPLIFT,
    profiles.validate_inputs: profiles_sql.INPUT_CHECKS,
    profiles.dataset_overview: profiles_sql.DATASET_OVERVIEW,
    profiles.exploration_report: profiles_sql.HEADLINE_FIGURES,
    profiles.category_share: profiles_sql.CATEGORY_SHARE,
    profiles.top_skus_by_quantity: profiles_sql.TOP_SKUS_BY_QUANTITY,
    profiles.top_skus_by_rows: profiles_sql.TOP_SKUS_BY_ROWS,
    profiles.top_categories_by_rows: profiles_sql.TOP_CATEGORIES_BY_ROWS,
    profiles.sales_with_products: profiles_sql.SALES_WITH_PRODUCTS,
    profiles.products_per_category: profiles_sql.PRODUCTS_PER_CATEGORY,
    profiles.price_histogram: profiles_sql.PRICE_HISTOGRAM,
    profiles.price_box_stats: profiles_sql.PRICE_BOX_STATS,
    profiles.price_band_demand: profiles_sql.PRICE_BAND_DEMAND,
    loading.quarantine_sales_csv: loading_sql.SALES_QUARANTINE,
    loading.ingest_products_csv: loading_sql.PRODUCT_LINES,
    loading.merge_late_sales: loading_sql.MERGED_DAILY_SALES,
    loading.publish_forecasts: loading_sql.PUBLISHED_MONTHLY_FORECASTS,
    loading.stream_daily_sku_sales: loading_sql.DAILY_SALES_WITH_LATE,
    loading.stream_latest_sku_features: loading_sql.LATEST_SKU_FEATURES,
    loading.stream_forecast_tracking: loading_sql.FORECAST_TRACKING,
    planning.clean_demand_history: planning_sql.CLEANED_DEMAND,
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_shop):
    """Run the selected queries on the edge-case dataset concurrently, since each one leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, awkward_shop).toArrow(), query
            )
            for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql_on_edge_case_data(results, awkward_shop, query):
    expected = run_duckdb_query(REFERENCE_SQL[query], awkward_shop)
    assert len(expected) > 0
    assert_tables_equal(results[query].result(), expected)


@pytest.mark.parametrize(
    "query",
    [
        features.model_inputs,
        forecasts.walk_forward_backtest,
        forecasts.recursive_forecast_linear,
        accuracy.forecast_metrics,
        series.autocorrelation,
        calendars.period_uplift,
        loading.quarantine_sales_csv,
    ],
)
def test_query_matches_sql_on_sample_data(spark, sample_shop, query):
    assert_tables_equal(
        query(spark, sample_shop), run_duckdb_query(REFERENCE_SQL[query], sample_shop)
    )


@pytest.mark.parametrize(
    "query",
    [
        profiles.sales_with_products,
        features.leak_free_model_inputs,
        loading.ingest_products_csv,
    ],
)
def test_query_matches_sql_when_lookups_exceed_broadcast_threshold(
    spark, configure, awkward_shop, query
):
    configure(MAX_BROADCAST_BYTES_KEY, 0)
    assert_tables_equal(
        query(spark, awkward_shop), run_duckdb_query(REFERENCE_SQL[query], awkward_shop)
    )
