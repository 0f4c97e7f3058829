"""Test that the exploration report tables match reference SQL over the raw data."""

import logging

import pytest

from shelfcast.plans.exploration import describe_inputs, exploration_report
from shelfcast.queries import calendars_sql, profiles_sql, series_sql
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import Store
from tests.expectations import assert_tables_equal, run_duckdb_query


def filter_total_level(sql):
    return f"SELECT * FROM ({sql}) WHERE series_level = 'total'"


REFERENCE_SQL = {
    "daily_total_sales": series_sql.DAILY_TOTAL_SALES,
    "category_share": profiles_sql.CATEGORY_SHARE,
    "category_weekday_profile": series_sql.CATEGORY_WEEKDAY_PROFILE,
    "top_skus_by_quantity": profiles_sql.TOP_SKUS_BY_QUANTITY,
    "top_sku_trends": series_sql.TOP_SKU_TRENDS,
    "intermittent_demand": series_sql.INTERMITTENT_DEMAND,
    "price_band_demand": profiles_sql.PRICE_BAND_DEMAND,
    "holiday_sales": calendars_sql.HOLIDAY_SALES,
    "weekday_holiday_means": calendars_sql.WEEKDAY_HOLIDAY_MEANS,
    "weekday_profile": filter_total_level(series_sql.WEEKDAY_PROFILE),
    "holiday_mean_sales": filter_total_level(calendars_sql.HOLIDAY_MEAN_SALES),
    "period_uplift": filter_total_level(calendars_sql.PERIOD_UPLIFT),
    "seasonal_decomposition": filter_total_level(series_sql.SEASONAL_DECOMPOSITION),
    "autocorrelation": filter_total_level(series_sql.AUTOCORRELATION),
    "forecastability_stats": filter_total_level(series_sql.FORECASTABILITY_STATS),
}


@pytest.fixture(scope="module")
def report(spark, awkward_shop):
    store = Store.temporary(spark)
    exploration_report(Inputs(spark, awkward_shop), store)
    return store


@pytest.mark.parametrize("table", REFERENCE_SQL)
def test_report_table_matches_reference_sql(report, awkward_shop, table):
    assert_tables_equal(
        report.read(table), run_duckdb_query(REFERENCE_SQL[table], awkward_shop)
    )


def test_overview_logs_three_rows_per_input(spark, awkward_shop, caplog):
    with caplog.at_level(logging.INFO, "shelfcast"):
        describe_inputs(Inputs(spark, awkward_shop), Store.temporary(spark))
    for table in ("sku_sales", "products", "calendar_events", "fasting_periods"):
        assert caplog.text.count(f"table_name={table},") == 3


def test_example_rows_are_stored_regardless_of_log_level(spark, awkward_shop, caplog):
    store = Store.temporary(spark)
    with caplog.at_level("ERROR", "shelfcast"):
        describe_inputs(Inputs(spark, awkward_shop), store)
    assert store.read("example_rows").count() == 12
