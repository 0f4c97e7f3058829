"""Jobs that validate and profile the raw inputs before any model is trained."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators import (
    catalogue,
    correlation,
    forecastability,
    impact,
    quality,
    rankings,
    seasonality,
    series,
    trends,
)
from shelfcast.operators import events as event_profiles
from shelfcast.operators.tallies import pre_aggregate_sales
from shelfcast.plans.reporting import log_rows
from shelfcast.session import run_concurrently
from shelfcast.sources.readers import Inputs
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.store import Store
from shelfcast.sources.tables import (
    CALENDAR_EVENTS,
    FASTING_PERIODS,
    PRODUCTS,
    RECEIVED_SALES,
    SALES,
)

VALIDATION_REPORT = "validation_report"
EXAMPLE_ROWS = "example_rows"
HEADLINE_FIGURES = "headline_figures"

SectionBuilders = dict[str, Callable[[], DataFrame]]


def validate_inputs(
    inputs: Inputs, store: Store, with_products: bool = True
) -> DataFrame:
    """Validate the input schemas, then write the number of rows that fail each data quality check."""
    has_received_at = "received_at" in inputs.as_stored(SALES).columns
    sales = inputs.read(RECEIVED_SALES if has_received_at else SALES)
    products = inputs.read(PRODUCTS) if with_products else None
    check_results = quality.validate_inputs(
        sales, products, inputs.read(CALENDAR_EVENTS), inputs.read(FASTING_PERIODS)
    )
    with store.transaction() as txn:
        report = txn.replace(VALIDATION_REPORT, check_results)
    log_rows("Input check", report.filter(col("n_bad") > 0))
    return report


def _read_raw_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        table.name: inputs.as_stored(table)
        for table in (SALES, PRODUCTS, CALENDAR_EVENTS, FASTING_PERIODS)
    }


def describe_inputs(inputs: Inputs, store: Store) -> DataFrame:
    """Write and log three sample rows per raw input, and return each input's shape and per-column null counts."""
    raw_tables = _read_raw_tables(inputs)
    with store.transaction() as txn:
        log_rows(
            "Example row", txn.replace(EXAMPLE_ROWS, quality.example_rows(raw_tables))
        )
    return quality.dataset_overview(raw_tables)


@scratch_scope()
def exploration_report(inputs: Inputs, store: Store) -> DataFrame:
    """Overwrite the tables behind the exploratory charts and return the summary metrics."""
    products, events, periods = map(
        inputs.read, (PRODUCTS, CALENDAR_EVENTS, FASTING_PERIODS)
    )
    # Each section reads the smallest sales pre-aggregate that has the keys it needs.
    by_sku_day = materialize(
        pre_aggregate_sales(inputs.read(SALES), "sale_date", "sku_id", "category")
    )
    by_category_day = materialize(
        pre_aggregate_sales(by_sku_day, "sale_date", "category")
    )
    resampled = materialize(
        series.resample_daily(series.aggregate_observed_days(by_category_day))
    )
    observed = resampled.filter(~col("is_filled")).drop("is_filled")
    dense = resampled.drop("is_filled")

    sections = {
        HEADLINE_FIGURES: partial(
            quality.headline_figures, by_sku_day, products, events, periods
        ),
        "dataset_overview": partial(quality.dataset_overview, _read_raw_tables(inputs)),
        EXAMPLE_ROWS: partial(quality.example_rows, _read_raw_tables(inputs)),
        **_product_sections(by_sku_day, products),
        **_sales_sections(by_category_day, events),
        **_calendar_sections(events, periods),
        **_impact_sections(observed, dense, events, periods),
        **_series_sections(observed, dense),
    }
    with store.transaction() as txn:

        def write_section(name: str) -> None:
            txn.replace(name, sections[name]())

        run_concurrently(
            store.spark, [partial(write_section, name) for name in sections], at_once=8
        )
    summary = store.read(HEADLINE_FIGURES)
    log_rows("Headline", summary)
    return summary


def _sales_sections(by_category_day: DataFrame, events: DataFrame) -> SectionBuilders:
    return {
        "daily_sales_histogram": partial(
            seasonality.daily_sales_histogram, by_category_day
        ),
        "daily_total_sales": partial(series.daily_total_sales, by_category_day),
        "weekday_profile": partial(seasonality.weekday_profile, by_category_day),
        "month_profile": partial(seasonality.month_profile, by_category_day),
        "category_share": partial(rankings.category_share, by_category_day),
        "category_weekday_profile": partial(
            seasonality.category_weekday_profile, by_category_day
        ),
        "holiday_sales": partial(impact.holiday_sales, by_category_day, events),
        "weekday_holiday_means": partial(
            impact.weekday_holiday_means, by_category_day, events
        ),
    }


def _product_sections(by_sku_day: DataFrame, products: DataFrame) -> SectionBuilders:
    return {
        "price_box_stats": partial(catalogue.price_box_stats, products),
        "price_histogram": partial(catalogue.price_histogram, products),
        "products_per_category": partial(catalogue.products_per_category, products),
        "price_band_demand": partial(catalogue.price_band_demand, by_sku_day, products),
        "top_skus_by_quantity": partial(rankings.top_skus_by_quantity, by_sku_day),
        "top_sku_trends": partial(trends.top_sku_trends, by_sku_day),
        "intermittent_demand": partial(forecastability.intermittent_demand, by_sku_day),
    }


def _calendar_sections(events: DataFrame, periods: DataFrame) -> SectionBuilders:
    return {
        "events_by_month": partial(event_profiles.events_by_month, events),
        "event_holiday_share": partial(event_profiles.event_holiday_share, events),
        "event_timeline": partial(event_profiles.event_timeline, events),
        "period_durations": partial(event_profiles.period_durations, periods),
    }


def _impact_sections(
    observed: DataFrame, dense: DataFrame, events: DataFrame, periods: DataFrame
) -> SectionBuilders:
    return {
        "holiday_mean_sales": partial(impact.holiday_mean_sales, observed, events),
        "holiday_event_study": partial(impact.holiday_event_study, dense, events),
        "period_mean_sales": partial(impact.period_mean_sales, observed, periods),
        "period_uplift": partial(impact.period_uplift, dense, periods),
    }


def _series_sections(observed: DataFrame, dense: DataFrame) -> SectionBuilders:
    return {
        "calendar_heatmap": partial(seasonality.calendar_heatmap, dense),
        "monthly_sales_by_year": partial(seasonality.monthly_sales_by_year, dense),
        "seasonal_decomposition": partial(seasonality.seasonal_decomposition, dense),
        "moving_averages": partial(trends.moving_averages, dense),
        "year_over_year": partial(trends.year_over_year, dense),
        "autocorrelation": partial(correlation.autocorrelation, observed),
        "partial_autocorrelation": partial(
            correlation.partial_autocorrelation, observed
        ),
        "lag_correlation": partial(correlation.lag_correlation, observed),
        "rolling_volatility": partial(trends.rolling_volatility, observed),
        "daily_pct_change": partial(trends.daily_pct_change, observed),
        "missing_dates": partial(series.missing_dates, observed),
        "forecastability_stats": partial(
            forecastability.forecastability_stats, observed
        ),
        "forecastability_flags": partial(
            forecastability.forecastability_flags, observed
        ),
    }
