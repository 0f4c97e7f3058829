"""Daily and monthly comparisons of forecasts with actual demand.

Forecasts and labels are both keyed by their feature date and describe the next day's demand.
``run`` lists the key columns that identify a forecast run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
)

from shelfcast.defaults import LABEL
from shelfcast.functions.dates import year_month
from shelfcast.functions.errors import ZeroPolicy, error_columns, pct_error, wape
from shelfcast.operators.joins import lookup_join, shuffle_join

MODEL_KEYS = ("model_type",)
ACTUAL_MONTHLY = "actual_monthly_qty"
PREDICTED_MONTHLY = "predicted_monthly_qty"

# Up to this many models, the latest runs are selected with a predicate that is pushed down to the Parquet scan.
MAX_MODELS_IN_FILTER = 32


def get_latest_runs(forecasts: DataFrame) -> DataFrame:
    """Return the rows of each model's latest run, even if an earlier run covered more SKUs or days."""
    latest_runs = forecasts.groupBy("model_type").agg(
        F.max("issued_at").alias("issued_at")
    )
    collected_runs = latest_runs.select("model_type", unix_micros("issued_at")).take(
        MAX_MODELS_IN_FILTER + 1
    )
    if len(collected_runs) > MAX_MODELS_IN_FILTER:
        return lookup_join(
            forecasts, latest_runs, ["model_type", "issued_at"], "left_semi"
        )
    is_latest = lit(False)
    for model_type, issued_micros in collected_runs:
        is_latest |= is_run(model_type, issued_micros)
    return forecasts.filter(is_latest)


def is_run(model_type: str, issued_micros: int) -> Column:
    """Return a predicate matching the given run. Epoch microseconds keep it independent of the time zone."""
    return (col("model_type") == model_type) & (
        col("issued_at") == timestamp_micros(lit(issued_micros))
    )


def _aggregate_by_sku_month(
    df: DataFrame, date_col: str, run: Sequence[str], *aggregates: Column
) -> DataFrame:
    # Grouping on a date is much cheaper than formatting every row's month as a string.
    monthly = df.groupBy(
        *run, "sku_id", trunc(date_col, "month").alias("year_month")
    ).agg(*aggregates)
    return monthly.withColumn("year_month", year_month("year_month"))


def aggregate_monthly_forecast(
    daily: DataFrame, run: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Sum daily forecasts per SKU and month, and count the days in each sum."""
    aggregates = F.sum("predicted_qty").alias("predicted_qty"), count("*").alias(
        "n_days"
    )
    return _aggregate_by_sku_month(daily, "forecast_date", run, *aggregates)


def aggregate_monthly_actuals(test: DataFrame) -> DataFrame:
    return _aggregate_by_sku_month(
        test, "sale_date", (), F.sum(LABEL).alias(ACTUAL_MONTHLY)
    )


def compare_daily(forecasts: DataFrame, test: DataFrame) -> DataFrame:
    """Inner-join forecasts to the test rows, adding the label, category and error columns."""
    labels = test.select(
        "sku_id", col("sale_date").alias("forecast_date"), "category", LABEL
    )
    return (
        shuffle_join(forecasts, labels, ["sku_id", "forecast_date"])
        .withColumn("year_month", year_month("forecast_date"))
        .withColumns(error_columns(LABEL, "predicted_qty", ZeroPolicy.FLOOR))
    )


def compare_monthly(
    forecasts: DataFrame, test: DataFrame, run: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compare monthly forecast totals with the full month's demand, even if the month is only partly forecast."""
    return (
        shuffle_join(
            aggregate_monthly_forecast(forecasts, run),
            aggregate_monthly_actuals(test),
            ["sku_id", "year_month"],
        )
        .withColumn(PREDICTED_MONTHLY, col("predicted_qty").cast("double"))
        .select(*run, "sku_id", "year_month", PREDICTED_MONTHLY, ACTUAL_MONTHLY)
        .withColumns(error_columns(ACTUAL_MONTHLY, PREDICTED_MONTHLY, ZeroPolicy.FLOOR))
    )


def _sum_pairs_by_month(
    pairs: DataFrame, date_col: str, run: Sequence[str], zero_policy: ZeroPolicy
) -> DataFrame:
    aggregates = (
        count("*").alias("n_days"),
        F.sum("predicted_qty").cast("double").alias(PREDICTED_MONTHLY),
        F.sum(LABEL).alias(ACTUAL_MONTHLY),
    )
    monthly = _aggregate_by_sku_month(pairs, date_col, run, *aggregates)
    return monthly.withColumns(
        error_columns(ACTUAL_MONTHLY, PREDICTED_MONTHLY, zero_policy)
    )


def compare_matched_days(
    daily_comparison: DataFrame, run: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compare monthly totals over only the days with both forecast and label, so partial months are not penalized."""
    return _sum_pairs_by_month(daily_comparison, "forecast_date", run, ZeroPolicy.FLOOR)


def aggregate_walk_forward_monthly(daily_predictions: DataFrame) -> DataFrame:
    """Sum one-day-ahead predictions and their labels per SKU and month."""
    return _sum_pairs_by_month(
        daily_predictions, "sale_date", (), ZeroPolicy.ZERO
    ).drop("n_days")


def _get_actual_column(grain: str) -> str:
    return {"daily": LABEL, "monthly": ACTUAL_MONTHLY}[grain]


def forecast_metrics(
    comparison: DataFrame, grain: str, run: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute MAE, MAPE and WAPE per run from a ``daily`` or ``monthly`` comparison. MAPE includes every row."""
    return comparison.groupBy(*run).agg(
        lit(grain).alias("grain"),
        count("*").alias("n_pairs"),
        avg("abs_error").alias("mae"),
        avg("pct_error").alias("mape"),
        wape(_get_actual_column(grain)).alias("wape"),
    )


def walk_forward_metrics(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute MAE, MAPE and WAPE for a backtest's daily predictions and their monthly totals.

    MAPE skips rows without positive demand, WAPE uses the absolute value of negative demand (returns),
    and both default to 0 when undefined.
    """

    def compute_metrics(predictions: DataFrame, grain: str) -> DataFrame:
        return predictions.agg(
            lit(grain).alias("grain"),
            count("*").alias("n_pairs"),
            avg("abs_error").alias("mae"),
            coalesce(
                avg(pct_error(_get_actual_column(grain), ZeroPolicy.SKIP)), lit(0.0)
            ).alias("mape"),
            coalesce(wape(F.abs(_get_actual_column(grain))), lit(0.0)).alias("wape"),
        )

    return compute_metrics(daily, "daily").unionByName(
        compute_metrics(monthly, "monthly")
    )
