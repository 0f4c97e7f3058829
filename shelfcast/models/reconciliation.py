"""Hierarchical reconciliation of SKU, category and total forecasts into a coherent, non-negative plan.

For each model and day, the plan minimizes the squared error to the base forecasts, with each series weighted by
the inverse of its recent variance. At the optimum, all SKUs in a category share one Lagrange multiplier (the
``pressure`` column), and each is adjusted in proportion to its variance and clipped at 0::

    reconciled = max(0, base - variance * pressure)

Given the set of SKUs that stay above 0, the multipliers have a closed form based on two sums per category. The
active-set method fixes SKUs that reach 0 and solves again for the rest, until the set stops changing (Michelot,
1986). Multipliers never decrease, so it converges to the exact optimum. Each iteration is one scan with map-side
aggregation.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from shelfcast.defaults import LABEL, STATS_DAYS
from shelfcast.functions.stats import total
from shelfcast.operators.joins import even_lookup_join, lookup_join, shuffle_join
from shelfcast.operators.series import CATEGORY, SKU, TOTAL
from shelfcast.operators.spans import date_literal, collect_latest_dates
from shelfcast.sources.scratch import latest_copy, materialize

# Variance floor: even a series that has been nearly constant has an uncertainty of at least one unit.
MIN_VARIANCE = 1.0

_PLAN_KEYS = ("model_type", "forecast_date")
_PLAN_CATEGORY_KEYS = (*_PLAN_KEYS, "category")


def reconcile(
    forecasts: DataFrame, train: DataFrame, history_days: int = STATS_DAYS
) -> DataFrame:
    """Return ``base_qty`` and ``reconciled_qty`` per model, day and series, given one SKU forecast run per model.

    Each day's hierarchy consists of the SKUs forecast for that day, their categories and their total. A series'
    history is the sum of its SKUs' labels on the latest ``history_days`` dates of ``train``. The base forecast of a
    category or total is its historical mean for the same weekday. SKUs without training rows are dropped, and SKUs
    that changed category are assigned to their latest one.
    """
    history_dates = collect_latest_dates(train, history_days)
    histories = materialize(
        _build_sku_histories(train, history_dates).withColumn(
            "variance", _history_variance()
        )
    )
    skus = even_lookup_join(forecasts, histories, ["sku_id"])
    categories = materialize(_roll_up(skus, _PLAN_CATEGORY_KEYS, history_dates))
    totals = _roll_up(categories, _PLAN_KEYS, history_dates).selectExpr(
        *_PLAN_KEYS, "base_qty AS total_base", "variance AS total_variance"
    )

    base_qty = col("predicted_qty").cast("double").alias("base_qty")
    skus = materialize(
        skus.select(*_PLAN_CATEGORY_KEYS, "sku_id", base_qty, "variance")
    )
    solved = _solve_category_multipliers(
        skus, lookup_join(categories.drop("history"), totals, _PLAN_KEYS)
    )

    def select_series(df: DataFrame, level: str, series_id: Column) -> DataFrame:
        id_cols = lit(level).alias("series_level"), series_id.alias("series_id")
        return df.select(*_PLAN_KEYS, *id_cols, "base_qty", "reconciled_qty")

    total_aggs = F.max("total_base").alias("base_qty"), F.sum("reconciled_qty").alias(
        "reconciled_qty"
    )
    return (
        select_series(_apply_multipliers(skus, solved), SKU, col("sku_id"))
        .unionByName(select_series(solved, CATEGORY, col("category")))
        .unionByName(
            select_series(
                solved.groupBy(*_PLAN_KEYS).agg(*total_aggs), TOTAL, lit("all")
            )
        )
    )


def _build_sku_histories(train: DataFrame, history_dates: Sequence[date]) -> DataFrame:
    daily_labels = [
        total(when(col("sale_date") == date_literal(day), col(LABEL)))
        for day in history_dates
    ]
    latest_category = F.max(struct("sale_date", "category"))["category"]
    # Pre-aggregate all earlier dates into one group so that most rows skip the per-date conditional sums.
    day = when(
        col("sale_date") >= date_literal(min(history_dates, default=date.max)),
        col("sale_date"),
    )
    return (
        train.dropna(subset=["sku_id", "category"])
        .groupBy("sku_id", "category", day)
        .agg(F.max("sale_date").alias("sale_date"), F.sum(LABEL).alias(LABEL))
        .groupBy("sku_id")
        .agg(
            latest_category.alias("category"),
            array(*daily_labels).cast("array<double>").alias("history"),
        )
    )


def _mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def _history_variance() -> Column:
    def mean_squared_deviation(mean: Column) -> Column:
        return _mean(transform("history", lambda qty: (qty - mean) ** 2))

    # Wrap the mean in a single-element array so that it is evaluated once instead of once per day.
    return greatest(
        transform(array(_mean(col("history"))), mean_squared_deviation)[0],
        lit(MIN_VARIANCE),
    )


def _roll_up(
    series: DataFrame, keys: Sequence[str], history_dates: Sequence[date]
) -> DataFrame:
    """Aggregate to the parent level and compute its ``history``, ``variance`` and base forecast ``base_qty``."""
    history = array(
        *[F.sum(get("history", i)) for i in range(len(history_dates))]
    ).cast("array<double>")
    weekdays = lit([day.weekday() for day in history_dates]).cast("array<int>")
    same_weekday_history = F.filter(
        "history", lambda _, i: get(weekdays, i) == weekday("forecast_date")
    )
    aggregated = series.groupBy(*keys).agg(history.alias("history"))
    return aggregated.withColumns(
        {
            "base_qty": coalesce(_mean(same_weekday_history), lit(0.0)),
            "variance": _history_variance(),
        }
    )


def _apply_multipliers(skus: DataFrame, categories: DataFrame) -> DataFrame:
    joined = lookup_join(
        skus, categories.select(*_PLAN_CATEGORY_KEYS, "pressure"), _PLAN_CATEGORY_KEYS
    )
    unclipped_qty = col("base_qty") - col("variance") * col("pressure")
    return joined.withColumn("reconciled_qty", greatest(unclipped_qty, lit(0.0)))


def _solve_category_multipliers(skus: DataFrame, categories: DataFrame) -> DataFrame:
    """Solve for each category's multiplier (``pressure``) and the resulting sum of its SKUs' ``reconciled_qty``."""
    is_free = col("reconciled_qty") > 0
    aggs = {
        "n_free": count_if(is_free),
        "free_base": total(when(is_free, col("base_qty"))),
        "free_variance": total(when(is_free, col("variance"))),
        "reconciled_qty": F.sum("reconciled_qty"),
    }
    categories = categories.withColumn("pressure", lit(-math.inf))
    n_free = -1
    prev_n_free = None
    with latest_copy() as checkpoint:
        while n_free != prev_n_free:
            by_category = _apply_multipliers(skus, categories).groupBy(
                *_PLAN_CATEGORY_KEYS
            )
            category_sums = by_category.agg(
                *[expr.alias(name) for name, expr in aggs.items()]
            )
            joined = shuffle_join(
                categories.drop(*aggs), category_sums, _PLAN_CATEGORY_KEYS
            )
            # Keep multipliers non-decreasing, or rounding could make a SKU at exactly 0 oscillate indefinitely.
            categories = checkpoint(
                joined.withColumn(
                    "pressure", greatest("pressure", _active_set_multiplier())
                )
            )
            n_free, prev_n_free = categories.agg(total("n_free")).first()[0], n_free
        return materialize(categories)


def _active_set_multiplier() -> Column:
    """Return the optimal category multiplier when only the free SKUs (those above 0) can be adjusted.

    Ignoring the total, a category's optimum is a weighted mean of its own forecast and the sum of its free SKUs'
    forecasts. Each unit of the total's multiplier reduces that by ``sensitivity``.
    """
    base, variance, free_base, free_variance = map(
        col, ("base_qty", "variance", "free_base", "free_variance")
    )
    variance_sum = variance + free_variance
    plan_window = Window.partitionBy(*_PLAN_KEYS)
    weighted_mean = (free_base * variance + base * free_variance) / variance_sum
    sensitivity = variance * free_variance / variance_sum
    excess = F.sum(weighted_mean).over(plan_window) - col("total_base")
    total_multiplier = excess / (
        col("total_variance") + F.sum(sensitivity).over(plan_window)
    )
    return (free_base - base + variance * total_multiplier) / variance_sum
