"""Demand cleaning: detect and impute probable stock-outs and one-off sales spikes.

Both bias a model: stock-outs understate demand and spikes overstate it. Each SKU is classified and imputed
within its own daily array, in linear time, so the dense panel is never sorted or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    array_repeat,
    ceil,
    coalesce,
    col,
    date_add,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.operators.calendars import days_around_holidays
from shelfcast.operators.panel import Panel
from shelfcast.operators.spans import date_literal

STATUSES = ("normal", "spike", "stock_out")

_NORMAL, _SPIKE, _STOCK_OUT = range(len(STATUSES))
_DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class CleaningSettings:
    """Anomaly detection thresholds and imputation settings.

    A run of zero-sales days is a stock-out if its probability, given the SKU's share of zero-sales days, is below
    ``max_run_chance``. A spike lies more than ``fence_iqrs`` interquartile ranges above the upper quartile of the
    positive quantities, and more than ``holiday_days`` from a holiday. A stock-out is imputed from up to
    ``n_like_days`` normal days with the same weekday on either side.
    """

    max_run_chance: float = 0.0005
    fence_iqrs: float = 3.0
    holiday_days: int = 3
    n_like_days: int = 4


def clean_demand(
    sales: DataFrame, events: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return one row per SKU and day from its first sale through its last, with ``day_status`` and ``cleaned_qty``.

    Normal days keep their quantity, even if negative, and spikes are capped at the upper IQR fence. Stock-outs are
    imputed with the mean of the nearest earlier and later normal days with the same weekday, or 0 if that mean is
    negative or there are no such days. SKUs that never had a positive daily quantity are dropped.
    """
    return _impute_anomalous_days(
        _classify_days(_trim_to_active_period(Panel.of_sales(sales)), events, settings),
        settings.n_like_days,
    )


def _with_columns_evaluated_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer would inline a plain column into the array functions that use it, re-evaluating it for every element.
    """
    return rows.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in values.items()]))),
    )


def _trim_to_active_period(panel: Panel) -> DataFrame:
    """Trim each SKU's quantities to ``life``: from the first positive one, on ``first_date``, through the last."""
    first_pos = array_position("is_sold", True).cast("int")
    last_pos = (
        size("is_sold") + 1 - array_position(reverse("is_sold"), True).cast("int")
    )
    return (
        _with_columns_evaluated_once(
            panel.skus(), is_sold=transform("qty", lambda qty: qty > 0)
        )
        .filter(first_pos > 0)
        .transform(
            _with_columns_evaluated_once,
            life=F.slice("qty", first_pos, last_pos - first_pos + 1),
        )
        .select(
            "sku_id",
            "life",
            date_add(date_literal(panel.span.first), first_pos - 1).alias("first_date"),
        )
    )


def _quantile(sorted_array_col: str, probability: float) -> Column:
    position = (size(sorted_array_col) - 1) * probability
    lower, upper = (
        get(sorted_array_col, round_fn(position).cast("int"))
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * (position - floor(position))


def _classify_days(
    trimmed_skus: DataFrame, events: DataFrame, settings: CleaningSettings
) -> DataFrame:
    """Add each SKU's spike threshold as ``fence``, and a ``statuses`` array with one entry per day in ``life``."""
    q1 = _quantile("sold", 0.25)
    q3 = _quantile("sold", 0.75)
    zero_share = (size("life") - size("active_days")) / size("life")

    def classify_gap_and_day(day: Column, index: Column) -> Column:
        n_zeros = day - zeroifnull(get("active_days", index - 1) + 1)
        gap_status = when(
            F.pow(zero_share, n_zeros) < settings.max_run_chance, _STOCK_OUT
        ).otherwise(_NORMAL)
        is_spike = (get("life", day) > col("fence")) & ~array_contains(
            "festive", date_add("first_date", day)
        )
        return array_append(
            array_repeat(gap_status, n_zeros), when(is_spike, _SPIKE).otherwise(_NORMAL)
        )

    sorted_positive_qty = sort_array(F.filter("life", lambda qty: qty > 0))
    active_days = F.filter(
        sequence(lit(0), size("life") - 1), lambda day: get("life", day) != 0
    )
    return (
        trimmed_skus.withColumn(
            "festive", days_around_holidays(events, settings.holiday_days)
        )
        .transform(
            _with_columns_evaluated_once,
            sold=sorted_positive_qty,
            active_days=active_days,
        )
        .transform(
            _with_columns_evaluated_once, fence=q3 + settings.fence_iqrs * (q3 - q1)
        )
        .transform(
            _with_columns_evaluated_once,
            statuses=flatten(transform("active_days", classify_gap_and_day)),
        )
    )


def _impute_anomalous_days(classified_skus: DataFrame, n_neighbors: int) -> DataFrame:
    """Explode each SKU into daily rows, capping spikes and imputing stock-outs.

    Rows are generated per weekday. Each carries the count of earlier normal days with that weekday, which is the
    index used to look up its nearest normal neighbors.
    """
    last_day = size("life") - 1
    weekday_offsets = sequence("start", last_day, lit(_DAYS_PER_WEEK))

    def repeat_prior_count(day: Column, n_before: Column) -> Column:
        previous_day = coalesce(
            get("normal_days", n_before - 1), col("start") - _DAYS_PER_WEEK
        )
        return array_repeat(
            n_before, ((day - previous_day) / _DAYS_PER_WEEK).cast("int")
        )

    normal_days = F.filter(weekday_offsets, lambda day: get("statuses", day) == _NORMAL)
    counts = flatten(
        transform(
            array_append("normal_days", element_at(weekday_offsets, -1)),
            repeat_prior_count,
        )
    )
    daily_rows = (
        classified_skus.withColumn(
            "start", explode(sequence(lit(0), least(last_day, lit(_DAYS_PER_WEEK - 1))))
        )
        .transform(_with_columns_evaluated_once, normal_days=normal_days)
        .transform(_with_columns_evaluated_once, counts=counts)
        .select("*", posexplode("counts").alias("week", "n_before"))
    )

    day = col("start") + _DAYS_PER_WEEK * col("week")
    quantity = get("life", day)
    status = get("statuses", day)
    neighbors = [
        get("life", get("normal_days", col("n_before") + n))
        for n in range(-n_neighbors, n_neighbors)
    ]
    neighbor_mean = try_divide(
        sum(map(zeroifnull, neighbors)),
        sum(isnotnull(qty).cast("int") for qty in neighbors),
    )
    cleaned_qty = when(status == _NORMAL, quantity).when(status == _SPIKE, col("fence"))
    return daily_rows.select(
        "sku_id",
        date_add("first_date", day).alias("sale_date"),
        quantity.alias("daily_qty"),
        get(lit(list(STATUSES)), status).alias("day_status"),
        cleaned_qty.otherwise(greatest(neighbor_mean, lit(0.0))).alias("cleaned_qty"),
    )
