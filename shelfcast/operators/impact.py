"""Impact of holidays and fasting periods on demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    try_divide,
    weekday,
    when,
)

from shelfcast.functions.dates import WEEKDAYS
from shelfcast.functions.stats import percent, total
from shelfcast.operators.calendars import holiday_flag
from shelfcast.operators.joins import join_days_to_ranges
from shelfcast.operators.series import (
    SERIES_KEYS,
    TOTAL,
    aggregate_by_level,
    daily_total_sales,
    series_date_window,
    resample_daily,
)
from shelfcast.operators.tabulation import densify
from shelfcast.operators.tallies import count_non_null_quantities

_PERIOD_KEYS = ("fasting_name", "start_date", "end_date")
_FLAG_VALUES = range(2)


def holiday_sales(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Return the total quantity for each holiday that has sales rows."""
    holiday_rows = sales.filter(holiday_flag(col("sale_date"), events) == 1)
    return daily_total_sales(holiday_rows).drop("n_rows")


def holiday_mean_sales(series: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the day count and mean daily quantity of each series for holidays and non-holidays."""
    holiday_stats = (
        series.withColumn("is_holiday", holiday_flag(col("sale_date"), events))
        .groupBy(*SERIES_KEYS, "is_holiday")
        .agg(count("*").alias("n_days"), avg("qty").alias("mean_daily_qty"))
    )
    return densify(holiday_stats, SERIES_KEYS, "is_holiday", _FLAG_VALUES).fillna(
        {"n_days": 0}
    )


def weekday_holiday_means(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the mean quantity per sales row and per day, grouped by weekday and holiday flag."""
    aggregates = total("quantity").alias("qty"), count_non_null_quantities(sales).alias(
        "n_quantities"
    )
    daily_totals = resample_daily(
        aggregate_by_level(sales, [TOTAL], "sale_date", *aggregates)
    )
    weekday_holiday_key = weekday("sale_date") * len(_FLAG_VALUES) + holiday_flag(
        col("sale_date"), events
    )
    n_quantities = F.sum(when(~col("is_filled"), col("n_quantities")))
    group_means = (
        daily_totals.withColumn("cell_no", weekday_holiday_key)
        .groupBy("cell_no")
        .agg(
            try_divide(F.sum("qty"), n_quantities).alias("mean_row_qty"),
            avg("qty").alias("mean_daily_qty"),
        )
    )
    return densify(
        group_means, [], "cell_no", range(len(WEEKDAYS) * len(_FLAG_VALUES))
    ).select(
        floor(col("cell_no") / len(_FLAG_VALUES)).cast("int").alias("day_of_week"),
        (col("cell_no") % len(_FLAG_VALUES)).alias("is_holiday"),
        "mean_row_qty",
        coalesce("mean_daily_qty", lit(0.0)).alias("mean_daily_qty"),
    )


def _deduplicate_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy(*_PERIOD_KEYS).agg(count("*").alias("n_copies"))


def _restore_duplicates(results: DataFrame) -> DataFrame:
    return results.withColumn("copy_no", explode(sequence(lit(1), "n_copies"))).drop(
        "copy_no", "n_copies"
    )


def period_mean_sales(series: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the mean of each series for every period in which it has data. Periods may overlap."""
    return _restore_duplicates(
        join_days_to_ranges(
            series, "sale_date", _deduplicate_periods(periods), "start_date", "end_date"
        )
        .groupBy(*SERIES_KEYS, *_PERIOD_KEYS, "n_copies")
        .agg(count("*").alias("n_days"), avg("qty").alias("mean_daily_qty"))
    )


def period_uplift(dense_series: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the change in mean demand during each period relative to the baseline window just before it.

    The baseline window is one day shorter than the period and must have positive demand.
    """
    periods_with_baseline = _deduplicate_periods(
        periods.filter(col("start_date") < col("end_date"))
    ).withColumn(
        "lead_in_date", date_sub("start_date", datediff("end_date", "start_date"))
    )
    is_baseline = col("sale_date") < col("start_date")
    return _restore_duplicates(
        join_days_to_ranges(
            dense_series, "sale_date", periods_with_baseline, "lead_in_date", "end_date"
        )
        .groupBy(*SERIES_KEYS, *_PERIOD_KEYS, "n_copies")
        .agg(
            avg(when(is_baseline, col("qty"))).alias("before_mean"),
            avg(when(~is_baseline, col("qty"))).alias("during_mean"),
        )
        .filter((col("before_mean") > 0) & isnotnull("during_mean"))
        .withColumn(
            "uplift_pct",
            percent(col("during_mean") - col("before_mean"), "before_mean"),
        )
    )


def holiday_event_study(
    dense_series: DataFrame, events: DataFrame, max_offset_days: int = 3
) -> DataFrame:
    """Compute the mean ratio of demand at each day offset from a holiday to demand on the holiday itself.

    Holidays with zero demand and offsets outside the series' date range are skipped.
    """
    offsets = range(-max_offset_days, max_offset_days + 1)
    offset_stats = (
        dense_series.withColumn(
            "around",
            array(
                *[lead("qty", offset).over(series_date_window()) for offset in offsets]
            ),
        )
        .filter((holiday_flag(col("sale_date"), events) == 1) & (col("qty") != 0))
        .select(
            *SERIES_KEYS, "qty", posexplode("around").alias("position", "nearby_qty")
        )
        .groupBy(*SERIES_KEYS, (col("position") - max_offset_days).alias("day_offset"))
        .agg(
            count("nearby_qty").alias("n_holidays"),
            avg(col("nearby_qty") / col("qty")).alias("mean_ratio"),
        )
    )
    return densify(offset_stats, SERIES_KEYS, "day_offset", offsets).fillna(
        {"n_holidays": 0}
    )
