"""Calendar features: day of week and year, holiday proximity and fasting periods."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    explode,
    greatest,
    isnotnull,
    least,
    sequence,
    weekday,
)

from shelfcast.defaults import CALENDAR_FEATURES, SUNDAY_ONLY
from shelfcast.operators.spans import Span, date_literal


def get_holiday_dates(events: DataFrame) -> DataFrame:
    """Return the distinct dates that have at least one holiday event."""
    return _filter_holidays(events).distinct()


def _filter_holidays(events: DataFrame) -> DataFrame:
    return events.filter((col("is_holiday") == 1) & isnotnull("event_date")).select(
        "event_date"
    )


def _collect_dates_array(dates: DataFrame) -> Column:
    """Return the distinct dates as an array-valued scalar subquery, which is sent to every task.

    The array stays small regardless of row count: four bytes per date and at most 366 dates per year.
    """
    return dates.agg(collect_set(dates.columns[0])).scalar()


def weekday_features(
    day: Column, weekend_days: Sequence[int] = SUNDAY_ONLY
) -> dict[str, Column]:
    return {
        "day_of_week": weekday(day),
        "day_of_year": dayofyear(day),
        "is_weekend": weekday(day).isin(*weekend_days).cast("int"),
    }


def holiday_flag(day: Column, events: DataFrame) -> Column:
    """Return 1 if ``day`` is a holiday, else 0. Multiple events on the same date count once."""
    return array_contains(_collect_dates_array(_filter_holidays(events)), day).cast(
        "int"
    )


def days_around_holidays(events: DataFrame, n_days: int) -> Column:
    """Return an array of the dates within ``n_days`` of a holiday."""
    nearby_dates = sequence(
        date_sub("event_date", n_days), date_add("event_date", n_days)
    )
    return _collect_dates_array(_filter_holidays(events).select(explode(nearby_dates)))


def with_holiday_features(df: DataFrame, day: Column, events: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and the days to the next and since the last holiday, null where there is none."""
    upcoming_holidays = F.filter("holidays", lambda holiday: holiday >= day)
    past_holidays = F.filter("holidays", lambda holiday: holiday <= day)
    features = {
        "is_holiday": array_contains("holidays", day).cast("int"),
        "days_to_holiday": datediff(array_min(upcoming_holidays), day),
        "days_since_holiday": datediff(day, array_max(past_holidays)),
    }
    return (
        df.withColumn("holidays", _collect_dates_array(_filter_holidays(events)))
        .withColumns(features)
        .drop("holidays")
    )


def period_flag(day: Column, periods: DataFrame, span: Span) -> Column:
    """Return 1 if ``day`` falls in any period (bounds inclusive), else 0. Only valid for dates within ``span``."""
    start = greatest("start_date", date_literal(span.first))
    end = least("end_date", date_literal(span.last))
    overlapping_periods = periods.filter(
        (col("start_date") <= col("end_date")) & (start <= end)
    )
    return array_contains(
        _collect_dates_array(overlapping_periods.select(explode(sequence(start, end)))),
        day,
    ).cast("int")


@dataclass(frozen=True)
class Calendar:
    """The shop's events, fasting periods and weekend days."""

    events: DataFrame
    periods: DataFrame
    weekend_days: Sequence[int] = SUNDAY_ONLY

    def days(self, span: Span, date_col: str = "calendar_date") -> DataFrame:
        """Return one row of calendar features per date in ``span``. Holidays outside the span are also considered."""
        day = col(date_col)
        return (
            span.days(self.events.sparkSession, date_col)
            .withColumns(weekday_features(day, self.weekend_days))
            .transform(with_holiday_features, day, self.events)
            .withColumn("is_fasting", period_flag(day, self.periods, span))
            .select(date_col, *CALENDAR_FEATURES)
        )

    def attach(
        self, df: DataFrame, span: Span, date_col: str = "sale_date"
    ) -> DataFrame:
        """Join calendar features, computed once per date, onto ``df``. Rows outside ``span`` are dropped."""
        return df.join(span.broadcast_if_short(self.days(span, date_col)), date_col)

    def holiday_span(self) -> Span:
        """Return the date range from the first to the last holiday, where both holiday distances are non-null."""
        return Span.of(_filter_holidays(self.events), "event_date")
