"""Summary statistics for the event and fasting calendars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    month,
    substring,
    when,
)

from shelfcast.functions.dates import MONTHS, inclusive_day_count, month_name
from shelfcast.functions.stats import percent
from shelfcast.operators.ordering import top_n_rows
from shelfcast.operators.tabulation import densify


def events_by_month(events: DataFrame) -> DataFrame:
    """Count the events in each of the twelve calendar months, across all years."""
    counts = (
        events.filter(isnotnull("event_date"))
        .groupBy(month("event_date").alias("month_no"))
        .count()
    )
    return densify(counts, [], "month_no", MONTHS).select(
        "month_no",
        month_name("month_no").alias("month_name"),
        coalesce("count", lit(0)).alias("n_events"),
    )


def event_holiday_share(events: DataFrame) -> DataFrame:
    """Compute the count and percentage of events for each non-null value of the holiday flag."""
    valid_events = events.filter(isnotnull("is_holiday"))
    label = when(col("is_holiday") == 1, "Holiday").otherwise("Non-Holiday")
    return (
        valid_events.groupBy("is_holiday", label.alias("label"))
        .agg(count("*").alias("n_events"))
        .withColumn(
            "share_pct", percent("n_events", valid_events.agg(count("*")).scalar())
        )
    )


def event_timeline(
    events: DataFrame, n_events: int = 20, name_length: int = 15
) -> DataFrame:
    """Return the earliest events, with names truncated for use as timeline labels."""
    order_by = [
        "event_date",
        asc_nulls_last("event_name"),
        asc_nulls_last("is_holiday"),
    ]
    return top_n_rows(
        events.filter(isnotnull("event_date")), order_by, n_events, "timeline_pos"
    ).select(
        "timeline_pos",
        "event_date",
        "is_holiday",
        substring("event_name", 1, name_length).alias("short_name"),
    )


def period_durations(periods: DataFrame) -> DataFrame:
    """Add each period's inclusive length in days, which is 0 or negative if its bounds are reversed."""
    return periods.withColumn(
        "duration_days", inclusive_day_count("start_date", "end_date")
    )
