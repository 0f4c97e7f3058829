"""Date expressions that do not depend on the session's time zone or locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    date_add,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    unix_seconds,
    weekday,
)

WEEKDAYS = range(7)
MONTHS = range(1, 13)

_SECONDS_PER_DAY = 86_400


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + month(date_col)


def inclusive_day_count(first: Column | str, last: Column | str) -> Column:
    """Count the days from ``first`` to ``last``, inclusive."""
    return datediff(last, first) + 1


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def day_name(day_of_week: Column | str) -> Column:
    """Return the full English name of a weekday (Monday = 0)."""
    reference_monday = make_date(lit(2024), lit(1), lit(1))
    return date_format(date_add(reference_monday, day_of_week), "EEEE")


def month_name(month_no: Column | str) -> Column:
    """Return the full English name of a month (January = 1)."""
    return date_format(make_date(lit(2024), month_no, lit(1)), "MMMM")


def count_weekday(day_of_week: Column, first: Column, last: Column) -> Column:
    """Count the occurrences of a weekday from ``first`` to ``last``, inclusive."""
    days_to_first_occurrence = pmod(day_of_week - weekday(first), lit(7))
    return ceil((inclusive_day_count(first, last) - days_to_first_occurrence) / 7)


def count_days_in_month(month_no: Column, first: Column, last: Column) -> Column:
    """Count the days from ``first`` to ``last``, inclusive, that fall in the given month of any year."""

    def count_overlap_days(year: Column) -> Column:
        month_start = make_date(year, month_no, lit(1))
        return greatest(
            inclusive_day_count(
                greatest(month_start, first), least(last_day(month_start), last)
            ),
            lit(0),
        )

    years = sequence(F.year(first), F.year(last))
    return aggregate(years, lit(0), lambda acc, year: acc + count_overlap_days(year))
