"""Aggregates and moving-window statistics. A ratio with a zero divisor is null, never an error."""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    lag,
    lead,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    skewness,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.defaults import TOLERANCE


def total(value: Column | str) -> Column:
    """A sum to which nulls add 0, so that it is 0 rather than null without values."""
    return coalesce(F.sum(value), lit(0))


def percent(part: Column | str, whole: Column | str) -> Column:
    return try_divide(part, whole) * 100


def exceeds_threshold(measure: Column, threshold: float) -> Column:
    """Whether a measure passes a threshold by more than rounding noise; false if it is null."""
    return coalesce(measure > threshold + TOLERANCE, lit(False))


def pearson(x: Column | str, y: Column | str) -> Column:
    """The correlation over the rows that have both values; null if either side is constant."""
    return try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))


def adjusted_skewness(value: Column | str) -> Column:
    """Fisher-Pearson skewness corrected for sample size; null under three values or without spread."""
    n = count(value)
    return when(n > 2, skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2))


def collect_sorted_by(key: str, value: str) -> Column:
    """A group's values as an array, sorted by a key that is unique within the group."""
    return sort_array(collect_list(struct(key, value)))[value]


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """The frame of all rows. It keeps the window's order, so it shares that window's sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def agg_over_complete_window(
    statistic: Callable[[str], Column],
    value: str,
    window: WindowSpec,
    start: int,
    end: int,
) -> Column:
    """A statistic of the rows at offsets ``start`` to ``end``; null where the frame is cut short.

    ``value`` must not be null. That lets the two outermost rows stand for the whole frame, which is
    cheaper than counting it for every row.
    """
    is_full = lag(value, -start).over(window).isNotNull()
    if end > 0:
        is_full &= lead(value, end).over(window).isNotNull()
    return when(is_full, statistic(value).over(window.rowsBetween(start, end)))


def trailing_agg(
    statistic: Callable[[str], Column], value: str, window: WindowSpec, n_rows: int
) -> Column:
    """A statistic of the latest ``n_rows`` rows, the current one included."""
    return agg_over_complete_window(statistic, value, window, 1 - n_rows, 0)
