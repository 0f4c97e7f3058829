"""Lag and rolling-window features over a SKU's daily history.

Each expression indexes the array column ``qty`` (one quantity per day) relative to the position
``day_no``, and returns null if a required day is out of bounds.

Plain array lookups are compiled into the same generated loop that explodes the days. A sliding
window would have to sort all rows and then re-aggregate its frame for each one.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfcast.defaults import LAGS, ROLLING_DAYS, STATS_DAYS


def _lag_expressions(n_days: int) -> list[str]:
    # Using NaN for missing days avoids null checks in the arithmetic. This halves the generated code,
    # which the JVM stops JIT-compiling if it grows too large.
    return [
        f"coalesce(get(qty, day_no - {k}), double('NaN'))" for k in range(1, n_days + 1)
    ]


def _null_if_nan(expression: str) -> Column:
    return expr(f"nanvl({expression}, NULL)")


def lead_quantity(n_days: int) -> Column:
    return expr(f"get(qty, day_no + {n_days})")


def rolling_mean(n_days: int) -> Column:
    return _null_if_nan(f"({' + '.join(_lag_expressions(n_days))}) / {n_days}")


def rolling_stddev(n_days: int) -> Column:
    """Return the sample standard deviation. Shifting by one value keeps it numerically stable, and 0 if all are equal."""
    first_lag, *other_lags = _lag_expressions(n_days)
    diffs = [f"({value} - {first_lag})" for value in other_lags]
    sum_of_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
    return _null_if_nan(
        f"sqrt(({sum_of_squares} - pow({' + '.join(diffs)}, 2) / {n_days}) / {n_days - 1})"
    )


def lag_features(lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Build the ``qty_lag_<k>`` columns: the quantity ``k`` days earlier."""
    return {f"qty_lag_{k}": lead_quantity(-k) for k in lags}


def rolling_mean_features(
    window_sizes: Sequence[int] = ROLLING_DAYS,
) -> dict[str, Column]:
    """Build the ``qty_roll_<n>`` columns: the mean over the previous ``n`` days."""
    return {f"qty_roll_{n}": rolling_mean(n) for n in window_sizes}


def sku_rolling_stats(n_days: int = STATS_DAYS) -> dict[str, Column]:
    """Build ``sku_avg_<n>d`` and ``sku_std_<n>d``: mean and sample standard deviation over the previous ``n`` days."""
    return {
        f"sku_avg_{n_days}d": rolling_mean(n_days),
        f"sku_std_{n_days}d": rolling_stddev(n_days),
    }


def next_day_target() -> Column:
    """Return the next day's quantity as the label, so a row is dated one day before the demand it predicts."""
    return lead_quantity(1)
