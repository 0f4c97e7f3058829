"""Point-in-time model inputs, using only the sales received before each nightly run.

Sales are scanned once, regardless of the number of runs, and aggregated into *arrivals*: the data for a SKU that
first becomes available in each run. Each arrival is then exploded to the runs it affects, within the SKU's
partition. Runs and sale dates are indexed as day offsets from the first run date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shelfcast.defaults import FEATURES, STATS_DAYS
from shelfcast.functions.dates import utc_date
from shelfcast.functions.history import (
    lag_features,
    rolling_mean_features,
    sku_rolling_stats,
)
from shelfcast.functions.stats import total, unbounded_window
from shelfcast.operators.calendars import Calendar
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.panel import drop_null_key_sales
from shelfcast.operators.spans import Span, date_literal, spread_by
from shelfcast.sources.scratch import materialize


def build_inputs_as_of(
    sales: DataFrame, calendar: Calendar, run_dates: Span
) -> DataFrame:
    """Build the 15 features per ``run_date`` and SKU from sales dated and received (UTC) before that date.

    A SKU is included once it has a known sale, and excluded from the first run that sees it in a second
    category onwards. Days before its first sale count as 0. ``category_te`` is the mean daily quantity of the
    category's SKUs since the shop's earliest known sale.
    """
    arrivals = materialize(_aggregate_by_first_run(sales, run_dates))
    cumulative_totals = _with_cumulative_totals(
        spread_by(arrivals, "sku_id"), len(run_dates)
    )
    encodings = materialize(
        _compute_category_means(cumulative_totals, arrivals, run_dates)
    )
    features = lookup_join(
        _compute_rolling_features(cumulative_totals), encodings, ["category", "run_no"]
    )
    with_run_date = features.withColumn(
        "run_date", date_add(date_literal(run_dates.first), "run_no")
    )
    return calendar.attach(with_run_date, run_dates, "run_date").select(
        "run_date", "sku_id", *FEATURES
    )


def _aggregate_by_first_run(sales: DataFrame, run_dates: Span) -> DataFrame:
    """Sum sales by the ``first_run`` that sees them. Dates before that run's lookback share a null ``sale_no``."""
    first_run_date = date_literal(run_dates.first)
    sale_offset = datediff("sale_date", first_run_date)
    first_run = greatest(
        sale_offset + 1, datediff(utc_date("received_at"), first_run_date) + 1, lit(0)
    )
    recent_sale_offset = when(first_run - sale_offset <= STATS_DAYS, sale_offset)
    return (
        drop_null_key_sales(sales)
        .filter(
            (col("sale_date") < date_literal(run_dates.last))
            & (first_run < len(run_dates))
        )
        .groupBy(
            "sku_id",
            "category",
            first_run.alias("first_run"),
            recent_sale_offset.alias("sale_no"),
        )
        .agg(
            total("quantity").alias("quantity"),
            F.min(sale_offset).alias("oldest_sale_no"),
        )
    )


def _with_cumulative_totals(arrivals: DataFrame, n_runs: int) -> DataFrame:
    """Add the SKU's ``last_run``, its running total ``known_qty`` and that total's last valid run, ``holds_until``."""
    running_window = Window.partitionBy("sku_id").orderBy("first_run")
    has_conflict = F.min("category").over(running_window) != F.max("category").over(
        running_window
    )
    first_conflict_run = F.min(when(col("has_conflict"), col("first_run"))).over(
        unbounded_window(running_window)
    )
    return (
        arrivals.withColumns(
            {
                "has_conflict": has_conflict,
                "known_qty": F.sum("quantity").over(running_window),
            }
        )
        .withColumn("last_run", coalesce(first_conflict_run, lit(n_runs)) - 1)
        .withColumn(
            "holds_until", least(lead("first_run").over(running_window) - 1, "last_run")
        )
        .filter(~col("has_conflict"))
    )


def _compute_rolling_features(cumulative_totals: DataFrame) -> DataFrame:
    """Compute lags, rolling means and standard deviation per SKU and run.

    Each arrival is exploded to the runs whose 28-day lookback contains it, and to all runs before the next arrival.
    """
    last_affected_run = least(
        greatest("first_run", "holds_until", col("sale_no") + STATS_DAYS), "last_run"
    )
    daily_totals = [
        total(when(col("age") == age, col("quantity")))
        for age in range(STATS_DAYS, 0, -1)
    ]
    return (
        cumulative_totals.withColumn(
            "run_no", explode(sequence("first_run", last_affected_run))
        )
        .withColumn("age", col("run_no") - col("sale_no"))
        .groupBy("sku_id", "category", "run_no")
        .agg(array(*daily_totals).alias("qty"))
        .withColumn("day_no", lit(STATS_DAYS))
        .withColumns(
            {**lag_features(), **rolling_mean_features(), **sku_rolling_stats()}
        )
        .drop("qty", "day_no")
    )


def _compute_category_means(
    cumulative_totals: DataFrame, arrivals: DataFrame, run_dates: Span
) -> DataFrame:
    # At most one row per run regardless of sales volume, so this is safe to collect into an array.
    oldest_sale_by_run = arrivals.groupBy("first_run").agg(
        F.min("oldest_sale_no").alias("oldest_sale_no")
    )
    known_arrivals = F.filter(
        "news", lambda arrival: arrival["first_run"] <= col("run_no")
    )
    panel_lengths = (
        run_dates.days(arrivals.sparkSession, "run_date")
        .withColumn("run_no", datediff("run_date", date_literal(run_dates.first)))
        .withColumn(
            "news",
            oldest_sale_by_run.agg(
                collect_list(struct(*oldest_sale_by_run.columns))
            ).scalar(),
        )
        .select(
            "run_no",
            (col("run_no") - array_min(known_arrivals["oldest_sale_no"])).alias(
                "n_days"
            ),
        )
    )
    return (
        cumulative_totals.filter(col("first_run") <= col("holds_until"))
        .withColumn("run_no", explode(sequence("first_run", "holds_until")))
        .groupBy("category", "run_no")
        .agg(avg("known_qty").alias("qty_per_sku"))
        .join(run_dates.broadcast_if_short(panel_lengths), "run_no")
        .select(
            "category",
            "run_no",
            (col("qty_per_sku") / col("n_days")).alias("category_te"),
        )
    )
