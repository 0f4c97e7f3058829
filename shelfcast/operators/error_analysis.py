"""Forecast error analysis. ``pairs`` is a daily comparison with one forecast and its label per row."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    desc,
    get,
    greatest,
    lit,
    max_by,
    rank,
    size,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
)

from shelfcast.defaults import LABEL
from shelfcast.functions.dates import inclusive_day_count
from shelfcast.functions.errors import abs_error, clip_negative, wape
from shelfcast.functions.stats import percent, unbounded_window
from shelfcast.operators.calendars import Calendar
from shelfcast.operators.comparison import ACTUAL_MONTHLY, MODEL_KEYS, PREDICTED_MONTHLY
from shelfcast.operators.joins import attach_summary, shuffle_join
from shelfcast.operators.spans import Span
from shelfcast.operators.tabulation import histogram
from shelfcast.sources.scratch import materialize

# Actual quantities are rounded to this many decimals before being grouped into scatter plot points.
POINT_DECIMALS = 6


def _rename_report_columns(monthly: DataFrame) -> DataFrame:
    return monthly.withColumnsRenamed(
        {ACTUAL_MONTHLY: "actual_qty", PREDICTED_MONTHLY: "predicted_qty"}
    )


def _mean_aggregates() -> list[Column]:
    return [
        avg(name).alias(name) for name in ("actual_qty", "predicted_qty", "pct_error")
    ]


def _compute_sku_means(monthly: DataFrame, run: Sequence[str]) -> DataFrame:
    return (
        _rename_report_columns(monthly)
        .groupBy(*run, "sku_id")
        .agg(*_mean_aggregates(), F.sum("actual_qty").alias("demand"))
    )


def overall_error(monthly: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Compute the mean actual, prediction and percentage error over all SKU-months."""
    return (
        _rename_report_columns(monthly)
        .groupBy(*run, lit("all").alias("scope"))
        .agg(*_mean_aggregates())
    )


def error_by_month(monthly: DataFrame, run: Sequence[str] = ()) -> DataFrame:
    """Compute total actual and predicted demand and the mean percentage error per month."""
    totals = [F.sum(name).alias(name) for name in ("actual_qty", "predicted_qty")]
    return (
        _rename_report_columns(monthly)
        .groupBy(*run, "year_month")
        .agg(*totals, avg("pct_error").alias("pct_error"))
    )


def _top_n_per_run(
    df: DataFrame, run: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the rows with rank at most ``n`` in each run. Spark prunes each task's other rows before the shuffle."""
    ranked = df.withColumn(
        "rank", rank().over(Window.partitionBy(*run).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n).drop("rank")


def sku_monthly_view(
    monthly: DataFrame, run: Sequence[str] = (), sku_id: str | None = None
) -> DataFrame:
    """Return the monthly rows for one SKU, defaulting to the first ``sku_id`` in sort order."""
    if sku_id is None and run:
        return _top_n_per_run(_rename_report_columns(monthly), run, ["sku_id"], 1)
    selected_sku = (
        monthly.agg(F.min("sku_id")).scalar() if sku_id is None else lit(sku_id)
    )
    return _rename_report_columns(monthly).filter(col("sku_id") == selected_sku)


def top_sku_comparison(
    monthly: DataFrame, run: Sequence[str] = (), n_skus: int = 5
) -> DataFrame:
    """Compute the mean monthly actual, prediction and percentage error for the top SKUs by actual demand."""
    sku_means = _compute_sku_means(monthly, run)
    order_by = [desc("demand"), "sku_id"]
    return (
        _top_n_per_run(sku_means, run, order_by, n_skus)
        if run
        else sku_means.orderBy(*order_by).limit(n_skus)
    )


def error_by_category(
    monthly: DataFrame, test: DataFrame, run: Sequence[str] = ()
) -> DataFrame:
    """Average the per-SKU means by category, so that every SKU has equal weight."""
    categories = test.select("sku_id", "category").distinct()
    return (
        shuffle_join(_compute_sku_means(monthly, run), categories, ["sku_id"])
        .groupBy(*run, "category")
        .agg(*_mean_aggregates())
    )


def error_report(
    monthly: DataFrame,
    test: DataFrame,
    run: Sequence[str] = (),
    sample_sku: str | None = None,
    n_top_skus: int = 5,
) -> DataFrame:
    """Union the five views of a monthly comparison into one table, labeled by ``section``."""
    sections = {
        "overall": (overall_error(monthly, run), "scope"),
        "month": (error_by_month(monthly, run), "year_month"),
        "sample_sku": (sku_monthly_view(monthly, run, sample_sku), "year_month"),
        "top_sku": (top_sku_comparison(monthly, run, n_top_skus), "sku_id"),
        "category": (error_by_category(monthly, test, run), "category"),
    }
    value_cols = ("actual_qty", "predicted_qty", "pct_error")
    labeled_sections = (
        df.select(
            *run,
            lit(section).alias("section"),
            col(label_col).alias("label"),
            *value_cols,
        )
        for section, (df, label_col) in sections.items()
    )
    return reduce(DataFrame.unionByName, labeled_sections)


def actual_vs_predicted(
    pairs: DataFrame, monthly: DataFrame, run: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the distinct daily and monthly scatter plot points with their counts and each plot's axis limit."""

    def select_points(
        comparison: DataFrame, grain: str, actual_col: str, predicted_col: str
    ) -> DataFrame:
        return comparison.select(
            *run,
            lit(grain).alias("grain"),
            F.round(actual_col, POINT_DECIMALS).alias("actual_qty"),
            col(predicted_col).cast("double").alias("predicted_qty"),
        )

    points = select_points(pairs, "daily", LABEL, "predicted_qty").unionByName(
        select_points(monthly, "monthly", ACTUAL_MONTHLY, PREDICTED_MONTHLY)
    )
    point_counts = materialize(
        points.groupBy(*points.columns).agg(count("*").alias("n_pairs"))
    )
    plot_keys = [*run, "grain"]
    axis_limits = point_counts.groupBy(*plot_keys).agg(
        F.max(greatest("actual_qty", "predicted_qty")).alias("axis_max")
    )
    return attach_summary(point_counts, axis_limits, plot_keys)


def error_histogram(
    pairs: DataFrame, n_bins: int = 50, run: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    return histogram(pairs, "abs_error", n_bins, "n_pairs", run)


def with_step_no(forecasts: DataFrame, run: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Add ``step_no``, the forecast horizon in days, starting at 1 on the SKU's first date in the run."""
    first_date = F.min("forecast_date").over(Window.partitionBy("sku_id", *run))
    return forecasts.withColumn(
        "step_no", inclusive_day_count(first_date, "forecast_date")
    )


def error_by_horizon(pairs: DataFrame, run: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute error and bias per ``step_no``, and the cumulative WAPE through that step."""
    step_metrics = pairs.groupBy(*run, "step_no").agg(
        count("*").alias("n_pairs"),
        avg("abs_error").alias("mae"),
        avg(col("predicted_qty") - col(LABEL)).alias("bias"),
        wape(LABEL).alias("wape"),
        F.sum("abs_error").alias("error_sum"),
        F.sum(LABEL).alias("demand"),
    )
    cumulative_window = Window.partitionBy(*run).orderBy("step_no")
    cumulative_wape = percent(
        F.sum("error_sum").over(cumulative_window),
        F.sum("demand").over(cumulative_window),
    )
    return step_metrics.withColumn("cumulative_wape", cumulative_wape).drop(
        "error_sum", "demand"
    )


def error_by_segment(
    pairs: DataFrame,
    demand_classes: DataFrame,
    calendar: Calendar,
    span: Span,
    run: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Compute error per demand class and day type, based on the demand date. ``span`` must cover ``pairs``."""
    day_type = (
        when(col("is_holiday") == 1, "holiday")
        .when(col("is_fasting") == 1, "fasting")
        .otherwise("ordinary")
    )
    with_demand_date = pairs.withColumn("demand_date", date_add("forecast_date", 1))
    sku_totals = (
        calendar.attach(with_demand_date, span.widened(after=1), "demand_date")
        .groupBy(*run, "sku_id", day_type.alias("day_type"))
        .agg(
            count("*").alias("n_pairs"),
            F.sum("abs_error").alias("abs_error"),
            F.sum(LABEL).alias(LABEL),
        )
    )
    return (
        shuffle_join(
            sku_totals, demand_classes.select("sku_id", "demand_class"), ["sku_id"]
        )
        .groupBy(*run, "demand_class", "day_type")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            count("*").alias("n_skus"),
            (F.sum("abs_error") / F.sum("n_pairs")).alias("mae"),
            wape(LABEL).alias("wape"),
        )
    )


def best_model_per_sku(pairs: DataFrame) -> DataFrame:
    """Return each SKU's lowest-MAE model and the runner-up's MAE, over the days that all its models forecast."""
    sku_window = Window.partitionBy("sku_id").orderBy("forecast_date")
    model_counts = {
        "n_models": size(collect_set("model_type").over(unbounded_window(sku_window))),
        "n_models_that_day": count("*").over(
            sku_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
    }
    return (
        pairs.withColumns(model_counts)
        .filter(col("n_models_that_day") == col("n_models"))
        .groupBy("sku_id", "n_models", "model_type")
        .agg(count("*").alias("n_days"), avg("abs_error").alias("mae"))
        .groupBy("sku_id", "n_models", "n_days")
        .agg(sort_array(collect_list(struct("mae", "model_type"))).alias("ranking"))
        .withColumns(
            {
                "best_model": get("ranking", 0)["model_type"],
                "best_mae": get("ranking", 0)["mae"],
                "runner_up_mae": get("ranking", 1)["mae"],
            }
        )
        .drop("ranking")
    )


def forecast_skill_vs_naive(
    pairs: DataFrame, train: DataFrame, run: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compare each model's MAE per category with a seasonal naive baseline that repeats each SKU's last train week.

    A ``mae_ratio`` below 1 means the model outperforms the baseline.
    """
    baseline = train.groupBy("sku_id", weekday("sale_date").alias("weekday")).agg(
        clip_negative(max_by(LABEL, "sale_date")).alias("naive_qty")
    )
    return (
        shuffle_join(
            pairs.withColumn("weekday", weekday("forecast_date")),
            baseline,
            ["sku_id", "weekday"],
        )
        .groupBy(*run, "category")
        .agg(
            count("*").alias("n_pairs"),
            avg("abs_error").alias("model_mae"),
            avg(abs_error(LABEL, "naive_qty")).alias("naive_mae"),
        )
        .withColumn("mae_ratio", try_divide("model_mae", "naive_mae"))
    )
