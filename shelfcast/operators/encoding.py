"""Model inputs: feature rows extended with 28-day rolling SKU statistics and category target encoding."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    size,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.defaults import FEATURES, LABEL, STATS_DAYS
from shelfcast.functions.history import next_day_target, sku_rolling_stats
from shelfcast.functions.stats import collect_sorted_by, unbounded_window
from shelfcast.kernels.encoding import running_means
from shelfcast.operators.calendars import Calendar
from shelfcast.operators.features import (
    Splits,
    StoredFeatures,
    build_panel_for_splits,
    with_base_features,
)
from shelfcast.operators.joins import lookup_join, shuffle_join
from shelfcast.operators.ordering import BLOCK_COLUMN, with_key_blocks
from shelfcast.operators.panel import Panel
from shelfcast.operators.spans import date_literal, spread_by
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import TEST, TRAIN

_INPUT_COLUMNS = ("sku_id", "sale_date", "split_name", "category", *FEATURES, LABEL)

# Each task sorts its block twice, at about 200 bytes per row. With more rows, both sorts would spill to disk.
_ROWS_PER_BLOCK = 1_000_000


def model_inputs(
    sales: DataFrame, calendar: Calendar, splits: Splits | None = None
) -> DataFrame:
    """Build the fifteen features and the label, computing each split independently.

    A SKU's first 28 rows in each split have null statistics, and ``is_complete`` is false. ``category_te``
    is the mean label of the category's earlier rows in the split, ordered by date and then SKU. A
    category's first row falls back to the mean label of the whole split.
    """
    splits = splits or Splits.of_sales(sales, calendar)
    return _build_inputs_from_panel(
        build_panel_for_splits(sales, splits),
        splits,
        lambda daily_rows: with_base_features(daily_rows, calendar, splits),
    )


def build_model_inputs_from_table(feature_rows: DataFrame) -> DataFrame:
    """Build :func:`model_inputs` from arbitrary train or test rows, or both, using the rows and values as given.

    Windows are row-based and ignore date gaps. Duplicate rows for a SKU and date are all included, in a deterministic
    order based on their values, and null dates sort last. The statistics require a non-null SKU and 28 non-null
    quantities. Null labels are excluded from the encoding, and a null category falls back to the split's mean label.
    A row ``is_complete`` if all its features and its label are non-null.

    The rows are shuffled once, by SKU range, so no task holds a whole category. Assumes about one row per SKU and day.
    """
    with_totals = _with_prior_label_totals(feature_rows.select(*TRAIN.columns))
    split_names = [TRAIN.name, TEST.name]
    mean_labels = array(
        *[avg(when(col("split_name") == name, col(LABEL))) for name in split_names]
    )
    split_mean = feature_rows.agg(
        map_from_arrays(lit(split_names), mean_labels)
    ).scalar()[col("split_name")]
    encoding = coalesce(
        when(isnotnull("category"), try_divide("label_sum", "n_labels")), split_mean
    )

    # Rows with a null SKU do not form a series, so partition them by row hash.
    sku_window = Window.partitionBy(
        "sku_id", "split_name", BLOCK_COLUMN, when(isnull("sku_id"), col("tie_break"))
    )
    rolling_window = sku_window.orderBy(
        asc_nulls_last("sale_date"), "tie_break", "n_labels"
    ).rowsBetween(-STATS_DAYS, -1)
    has_stats = isnotnull("sku_id") & (
        count("daily_qty").over(rolling_window) == STATS_DAYS
    )
    stats = {"sku_avg_28d": avg("daily_qty"), "sku_std_28d": stddev_samp("daily_qty")}
    is_complete = least(*map(isnotnull, (*FEATURES, LABEL))).alias("is_complete")
    return (
        with_totals.withColumn("category_te", encoding)
        .withColumns(
            {
                name: when(has_stats, statistic.over(rolling_window))
                for name, statistic in stats.items()
            }
        )
        .select(*_INPUT_COLUMNS, is_complete)
    )


def _with_prior_label_totals(df: DataFrame) -> DataFrame:
    """Add ``label_sum`` and ``n_labels`` over the category's earlier rows in the split, and partition by ``block``.

    Each SKU block receives an extra offset row per category and day, holding the cumulative totals of all earlier
    days and of that day's earlier blocks. Also adds ``tie_break``, a hash of the row.
    """
    n_blocks = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(df.count() / _ROWS_PER_BLOCK)
    )
    tie_break = xxhash64(*df.columns)
    # Rows with a null SKU sort after all others, hashed into another n_blocks blocks.
    null_sku_block = floor((tie_break / 2.0**64 + 1.5) * n_blocks).cast("int")
    label = when(isnotnull("category"), col(LABEL))
    measures = {
        "label_sum": zeroifnull(label),
        "n_labels": isnotnull(label).cast("long"),
    }
    block = when(isnull("sku_id"), null_sku_block).otherwise(col(BLOCK_COLUMN))
    with_blocks = with_key_blocks(df, "sku_id", n_blocks).withColumn(
        BLOCK_COLUMN, block
    )

    def sum_preceding_rows(window: WindowSpec) -> dict[str, Column]:
        return {
            name: coalesce(F.sum(name).over(_preceding_rows_window(window)), lit(0))
            for name in measures
        }

    group_keys = ("sale_date", "category", "split_name", BLOCK_COLUMN)
    category_window = Window.partitionBy("split_name", "category").orderBy(
        asc_nulls_last("sale_date"), BLOCK_COLUMN
    )
    block_totals = with_blocks.groupBy(*group_keys).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    # Compute row-level derived columns after the shuffle, because a hash would not compress in the shuffle files.
    row_measures = {name: coalesce(name, value) for name, value in measures.items()}
    return (
        with_blocks.unionByName(
            block_totals.withColumns(sum_preceding_rows(category_window)),
            allowMissingColumns=True,
        )
        .repartitionById(n_blocks, BLOCK_COLUMN)
        .withColumns({"tie_break": when(isnull("n_labels"), tie_break), **row_measures})
        .withColumns(
            sum_preceding_rows(
                Window.partitionBy(*group_keys).orderBy("sku_id", "tie_break")
            )
        )
        .filter(isnotnull("tie_break"))
    )


def build_model_inputs_from_grid(feature_rows: DataFrame) -> DataFrame:
    """Optimized :func:`build_model_inputs_from_table` for unmodified feature rows that were built from sales.

    These rows cover every SKU on every day and their features derive from their quantities, so only the non-zero
    quantities have to be shuffled.
    """
    stored = StoredFeatures.of(feature_rows)

    def with_stored_features(daily_rows: DataFrame) -> DataFrame:
        if stored.has_whole_history:
            return with_base_features(daily_rows, stored, stored.splits)
        return shuffle_join(
            daily_rows.drop("category", "daily_qty"),
            feature_rows,
            ["sku_id", "sale_date"],
        )

    return _build_inputs_from_panel(stored.panel, stored.splits, with_stored_features)


def _build_inputs_from_panel(
    panel: Panel, splits: Splits, with_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sku_blocks = panel.skus_in_blocks()
    daily_rows = panel.unfold(
        category_target_encoding(panel, sku_blocks, splits), splits.days
    )
    return _with_per_split_features(
        with_features(daily_rows),
        splits,
        _mean_label_by_split(panel, sku_blocks, splits),
    )


def build_leak_free_model_inputs(
    sales: DataFrame, calendar: Calendar, splits: Splits | None = None
) -> DataFrame:
    """Like :func:`model_inputs`, but with one continuous history across splits and no same-day label leakage.

    ``category_te`` is the category's mean label over earlier dates, or the mean train label on its first day.
    """
    splits = splits or Splits.of_sales(sales, calendar)
    panel = build_panel_for_splits(sales, splits)
    skus = spread_by(materialize(panel.skus()), "sku_id")

    prior_days_window = _preceding_rows_window(
        Window.partitionBy("category").orderBy("sale_date")
    )
    encodings = materialize(
        _aggregate_label_totals(
            panel.unfold(skus, splits.days), "category", "sale_date"
        )
        .withColumn(
            "mean_label",
            F.sum("label_sum").over(prior_days_window)
            / F.sum("n_labels").over(prior_days_window),
        )
        .groupBy("category")
        .agg(collect_sorted_by("sale_date", "mean_label").alias("encoding"))
    )
    daily_rows = with_base_features(
        panel.unfold(lookup_join(skus, encodings, ["category"]), splits.days),
        calendar,
        splits,
    )
    days_elapsed = datediff("sale_date", date_literal(splits.days.first))
    encoding = coalesce(
        get("encoding", days_elapsed),
        _mean_label_by_split(panel, skus, splits.train)[TRAIN.name],
    )
    return _with_derived_features(daily_rows, days_elapsed, encoding)


def filter_complete_rows(inputs: DataFrame) -> DataFrame:
    """Keep only the model inputs with no missing features."""
    return inputs.filter("is_complete").drop("is_complete")


def category_target_encoding(
    panel: Panel, sku_blocks: DataFrame, splits: Splits
) -> DataFrame:
    """Add an ``encoding`` array aligned with ``qty`` to each SKU. Entries with no earlier labels are null.

    A running mean partitioned by category would be skewed, putting perhaps a third of the data in one task.
    Instead, each SKU block receives only the cumulative label sum and count it starts from on each day.
    This needs two windows over pre-aggregated totals: one across blocks and one across days.
    """
    block_window = Window.partitionBy("sale_date", "category").orderBy(BLOCK_COLUMN)
    split_name = when(
        splits.days.contains("sale_date"), splits.name_of(col("sale_date"))
    )
    prior_days_window = _preceding_rows_window(
        Window.partitionBy("category", BLOCK_COLUMN, split_name).orderBy("sale_date")
    )

    def sum_prior_blocks(name: str) -> Column:
        return coalesce(
            F.sum(name).over(_preceding_rows_window(block_window)), lit(0.0)
        )

    def add_prior_day_totals(name: str) -> Column:
        return col(name) + coalesce(
            F.sum(f"day_{name}").over(prior_days_window), lit(0.0)
        )

    measures = ("label_sum", "n_labels")
    block_offsets = (
        _aggregate_label_totals(
            panel.unfold(sku_blocks, panel.span.widened(after=-1)),
            "category",
            BLOCK_COLUMN,
            "sale_date",
        )
        .withColumns(
            {
                f"day_{name}": F.sum(name).over(unbounded_window(block_window))
                for name in measures
            }
        )
        .withColumns({name: sum_prior_blocks(name) for name in measures})
        .repartition("category", BLOCK_COLUMN)
        .withColumns({name: add_prior_day_totals(name) for name in measures})
        .groupBy("category", BLOCK_COLUMN)
        .agg(
            collect_sorted_by("sale_date", "label_sum").alias("label_sums"),
            collect_sorted_by("sale_date", "n_labels").alias("label_counts"),
        )
    )
    return (
        sku_blocks.filter(size("qty") > 1)
        .unionByName(block_offsets, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(sku_blocks.sparkSession), BLOCK_COLUMN)
        .sortWithinPartitions(BLOCK_COLUMN, "category", asc_nulls_first("sku_id"))
        .mapInArrow(
            running_means,
            "sku_id string, category string, qty array<double>, encoding array<double>",
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_label_totals(daily_rows: DataFrame, *keys: str) -> DataFrame:
    return daily_rows.groupBy(*keys).agg(
        F.sum(next_day_target()).alias("label_sum"), count("*").alias("n_labels")
    )


def _mean_label_by_split(panel: Panel, skus: DataFrame, splits: Splits) -> Column:
    """Return a map column from split name to mean label."""
    is_train = splits.train.days.contains("sale_date")
    mean_labels = [
        avg(when(is_in_split, next_day_target()))
        for is_in_split in (is_train, ~is_train)
    ]
    mean_by_split = map_from_arrays(lit([TRAIN.name, TEST.name]), array(*mean_labels))
    return panel.unfold(skus, splits.days).agg(mean_by_split).scalar()


def _with_per_split_features(
    daily_rows: DataFrame, splits: Splits, mean_labels: Column
) -> DataFrame:
    days_elapsed = datediff("sale_date", splits.first_day_of_split(col("sale_date")))
    encoding = coalesce(get("encoding", "day_no"), mean_labels[col("split_name")])
    return _with_derived_features(daily_rows, days_elapsed, encoding)


def _with_derived_features(
    daily_rows: DataFrame, days_elapsed: Column, encoding: Column
) -> DataFrame:
    is_complete = days_elapsed >= STATS_DAYS
    stats = sku_rolling_stats()
    return (
        daily_rows.withColumns(
            {**stats, "category_te": encoding, "is_complete": is_complete}
        )
        .withColumns({name: when(col("is_complete"), col(name)) for name in stats})
        .select(*_INPUT_COLUMNS, "is_complete")
    )
