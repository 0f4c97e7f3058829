"""Incremental refresh of stored feature rows for new and late-arriving sales."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    trunc,
    when,
)

from shelfcast.defaults import BASE_FEATURES, LABEL, TOLERANCE, WARM_UP_DAYS
from shelfcast.operators.calendars import Calendar
from shelfcast.operators.features import (
    Splits,
    build_panel_for_splits,
    with_base_features,
)
from shelfcast.operators.joins import even_lookup_join, shuffle_join
from shelfcast.operators.panel import drop_null_key_sales
from shelfcast.operators.spans import Span, date_literal
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import TRAIN

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_KEY_COLUMNS = ("sku_id", "sale_date")

# One date per hash bucket is small enough to broadcast, regardless of the number of SKUs.
_NUM_SKU_BUCKETS = 1 << 18


def feature_changes(
    stored: DataFrame,
    sales: DataFrame,
    calendar: Calendar,
    split_date: date,
    received_since: datetime | None = None,
) -> DataFrame:
    """Diff ``stored`` against the features computed from ``sales``, returning changed rows with a ``change_type``.

    Deletes carry the old values; inserts and updates carry the new ones. Pass ``received_since`` if the
    stored rows reflect the same calendar and all sales received before that time. Each SKU is then recomputed
    only from the first date that newer sales can affect. Otherwise, all rows are recomputed.
    """
    splits = Splits.of_sales(sales, calendar, split_date)
    stored_span = Span.of(stored)
    refresh_dates = _find_refresh_start_dates(
        sales, stored_span, splits.days, received_since
    )
    # A stored SKU that is no longer in the sales has no refresh date, and all its rows are deleted.
    skus = shuffle_join(
        stored.select("sku_id").distinct(), refresh_dates, ["sku_id"], "full"
    )
    scope = materialize(
        skus.withColumn(
            "refresh_from", coalesce("refresh_from", date_literal(stored_span.first))
        )
    )

    # Sales before the lookback window only supply the SKU's category, so collapse them to one date outside the panel.
    is_in_lookback = datediff("group_from", "sale_date") <= WARM_UP_DAYS
    sentinel_date = date_sub(date_literal(splits.days.first), WARM_UP_DAYS + 1)
    effective_date = when(is_in_lookback, col("sale_date")).otherwise(sentinel_date)
    panel = build_panel_for_splits(
        _with_bucket_refresh_date(drop_null_key_sales(sales), scope).withColumn(
            "sale_date", effective_date
        ),
        splits,
    )
    daily_rows = panel.unfold(
        shuffle_join(panel.skus(), scope, ["sku_id"]),
        splits.days,
        since=col("refresh_from"),
    )

    candidates = _with_bucket_refresh_date(stored, scope).filter(
        col("sale_date") >= col("group_from")
    )
    old_df = even_lookup_join(candidates, scope, ["sku_id"]).filter(
        col("sale_date") >= col("refresh_from")
    )
    return _diff_rows(old_df, with_base_features(daily_rows, calendar, splits))


def _with_bucket_refresh_date(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Add ``group_from``, the earliest ``refresh_from`` in the SKU's hash bucket, without shuffling ``df``."""
    bucket = pmod(F.hash("sku_id"), lit(_NUM_SKU_BUCKETS))
    bucket_dates = scope.groupBy(bucket.alias("sku_group")).agg(
        F.min("refresh_from").alias("group_from")
    )
    return (
        df.withColumn("sku_group", bucket)
        .join(broadcast(bucket_dates), "sku_group", "left")
        .drop("sku_group")
    )


def _find_refresh_start_dates(
    sales: DataFrame,
    stored_span: Span,
    current_span: Span,
    received_since: datetime | None,
) -> DataFrame:
    full_refresh_date = date_literal(min(stored_span.first, current_span.first))
    by_sku = drop_null_key_sales(sales).groupBy("sku_id")
    if (
        received_since is None
        or not stored_span
        or stored_span.first != current_span.first
    ):
        return by_sku.agg(full_refresh_date.alias("refresh_from"))

    is_new = col("received_at") >= lit(received_since)
    is_new_or_rejected = bool_and(is_new) | (count_distinct("category") > 1)
    # A sale also affects the previous day's row, whose label is next-day demand.
    first_affected_date = date_sub(F.min(when(is_new, col("sale_date"))), 1)
    first_changed_date = least(
        first_affected_date, date_add(date_literal(stored_span.last), 1)
    )
    return by_sku.agg(
        when(is_new_or_rejected, full_refresh_date)
        .otherwise(first_changed_date)
        .alias("refresh_from")
    )


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *_KEY_COLUMNS,
            struct(*[c for c in TRAIN.columns if c not in _KEY_COLUMNS]).alias(name),
        )

    def abs_diff(name: str) -> Column:
        return F.abs(col(f"new.{name}") - col(f"old.{name}"))

    values_changed = (
        greatest(*map(abs_diff, ("daily_qty", *BASE_FEATURES, LABEL))) > TOLERANCE
    )
    attributes_changed = struct("new.category", "new.split_name") != struct(
        "old.category", "old.split_name"
    )
    change_type = (
        when(isnull("old"), INSERT)
        .when(isnull("new"), DELETE)
        .when(values_changed | attributes_changed, UPDATE)
    )
    return (
        shuffle_join(
            pack_values(old_df, "old"), pack_values(new_df, "new"), _KEY_COLUMNS, "full"
        )
        .select(
            *_KEY_COLUMNS,
            change_type.alias("change_type"),
            coalesce("new", "old").alias("row"),
        )
        .filter(isnotnull("change_type"))
        .select(*_KEY_COLUMNS, "change_type", "row.*")
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to ``stored``, keeping each changed month of a SKU in one partition.

    Months before the first change in a SKU's hash bucket pass through without a shuffle.
    """
    stale_keys = changes.filter(col("change_type") != INSERT).select(*_KEY_COLUMNS)
    upserts = changes.filter(col("change_type") != DELETE).select(*stored.columns)
    with_refresh_date = _with_bucket_refresh_date(
        stored, changes.withColumn("refresh_from", trunc("sale_date", "month"))
    )
    may_change = coalesce(col("sale_date") >= col("group_from"), lit(False))
    candidates, unchanged = (
        with_refresh_date.filter(condition).select(*stored.columns)
        for condition in (may_change, ~may_change)
    )
    merged = even_lookup_join(
        candidates, stale_keys, _KEY_COLUMNS, "left_anti"
    ).unionByName(upserts)
    return merged.repartition("sku_id").unionByName(unchanged)
