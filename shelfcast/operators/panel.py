"""Demand panel: daily demand for every SKU, zero-filled on days without sales."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from shelfcast.functions.history import lead_quantity
from shelfcast.functions.stats import collect_sorted_by, total
from shelfcast.operators.ordering import BLOCK_COLUMN
from shelfcast.operators.spans import Span, date_literal, spread_by
from shelfcast.operators.tallies import count_rows
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

SKU_DAY_KEYS = ("sale_date", "sku_id", "category")
SALE_DATE_SOURCE = "sku_sales.sale_date"

_DAYS_SOLD_COLUMN = "days_sold"
_DAYS_PER_CHUNK = 16


def drop_null_key_sales(sales: DataFrame) -> DataFrame:
    """Drop sales rows with a null date, SKU or category."""
    return sales.filter(
        isnotnull("sale_date") & isnotnull("sku_id") & isnotnull("category")
    )


def daily_sku_sales(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate ``daily_qty`` and ``n_rows`` per date, SKU and category.

    Run this before partitioning by SKU to avoid skew: after map-side aggregation, a best seller with a
    third of all rows is no larger than any other SKU.
    """
    return (
        drop_null_key_sales(sales)
        .groupBy(*SKU_DAY_KEYS)
        .agg(
            total("quantity").alias("daily_qty"),
            count("*").alias("n_rows"),
            *extra_aggregates,
        )
    )


def sku_category_map(sales: DataFrame) -> DataFrame:
    """Return the categories each SKU was sold under; ``is_conflict`` flags SKUs with more than one."""
    if _is_grouped_by_sku(sales):
        return sales.drop(_DAYS_SOLD_COLUMN)
    return _aggregate_by_sku_category(drop_null_key_sales(sales), count_rows(sales))


def materialize_sales_by_sku(sales: DataFrame) -> DataFrame:
    """Scan the sales once and materialize their :func:`sku_category_map` with an array of non-zero daily sales.

    The result can be passed in place of the sales to that function, :func:`get_sales_span` and
    :meth:`Panel.of_sales`, so a job that calls several of them does not rescan the sales.
    """
    chunks = spread_by(_pack_daily_sales(sales), "sku_id")
    days_sold = flatten(collect_sorted_by("first_date", _DAYS_SOLD_COLUMN)).alias(
        _DAYS_SOLD_COLUMN
    )
    return materialize(
        _aggregate_by_sku_category(
            chunks, F.sum("n_rows"), days_sold, dates=("first_date", "last_date")
        )
    )


def _pack_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate like :func:`daily_sku_sales`, but pack multiple days per row to shuffle, sort and collect fewer rows."""
    daily_sums = [
        total(when(col("day") == offset, col("quantity"))).alias(f"qty_{offset}")
        for offset in range(_DAYS_PER_CHUNK)
    ]
    date_bounds = F.min("sale_date").alias("first_date"), F.max("sale_date").alias(
        "last_date"
    )

    def build_sale_struct(offset: int) -> Column:
        quantity = col(f"qty_{offset}")
        return when(
            quantity != 0,
            struct(
                date_add("start", offset).alias("sale_date"),
                quantity.alias("daily_qty"),
            ),
        )

    return (
        drop_null_key_sales(sales)
        .withColumn("day", pmod(unix_date("sale_date"), lit(_DAYS_PER_CHUNK)))
        .groupBy("sku_id", "category", date_sub("sale_date", "day").alias("start"))
        .agg(count("*").alias("n_rows"), *date_bounds, *daily_sums)
        .withColumn(
            _DAYS_SOLD_COLUMN,
            array_compact(array(*map(build_sale_struct, range(_DAYS_PER_CHUNK)))),
        )
        .select(
            "sku_id", "category", "n_rows", "first_date", "last_date", _DAYS_SOLD_COLUMN
        )
    )


def _is_grouped_by_sku(sales: DataFrame) -> bool:
    return _DAYS_SOLD_COLUMN in sales.columns


def _collect_days_sold(condition: Column) -> Column:
    sale = when(condition & (col("daily_qty") != 0), struct("sale_date", "daily_qty"))
    return sort_array(collect_list(sale)).alias(_DAYS_SOLD_COLUMN)


def _aggregate_by_sku_category(
    df: DataFrame,
    n_rows: Column,
    *extra_aggregates: Column,
    dates: tuple[str, str] = ("sale_date", "sale_date"),
) -> DataFrame:
    date_bounds = F.min(dates[0]).alias("first_date"), F.max(dates[1]).alias(
        "last_date"
    )
    return (
        df.groupBy("sku_id", "category")
        .agg(n_rows.alias("n_rows"), *date_bounds, *extra_aggregates)
        .withColumn("is_conflict", count("*").over(Window.partitionBy("sku_id")) > 1)
    )


def get_sales_span(sales: DataFrame) -> Span:
    """Return the date range covered by the panel."""
    return (
        get_span_from_categories(sales)
        if _is_grouped_by_sku(sales)
        else Span.of(drop_null_key_sales(sales))
    )


def get_span_from_categories(categories: DataFrame) -> Span:
    """Derive :func:`get_sales_span` from a :func:`sku_category_map` without rescanning the sales."""
    return Span.of(categories, "first_date", "last_date")


@dataclass(frozen=True)
class Panel:
    """Daily demand for all SKUs over a common date range, ``span``.

    Most SKUs sell on few days, so the dense panel is several times larger than the underlying ``daily``
    aggregates. It is therefore represented as one row per SKU, with daily quantities in the ``qty`` array.
    It is exploded to one row per day only in the consuming task, and is never sorted or shuffled in that form.

    SKUs sold under more than one category have no single series and are excluded.
    """

    daily: DataFrame
    span: Span

    @classmethod
    def of_sales(cls, sales: DataFrame, span: Span | None = None) -> "Panel":
        """Build the panel for ``span``, which defaults to the full sales date range."""
        span = get_sales_span(sales) if span is None else span
        if _is_grouped_by_sku(sales):
            sales_in_span = F.filter(
                _DAYS_SOLD_COLUMN, lambda sale: span.contains(sale["sale_date"])
            ).alias(_DAYS_SOLD_COLUMN)
            return cls(
                sales.filter(~col("is_conflict")).select(
                    "sku_id", "category", sales_in_span
                ),
                span,
            )
        # Sales outside the span are only needed to identify SKUs and categories, so map them to one sentinel date.
        date_or_sentinel = when(span.contains("sale_date"), col("sale_date")).otherwise(
            date_sub(date_literal(span.first), 1)
        )
        return cls(
            daily_sku_sales(
                drop_null_key_sales(sales).withColumn("sale_date", date_or_sentinel)
            ),
            span,
        )

    def skus(self) -> DataFrame:
        """Return ``sku_id``, ``category`` and the ``qty`` array, partitioned by SKU."""
        return self._gather(spread_by(self.daily, "sku_id"))

    def skus_in_blocks(self) -> DataFrame:
        """Return :meth:`skus` range-partitioned by ``sku_id``, with one ascending ``block`` ID per shuffle partition.

        Range boundaries are sampled and may differ between runs, so the result is materialized.
        """
        range_partitioned = self.daily.repartitionByRange(
            get_shuffle_partitions(self.daily.sparkSession), "sku_id"
        )
        return materialize(
            self._gather(range_partitioned).withColumn(
                BLOCK_COLUMN, spark_partition_id()
            )
        )

    def position(self, day: date) -> int:
        """Return the 0-based index of ``day`` in the ``qty`` array."""
        return (day - self.span.first).days

    def day_no(self, day: Column | str) -> Column:
        return datediff(day, date_literal(self.span.first))

    def unfold(
        self, skus: DataFrame, date_range: Span, since: Column | None = None
    ) -> DataFrame:
        """Explode to one row per SKU and day in ``date_range``, adding ``day_no``, ``sale_date`` and ``daily_qty``.

        ``since`` optionally sets a later start date per SKU.
        """
        first = lit(self.position(date_range.first))
        last = lit(self.position(date_range.last))
        if since is not None:
            first = greatest(first, self.day_no(since))
        return skus.withColumn(
            "day_no", explode(when(first <= last, sequence(first, last)))
        ).withColumns(
            {
                "sale_date": date_add(date_literal(self.span.first), "day_no"),
                "daily_qty": lead_quantity(0),
            }
        )

    def _gather(self, daily: DataFrame) -> DataFrame:
        if not _is_grouped_by_sku(daily):
            unique_category = when(
                F.min("category") == F.max("category"), F.min("category")
            ).alias("category")
            skus = daily.groupBy("sku_id").agg(
                unique_category, _collect_days_sold(self.span.contains("sale_date"))
            )
            daily = skus.filter(isnotnull("category"))

        def build_zero_padding(day_no: Column, previous_sale: Column) -> Column:
            return array_repeat(
                lit(0.0),
                day_no - zeroifnull(self.day_no(previous_sale["sale_date"]) + 1),
            )

        def left_pad_sale(current_sale: Column, previous_sale: Column) -> Column:
            zeros = build_zero_padding(
                coalesce(self.day_no(current_sale["sale_date"]), lit(len(self.span))),
                previous_sale,
            )
            return when(current_sale.isNull(), zeros).otherwise(
                array_append(zeros, current_sale["daily_qty"])
            )

        # The lagged array is one element longer, which produces the trailing zeros after the last sale.
        dense_qty = flatten(
            zip_with(
                _DAYS_SOLD_COLUMN, array_prepend(_DAYS_SOLD_COLUMN, None), left_pad_sale
            )
        )
        return daily.select("sku_id", "category", dense_qty.alias("qty"))


def build_dense_panel(sales: DataFrame, span: Span | None = None) -> DataFrame:
    """Build the panel as one row per SKU and day, including days before a SKU's first sale and after its last."""
    panel = Panel.of_sales(sales, span)
    return panel.unfold(panel.skus(), panel.span).select(
        "sku_id", "sale_date", "category", "daily_qty"
    )
