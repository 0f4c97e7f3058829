"""SKU and category rankings. Ties are broken by ascending key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull

from shelfcast.functions.stats import percent, total
from shelfcast.operators.ordering import top_n_rows, with_rank
from shelfcast.operators.tallies import count_rows
from shelfcast.sources.scratch import materialize


def _sum_quantity_by(sales: DataFrame, key: str) -> DataFrame:
    return (
        sales.filter(isnotnull(key))
        .groupBy(key)
        .agg(total("quantity").alias("total_qty"))
    )


def top_skus_by_quantity(sales: DataFrame, n: int = 10) -> DataFrame:
    return top_n_rows(
        _sum_quantity_by(sales, "sku_id"), [desc("total_qty"), "sku_id"], n, "sku_rank"
    )


def top_by_row_count(
    sales: DataFrame, key: str, n: int = 5, rank_name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` SKUs or categories by number of sales rows, regardless of quantity."""
    counts = (
        sales.filter(isnotnull(key)).groupBy(key).agg(count_rows(sales).alias("n_rows"))
    )
    return top_n_rows(counts, [desc("n_rows"), key], n, rank_name)


def category_share(sales: DataFrame) -> DataFrame:
    """Compute each category's total quantity, percentage share across all categories, and rank."""
    totals = materialize(_sum_quantity_by(sales, "category"))
    shares = totals.withColumn(
        "share_pct", percent("total_qty", totals.agg(F.sum("total_qty")).scalar())
    )
    return with_rank(shares, [desc("total_qty"), "category"], "category_rank")
