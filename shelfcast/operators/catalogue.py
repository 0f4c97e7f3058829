"""Price and category statistics for the product catalogue, and joins between the catalogue and sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from shelfcast.operators.joins import attach_summary, lookup_join, shuffle_join
from shelfcast.operators.ordering import exact_quantiles, with_rank
from shelfcast.operators.tabulation import densify, histogram
from shelfcast.operators.tallies import count_non_null_quantities
from shelfcast.sources.scratch import materialize

# Maps each price band to its exclusive lower bound. The next band's bound is its inclusive upper bound.
PRICE_BANDS = {
    "<50": 0,
    "50-100": 50,
    "100-200": 100,
    "200-500": 200,
    "500-1000": 500,
    ">1000": 1000,
}

# Distance from a quartile to its outlier fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def join_sales_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Left join sales to every catalogue entry of their SKU. Unlisted SKUs get a null category and price."""
    listed_products = products.filter(isnotnull("sku_id")).withColumn(
        "is_listed", lit(True)
    )
    joined = lookup_join(sales, listed_products, ["sku_id"], "left").fillna(
        {"is_listed": False}
    )
    return joined.select(*sales.columns, "product_category", "price", "is_listed")


def products_per_category(products: DataFrame) -> DataFrame:
    counts = (
        products.filter(isnotnull("product_category"))
        .groupBy("product_category")
        .agg(count("*").alias("n_products"))
    )
    return with_rank(counts, [desc("n_products"), "product_category"], "category_rank")


def price_histogram(products: DataFrame, n_bins: int = 30) -> DataFrame:
    return histogram(products, "price", n_bins, "n_products")


def price_box_stats(products: DataFrame) -> DataFrame:
    """Compute box plot statistics for each category's prices: exact quartiles, whiskers and outlier count."""
    keys, price = ["product_category"], col("price")
    prices = products.filter(isnotnull("product_category") & price.isNotNull()).select(
        *keys, price
    )
    quartiles = materialize(
        exact_quantiles(
            prices, keys, "price", {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
        )
    )

    fence_distance = IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_low_outlier = price < col("q1") - fence_distance
    is_high_outlier = price > col("q3") + fence_distance
    return (
        attach_summary(prices, quartiles, keys)
        .groupBy(*keys, col("n_values").alias("n_prices"), "q1", "median_price", "q3")
        .agg(
            least(F.min(when(~is_low_outlier, price)), "q1").alias("whisker_low"),
            greatest(F.max(when(~is_high_outlier, price)), "q3").alias("whisker_high"),
            count_if(is_low_outlier | is_high_outlier).alias("n_outliers"),
        )
    )


def price_band_no(price: Column) -> Column:
    """Return the 1-based price band index, or 0 if the price is null or not positive."""
    return sum(
        (
            when(price > lower_bound, 1).otherwise(0)
            for lower_bound in PRICE_BANDS.values()
        ),
        lit(0),
    )


def price_band_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean quantity per sale in each price band. A SKU counts once for each of its catalogue entries.

    Both sides are pre-aggregated by SKU to avoid a many-to-many join between sales and catalogue entries.
    """
    sku_sales = sales.groupBy("sku_id").agg(
        F.sum("quantity").alias("qty"),
        count_non_null_quantities(sales).alias("n_sales"),
    )
    entry_counts = products.groupBy(
        "sku_id", price_band_no(col("price")).alias("band_no")
    ).count()
    band_totals = (
        shuffle_join(sku_sales, entry_counts, ["sku_id"])
        .groupBy("band_no")
        .agg(
            F.sum(col("n_sales") * col("count")).alias("n_rows"),
            F.sum(col("qty") * col("count")).alias("qty"),
        )
    )
    return densify(band_totals, [], "band_no", range(1, len(PRICE_BANDS) + 1)).select(
        "band_no",
        element_at(lit(list(PRICE_BANDS)), col("band_no")).alias("price_band"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
        try_divide("qty", "n_rows").alias("mean_qty"),
    )
