"""Cold-start forecasts for new products, based on established products with a similar category and price.

To avoid a cross join within each category, established prices are ranked once and each new price is joined only
to the neighbouring ranks.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.stats import collect_sorted_by, unbounded_window
from shelfcast.operators.joins import lookup_join, shuffle_join
from shelfcast.operators.ordering import with_preceding_totals
from shelfcast.operators.spans import date_literal, spread_by
from shelfcast.sources.scratch import materialize

# A peer group is a single category, or all categories when ``is_shop_wide`` is true.
_PEER_GROUP_KEYS = ("is_shop_wide", "product_category")
_PEER_PRICE_KEYS = (*_PEER_GROUP_KEYS, "price")


@dataclass(frozen=True)
class PeerSettings:
    """A product is established if it first sold at least ``min_days_on_sale`` days before the forecast starts."""

    n_peers: int = 5
    min_days_on_sale: int = 90


def split_new_and_established(
    products: DataFrame,
    sales: DataFrame,
    forecasts: DataFrame,
    start: date,
    min_days_on_sale: int,
) -> tuple[DataFrame, DataFrame]:
    """Return new products (no sales before ``start``) and established products that have ``forecasts``.

    Products need a SKU ID, a category and a positive price. Duplicate entries are resolved by lowest price, then
    by category in ascending order. Only sales with a positive quantity count.
    """
    valid_products = products.dropna(subset=["sku_id", "product_category"]).filter(
        col("price") > 0
    )
    deduplicated = valid_products.groupBy("sku_id").agg(
        F.min(struct("price", "product_category")).alias("entry")
    )
    first_sales = (
        sales.filter(col("quantity") > 0)
        .groupBy("sku_id")
        .agg(F.min("sale_date").alias("first_sale"))
    )
    with_first_sale = materialize(
        shuffle_join(
            deduplicated.select("sku_id", "entry.*"), first_sales, ["sku_id"], "left"
        )
    )
    established = with_first_sale.filter(
        col("first_sale") <= date_literal(start - timedelta(min_days_on_sale))
    )
    return (
        with_first_sale.filter(
            isnull("first_sale") | (col("first_sale") >= date_literal(start))
        ),
        materialize(
            shuffle_join(
                established,
                forecasts.select("sku_id").distinct(),
                ["sku_id"],
                "left_semi",
            )
        ),
    )


def find_nearest_peers(
    new_products: DataFrame, established_products: DataFrame, n_peers: int
) -> DataFrame:
    """Find each new product's ``n_peers`` nearest peers by price: 1-based ``peer_no``, ``peer_id`` and ``price_gap``.

    Peers come from the same category, falling back to all categories if it has no established products. Ties are
    broken by the smaller SKU ID.
    """
    covered_categories = established_products.select(
        "product_category", lit(False).alias("is_shop_wide")
    ).distinct()
    is_shop_wide = coalesce("is_shop_wide", lit(True))
    group_cols = is_shop_wide.alias(_PEER_GROUP_KEYS[0]), when(
        is_shop_wide, ""
    ).otherwise(col(_PEER_GROUP_KEYS[1])).alias(_PEER_GROUP_KEYS[1])
    targets = lookup_join(
        new_products, covered_categories, ["product_category"], "left"
    ).select("sku_id", *group_cols, "price")
    candidates = established_products.withColumn(
        "is_shop_wide", explode(lit([False, True]))
    ).select("sku_id", *group_cols, "price")
    peers = _find_peers_by_price(
        targets.select(*_PEER_PRICE_KEYS).distinct(), candidates, n_peers
    )
    return lookup_join(targets, peers, _PEER_PRICE_KEYS).select(
        "sku_id", "peer_no", "peer_id", "price_gap"
    )


def _find_peers_by_price(
    prices: DataFrame, candidates: DataFrame, n_peers: int
) -> DataFrame:
    # Only the first n_peers products at each price can be selected, and Spark applies this limit on the map side.
    price_levels = (
        candidates.withColumn(
            "place",
            row_number().over(Window.partitionBy(*_PEER_PRICE_KEYS).orderBy("sku_id")),
        )
        .filter(col("place") <= n_peers)
        .groupBy(*_PEER_PRICE_KEYS)
        .agg(collect_list("sku_id").alias("peer_ids"))
    )
    is_price_level = isnotnull("peer_ids")
    all_prices = price_levels.unionByName(prices, allowMissingColumns=True)
    ranked = materialize(
        with_preceding_totals(
            all_prices,
            _PEER_GROUP_KEYS,
            ["price", is_price_level],
            {"rank": is_price_level.cast("int")},
        )
    )
    price_levels = ranked.filter(is_price_level).select(
        *_PEER_GROUP_KEYS, "rank", col("price").alias("peer_price"), "peer_ids"
    )

    # Floating-point rounding can give distinct prices the same gap. Only such ties require a wider search radius.
    pending = ranked.filter(~is_price_level & (col("all_rank") > 0)).drop("peer_ids")
    radius = n_peers
    results = []
    while not results or not pending.isEmpty():
        peers = materialize(
            _find_peers_in_window(pending, price_levels, radius, n_peers)
        )
        results.append(peers.filter("is_final").drop("is_final"))
        pending = shuffle_join(
            pending, peers.filter(~col("is_final")), _PEER_PRICE_KEYS, "left_semi"
        )
        radius *= 16
    return reduce(DataFrame.unionByName, results)


def _find_peers_in_window(
    prices: DataFrame, price_levels: DataFrame, radius: int, n_peers: int
) -> DataFrame:
    """Find peers within ``radius`` price levels on each side. They are final if the next levels have a larger gap."""
    min_offset = greatest(lit(-radius - 1), -col("rank"))
    max_offset = least(lit(radius), col("all_rank") - 1 - col("rank"))
    offsets = prices.withColumn("step", explode(sequence(min_offset, max_offset)))
    gap_window = Window.partitionBy(*_PEER_PRICE_KEYS).orderBy("price_gap", "peer_id")
    is_peer = col("peer_no") <= n_peers
    gap = col("price_gap")
    max_peer_gap = F.max(when(is_peer, gap)).over(unbounded_window(gap_window))
    boundary_gap = F.min(when(col("step").isin(-radius - 1, radius), gap)).over(
        unbounded_window(gap_window)
    )
    return (
        lookup_join(
            offsets.withColumn("rank", col("rank") + col("step")),
            price_levels,
            [*_PEER_GROUP_KEYS, "rank"],
        )
        .withColumn("peer_id", explode("peer_ids"))
        .withColumn("price_gap", F.abs(col("peer_price") - col("price")))
        .withColumn("peer_no", row_number().over(gap_window))
        .withColumn("is_final", coalesce(boundary_gap > max_peer_gap, lit(True)))
        .filter(is_peer)
        .select(*_PEER_PRICE_KEYS, "peer_no", "peer_id", "price_gap", "is_final")
    )


def forecast_from_peers(peers: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Average the peers' ``forecasts`` per new product and day, adding ``n_peers`` and ``nearest_sku_id``.

    Each peer's forecast is shuffled as one row of arrays and only exploded after partitioning by new product.
    """
    peer_forecasts = forecasts.withColumnRenamed("sku_id", "peer_id")
    dates = sort_array(collect_list("forecast_date")).alias("forecast_date")
    peer_series = materialize(
        lookup_join(
            peer_forecasts, peers.select("peer_id").distinct(), ["peer_id"], "left_semi"
        )
        .groupBy("peer_id")
        .agg(
            dates,
            collect_sorted_by("forecast_date", "predicted_qty").alias("predicted_qty"),
        )
    )
    sku_window = Window.partitionBy("sku_id")
    summary_cols = {
        "n_peers": count("*").over(sku_window),
        "nearest_sku_id": min_by("peer_id", "peer_no").over(sku_window),
    }
    return (
        spread_by(lookup_join(peers, peer_series, ["peer_id"]), "sku_id")
        .withColumns(summary_cols)
        .select(
            "sku_id",
            *summary_cols,
            inline(arrays_zip("forecast_date", "predicted_qty"))
        )
        .groupBy("sku_id", "forecast_date", *summary_cols)
        .agg(avg("predicted_qty").alias("predicted_qty"))
    )
