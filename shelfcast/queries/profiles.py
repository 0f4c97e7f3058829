"""Profiling queries for the raw inputs: data quality, best sellers and catalogue statistics."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalogue, rankings, sketches
from shelfcast.plans import exploration
from shelfcast.queries.shop import ShopDataset
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import Store


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that would be dropped, duplicated or misinterpreted, per table and data quality check."""
    return exploration.validate_inputs(Inputs(spark, data_dir), Store.temporary(spark))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shape, columns and null counts of the four raw inputs. Store and log sample rows."""
    return exploration.describe_inputs(Inputs(spark, data_dir), Store.temporary(spark))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full exploration report and return its summary metrics."""
    return exploration.exploration_report(
        Inputs(spark, data_dir), Store.temporary(spark)
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by quantity sold and compute each one's share of the total."""
    return rankings.category_share(ShopDataset(spark, data_dir).sales)


def top_skus_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by quantity sold."""
    return rankings.top_skus_by_quantity(ShopDataset(spark, data_dir).sales)


def top_skus_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five SKUs by sales row count."""
    return rankings.top_by_row_count(
        ShopDataset(spark, data_dir).sales, "sku_id", rank_name="sku_rank"
    )


def top_categories_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by sales row count."""
    return rankings.top_by_row_count(
        ShopDataset(spark, data_dir).sales, "category", rank_name="category_rank"
    )


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct SKUs sold in each category, per month and overall."""
    return sketches.approx_active_skus(ShopDataset(spark, data_dir).sales)


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to the product catalogue to add product category and price."""
    shop = ShopDataset(spark, data_dir)
    return catalogue.join_sales_with_products(shop.sales, shop.products)


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue entries per category and rank categories by that count."""
    return catalogue.products_per_category(ShopDataset(spark, data_dir).products)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of catalogue prices."""
    return catalogue.price_histogram(ShopDataset(spark, data_dir).products)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles, whiskers and outlier counts per catalogue category."""
    return catalogue.price_box_stats(ShopDataset(spark, data_dir).products)


def price_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quantity per sale in each of six price bands."""
    shop = ShopDataset(spark, data_dir)
    return catalogue.price_band_demand(shop.sales, shop.products)
