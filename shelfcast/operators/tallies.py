"""Pre-aggregation of sales by a subset of their keys, as a smaller substitute for the raw rows.

The profiling operators give the same results on a pre-aggregate that retains the keys they use. A job
that runs many of them therefore only needs to scan the raw sales once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

_ROWS = "tallied_rows"
_QUANTITIES = "tallied_quantities"


def pre_aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by ``keys``, including null keys. ``sales`` may itself be a finer-grained pre-aggregate.

    If there is a ``received_at`` column, each group keeps its latest value.
    """
    count_aggs = count_rows(sales).alias(_ROWS), count_non_null_quantities(sales).alias(
        _QUANTITIES
    )
    received_at_aggs = (
        [F.max("received_at").alias("received_at")]
        if "received_at" in sales.columns
        else []
    )
    return sales.groupBy(*keys).agg(
        F.sum("quantity").alias("quantity"), *count_aggs, *received_at_aggs
    )


def count_rows(sales: DataFrame) -> Column:
    """Count the source rows in a group of raw or pre-aggregated sales."""
    return F.sum(_ROWS) if _ROWS in sales.columns else count("*")


def count_non_null_quantities(sales: DataFrame) -> Column:
    """Count the source rows with a non-null quantity in a group of raw or pre-aggregated sales."""
    return F.sum(_QUANTITIES) if _QUANTITIES in sales.columns else count("quantity")
