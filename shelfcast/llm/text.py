"""Text column expressions and helpers for running Arrow kernels on DataFrames.

Spark's default Arrow batch limit suits narrow rows, not full documents. Building a kernel's plan therefore sets
``spark.sql.execution.arrow.maxBytesPerBatch`` to ``BATCH_BYTES`` unless it is already set on the session. The setting
is not restored, because plans execute lazily. It does not affect results.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.kernels.batches import PIECE_BYTES, map_chunks

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 16 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(col_name: str) -> Column:
    return coalesce(column_named(col_name), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def kernel_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    piece_size: int = PIECE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on size-limited chunks. The kernel and its model are broadcast once."""
    kernel_bc = _broadcast_kernel(spark, kernel)

    def run_kernel(*columns: pa.Array) -> pa.Array:
        return map_chunks(kernel_bc.value, *columns, size=piece_size)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(run_kernel, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Broadcast ``kernel`` and run it on the Arrow batches of each partition."""
    kernel_bc = _broadcast_kernel(df.sparkSession, kernel)
    return df.mapInArrow(lambda batches: kernel_bc.value(batches), schema)


def _broadcast_kernel(spark: SparkSession, kernel: Callable):
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return spark.sparkContext.broadcast(_PickleByValue(kernel))


class _PickleByValue:
    """Serialize with cloudpickle and unpickle as ``value``. A plain broadcast needs its classes on the executors."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
