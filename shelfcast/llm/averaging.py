"""Aggregation of per-task arrays: summing partial results and averaging trained model weights."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm.text import map_batches


def sum_arrays(df: DataFrame, kernel: Callable, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the arrays a kernel yields via ``to_sparse_batch``. Only one array is collected, regardless of task count."""
    partial_sums = map_batches(df, kernel, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return (
        np.bincount(
            totals["cell"].to_numpy(), totals["value"].to_numpy(), math.prod(shape)
        ).reshape(shape)
        + 0.0
    )


def average_weights(chunks: DataFrame, initial_weights: np.ndarray) -> np.ndarray:
    """Average per-task weight chunks, weighted by example count. Return ``initial_weights`` if there are no examples.

    Averaging runs on the executors, so the driver collects only one model regardless of task count.
    """
    weighted_mean = Summarizer.mean(array_to_vector(col("weights")), col("n_examples"))
    averaged = (
        chunks.groupBy("chunk_no")
        .agg(vector_to_array(weighted_mean, "float32").alias("weights"))
        .toArrow()
    )
    if not len(averaged):
        return initial_weights
    return averaged.sort_by("chunk_no")["weights"].combine_chunks().flatten().to_numpy()
