"""Target encoding as a running mean over SKUs, vectorized across days."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfcast.kernels.arrays import from_vectors, to_vectors


def running_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add an ``encoding`` array to each SKU holding, for each day, the mean of all preceding labels.

    Each block of SKUs must start with a seed row that has a null ``qty``. Its ``label_sums`` and
    ``label_counts`` initialize the per-day accumulators. Seed rows are dropped from the output. A day's
    label is the next day's quantity.
    """
    for batch in batches:
        encodings = []
        columns = (
            to_vectors(batch[name]) for name in ("qty", "label_sums", "label_counts")
        )
        for qty, initial_sums, initial_counts in zip(*columns, strict=True):
            if len(qty) == 0:
                sums, counts = initial_sums, initial_counts
            else:
                encodings.append(sums / np.where(counts > 0, counts, np.nan))
                sums, counts = sums + qty[1:], counts + 1
        sku_batch = batch.select(["sku_id", "category", "qty"]).filter(
            batch["qty"].is_valid()
        )
        yield sku_batch.append_column("encoding", from_vectors(encodings))
