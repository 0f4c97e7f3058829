"""Column expressions for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

# Limit the vector length, because matrices with one row per dimension are collected and broadcast.
MAX_DIMENSIONS = 4096


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def validate_width(width: int | None) -> int:
    if (width or 0) > MAX_DIMENSIONS:
        raise ValueError(f"A vector has more than {MAX_DIMENSIONS} entries")
    return width or 0
