"""Split a corpus into shuffled shards, stratified by source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.groups import null_safe_key, numbered, with_running_sum
from shelfcast.llm.rows import ROW_KEY, join_selected_docs, row_key
from shelfcast.sources.scratch import materialize_with_cleanup

_SHUFFLE_ORDER = ("draw", ROW_KEY, "row_no")
_PHASES = 1 << 30


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive index within the shard. Shard sizes differ by at most one row.

    Each source's rows are shuffled and given evenly spaced fractional ranks between 0 and 1. Sorting by this rank
    interleaves the sources proportionally, so any contiguous range of a shard also preserves the source distribution.

    The result is deterministic for a given input and seed. Null is treated as a regular source. Duplicate rows and
    rows with null or duplicate IDs each get their own slot. With fewer rows than shards, some or all shards are empty.
    Documents are never split, regardless of length. Existing output columns are overwritten; others are preserved.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")

    def build_assignments() -> DataFrame:
        shuffle_key = xxhash64(lit(seed), column_named(id_col)).alias("draw")
        keys = numbered(
            docs.select(
                row_key(docs),
                null_safe_key(column_named(source_col)).alias("source"),
                shuffle_key,
            )
        )
        ranked = with_running_sum(keys, lit(1), _SHUFFLE_ORDER, within=["source"])
        # Use a per-source offset; with a shared one, all single-document sources would land in the middle shard.
        offset = pmod(xxhash64(lit(seed), "source"), lit(_PHASES)) / _PHASES
        fractional_ranks = ranked.select(
            *_SHUFFLE_ORDER,
            ((col("sum_before") + offset) / col("sum_of_all")).alias("fraction"),
        )
        return (
            with_running_sum(fractional_ranks, lit(1), ["fraction", *_SHUFFLE_ORDER])
            .withColumn(
                "shard", expr(f"sum_before * {n_shards} div sum_of_all").cast("int")
            )
            .withColumn(
                "slot",
                expr(
                    f"sum_before - (shard * sum_of_all + {n_shards - 1}) div {n_shards}"
                ),
            )
            .select(ROW_KEY, "shard", "slot")
        )

    return join_selected_docs(
        docs, materialize_with_cleanup(docs.sparkSession, build_assignments)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
