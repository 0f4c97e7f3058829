"""Exactly-once delivery of micro-batches into a store.

Sales can arrive months late and must not be dropped, so a watermark could never evict streaming state.
The queries are therefore stateless and keep their state in the stored table. Each batch is merged and its
ID recorded in the same commit, so a batch that Spark replays after a restart is detected and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfcast.sources import files
from shelfcast.sources.readers import conform_to_schema
from shelfcast.sources.store import Store, Transaction
from shelfcast.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` (e.g. ``"5 minutes"``), a stream processes available data and stops."""

    interval: str | None = None
    max_files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        limit = self.max_files_per_batch
        return (
            spark.readStream.option("maxFilesPerTrigger", limit)
            if limit
            else spark.readStream
        )


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the schema of ``table``."""
    if files.find_first_data_file(spark, path):
        conform_to_schema(spark.read.parquet(path), table)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap the file name in braces to make it a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return conform_to_schema(
        trigger_config.reader(spark).schema(table.schema).parquet(path), table
    )


def start_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store, resuming from the checkpoint for ``name``."""
    checkpoint_dir = f"{store.root}/_checkpoints/{name}"
    progress_key = f"last batch of {name}"
    if progress_key in store.current().progress and not files.exists(
        store.spark, checkpoint_dir
    ):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so it is unknown which files were already counted"
        )

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().progress.get(progress_key, -1):
            return
        with store.transaction() as txn:
            process_batch(txn, batch_df)
            txn.progress[progress_key] = batch_id

    writer = stream_df.writeStream.foreachBatch(process_batch_idempotently).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start()
