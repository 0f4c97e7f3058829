"""Streaming results match batch results regardless of micro-batch boundaries or interruptions."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.sources import files, tables
from shelfcast.sources.store import Store
from shelfcast.streaming import jobs
from shelfcast.streaming.runner import Pace
from tests.awkward_shop import make_sales_rows, write_table
from tests.builders import fail_on_nth_commit

ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)


@pytest.fixture
def stream_with_a_stop(spark, tmp_path, monkeypatch):
    """Provide a runner that streams shuffled sales from three files and returns the store.

    The runner injects a failure in the second micro-batch, then restarts the query.
    """

    def run(start_query, is_commit_written):
        rows = make_sales_rows()
        store = Store.temporary(spark)
        random.Random(1).shuffle(rows)
        for n in range(2):
            write_table(tmp_path / f"{n}.parquet", tables.RECEIVED_SALES, rows[n::3])
        monkeypatch.setattr(
            files,
            "create_text",
            fail_on_nth_commit(2, is_commit_written, mentioning="last batch"),
        )
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query(str(tmp_path), store).awaitTermination()
        write_table(tmp_path / "2.parquet", tables.RECEIVED_SALES, rows[2::3])
        start_query(str(tmp_path), Store(spark, store.root)).awaitTermination()
        return store

    return run


def test_stream_restart_fails_without_checkpoint(spark, tmp_path):
    store = Store.temporary(spark)
    with store.transaction() as txn:
        txn.progress[f"last batch of {tables.STREAMED_SALES.name}"] = 0
    with pytest.raises(FileNotFoundError, match="already counted"):
        jobs.maintain_daily_sales(str(tmp_path), store)
