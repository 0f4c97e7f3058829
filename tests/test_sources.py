"""Tests for the input readers and the transactional store."""

import csv
import gzip
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.session import run_concurrently
from shelfcast.sources import files, tables
from shelfcast.sources.lines import read_lines
from shelfcast.sources.readers import (
    Inputs,
    SchemaError,
    create_local_dataframe,
    read_table,
)
from shelfcast.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from shelfcast.sources.store import MissingOutputError, Store
from tests.builders import collect_column, make_sales_df


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    text = 'quantity,note,category,sku_id,date\n1.5,x,"Tea, ""green""",007,2023-01-05 14:30:00\nNaN,,NA, A,\n'
    (tmp_path / "sku_sales.csv").write_text(text)
    assert Inputs(spark, str(tmp_path)).read(tables.SALES).collect() == [
        (date(2023, 1, 5), "007", 'Tea, "green"', 1.5),
        (None, " A", None, None),
    ]


# Synthetic field values that a line-based reader would truncate, drop or parse as separate records.
MULTILINE_FIELDS = [
    "Tea\ngreen",
    "\n",
    'say "hi",\n\n2023-01-01,X,Y,1\n',
    "a\ndate,sku_id,category,quantity\n#b",
    "a\rb",
]


@pytest.mark.parametrize(
    "multiline, line_end", [(None, "\n"), (None, "\r\n"), (True, "\n")]
)
def test_quoted_line_break_does_not_split_record(spark, tmp_path, multiline, line_end):
    rows = [
        (date(2023, 1, 5), "007", text, float(n))
        for n, text in enumerate(MULTILINE_FIELDS)
    ]
    with open(tmp_path / "sku_sales.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["date", "sku_id", "category", "quantity", "remark"])
        writer.writerows((*row, row[2]) for row in rows)
    sales = Inputs(spark, str(tmp_path), multiline=multiline).read(tables.SALES)
    assert sales.collect() == rows
    assert (sales.count(), collect_column(sales.select("quantity"), "quantity")) == (
        len(rows),
        list(range(len(rows))),
    )


def test_csv_without_quoted_line_breaks_remains_splittable(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    lines = [
        "date,sku_id,category,quantity",
        *['2023-01-05,5" nail,"Tools, ""small""",1'] * 200,
    ]
    (tmp_path / "sku_sales.csv").write_text("\n".join(lines))
    sales = Inputs(spark, str(tmp_path)).read(tables.SALES)
    assert sales.select(spark_partition_id()).distinct().count() > 4
    assert sales.collect() == [(date(2023, 1, 5), '5" nail', 'Tools, "small"', 1)] * 200


def test_reads_directory_of_gzipped_price_lists(spark, tmp_path):
    (tmp_path / "list.csv.gz").write_bytes(
        gzip.compress(b"SKU ID,product category,price in birr\nA,Tea,12\n")
    )
    assert Inputs(spark, locations={"products": str(tmp_path)}).read(
        tables.PRODUCTS
    ).collect() == [("A", "Tea", 12)]


def test_error_names_missing_input_or_column(spark, tmp_path):
    (tmp_path / "sku_sales.csv").write_text("date,sku_id,quantity\n")
    with pytest.raises(SchemaError, match="sku_sales has no column 'category'"):
        Inputs(spark, str(tmp_path)).read(tables.SALES)
    with pytest.raises(FileNotFoundError, match="calendar_events"):
        Inputs(spark, str(tmp_path)).read(tables.CALENDAR_EVENTS)


def test_invalid_cast_fails_even_without_ansi_mode(spark, configure, tmp_path):
    configure("spark.sql.ansi.enabled", False)
    (tmp_path / "sales.csv").write_text(
        "date,sku_id,category,quantity\n2023-01-05,A,Tea,2 pcs\n"
    )
    with pytest.raises(Exception, match="sku_sales.quantity is not a double: 2 pcs"):
        read_table(spark, str(tmp_path / "sales.csv"), tables.SALES).collect()


def test_parquet_types_are_validated_and_nan_becomes_null(spark, tmp_path):
    valid_path = str(tmp_path / "good")
    invalid_path = str(tmp_path / "bad")
    create_local_dataframe(
        spark,
        [(7, "NA", float("nan"))],
        "sku_id int, product_category string, price float",
    ).write.parquet(valid_path)
    create_local_dataframe(
        spark, [], "sku_id string, product_category string, price date"
    ).write.parquet(invalid_path)
    assert read_table(spark, valid_path, tables.PRODUCTS).collect() == [
        ("7", "NA", None)
    ]
    with pytest.raises(SchemaError, match="products.price is date, but must be double"):
        read_table(spark, invalid_path, tables.PRODUCTS)


def test_failed_transaction_commits_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace("numbers", spark.range(9))
        txn.replace("more", spark.range(9))
        txn.progress["done"] = True
        raise InterruptedError

    reopened = Store(spark, str(tmp_path))
    assert collect_column(reopened.read("numbers"), "id") == [0, 1]
    assert reopened.current().progress == {}
    with pytest.raises(MissingOutputError, match="more"):
        reopened.read("more")


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as txn:
        original_df = txn.replace("numbers", spark.range(3))
    with store.transaction() as txn:
        txn.replace("numbers", txn.read("numbers").filter("id > 1"))
    assert collect_column(store.read("numbers"), "id") == [2]
    assert collect_column(original_df, "id") == [0, 1, 2]


def test_superseded_folders_are_exactly_those_no_longer_referenced(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("Not ours")
    store, snapshots = Store(spark, str(tmp_path)), []
    for quantities_by_sku in ({"A": [1], "B": [1]}, {"B": [2]}):
        with store.transaction() as txn:
            txn.replace_parts(
                tables.SALES, make_sales_df(spark, **quantities_by_sku), col("sku_id")
            )
            txn.replace("numbers", spark.range(1))
        snapshots.append(store.current())
    assert collect_column(store.read(tables.SALES), "quantity", "sku_id") == [1, 2]
    first = snapshots[0]
    assert store.superseded_folders() == [
        *first.folders("numbers").values(),
        first.folders(tables.SALES)["B"],
    ]


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(
        spark, str(tmp_path)
    ).transaction() as slow_txn:
        slow_txn.progress["winner"] = "slow"
        with Store(spark, str(tmp_path)).transaction() as fast_txn:
            fast_txn.progress["winner"] = "fast"
    assert Store(spark, str(tmp_path)).current().progress == {"winner": "fast"}


def test_materialize_writes_to_checkpoint_dir(spark):
    root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    assert all(str(root) in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_data_materialized_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(cluster_session)
    cluster_session.conf[CHECKPOINT_DIR_KEY] = "hdfs:///shared"
    assert get_checkpoint_root(cluster_session) == "hdfs:///shared"


def test_file_names_are_not_fetched_from_jvm_when_no_file_is_empty(
    spark, tmp_path, monkeypatch
):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text("2023-01-05,A,Tea,1\n")
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda _: pytest.fail("Every name was fetched"),
    )
    assert read_lines(spark, str(tmp_path), tables.SALES_EXPORT).count() == 3


def test_file_listing_uses_fewer_tasks_than_subdirectories(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"{i}.csv").mkdir()
        (tmp_path / f"{i}.csv" / "part").write_text("2023-01-05,A,Tea,1\n")
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert read_lines(spark, str(tmp_path), tables.SALES_EXPORT).count() == 100
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 100
