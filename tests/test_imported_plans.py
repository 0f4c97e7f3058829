"""Tests for the plan properties that let jobs on imported feature tables scale with input size."""

import re
import time
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from shelfcast.operators import encoding
from shelfcast.operators.encoding import build_model_inputs_from_table
from shelfcast.operators.ordering import BLOCK_COLUMN, with_key_blocks
from shelfcast.plans import features
from shelfcast.session import saving_disk
from shelfcast.sources.readers import read_table
from shelfcast.sources.tables import TRAIN
from tests.builders import collect_column, write_files
from tests.test_plans import JIT_BYTECODE_LIMIT


def read_train_csv(spark, directory):
    lines = [f"S{n},2023-01-0{n % 9 + 1},train,Tea" + ",1.0" * 14 for n in range(40)]
    write_files(directory, {"train.csv": [",".join(TRAIN.columns), *lines]})
    return read_table(spark, str(directory / "train.csv"), TRAIN)


def test_wide_csv_codegen_stays_under_jit_limit(spark, tmp_path, capsys):
    train_df = read_train_csv(spark, tmp_path)
    train_df.explain("codegen")
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)),
            default=0,
        )
        < JIT_BYTECODE_LIMIT
    )
    assert train_df.agg(F.sum("is_fasting"), F.sum("qty_lag_1")).first() == (40, 40.0)


def test_building_model_inputs_shuffles_imported_rows_once(spark, tmp_path, capsys):
    build_model_inputs_from_table(read_train_csv(spark, tmp_path)).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("qty_roll_14" in columns for columns in exchange_inputs) == 1


def test_block_ids_follow_key_order(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 6)
    block_ids = collect_column(
        with_key_blocks(read_train_csv(spark, tmp_path), "sku_id"),
        BLOCK_COLUMN,
        "sku_id",
    )
    assert block_ids == sorted(block_ids) and set(block_ids) == set(range(6))


def test_tie_break_hash_is_excluded_from_shuffle(spark, tmp_path, capsys):
    build_model_inputs_from_table(read_train_csv(spark, tmp_path)).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "tie_break" in columns for columns in exchange_inputs
    )


def test_sort_partitions_scale_with_row_count_without_changing_results(
    spark, tmp_path, monkeypatch
):
    train_df = read_train_csv(spark, tmp_path).withColumn(
        "target_qty", crc32("sku_id") % 10 * 1.0
    )
    expected = sorted(build_model_inputs_from_table(train_df).collect())
    monkeypatch.setattr(encoding, "_ROWS_PER_BLOCK", 4)
    inputs_df = build_model_inputs_from_table(train_df)
    assert (
        inputs_df.rdd.getNumPartitions() == 10
        and sorted(inputs_df.collect()) == expected
    )


def test_saving_disk_cleans_up_shuffle_files_after_write(spark, tmp_path):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with saving_disk(spark):
        spark.range(100).repartition(3).write.parquet(str(tmp_path / "rows"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
