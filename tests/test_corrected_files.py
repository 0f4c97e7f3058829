"""Test reloading corrected export files. All records, including the malformed ones, are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from shelfcast.sources import files, tables
from shelfcast.sources.lines import read_lines
from shelfcast.sources.store import Store
from tests.builders import collect_column, write_files

SALES_HEADER = "date,sku_id,category,quantity"
PRODUCT_HEADER = "SKU ID,product category,price in birr"

LAST_LOAD_TIME = datetime(2023, 1, 6, 2, tzinfo=UTC)


def sales(*quantities: object, day: int = 5) -> list[str]:
    return [
        SALES_HEADER,
        *(f"2023-01-{day:02},A,Tea,{quantity}" for quantity in quantities),
    ]


@pytest.fixture
def store(spark):
    return Store.temporary(spark)


def read_loaded_quantities(store: Store) -> list[float]:
    return collect_column(store.read(tables.LOADED_SALES), "quantity")


def write_files_with_mtime(
    directory: Path, minutes_after_last_load: int, contents: dict[str, list[str]]
) -> None:
    write_files(directory, contents)
    mtime = (LAST_LOAD_TIME + timedelta(minutes=minutes_after_last_load)).timestamp()
    for name in contents:
        os.utime(directory / name, (mtime, mtime))


def test_reads_only_modified_files_including_all_their_parts(spark, tmp_path):
    input_dir = tmp_path / "50% of a+b"
    special_char_name = "till [1]{a,b}*.csv"
    write_files_with_mtime(
        input_dir,
        -1,
        {"till 1a.csv": sales(1), "old and empty.csv": [], "big.csv/part-0": sales(2)},
    )
    write_files_with_mtime(
        input_dir,
        1,
        {special_char_name: sales(3), "emptied.csv": [], "big.csv/part-1": sales(4)},
    )

    recent_df = read_lines(spark, str(input_dir), tables.SALES_EXPORT, LAST_LOAD_TIME)
    assert dict(recent_df.groupBy("file_name").count().collect()) == {
        special_char_name: 2,
        "emptied.csv": 1,
        "big.csv": 4,
    }
    assert read_lines(
        spark,
        str(input_dir),
        tables.SALES_EXPORT,
        LAST_LOAD_TIME + timedelta(minutes=2),
    ).isEmpty()
