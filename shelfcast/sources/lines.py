"""Read CSV exports as numbered lines with columns ``file_path``, ``file_name``, ``line_no`` and ``line_text``."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from shelfcast.operators.joins import lookup_join, shuffle_join
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources import files
from shelfcast.sources.readers import has_extension, create_local_dataframe, read_table
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import Table

_FILE_SPLIT_KEYS = ("uri", "block_start")

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_lines(
    spark: SparkSession, path: str, table: Table, modified_after: datetime | None = None
) -> DataFrame:
    """Read the lines of all files at or under ``path``, or of a Parquet table that already contains them.

    A zero-byte file yields one empty line, so that a load can detect that the file was truncated.

    With ``modified_after``, files last modified before that second are never opened, so the cost of an incremental
    load scales with the new data rather than the directory size. A Parquet table is always read in full.

    By default Spark launches one listing task per subdirectory. If ``LISTING_PARALLELISM_KEY`` is not set on the
    session, it is set to the number of shuffle partitions and is not restored after the call.
    """
    if has_extension(spark, path, "parquet"):
        return with_file_path(
            read_table(spark, path, table), files.get_qualified_path(spark, path)
        )
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, get_shuffle_partitions(spark))
    raw_df = scan_text(
        spark.read,
        (
            _list_recent_file_patterns(spark, path, modified_after)
            if modified_after
            else path
        ),
    )
    positions_df, splits_df = _compute_line_positions(raw_df, path)
    lines_df = _assign_line_numbers(positions_df, splits_df)
    if files.count_input_files(raw_df) == splits_df.select("uri").distinct().count():
        return lines_df
    empty_files_df = shuffle_join(
        _build_file_listing(spark, raw_df.inputFiles(), path),
        splits_df,
        ["file_path"],
        "left_anti",
    )
    return lines_df.unionByName(
        empty_files_df.withColumns({"line_no": lit(1), "line_text": lit("")})
    )


def _list_recent_file_patterns(
    spark: SparkSession, base_path: str, modified_after: datetime
) -> list[str]:
    """Return a glob-escaped path per file modified after ``modified_after``. The size is bounded by Spark's listing.

    A multi-part file is included in full if any part is recent; otherwise its older parts would appear deleted.
    """
    reader = spark.read.options(
        modifiedAfter=f"{modified_after.astimezone(UTC):%Y-%m-%dT%H:%M:%S}",
        timeZone="UTC",
    )
    recent_files_df = _build_file_listing(
        spark, scan_text(reader, base_path).inputFiles(), base_path
    )
    return [
        _GLOB_CHARACTER.sub(r"\\\g<0>", row.file_path)
        for row in recent_files_df.collect()
    ]


def _build_file_listing(
    spark: SparkSession, uris: list[str], base_path: str
) -> DataFrame:
    return (
        create_local_dataframe(spark, zip(uris), "uri string")
        .select(*_file_path_columns(spark, base_path))
        .distinct()
    )


def with_file_path(lines_df: DataFrame, base_path: str) -> DataFrame:
    """Add a ``file_path`` column built from ``base_path`` and ``file_name``."""
    return lines_df.select(
        concat(lit(f"{base_path}/"), "file_name").alias("file_path"), "*"
    )


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Recursively read the lines under ``paths``, tagging each with its source file split."""
    lines_df = (
        reader.schema("line_text string")
        .option("recursiveFileLookup", True)
        .text(paths)
    )
    return lines_df.select(
        "line_text", "_metadata.file_path", "_metadata.file_block_start"
    ).toDF("line_text", *_FILE_SPLIT_KEYS)


def number_lines(raw_df: DataFrame, base_path: str) -> DataFrame:
    """Add the file path, file name and 1-based line number to each line, without shuffling the lines."""
    return _assign_line_numbers(*_compute_line_positions(raw_df, base_path))


def _compute_line_positions(
    raw_df: DataFrame, base_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with a ``position``, and the per-split offset (``shift``) from position to line number.

    A large file is read by multiple tasks, and split boundaries can differ between scans. The files are therefore
    scanned once, and each split's starting line number is computed from the materialized result.
    """
    positions_df = materialize(
        raw_df.withColumn("position", monotonically_increasing_id())
    )
    preceding_splits_window = (
        Window.partitionBy("file_name")
        .orderBy(*_FILE_SPLIT_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding_lines = coalesce(F.sum("n_lines").over(preceding_splits_window), lit(0))
    splits_df = materialize(
        positions_df.groupBy(*_FILE_SPLIT_KEYS)
        .agg(count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select("*", *_file_path_columns(raw_df.sparkSession, base_path))
        .select(
            *_FILE_SPLIT_KEYS,
            "file_path",
            "file_name",
            (n_preceding_lines + 1 - col("first_position")).alias("shift"),
        )
    )
    return positions_df, splits_df


def _assign_line_numbers(positions_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    line_no = (col("position") + col("shift")).alias("line_no")
    return lookup_join(positions_df, splits_df, _FILE_SPLIT_KEYS).select(
        "file_path", "file_name", line_no, "line_text"
    )


def _file_path_columns(spark: SparkSession, base_path: str) -> tuple[Column, Column]:
    """Return columns for the full path of the file at ``uri`` and its path relative to ``base_path``.

    A subdirectory named ``*.csv`` is treated as a single multi-part file.
    """
    root_dir = files.get_qualified_path(spark, base_path).rstrip("/")
    if files.is_file(spark, base_path):
        root_dir = root_dir.rpartition("/")[0]
    scheme_and_host = r"^[^:/]+:(//[^/]*)?"
    decoded_path = url_decode(
        replace(regexp_replace("uri", scheme_and_host, ""), lit("+"), lit("%2B"))
    )
    relative_path = substr(
        decoded_path, length(regexp_replace(lit(root_dir), scheme_and_host, "")) + 2
    )
    file_name = regexp_replace(relative_path, r"(?s)(?<=\.csv)/.*", "")
    return concat(lit(f"{root_dir}/"), file_name).alias("file_path"), file_name.alias(
        "file_name"
    )
