"""A table store with atomic multi-table commits, backed by an output directory.

Overwriting Parquet in place loses data if a job fails midway, and cannot keep two tables consistent.
Instead, every write goes to a new directory, and a small commit file, written last, lists the current
directories::

    <root>/train/<write id>/part-*.parquet
    <root>/_commits/00000007.json

A failed job therefore leaves the previous tables readable, and nothing is ever deleted. A store supports
a single writer at a time and any number of concurrent readers.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.scratch import create_scratch_dir, scratch_scope
from shelfcast.sources.tables import Table

UNPARTITIONED = ""
_PARTITION_COLUMN = "part"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANAGED_DIR_PATTERN = re.compile(f"[0-9a-f]{{32}}|{_PARTITION_COLUMN}=.+")


class MissingOutputError(LookupError):
    """Raised when a required table or model has not been written by an upstream job."""


class Snapshot:
    """A view of a store as of one commit.

    A table consists of named partitions, such as months or model types, each in its own directory.
    ``progress`` holds the state that jobs need to resume, such as the last processed batch ID.
    """

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.tables: dict[str, dict] = state.get("tables", {})
        self.models: dict[str, str] = state.get("models", {})
        self.progress: dict[str, Any] = state.get("progress", {})

    def has(self, table: Table | str) -> bool:
        return _get_table_name(table) in self.tables

    def folders(self, table: Table | str) -> dict[str, str]:
        """Return the current Parquet directory for each partition of a table."""
        if not self.has(table):
            raise MissingOutputError(
                f"{self.root} has no table {_get_table_name(table)!r} yet"
            )
        partition_paths = self.tables[_get_table_name(table)]["parts"].copy()
        return {
            partition: f"{self.root}/{path}"
            for partition, path in partition_paths.items()
        }

    def read(
        self, table: Table | str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions, using the declared schema or, given a name, the stored schema."""
        partition_dirs = self.folders(table)
        selected = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        if isinstance(table, Table):
            schema = table.schema
        else:
            schema = StructType.fromJson(self.tables[table]["schema"])
        if not selected:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *sorted(partition_dirs[partition] for partition in selected)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read an incrementally loaded table, returning an empty DataFrame before its first load."""
        return (
            self.read(table)
            if self.has(table)
            else create_local_dataframe(self.spark, [], table.schema)
        )

    def model_path(self, name: str) -> str:
        """Return the path of a saved MLlib model."""
        if name not in self.models:
            raise MissingOutputError(f"{self.root} has no model {name!r} yet")
        return f"{self.root}/{self.models[name]}"


class Transaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes; other readers see them only after the commit."""

    def replace(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and return the written rows."""
        self.tables.pop(_get_table_name(table), None)
        return self.replace_part(table, UNPARTITIONED, df)

    def replace_part(
        self, table: Table | str, partition: str, df: DataFrame
    ) -> DataFrame:
        """Add or overwrite one partition of a table and return the written rows."""
        table = table if isinstance(table, Table) else Table(table, df.schema)
        path = _generate_data_path(table.name)
        _cast_to_schema(df, table).write.parquet(f"{self.root}/{path}")
        self._parts(table)[partition] = path
        return self.read(table, [partition])

    def replace_parts(
        self,
        table: Table,
        df: DataFrame,
        partition_col: Column,
        order: Sequence[str] = (),
    ) -> set[str]:
        """Add or overwrite the partitions present in ``df`` and return their names. Files are sorted by ``order``."""
        partitioned_df = _cast_to_schema(df, table).withColumn(
            _PARTITION_COLUMN, partition_col
        )
        written_paths = self._write_parts(
            table.name, partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *order)
        )
        self._parts(table).update(written_paths)
        return set(written_paths)

    def drop_parts(self, table: Table, partitions: Iterable[str] | None = None) -> None:
        """Drop the given partitions (all by default) from the table metadata without deleting their files."""
        for partition in list(self._parts(table) if partitions is None else partitions):
            self._parts(table).pop(partition, None)

    def route(
        self,
        df: DataFrame,
        table_name_col: Column,
        tables: Sequence[Table],
        partition_col: Column,
    ) -> None:
        """Add new partitions to several tables in a single pass; ``table_name_col`` gives each row's target table."""
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, concat_ws(".", table_name_col, partition_col)
        )
        partitions_by_table = {table.name: self._parts(table) for table in tables}
        for qualified_name, path in self._write_parts(
            "-".join(partitions_by_table), partitioned_df
        ).items():
            table_name, _, partition = qualified_name.partition(".")
            partitions_by_table[table_name][partition] = path

    def create(self, table: Table) -> None:
        """Create an empty table if it does not already exist."""
        self._parts(table)

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save an MLlib model, replacing any existing model with the same name, and return its path."""
        path = _generate_data_path(name)
        model.write().save(f"{self.root}/{path}")
        self.models[name] = path
        return self.model_path(name)

    def _parts(self, table: Table) -> dict[str, str]:
        return self.tables.setdefault(
            table.name, {"schema": table.schema.jsonValue(), "parts": {}}
        )["parts"]

    def _write_parts(self, name: str, df: DataFrame) -> dict[str, str]:
        path = _generate_data_path(name)
        prefix = f"{_PARTITION_COLUMN}="
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{path}")
        entries = files.list_names(self.spark, f"{self.root}/{path}")
        partition_paths = {
            entry.removeprefix(prefix): f"{path}/{entry}"
            for entry in entries
            if entry.startswith(prefix)
        }
        return {
            (
                "" if partition == _HIVE_DEFAULT_PARTITION else unquote(partition)
            ): directory
            for partition, directory in partition_paths.items()
        }


class Store:
    """The tables and models under one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        commits = [
            name
            for name in files.list_names(spark, f"{self.root}/_commits")
            if name.endswith(".json")
        ]
        self._commit_no = int(commits[-1].removesuffix(".json")) if commits else 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create a store in the cluster's shared checkpoint directory, scoped to the application's lifetime."""
        return cls(spark, create_scratch_dir(spark))

    def current(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._latest_state())

    def read(
        self, table: Table | str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        return self.current().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all writes made inside the block, or none if the block raises.

        Intermediate results materialized inside the block are cleaned up on exit.
        """
        txn = Transaction(self.spark, self.root, self._latest_state())
        commit_file = self._commit_file(self._commit_no + 1)
        with scratch_scope():
            yield txn
        state = {"tables": txn.tables, "models": txn.models, "progress": txn.progress}
        files.create_text(self.spark, commit_file, json.dumps(state))

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the latest commit. They are safe to delete while no job is running."""
        snapshot = self.current()
        referenced_dirs = {
            directory
            for name in snapshot.tables
            for directory in snapshot.folders(name).values()
        }
        referenced_dirs |= set(map(snapshot.model_path, snapshot.models))

        def find_unreferenced_dirs(directory: str) -> Iterator[str]:
            for name in files.list_names(self.spark, directory):
                path = f"{directory}/{name}"
                if any(
                    referenced.startswith(f"{path}/") for referenced in referenced_dirs
                ):
                    yield from find_unreferenced_dirs(path)
                elif path not in referenced_dirs and _MANAGED_DIR_PATTERN.fullmatch(
                    name
                ):
                    yield path

        return list(find_unreferenced_dirs(self.root))

    def _commit_file(self, commit_no: int) -> str:
        return f"{self.root}/_commits/{commit_no:08d}.json"

    def _latest_state(self) -> dict[str, Any]:
        while files.exists(self.spark, self._commit_file(self._commit_no + 1)):
            self._commit_no += 1
        if self._commit_no == 0:
            return {}
        return json.loads(
            files.read_text(self.spark, self._commit_file(self._commit_no))
        )


def _get_table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table


def _generate_data_path(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex}"


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*[col(field.name).cast(field.dataType) for field in table.schema])
