"""Read CSV and Parquet inputs and enforce their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    get,
    lit,
    nanvl,
    raise_error,
    transform,
    try_to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.functions.csv_fields import (
    MISSING_VALUES,
    UNCLOSED_QUOTE_PATTERN,
    column_named,
    null_if_missing,
)
from shelfcast.sources import files
from shelfcast.sources.tables import Table

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def has_extension(spark: SparkSession, path: str, extension: str) -> bool:
    """Check whether ``path`` or its first data file has the given extension, allowing for a compression suffix."""
    if path.rstrip("/").lower().endswith(f".{extension}"):
        return True
    return (
        extension
        in (files.find_first_data_file(spark, path) or "").lower().split(".")[1:]
    )


def read_raw(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read all columns of a CSV or Parquet input. CSV columns are strings, named from the header row.

    ``multiline`` indicates whether quoted fields contain line breaks; if None, it is detected by scanning the input.
    A multiline file is not splittable and is read by a single task, so a large table should be supplied as many files.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}")
    if not has_extension(spark, path, "csv"):
        return spark.read.parquet(path)
    multiline = (
        may_hold_quoted_line_breaks(spark, path) if multiline is None else multiline
    )
    csv_df = spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, multiLine=multiline
    ).csv(path)
    return csv_df.select(
        *[null_if_missing(column_named(name)).alias(name) for name in csv_df.columns]
    )


def may_hold_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check whether any line of the CSV files at ``path`` ends inside a quoted field."""
    line = col("value")
    return (
        not spark.read.text(path)
        .where(line.contains('"') & line.rlike(UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV or Parquet input and conform it to the schema of ``table``."""
    return conform_to_schema(read_raw(spark, path), table)


def conform_to_schema(
    df: DataFrame, table: Table, date_format: str | None = None
) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    A missing column or incompatible type raises :class:`SchemaError` immediately. Unparseable strings fail at
    execution time; use the ingest jobs to quarantine such rows instead. Dates are parsed as ISO unless
    ``date_format`` gives a Spark pattern such as ``M/d/yyyy``. Integer columns accept values such as ``1.0``.
    """
    source_types = {column.name: column.dataType for column in df.schema}
    columns = []
    for target_field in table.schema:
        name = (
            target_field.name
            if target_field.name in source_types
            else table.headers.get(target_field.name)
        )
        if name not in source_types:
            raise SchemaError(
                f"{table.name} has no column {target_field.name!r}; it has {df.columns}"
            )
        if not _is_convertible(source_types[name], target_field.dataType):
            raise SchemaError(
                f"{table.name}.{name} is {source_types[name].simpleString()}, "
                f"but must be {target_field.dataType.simpleString()}"
            )
        value = _parse_column(
            col(name),
            source_types[name],
            target_field.dataType,
            f"{table.name}.{name}",
            date_format,
        )
        columns.append(value.alias(target_field.name))
    return df.select(*columns)


def _is_convertible(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(target_type, ArrayType):
        return source_type.simpleString() == target_type.simpleString()
    if isinstance(source_type, (StringType, NullType)):
        return True
    if isinstance(target_type, _TIME_TYPES):
        return isinstance(source_type, _TIME_TYPES)
    if isinstance(target_type, DoubleType):
        return isinstance(source_type, NumericType)
    if isinstance(target_type, IntegralType):
        return isinstance(source_type, (NumericType, BooleanType))
    return isinstance(source_type, (IntegralType, BooleanType))


def _parse_column(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    label: str,
    date_format: str | None,
) -> Column:
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = value.cast("string")
        source_type = StringType()
    if isinstance(source_type, (DoubleType, FloatType)):
        return nanvl(value.cast(target_type), lit(None))
    if source_type == target_type or not isinstance(source_type, StringType):
        return value.cast(target_type)

    parsed, expected = value.try_cast(target_type), target_type.simpleString()
    if isinstance(target_type, DateType) and date_format:
        parsed, expected = (
            try_to_date(value, date_format),
            f"date in the format {date_format}",
        )

    def parse_fallback(text: Column) -> Column:
        parse_error = raise_error(
            concat(lit(f"{label} is not a {expected}: "), text)
        ).cast(target_type)
        if not isinstance(target_type, IntegralType):
            return parse_error
        as_double = text.try_cast("double")
        return coalesce(
            when(as_double % 1 == 0, as_double.try_cast(target_type)), parse_error
        )

    # Whole-stage codegen would put all casts of a wide table in one method, too large for the JVM to JIT-compile.
    # Wrapping the rarely used fallback in a lambda makes Spark generate a small method per column instead.
    fallback = get(transform(array(value), parse_fallback), 0)
    return when(~value.isin(*MISSING_VALUES), coalesce(parsed, fallback))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as model weights, that can be read without a task."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Inputs:
    """Locates and reads a job's input tables.

    A table is read from its entry in ``locations``, falling back to ``<name>.parquet``, ``<name>.csv`` or
    ``<name>`` under ``folder``. See :func:`conform_to_schema` for ``date_format``
    and :func:`read_raw` for ``multiline``.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    date_format: str | None = None
    multiline: bool | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def find(self, table: Table) -> str | None:
        """Return the path of ``table``, or None if it cannot be resolved."""
        if table.name in self.locations or self.folder is None:
            return self.locations.get(table.name)
        candidates = (
            f"{self.folder}/{table.name}{suffix}" for suffix in (".parquet", ".csv", "")
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def has(self, table: Table) -> bool:
        return self.find(table) is not None

    def location(self, table: Table) -> str:
        path = self.find(table)
        if path is None:
            reason = f"is not in {self.folder}" if self.folder else "has no location"
            raise FileNotFoundError(f"The input {table.name} {reason}")
        return path

    def as_stored(self, table: Table) -> DataFrame:
        """Return the raw input with all columns. Its files are listed only once, so every step sees the same rows."""
        if table.name not in self._opened:
            self._opened[table.name] = read_raw(
                self.spark, self.location(table), self.multiline
            )
        return self._opened[table.name]

    def read(self, table: Table) -> DataFrame:
        return conform_to_schema(self.as_stored(table), table, self.date_format)

    def fingerprint(self, table: Table) -> tuple | None:
        """Return a value that changes when the input's files or read options do. Only file metadata is read."""
        if not self.has(table):
            return None
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.location(table))
        )
        checksum = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        return self.date_format, self.multiline, checksum
