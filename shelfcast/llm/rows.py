"""Helpers for joining operator results back to documents.

Operators sort, group and join narrow rows instead of full documents, so these steps shuffle each text at
most once. The join key is ``row_key``, a fingerprint of the document's column values.
Unlike a document ID, it is never null and is shared only by identical rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, xxhash64
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructType,
    UserDefinedType,
    VariantType,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.operators.joins import lookup_join, salted_join, make_unique_column_name

ROW_KEY = "row_key"

_HASHED_AS_JSON = (ArrayType, MapType, StructType, VariantType, UserDefinedType)


def row_key(docs: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a 128-bit fingerprint of ``columns`` (all columns by default)."""
    values = []
    for field in (
        docs if columns is None else docs.select(*map(column_named, columns))
    ).schema:
        value = column_named(field.name)
        values += [
            value.isNull(),
            (
                to_json(struct(value))
                if isinstance(field.dataType, _HASHED_AS_JSON)
                else value
            ),
        ]
    return concat_ws(
        "-", *[F.hex(xxhash64(lit(seed), *values)) for seed in range(2)]
    ).alias(ROW_KEY)


def with_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    struct_col = make_unique_column_name("results", docs)
    return _unpack_struct(docs.withColumn(struct_col, struct_expr), struct_col)


def join_annotations(docs: DataFrame, annotations: DataFrame, key: Column) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per key, onto the documents."""
    key_col = make_unique_column_name(ROW_KEY, docs)
    struct_col = make_unique_column_name("results", docs)
    joined = salted_join(
        docs.withColumn(key_col, key),
        _pack_struct(annotations, key_col, struct_col),
        [key_col],
        "left",
    )
    return _unpack_struct(joined.drop(key_col), struct_col)


def join_selected_docs(docs: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each row of ``selections`` to its document by row key. A document may be selected any number of times.

    ``selections`` is counted before the join, so it is evaluated twice; materialize it if that is expensive.
    """
    key_col = make_unique_column_name(ROW_KEY, docs)
    struct_col = make_unique_column_name("results", docs)
    deduped = docs.withColumn(key_col, row_key(docs)).dropDuplicates([key_col])
    return _unpack_struct(
        salted_join(
            _pack_struct(selections, key_col, struct_col), deduped, [key_col]
        ).drop(key_col),
        struct_col,
    )


def look_up(
    docs: DataFrame, key_expr: Column, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` with a skew-tolerant left join on ``key_expr == lookup_df[key]``."""
    key_col = make_unique_column_name(key, docs)
    keyed_docs = docs.withColumn(key_col, key_expr).drop(*lookup_df.drop(key).columns)
    return lookup_join(
        keyed_docs, lookup_df.withColumnRenamed(key, key_col), [key_col], "left"
    ).drop(key_col)


def _pack_struct(df: DataFrame, key_col: str, struct_col: str) -> DataFrame:
    return df.select(
        col(ROW_KEY).alias(key_col), struct(*df.drop(ROW_KEY).columns).alias(struct_col)
    )


def _unpack_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
