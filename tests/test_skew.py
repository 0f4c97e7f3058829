"""Joins, ranks and quantiles give exact results while distributing a hot key across many tasks."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct, when

from shelfcast.operators.joins import (
    MAX_BROADCAST_BYTES_KEY,
    lookup_join,
    measure_size_bytes,
    salted_join,
)
from shelfcast.operators.ordering import (
    column_medians,
    exact_quantiles,
    medians_from_estimates,
    with_rank,
)
from shelfcast.sources.readers import create_local_dataframe
from tests.builders import collect_column
from tests.expectations import assert_tables_equal


@pytest.fixture
def facts(spark):
    """Skewed fact table: half of the rows are exact duplicates with one hot key, and a quarter have a null key."""
    key = when(col("id") % 2 == 0, "hot").when(
        col("id") % 4 == 1, (col("id") % 500).cast("string")
    )
    return spark.range(0, 8_000, 1, 40).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), ("1", 3), ("5", 4), ("unused", 5), (None, 6)]
    return create_local_dataframe(spark, rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    assert_tables_equal(
        salted_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["salted", "broadcast"])
def test_lookup_join_preserves_columns_with_arbitrary_names(
    configure, facts, lookup, limit
):
    configure(MAX_BROADCAST_BYTES_KEY, limit)
    facts = facts.toDF("key_rows").withColumns(
        {name: lit(name) for name in ("salt", "_salt", "Hot_Key", "a.b")}
    )
    lookup = lookup.toDF("key_rows", "n_pieces").withColumn("c.d", lit("text"))
    assert_tables_equal(
        *(
            joined.toDF(*[name.replace(".", " ") for name in joined.columns])
            for joined in (
                lookup_join(facts, lookup, ["key_rows"], "left"),
                facts.join(lookup, "key_rows", "left"),
            )
        )
    )


def test_large_lookup_join_distributes_duplicates_and_nulls_across_partitions(
    configure, facts, lookup
):
    configure(MAX_BROADCAST_BYTES_KEY, measure_size_bytes(lookup) - 1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    joined = lookup_join(facts, lookup, ["key"], "left")
    partition_sizes = collect_column(
        joined.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 16
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_salted_join_distributes_rows_differing_only_in_struct_fields(
    spark, configure, lookup
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    facts = spark.range(0, 8_000, 1, 1).select(
        lit("hot").alias("key"), struct("id").alias("details")
    )
    partition_sizes = collect_column(
        salted_join(facts, lookup, ["key"]).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_salted_join_without_hot_keys_does_not_reshuffle_partitioned_side(
    spark, capsys
):
    keys = spark.range(1_000).select(col("id").cast("string").alias("key"))
    joined = salted_join(keys, keys.groupBy("key").count(), ["key"])
    joined.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert joined.count() == 1_000


def test_measured_size_includes_long_strings_and_arrays(spark):
    df = create_local_dataframe(
        spark,
        [("x" * 1_000, [0.0] * 500), (None, None)],
        "text string, numbers array<double>",
    )
    assert 5_000 < measure_size_bytes(df) < 5_200


def test_ranks_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(300).withColumn("score", col("id") % 7)
    ranked = with_rank(df, [desc("score"), "id"], "rank").orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 301))
    assert [row.id for row in ranked] == sorted(range(300), key=lambda n: (-(n % 7), n))


def test_quantiles_are_exact_for_group_spanning_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 9)
    groups = {
        "hot": np.random.default_rng(1).normal(size=900).round(2),
        "pair": [1.0, 4.0],
        "one": [7.0],
    }
    rows = [(key, float(value)) for key, group in groups.items() for value in group] + [
        ("one", None),
        ("none", None),
    ]
    levels = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}
    actual = exact_quantiles(
        create_local_dataframe(spark, rows, "key string, x double"),
        ["key"],
        "x",
        levels,
    ).collect()
    assert {row[0]: row[1:] for row in actual} == {
        key: pytest.approx((len(group), *np.quantile(group, list(levels.values()))))
        for key, group in groups.items()
    }


def test_medians_are_exact_despite_inaccurate_estimates(spark):
    df = create_local_dataframe(
        spark, [(n, n, None) for n in (1, 2, 4, 10, None)], "a int, b int, empty double"
    )
    assert column_medians(df, df.columns) == {"a": 3, "b": 3}
    assert medians_from_estimates(df, {"a": (4, 10), "b": (0, 2)}) == {"a": 3, "b": 3}
