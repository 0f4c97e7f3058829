import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from shelfcast.llm import exact_dedup
from shelfcast.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    add_conflicting_columns,
)

COMMON_PREFIX = random_text("opening", 30)
ROWS = [
    *[
        (n, "the same" + " \n\t"[: 1 + n % 3] + "text", "web")
        for n in range(500, 100, -1)
    ],
    *[(1000 + n, f"{COMMON_PREFIX} {n % 150}", "news") for n in range(300)],
    *[(7, "one row many times", "web")] * 200,
    (None, "the same text", "web"),
    (1, " the same text", "web"),
    (2, "The same text", "web"),
    (3, "the same\u00a0text", "web"),
    *EDGE_CASE_ROWS,
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups


def assert_groups_match_reference(spark):
    expected = [
        (
            row[0],
            rows[0][0],
            len(rows),
            position == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in reference_duplicate_groups(ROWS).items()
        for position, row in enumerate(rows)
    ]
    actual = exact_duplicate_groups(
        add_conflicting_columns(make_documents_df(spark, ROWS))
    ).drop("row_key")
    assert sort_rows(actual.collect()) == sort_rows(expected)


@pytest.mark.parametrize("n_ranges", [1, 13])
def test_groups_are_independent_of_range_partition_boundaries(
    spark, configure, forbid_python_tasks, n_ranges
):
    configure("spark.sql.shuffle.partitions", n_ranges)
    assert_groups_match_reference(spark)


def test_hash_collisions_do_not_affect_groups(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: original_xxhash64(*cols) % 2)
    assert_groups_match_reference(spark)


def test_large_duplicate_group_is_split_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 8)
    materialized = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    exact_duplicate_groups(
        spark.range(4000).selectExpr("id AS doc_id", "'all alike' AS text")
    )
    assert (
        max(n for _, n in materialized[0].groupBy("range_no").count().collect()) < 1000
    )


def test_drop_exact_duplicates_keeps_first_row_of_each_group_unchanged(spark):
    docs = add_conflicting_columns(make_documents_df(spark, ROWS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sort_rows(row[:3] for row in deduped.collect()) == sort_rows(
        g[0] for g in reference_duplicate_groups(ROWS).values()
    )


def test_empty_corpus_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).collect() == []
