from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from shelfcast.llm.groups import null_safe_key
from shelfcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    add_conflicting_columns,
)

DOC_COUNTS_BY_SOURCE = {"web": 601, "news": 200, "books": 42, None: 80}
SOURCES = [
    source for source, size in DOC_COUNTS_BY_SOURCE.items() for _ in range(size)
] + [f"own {n}" for n in range(160)]
ROWS = [(n, f"text {n}", source) for n, source in enumerate(SOURCES)]


@pytest.fixture(scope="module")
def sharded(spark):
    return assign_shards(make_documents_df(spark, ROWS), 4)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_are_stratified_by_source(sharded):
    rows = sharded.collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    counts = Counter((row.shard, row.source) for row in rows)
    for shard in range(4):
        assert all(
            abs(counts[shard, source] - size / 4) <= 2 + size / 100
            for source, size in DOC_COUNTS_BY_SOURCE.items()
        )
    web_doc_ids = [
        row.doc_id
        for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        if row.source == "web"
    ]
    assert web_doc_ids != sorted(web_doc_ids)


def test_shard_assignments_match_python_reference(sharded):
    hashes = {
        "draw": xxhash64(lit(0), "doc_id"),
        "phase": xxhash64(lit(0), null_safe_key(col("source"))),
    }
    ranks = Counter()
    sizes = Counter(SOURCES)
    assignments = []
    for row in sorted(sharded.withColumns(hashes).collect(), key=lambda row: row.draw):
        assignments.append(
            (
                (ranks[row.source] + row.phase % 2**30 / 2**30) / sizes[row.source],
                row.shard,
                row.slot,
            )
        )
        ranks[row.source] += 1
    shards = [4 * position // len(ROWS) for position in range(len(ROWS))]
    expected = [
        (shard, position - shards.index(shard)) for position, shard in enumerate(shards)
    ]
    assert [assignment[1:] for assignment in sorted(assignments)] == expected


def test_sharding_depends_only_on_rows_and_seed(spark, configure, sharded):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    resharded_df = assign_shards(make_documents_df(spark, ROWS[::-1]), 4)
    assert sort_rows(resharded_df.collect()) == sort_rows(sharded.collect())
    assert sort_rows(
        assign_shards(make_documents_df(spark, ROWS), 4, seed=1).collect()
    ) != sort_rows(sharded.collect())


def test_written_shards_are_sorted_by_slot(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    tables = [
        pq.read_table(path)
        for path in sorted(tmp_path.glob("shards/shard=2/*.parquet"))
    ]
    assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
        range(271)
    )


def test_edge_case_rows_are_assigned_slots(spark):
    rows = assign_shards(
        add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), 20
    ).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(EDGE_CASE_ROWS)
    assert {row.row_key for row in rows} == {"extra"}
    assert_shards_balanced_and_contiguous(rows, 20)


def test_empty_corpus_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []
