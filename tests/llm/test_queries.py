"""Test the built-in queries on the sample corpus against Python reference results and after executor loss."""

import hashlib
import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries
from tests.llm.corpus import ascii_lower, sort_rows, split_words
from tests.test_executor_loss import simulate_executor_loss

SHUFFLE_QUERIES = (
    queries.fair_queue_mixture,
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.stratified_shards,
)
OTHER_QUERIES = (queries.bpe_round_trip, queries.url_verdicts, queries.toxicity_scores)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def tables(sample_shop):
    return {
        name: pq.read_table(f"{sample_shop}/{name}.parquet")
        for name in ("documents", "labels", "pages")
    }


@pytest.fixture(scope="module")
def docs(tables):
    return {row["doc_id"]: row for row in tables["documents"].to_pylist()}


@pytest.fixture(scope="module")
def outcomes(spark, tables, tmp_path_factory):
    """Map each query to its DataFrame and collected rows. Held-out toxicity labels are flipped to detect leakage."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = tables["labels"].to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    for name, table in (
        tables | {"labels": tables["labels"].from_pylist(flipped_labels)}
    ).items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")

    def run_query(query):
        result_df = query(spark, str(corpus_dir))
        return query, (result_df, result_df.collect())

    with ThreadPoolExecutor(7) as pool:
        return dict(pool.map(run_query, SHUFFLE_QUERIES + OTHER_QUERIES))


def test_bpe_digests_match_tokenizers_library(outcomes, docs):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    for doc_id, doc in docs.items():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digest_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert sorted(outcomes[queries.bpe_round_trip][1]) == sorted(expected)


def test_shards_list_every_document_with_its_size_and_checksum(outcomes, docs):
    _, rows = outcomes[queries.stratified_shards]
    encoded = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(8) for n in range(len(docs) // 8)
    ]


def test_source_mixture_matches_capped_targets(outcomes, docs):
    _, rows = outcomes[queries.fair_queue_mixture]
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert (
            row.size == len(split_words(docs[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        sizes[docs[row.doc_id]["source"]] += row.size
        sampled_sizes[docs[row.doc_id]["source"]] += row.taken

    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    budget = sizes.total()
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            3 * sizes[source], budget * weights[source] / sum(weights.values())
        )
        budget -= targets[source]
        del weights[source]
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - row.target) <= 2 * max(
            other.size for other in rows
        )


def test_every_page_has_host_path_and_verdict(outcomes, tables):
    _, rows = outcomes[queries.url_verdicts]
    url_parts = {
        page["page_id"]: re.search("://([^/?#]*)([^?#]*)", page["url"])
        for page in tables["pages"].to_pylist()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (page_id, ascii_lower(url[1]), url[2]) for page_id, url in url_parts.items()
    )
    reputation_verdicts = {True: "block", False: "allow"}
    assert all(
        row.verdict
        == queries.URL_RULES.get(
            row.rule, reputation_verdicts[row.bad_rate_bound > 0.5]
        )
        for row in rows
    )


def test_held_out_toxicity_labels_do_not_leak_into_training(outcomes, tables, docs):
    _, rows = outcomes[queries.toxicity_scores]
    assert sorted(row[:2] for row in rows) == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(docs)
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    true_labels = {row["doc_id"]: row["toxic"] for row in tables["labels"].to_pylist()}
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) > 0.75 * len(is_correct)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_executor_loss(spark, outcomes, query):
    result_df, rows = outcomes[query]
    simulate_executor_loss(spark)
    assert sort_rows(result_df.collect()) == sort_rows(rows)
