from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from shelfcast.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    add_conflicting_columns,
    split_words,
)

DOC_COUNTS_BY_SOURCE = {"a": 6, "b": 22, "c": 300, None: 60, "unlisted": 5}
WEIGHTS = {"a": 5.0, "b": 2.0, "c": 1.0, None: 2.0, "absent": 9.0}
SOURCES = [
    source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [(n, random_text(n, 5 + n % 16), source) for n, source in enumerate(SOURCES)]


def reference_targets(sizes, weights, budget):
    """Allocate the budget by weight, iteratively capping sources at 3x their size and redistributing the excess."""
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if source in weights
    }
    while uncapped:
        remaining_budget = budget - sum(
            target for source, target in targets.items() if source not in uncapped
        )
        targets |= {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def compute_source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.mark.parametrize("budget", [None, 10**9])
def test_mixture_matches_reference_weighted_fair_queue(
    spark, configure, forbid_python_tasks, budget
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_documents_df(spark, ROWS)
    sizes = compute_source_sizes(ROWS)
    schedule = mixing.schedule_mixture(
        docs,
        make_documents_df(spark, WEIGHTS.items(), "source string, weight double"),
        budget,
    )
    budget = budget or sizes.total()
    targets = reference_targets(sizes, WEIGHTS, budget)

    sort_keys = dict(docs.select("doc_id", xxhash64(lit(0), "doc_id")).collect())
    cumulative_words, queue = Counter(), []
    for row in (
        sorted(
            (row for row in ROWS if targets[row[2]]), key=lambda row: sort_keys[row[0]]
        )
        * 3
    ):
        cumulative_words[row[2]] += len(split_words(row[1]))
        queue.append(
            (cumulative_words[row[2]] / targets[row[2]], sort_keys[row[0]], row)
        )
    expected, n_words = [], 0
    for *_, row in sorted(queue):
        n_words += len(split_words(row[1]))
        if n_words <= budget:
            expected.append(row)
    assert (
        list(map(tuple, mixing.build_mixed_documents(docs, schedule).collect()))
        == expected
    )

    selected_words = Counter()
    for row in mixing.count_selected_words(schedule).collect():
        source = SOURCES[row.id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.size * expected.count(ROWS[row.id]) <= 3 * row.size
        selected_words[source] += row.taken
    assert all(
        abs(selected_words[source] - target) <= 20 for source, target in targets.items()
    )


def test_handles_edge_case_rows_and_sources(spark):
    rows = [*EDGE_CASE_ROWS, (1, None, "no words")]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    weights = mixing.cyclic_weights(docs, (5, 2, 1))
    expected_weights = {
        "news": 5,
        "no words": 2,
        "web": 1,
        "\uffff": 5,
        "\U0001f600": 2,
        None: 1,
    }
    assert dict(weights.collect()) == expected_weights

    sizes = compute_source_sizes(rows)
    targets = reference_targets(sizes, expected_weights, sizes.total())
    schedule = mixing.schedule_mixture(docs, weights)
    actual = [
        (row.id, row.size, round(row.target))
        for row in mixing.count_selected_words(schedule).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(split_words(text)), round(targets[source]))
        for doc_id, text, source in rows
    )
    assert mixing.build_mixed_documents(docs, schedule).columns == docs.columns


def test_empty_corpus_returns_empty_mixture(spark):
    docs = make_documents_df(spark, [])
    assert (
        mixing.count_selected_words(
            mixing.schedule_mixture(docs, mixing.cyclic_weights(docs, [1]))
        ).collect()
        == []
    )
