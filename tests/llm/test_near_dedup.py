import random
from itertools import combinations, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm import components, near_dedup
from shelfcast.llm.components import connected_components
from shelfcast.llm.groups import numbered
from shelfcast.llm.kernels import shingles
from shelfcast.llm.near_dedup import NearDuplicateSettings, near_duplicate_groups
from shelfcast.operators.joins import MAX_BROADCAST_BYTES_KEY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    random_text,
    add_conflicting_columns,
    split_words,
)

SHINGLE_SIZE = 4
TEXT_STRATEGY = st.lists(st.sampled_from(["a ", "A ", "b\n", "É ", "é ", " "])).map(
    "".join
)


def shingle_set(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + SHINGLE_SIZE])
        for start in range(max(len(words) - SHINGLE_SIZE + 1, bool(words)))
    }


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_corpus():
    stream = random_text("stream", 400).split()
    passage = random_text("passage", 80)
    boundary_words = random_text("exact", 104).split()
    texts = [
        *[" ".join(stream[start : start + 100]) for start in range(0, 300, 8)],
        *[
            apply_random_edits(random_text("popular", 150), n, n % 6)
            for n in range(200)
        ],
        *[f"{passage} {random_text(n, 2 + n % 40)}" for n in range(120)],
        *[random_text(("unique", n), 60) for n in range(30)],
        *[
            " ".join(boundary_words[:103]),
            " ".join(boundary_words[:83]),
            " ".join(boundary_words[::-1]),
            " ".join(boundary_words[:82][::-1]),
        ],
        *["TWO  words", "two", "one two three", "one two three four"],
        apply_random_edits(random_text("very long", 60_000), 1, 500),
    ]
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [
        (doc_id, text, "web") for doc_id, text in zip(ids, texts, strict=True)
    ] + EDGE_CASE_ROWS


def assert_groups_match_all_pairs(spark):
    rows = sorted(make_corpus(), key=lambda row: (row[0] is None, row[0]))
    shingle_sets, labels = [shingle_set(row[1]) for row in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if (
            labels[a] != labels[b]
            and n_common
            and 100 * n_common
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    expected = [
        (row[0], len(shingle_sets[n]), rows[labels[n]][0], labels[n] == n)
        for n, row in enumerate(rows)
    ]
    actual = near_duplicate_groups(
        add_conflicting_columns(make_documents_df(spark, make_corpus())),
        NearDuplicateSettings(SHINGLE_SIZE),
    )
    assert sort_rows(actual.drop("row_key").collect()) == sort_rows(expected)


def test_groups_match_all_pairs_comparison(spark):
    assert_groups_match_all_pairs(spark)


def test_groups_are_correct_with_missing_leader_pairs_and_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure(MAX_BROADCAST_BYTES_KEY, 0)
    original_pairs = near_dedup._pairs_with_leaders
    monkeypatch.setattr(
        near_dedup,
        "_pairs_with_leaders",
        lambda candidates: original_pairs(candidates).filter("b % 3 = 0"),
    )
    monkeypatch.setattr(near_dedup, "_ROWS_PER_BLOCK", 10)
    assert_groups_match_all_pairs(spark)


def test_fingerprint_collisions_do_not_merge_groups(spark, monkeypatch):
    def number_with_colliding_fingerprints(df):
        return numbered(df.withColumn("set_key", lit("collision")))

    monkeypatch.setattr(near_dedup, "numbered", number_with_colliding_fingerprints)
    texts = [
        random_text(0, 30),
        random_text(1, 30),
        random_text(0, 30).upper(),
        random_text(1, 30),
    ]
    actual = near_duplicate_groups(
        make_documents_df(spark, [(n, text, None) for n, text in enumerate(texts)])
    )
    assert sorted(actual.select("doc_id", "component_id").collect()) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_candidate_pairs_scale_linearly_for_templated_pages(spark):
    def count_candidate_pairs(n_pages):
        rng = random.Random(0)
        snippets = [random_text(("snippet", n), 25) for n in range(n_pages // 10)]
        pages = [
            " ".join([random_text("template", 150), *rng.sample(snippets, 3)])
            for _ in range(n_pages)
        ]
        hashes = (
            shingles.hashed_sets(pa.array(pages), SHINGLE_SIZE)
            .field("shingles")
            .to_pylist()
        )
        rows = [
            (n, n, len(page_hashes), page_hashes)
            for n, page_hashes in enumerate(hashes)
        ]
        shingle_sets = make_documents_df(
            spark, rows, "node long, label long, n_shingles long, shingles array<long>"
        )
        probes, members = near_dedup._build_candidate_join_sides(
            near_dedup._select_prefix_shingles(shingle_sets, 80)
        )
        return probes.join(members, list(near_dedup._CANDIDATE_JOIN_KEYS)).count()

    assert 0 < count_candidate_pairs(2000) < 5 * count_candidate_pairs(500)


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=1, max_size=4))
def test_shingle_counts_overlaps_and_parity_bounds_match_python_sets(pairs):
    columns = [pa.array(side, pa.string()) for side in zip(*pairs, strict=True)]
    overlaps = shingles.overlap(*columns, SHINGLE_SIZE).to_pylist()
    sketches = [
        shingles.sketch(column, SHINGLE_SIZE, 2, 3, 0).to_pylist() for column in columns
    ]
    parities = [
        shingles.hashed_sets(column, SHINGLE_SIZE).field("parity").to_pylist()
        for column in columns
    ]
    for n, pair in enumerate(pairs):
        a, b = map(shingle_set, pair)
        assert overlaps[n] == {"n_common": len(a & b), "n_either": len(a | b)}
        assert sketches[0][n]["n_shingles"] == len(a) and (
            sketches[0][n] == sketches[1][n]
        ) == (a == b)
        hamming_distances = [
            ((x ^ y) % 2**64).bit_count()
            for x, y in zip(parities[0][n], parities[1][n], strict=True)
        ]
        assert sum(hamming_distances) <= len(a ^ b)


def test_pairs_at_similarity_threshold_share_lsh_key_with_high_probability():
    texts = [random_text(n, 103).split() for n in range(2000)]
    full, truncated = (
        shingles.sketch(
            pa.array([" ".join(t[:n]) for t in texts]), SHINGLE_SIZE, 12, 3, 0
        )
        for n in (103, 83)
    )
    pairs = zip(full.to_pylist(), truncated.to_pylist(), strict=True)
    assert (
        sum(
            all(set(a[side]) & set(b[side]) for side in ("left", "right"))
            for a, b in pairs
        )
        >= 1995
    )


def test_connected_components_handles_edges_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 10)
    edges = [
        *pairwise(range(100)),
        *[(999, leaf) for leaf in range(200, 300)],
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    random.Random(0).shuffle(edges)
    labels = dict(
        connected_components(
            make_documents_df(spark, edges, "a long, b long")
        ).collect()
    )
    groups = {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
    assert groups == set(
        map(frozenset, (range(100), [999, *range(200, 300)], (500, 501)))
    )
