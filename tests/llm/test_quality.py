import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.kernels.statistics import text_statistics
from shelfcast.llm.quality import apply_quality_rules, clean_documents
from shelfcast.operators.joins import MAX_BROADCAST_BYTES_KEY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    random_text,
    add_conflicting_columns,
    split_words,
)

BOILERPLATE = random_text("notice", 45)
ROWS = [
    *[
        (
            n,
            f"Page {n * 7} of  99\n{random_text(n, 60)}\n\n{BOILERPLATE.upper() if n % 2 else BOILERPLATE}",
            "shop",
        )
        for n in range(6)
    ],
    (10, f"{BOILERPLATE}\n{random_text(10, 10)}", "shop"),
    (11, f"{BOILERPLATE}\n{random_text(11, 10)}", "elsewhere"),
    *[(n, random_text("copied", 80), "shop") for n in range(20, 30)],
    *[(n, f"{random_text(n, 50)}\nMenu", None) for n in range(30, 35)],
    *[(n, f"{random_text(n, 50)}\nMenu", "four only") for n in range(40, 44)],
    (50, "buy it now " * 30, "shop"),
    *EDGE_CASE_ROWS,
]


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a ", "A ", "b\n", "\n", "é#\t", "\r", "\xa0"])
        ).map("".join)
    )
)
def test_text_statistics_match_reference(texts):
    assert text_statistics(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain_statistics, texts)
    )


@pytest.fixture(scope="module")
def judged(spark):
    return apply_quality_rules(
        add_conflicting_columns(make_documents_df(spark, ROWS))
    ).collect()


def test_removes_boilerplate_lines_repeated_within_host(judged):
    by_id = {row.doc_id: row for row in judged}
    assert all(
        (by_id[n].clean_text, by_id[n].removed_lines)
        == (f"{random_text(n, 60)}\n", [0, 3])
        for n in range(6)
    )
    assert by_id[30].clean_text == random_text(30, 50)
    assert {row.doc_id for row in judged if row.clean_text != (row.text or "")} == {
        *range(6),
        10,
        *range(30, 35),
    }


def test_removed_lines_match_reference(judged):
    def normalize_lines(text):
        return [
            " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))
            for line in (text or "").split("\n")
        ]

    texts_by_host = {
        host: {text or "" for _, text, source in ROWS if source == host}
        for _, _, host in ROWS
    }
    doc_freq = Counter(
        (host, line)
        for host, texts in texts_by_host.items()
        for text in texts
        for line in set(normalize_lines(text))
    )
    for row in judged:
        lines, threshold = normalize_lines(row.text), max(
            4, 0.01 * len(texts_by_host[row.source])
        )
        removed = [
            n
            for n, line in enumerate(lines)
            if line and doc_freq[row.source, line] > threshold
        ]
        removed_share = sum(len(lines[n]) for n in removed) / max(
            sum(map(len, lines)), 1
        )
        assert (row.removed_lines, row.removed_share) == (
            removed,
            pytest.approx(removed_share),
        )
        assert row.kept == (not row.base_failed and removed_share <= 0.5)


def test_rejects_short_repetitive_and_mostly_boilerplate_documents(judged):
    assert [row.doc_id for row in judged if not row.kept and not row.base_failed] == [
        10
    ]
    failed_ids = {row.doc_id for row in judged if row.base_failed}
    assert failed_ids == {50, 9001, 9002, 9003, None, 9005, 9007, -(2**63)}
    assert not any(row.kept and row.base_failed for row in judged)


def test_adds_statistics_to_every_row_and_preserves_input_columns(judged):
    assert sort_rows(row[:3] for row in judged) == sort_rows(ROWS)
    assert all(
        plain_statistics(row.text).items() <= row.asDict().items()
        and row.line == "extra"
        for row in judged
    )


def test_clean_documents_applies_quality_rules_with_broadcast_disabled(
    spark, configure, judged
):
    configure(MAX_BROADCAST_BYTES_KEY, 0)
    docs = add_conflicting_columns(make_documents_df(spark, ROWS))
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    expected = [(row.doc_id, row.clean_text, "extra") for row in judged if row.kept]
    assert sort_rows(cleaned.select("doc_id", "text", "KEPT").collect()) == sort_rows(
        expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
