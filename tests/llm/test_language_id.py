import math
from collections import Counter

import pytest

from shelfcast.llm.language_id import fit_language_identifier, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"north": "aeiklmnstuuä", "south": "aaeioulrnsdñ", "east": "аеиокнстр"}
TRAINING_ROWS = [
    (n, random_text((lang, n), 30, ALPHABETS[lang]), lang)
    for lang in ALPHABETS
    for n in range(4 * len(lang))
]


def extract_ngrams(text):
    padded = f" {text.lower()} " if text else ""
    return [
        padded[start : start + order]
        for order in (1, 2, 3)
        for start in range(len(padded) - order + 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = (0, random_text(0, 500, ALPHABETS["east"]), None)
    return fit_language_identifier(
        add_conflicting_columns(
            make_documents_df(spark, [*TRAINING_ROWS, unlabelled], LABELLED_SCHEMA)
        ),
        bits=20,
    )


def test_classifies_held_out_texts_correctly(spark, model):
    rows = [
        (n, random_text(("new", n), 8, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    predictions = identify_languages(
        make_documents_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def test_posteriors_match_naive_bayes_without_hashing(spark, model):
    counts = {
        lang: Counter(
            g
            for _, text, label in TRAINING_ROWS
            if label == lang
            for g in extract_ngrams(text)
        )
        for lang in ALPHABETS
    }
    docs = make_documents_df(
        spark, [(1, "an", None), (2, "Is", None), (3, "le sa", None)], LABELLED_SCHEMA
    ).coalesce(1)
    for row in identify_languages(docs, model).collect():
        joint = {
            lang: len(lang)
            * math.prod(
                (ngram_counts[g] + 0.1) / (ngram_counts.total() + 0.1 * 2**20)
                for g in extract_ngrams(row.text)
            )
            for lang, ngram_counts in counts.items()
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-3
        )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    mostly_east = (
        random_text(1, 2_000, ALPHABETS["north"])
        + " "
        + random_text(2, 50_000, ALPHABETS["east"])
    )
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 🙂", None), (2, mostly_east, None)]
    predictions = identify_languages(
        add_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows) and [
        row.lang_pred for row in predictions if row.doc_id == 2
    ] == ["east"]
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, None, "b"), (2, "", "a")], ("a", 0.5))]
)
def test_handles_training_data_without_text(spark, rows, expected):
    untrained = fit_language_identifier(make_documents_df(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(
            make_documents_df(spark, [(1, "text", None)]), untrained
        ).first()[-2:]
        == expected
    )
    assert identify_languages(make_documents_df(spark, []), untrained).collect() == []


def test_raises_when_matrix_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer than 23 bits"):
        fit_language_identifier(
            make_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), bits=23
        )
