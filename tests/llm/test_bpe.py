import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import bpe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, add_conflicting_columns

FRAGMENTS = [
    *" \n\t\r'stmdrevlS1!a\x85\xa0\x1cé漢²🙂",
    "'ll",
    "<|endoftext|>",
    "<|",
    "aaa",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_tokenizer(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def assert_token_ids_match(tokenizer, reference_tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        max_size=8,
    )
)
def test_encode_matches_reference_tokenizer(tokenizer, library, texts):
    assert_token_ids_match(tokenizer, library, texts)


def test_encodes_long_words_and_repeated_characters(tokenizer, library):
    long_word = "".join(random.Random(0).choices("etaoinshrdlu", k=20_000))
    assert_token_ids_match(
        tokenizer,
        library,
        [long_word, "a" * 5001, "=" * 999, " " * 300 + "x", "ab" * 2000, "0" * 77],
    )


def test_character_classes_match_reference_tokenizer(tokenizer, library):
    char_classes = tokenizer.character_kinds.tolist()
    boundary_code_points = [
        cp
        for cp in range(1, sys.maxunicode)
        if not char_classes[cp - 1] == char_classes[cp] == char_classes[cp + 1]
    ]
    assert_token_ids_match(
        tokenizer, library, [f"{chr(cp)}'s  {chr(cp)}1" for cp in boundary_code_points]
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=10))
def test_decode_matches_reference_tokenizer(tokenizer, library, token_ids):
    decoded = tokenizer.decode(pa.array([token_ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(token_ids, skip_special_tokens=False)]


def test_round_trips_edge_case_rows(spark, tokenizer, library):
    rows = bpe.decode(
        bpe.encode(
            add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)), tokenizer
        ),
        tokenizer,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded_text, row.results) == (row.text or "", "extra")


def test_handles_invalid_token_ids_and_empty_input(spark, tokenizer):
    token_ids_df = make_documents_df(
        spark, [(None,), ([None, 64, -1, 2**40],)], "token_ids array<long>"
    )
    assert [
        row.decoded_text for row in bpe.decode(token_ids_df, tokenizer).collect()
    ] == ["", "a"]
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
