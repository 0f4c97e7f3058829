"""Byte-level BPE encoding and decoding between text and token IDs. Both are map-only and need no shuffle."""

import json
import os
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.kernels.merges import (
    LETTER,
    NO_MERGE,
    NUMBER,
    OTHER,
    SPACE,
    MergeTable,
)
from shelfcast.llm.rows import with_fields
from shelfcast.llm.text import kernel_udf, text_or_empty
from shelfcast.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger chunks contain a higher share of repeated words, which only need to be merged once.
_CHUNK_BYTES = 2 << 20

# Letters and numbers added after Unicode 16, which the tokenizers library classifies as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def load_tokenizer(spark: SparkSession, path: str | None = None) -> MergeTable:
    """Load a vocabulary in the tokenizers library's JSON format from a local path or any Hadoop URL.

    Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. Truncation and padding settings are ignored. Any other
    option that would change the token IDs raises ``ValueError``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    spec = json.loads(
        files.read_text(spark, path) if "://" in path else Path(path).read_bytes()
    )
    _validate_byte_level_bpe(spec, path)
    vocabulary = spec["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocabulary.items()
    }
    can_join = np.zeros((256, 256), bool)
    for left, right in {
        pair
        for data in id_to_bytes.values()
        for pair in zip(data, data[1:], strict=False)
    }:
        can_join[left, right] = True
    id_to_bytes |= {token_id: token.encode() for token, token_id in added_ids.items()}
    n_ids = max(id_to_bytes) + 1

    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
    pair_keys = left_ids * n_ids + right_ids
    ranks_by_key = np.argsort(pair_keys)
    return MergeTable(
        token_bytes=pa.array(map(id_to_bytes.get, range(n_ids)), pa.binary()),
        byte_ids=np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pair_keys=np.append(pair_keys[ranks_by_key], n_ids * n_ids),
        pair_ranks=np.append(ranks_by_key, NO_MERGE).astype(np.int32),
        id_of_rank=merged_ids.astype(np.int32),
        can_join=can_join,
        character_kinds=_build_char_class_table(),
        added_ids=added_ids,
    )


def encode(docs: DataFrame, tokenizer: MergeTable, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column. Null or empty text yields an empty array, and long text is never truncated.

    No special tokens are added, but any that appear literally in the text are encoded to their IDs. An existing
    output column is overwritten, all other columns are preserved, and empty input produces empty output.
    """
    encode_udf = kernel_udf(
        docs.sparkSession, tokenizer.encode, "array<int>", _CHUNK_BYTES
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty(text_col)))


def encode_and_verify(
    docs: DataFrame, tokenizer: MergeTable, text_col: str = "text"
) -> DataFrame:
    """Like :func:`encode`, but also add a ``round_trips`` flag. One UDF does both, so no text is sent back."""
    result_type = "token_ids array<int>, round_trips boolean"
    encode_udf = kernel_udf(
        docs.sparkSession, tokenizer.encode_and_verify, result_type, _CHUNK_BYTES
    )
    return with_fields(docs, encode_udf(text_or_empty(text_col)))


def decode(
    docs: DataFrame, tokenizer: MergeTable, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded_text`` column, including the literal text of special tokens.

    A null array decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 becomes
    the replacement character. Other columns and empty input are handled as in :func:`encode`.
    """
    decode_udf = kernel_udf(docs.sparkSession, tokenizer.decode, "string")
    return docs.withColumn("decoded_text", decode_udf(column_named(ids_col)))


def _validate_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")


def _build_char_to_byte_map() -> dict[str, int]:
    """Map token characters to bytes. Printable non-space bytes keep their code point; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    printable_map = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    return printable_map | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for hex_range in _NEWER_UNICODE_RANGES.split():
        first, _, last = hex_range.partition("-")
        char_classes[int(first, 16) : int(last or first, 16) + 1] = OTHER
    return char_classes
