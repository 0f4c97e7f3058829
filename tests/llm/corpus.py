"""Small test corpora. All text here and in the tests is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from shelfcast.sources.readers import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that may collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = """
    row_key _row_key results original id row_no block salt site host line content size draw label node left
    word_offset Score KEPT shard token_ids a.b n_pieces hot_key vector cell rank step path
""".split()


def random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", "web"),
    (None, random_text("no id", 60), "web"),
    (None, None, None),
    (9004, random_text("repeated row", 70), "news"),
    (9004, random_text("repeated row", 70), "news"),
    (9004, random_text("same id", 55), None),
    (9005, "ÄÖ İstanbul\u00a0x\u2003y 漢字 🙂 a\x00b \x1c\x85 #<*>", "news"),
    (9006, random_text("very long", 60_000), "web"),
    (9007, "z" * 100_000, "\U0001f600"),
    (-(2**63), "Two words", "\uffff"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(3)


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit("key"), lit(1))
    }
    return docs_df.withColumns(extra_columns)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
