"""Test that hot keys (a row, text or token that dominates a corpus) do not cause task skew when AQE is disabled."""

import pytest
from pyspark.sql.functions import col, concat, length, lit, spark_partition_id, when

from shelfcast.llm import language_model, near_dedup
from shelfcast.llm.kernels.gru import NetworkConfig
from shelfcast.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_documents,
)
from shelfcast.llm.rows import join_annotations, join_selected_docs, row_key
from shelfcast.operators.joins import salted_join
from tests.builders import collect_column
from tests.llm.corpus import make_documents_df, random_text

N_ROWS = 4_000


@pytest.fixture(autouse=True)
def sixteen_fixed_tasks(configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)


@pytest.fixture
def mostly_one_row(spark):
    """Return a skewed DataFrame in which 75% of the rows are identical except for the ``place`` column."""
    doc_id = when(col("id") % 4 == 0, col("id")).otherwise(-1)
    text = concat(lit("text "), doc_id)
    return spark.range(0, N_ROWS, 1, 40).select(
        doc_id.alias("doc_id"), text.alias("text"), col("id").alias("place")
    )


def assert_no_task_skew(df):
    partition_sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 3


def test_join_annotations_avoids_skew_on_duplicate_rows(mostly_one_row):
    docs = mostly_one_row.drop("place")
    annotations = docs.distinct().select(row_key(docs), length("text").alias("length"))
    annotated = join_annotations(docs, annotations, row_key(docs))
    assert_no_task_skew(annotated)
    assert all(row.length == len(row.text) for row in annotated.collect())


def test_join_selected_docs_avoids_skew_on_frequently_selected_row(mostly_one_row):
    docs = mostly_one_row.drop("place")
    selected = join_selected_docs(docs, mostly_one_row.select(row_key(docs), "place"))
    assert_no_task_skew(selected)
    assert sorted(selected.collect()) == sorted(mostly_one_row.collect())
    assert sorted(
        join_selected_docs(docs, docs.select(row_key(docs))).collect()
    ) == sorted(docs.collect())


def test_text_join_avoids_skew_when_candidate_pairs_share_a_leader(spark):
    texts = spark.range(N_ROWS + 1).selectExpr(
        "id AS node", "concat('text ', id) AS text"
    )
    pairs = near_dedup._with_texts(
        spark.range(N_ROWS).selectExpr(f"{N_ROWS}L AS a", "id AS b"), texts
    )
    assert_no_task_skew(pairs)
    assert all(
        (row.a_text, row.b_text) == (f"text {row.a}", f"text {row.b}")
        for row in pairs.collect()
    )


def test_token_lookup_avoids_skew_on_frequent_out_of_vocabulary_word(
    spark, monkeypatch
):
    settings = LanguageModelSettings(NetworkConfig(n_classes=3, class_size=4))
    join_results = []
    model = fit_language_model(
        make_documents_df(spark, [(0, random_text(0, 30), "web")]), settings
    )
    monkeypatch.setattr(
        language_model,
        "salted_join",
        lambda *args: join_results.append(salted_join(*args)) or join_results[-1],
    )
    scores = score_documents(
        spark.range(N_ROWS).selectExpr("id AS doc_id", "'zzz' AS text"), model
    )
    assert scores.groupBy("n_tokens", "n_known").count().collect() == [(2, 1, N_ROWS)]
    assert_no_task_skew(join_results[0])
