import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import bpe, queries, queries_sql
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize
from tests.expectations import assert_tables_equal, run_duckdb_query
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)


def test_each_stage_processes_output_of_previous_stage(spark):
    unique_rows = [
        (n, f"{random_text(n, 200)}\nAll rights reserved.", ("web", "news")[n % 2])
        for n in range(20)
    ]
    duplicate_rows = [
        (100, random_text(0, 200).replace(" ", "  "), "books"),
        (101, random_text(1, 200) + " and more", None),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, unique_rows + duplicate_rows + EDGE_CASE_ROWS)
    ).withColumn("n_chars", lit(None).cast("long"))
    schema, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert ids["quality_rules"] == Counter(
        [*range(20), 100, 101, None, 9004, 9004, 9004, 9006]
    )
    assert all(
        "rights" not in row.text and row.n_chars == len(row.text)
        for row in stage_outputs["quality_rules"]
    )
    assert ids["quality_rules"] - ids["exact_dedup"] == Counter([100, 9004])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([101])
    assert all(ids["source_mixing"][n] == 3 for n in range(1, 20, 2))
    assert ids["bpe_encoding"] == ids["source_mixing"]

    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )
    decoded = Counter(
        reference_tokenizer.decode(row.token_ids)
        for row in stage_outputs["bpe_encoding"]
        if row.round_trips
    )
    assert decoded == Counter(row.text for row in stage_outputs["source_mixing"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.exact_duplicates,
            queries_sql.EXACT_DUPLICATES,
            id="exact duplicates",
        ),
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near duplicates"
        ),
        pytest.param(
            queries.quality_verdicts,
            queries_sql.QUALITY_VERDICTS,
            id="quality verdicts",
        ),
    ],
)
def test_queries_match_reference_sql(spark, sample_shop, query, sql):
    assert_tables_equal(query(spark, sample_shop), run_duckdb_query(sql, sample_shop))


@pytest.fixture(scope="module")
def held_out(spark, sample_shop):
    """Map each model-training query to its held-out rows, joined with the source documents."""
    docs = pq.read_table(f"{sample_shop}/documents.parquet").to_pandas()
    model_queries = (queries.recurrent_lm_scores, queries.predicted_languages)
    results = run_concurrently(
        spark,
        [
            lambda query=query: query(spark, sample_shop).toPandas()
            for query in model_queries
        ],
    )
    assert all(sorted(pdf.doc_id) == sorted(docs.doc_id) for pdf in results)
    return {
        query: pdf[pdf.held_out].merge(docs)
        for query, pdf in zip(model_queries, results, strict=True)
    }


def test_recurrent_model_outperforms_unigram_baseline_on_held_out_texts(held_out):
    scores = held_out[queries.recurrent_lm_scores]
    assert scores.score.sum() > scores.base_score.sum()


def test_language_id_accuracy_on_held_out_texts(held_out):
    predictions = held_out[queries.predicted_languages]
    assert (predictions.lang_pred == predictions.lang).mean() > 0.9
