"""Tests for the LLM queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellmeter.folders import Workspace
from cellmeter.llm import queries, statements
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    prose,
    collect_tuples,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


def run_sql(statement, documents):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents).sql(statement).to_arrow_table()
        )


def test_substring_dedup_matches_reference_sql(spark, sample_dir, documents):
    assert_same_rows(
        queries.substring_dedup(spark, sample_dir),
        run_sql(statements.KEPT_WORDS_SQL, documents),
    )


def test_baseline_matches_sql_and_language_model_beats_it_on_held_out_documents(
    spark, sample_dir, documents
):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in documents["doc_id"].to_pylist()
    ]
    baseline = run_sql(
        statements.UNIGRAM_BASELINE_SQL,
        documents.append_column("held_out", pa.array(held_out)),
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(scores_df.drop("score", "perplexity"), baseline)
    assert (
        scores_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, sample_dir, query, label):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions_df = (
        query(spark, larger_sample_dir)
        .where("held_out")
        .join(queries.read_table(spark, larger_sample_dir, "labels"), "doc_id")
    )
    recall = dict(
        collect_tuples(
            predictions_df.groupBy(label).agg(
                F.avg((F.col(label) == F.col("predicted")).cast("int"))
            )
        )
    )
    assert min(recall[0], recall[1]) >= 0.9


def test_contamination_flags_all_verbatim_matches_with_few_false_positives(
    spark, sample_dir, documents
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    verbatim_ids = {
        row["doc_id"]
        for row in documents.to_pylist()
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 3
    )


def test_byte_bpe_round_trip_is_lossless(spark, sample_dir, documents):
    expected = {
        row["doc_id"]: hashlib.sha256(row["text"].encode()).hexdigest()
        for row in documents.to_pylist()
    }
    assert (
        dict(
            collect_tuples(
                queries.byte_bpe_round_trip(spark, sample_dir),
                "doc_id",
                "decoded_sha256",
            )
        )
        == expected
    )


def test_each_pipeline_stage_removes_only_its_target_rows(spark, sample_dir):
    item = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    # These texts, including the insults, are synthetic test data.
    synthetic_rows = [
        (1, f"{prose(1)} idiot moron loser {prose(2)}", "en"),
        (2, prose(3, 3000)),
        (3, prose(3, 3000) + " more"),
        (4, f"{prose(8)} {prose(4, 55)}"),
        (5, f"{prose(4, 55)} {prose(9)}"),
        (6, f"{prose(6)} {item} {prose(7)}"),
    ]
    docs, workspace, removed_ids = (
        make_corpus(spark, [*synthetic_rows, *EDGE_CASE_ROWS]),
        Workspace.fresh(spark, "test"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, workspace.save(stage(spark, docs, sample_dir), name)
        assert docs.dtypes == input_df.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            }
        )
    assert removed_ids == [{1}, {3, 901, 902, 909, None}, {908}, {6}]
    assert dict(collect_tuples(docs.where("doc_id IN (4, 5)"), "doc_id", "text")) == {
        4: prose(8),
        5: prose(9),
    }
    assert_extra_columns_preserved(docs)
    assert (
        collect_tuples(corpus_pipeline.encode(spark, docs, sample_dir), "round_trips")
        == [(True,)] * docs.count()
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded_df.columns == ["doc_id", "ids", "n_tokens", "round_trips"]
        and encoded_df.isEmpty()
    )
