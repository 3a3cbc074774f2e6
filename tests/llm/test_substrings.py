"""Tests that substring deduplication matches a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import substrings
from cellmeter.session import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    prose,
    collect_tuples,
    split_words,
)
from tests.support import NO_BROADCASTS, get_executed_plan


def brute_force_deduplicate(rows, window):
    doc_words = [split_words(text) for _, text in rows]
    doc_hashes = [
        [hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(window_hash for hashes in doc_hashes for window_hash in hashes)
    for (doc_id, _), words, hashes in zip(rows, doc_words, doc_hashes, strict=True):
        removed_positions = {
            pos
            for i, window_hash in enumerate(hashes)
            if counts[window_hash] > 1
            for pos in range(i, i + window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_matches_brute_force(spark, rows, window):
    annotated_df = substrings.annotate_repeats(make_corpus(spark, rows), window)
    actual = collect_tuples(
        annotated_df,
        "doc_id",
        "n_words",
        "n_removed",
        substrings.normalize_whitespace(F.col("kept_text")),
    )
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, window))


def test_matches_brute_force_for_repeats_near_window_length_and_edge_cases(spark):
    rows = [
        (
            10 * length + copy,
            f"{prose(length + 100, copy * 9)} a{copy} {prose(length, length)} z{copy}",
        )
        for length in (20, 34, 35, 36, 60)
        for copy in range(2)
    ]
    internal_repeat_row = (
        1,
        prose("twice", 40) + " between " + prose("twice", 40).replace(" ", " \n"),
    )
    assert_matches_brute_force(
        spark,
        [*rows, internal_repeat_row, (2, prose(60, 60).upper()), *EDGE_CASE_ROWS],
        35,
    )


@pytest.mark.parametrize("window", [1, 12])
def test_handles_frequent_ties_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, [*rows, (60, "c")], window)


def test_count_min_sketch_overestimates_when_narrow_and_never_underestimates():
    keys = np.random.default_rng(0).integers(0, 50_000, 20_000).astype(np.uint64)
    true_counts = np.bincount(keys.astype(int))[keys]
    narrow_estimates, wide_estimates = (
        substrings.count_min_estimates(keys, np.ones(len(keys)), width)
        for width in (100, 80_000)
    )
    assert (
        (narrow_estimates > true_counts).all()
        and (wide_estimates >= true_counts).all()
        and (wide_estimates > true_counts).mean() < 0.01
    )


def test_sketch_prunes_unique_documents_before_second_pass(spark):
    docs = make_corpus(
        spark, [*((doc_id, prose(doc_id)) for doc_id in range(300)), (300, prose(0))]
    )
    candidate_ids = {
        row_id
        for (row_id,) in collect_tuples(
            substrings.find_candidate_anchors(docs, 35), "row_id"
        )
    }
    assert {0, 300} <= candidate_ids and len(candidate_ids) < 20


def test_deduplication_preserves_whitespace_and_unaffected_rows(spark):
    rows = [
        (1, "one\ntwo a b c three\n\nfour"),
        (2, "a  b c"),
        (3, " clean\ttext "),
        (4, None),
        (5, ""),
    ]
    docs = make_corpus(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    deduplicated_df = substrings.deduplicate_substrings(docs, 3)
    expected = [
        (1, "one\ntwo three\n\nfour", 19),
        (3, " clean\ttext ", -1),
        (4, None, -1),
        (5, "", -1),
    ]
    assert (
        deduplicated_df.dtypes == docs.dtypes
        and sorted(collect_tuples(deduplicated_df, "doc_id", "text", "n_chars"))
        == expected
    )
    assert_extra_columns_preserved(deduplicated_df)
    spans = dict(
        collect_tuples(substrings.annotate_repeats(docs, 3), "doc_id", "removed_spans")
    )
    assert (spans[1], spans[3]) == ([{"first": 2, "stop": 5}], [])


def test_documents_are_shuffled_once(spark, sample_dir):
    with settings(spark, NO_BROADCASTS):
        plan = get_executed_plan(
            substrings.deduplicate_substrings(
                spark.read.parquet(f"{sample_dir}/documents.parquet")
            )
        )
    assert plan.count("documents.parquet") == 1


def test_handles_empty_corpus(spark):
    assert_matches_brute_force(spark, [], 35)
