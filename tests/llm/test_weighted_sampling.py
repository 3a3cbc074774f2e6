"""Tests that the collision rate of weighted samples matches the generalised Jaccard similarity."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm.weighted_sampling import (
    fingerprint_similarity,
    sample_sets,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    prose,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([0.1, 5, 2], [0.3, 1, 2]),
        ([1, 1, 0], [0, 1, 1]),
        ([100, 1], [1, 100]),
        ([2, 7], [2, 7]),
        ([1, 0], [0, 1]),
    ],
)
def test_collision_rate_matches_generalised_jaccard_similarity(first, second):
    weights = np.array([*first, *second], float)
    terms = np.tile(np.arange(len(first), dtype=np.uint64), 2)
    samples = sample_sets(
        terms[weights > 0],
        weights[weights > 0],
        np.array([0, np.count_nonzero(first)]),
        3000,
    )
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    standard_error = math.sqrt(expected * (1 - expected) / 3000)
    assert np.mean(samples[0] == samples[1]) == pytest.approx(
        expected, abs=4 * standard_error
    )


def test_fingerprint_similarity_estimates_text_similarity(spark):
    def weight_terms(text):
        return Counter(
            {term: 1 + math.log(count) for term, count in Counter(text.split()).items()}
        )

    pairs = [
        (
            prose(seed, 300),
            f"{prose(seed, 10 * seed)} {prose(seed + 50, 300 - 10 * seed)}",
        )
        for seed in range(31)
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    fingerprinted_df = with_fingerprints(pairs_df, {"a": "x", "b": "y"}, 512)
    estimates = np.ravel(
        collect_tuples(fingerprinted_df, fingerprint_similarity(F.col("x"), F.col("y")))
    )
    errors = estimates - [
        (weight_terms(a) & weight_terms(b)).total()
        / (weight_terms(a) | weight_terms(b)).total()
        for a, b in pairs
    ]
    assert abs(errors).max() < 0.08 and abs(errors.mean()) < 0.02


def test_fingerprint_depends_only_on_full_text(spark):
    fingerprinted_df = with_fingerprints(make_corpus(spark, EDGE_CASE_ROWS))
    actual = collect_tuples(fingerprinted_df, "text", "fingerprint")
    assert actual[::-1] == collect_tuples(
        with_fingerprints(make_corpus(spark, EDGE_CASE_ROWS[::-1]).coalesce(1)),
        "text",
        "fingerprint",
    )
    fingerprints = dict(actual)
    assert (
        fingerprints[None] == fingerprints[""] == bytes(512)
        and len(set(fingerprints.values())) == len(fingerprints) - 2
    )
    assert_extra_columns_preserved(fingerprinted_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "?!")]])
def test_handles_corpus_without_terms(spark, rows):
    assert collect_tuples(
        with_fingerprints(make_corpus(spark, rows), samples=2), "fingerprint"
    ) == [(bytes(8),)] * len(rows)
