"""Tests that the pairwise ranker generalises to unseen documents and uses a corpus quantile as its threshold."""

import numpy as np
import pytest

from cellmeter.llm import quality
from cellmeter.llm.arrays import sigmoid
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_labels,
    prose,
    collect_tuples,
)

# Transformations that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " $# "),
    lambda text: " ".join(text.split()[:4] * 20),
    lambda text: " ".join(text.split()[:4]),
]


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark):
    texts = [prose(doc_id, 40 + doc_id % 90) for doc_id in range(500)]
    rows = [
        (doc_id, text if doc_id % 3 else TEXT_CORRUPTIONS[doc_id % 4](text))
        for doc_id, text in enumerate(texts)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    labels = make_labels(
        spark,
        [*label_rows, (1, 0), (900, 0), (909, 1), (901, None), (None, 1), (12345, 0)],
    )
    scored = collect_tuples(
        quality.classify(
            make_corpus(spark, [*rows, *EDGE_CASE_ROWS]),
            labels,
            cut=0.3,
            max_labelled=150,
        )
    )

    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in scored
    )
    scores = {doc_id: score for doc_id, _, score in scored}
    assert (
        np.mean(
            [(scores[doc_id] >= 0.3) == (doc_id % 3 > 0) for doc_id in range(300, 500)]
        )
        >= 0.98
    )
    assert scores[900] == scores[901] < 0.3


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences[
        rng.random(len(differences)) > sigmoid(differences @ true_weights)
    ] *= -1
    assert quality.bradley_terry_weights(differences, 1e-6) == pytest.approx(
        true_weights, abs=0.08
    )


def test_ranker_fitted_on_preferences_rejects_bottom_quantile(spark):
    docs = make_corpus(
        spark, [(doc_id, prose(0) + "#" * 10 * doc_id) for doc_id in range(20)]
    )
    pairs = [*((doc_id, doc_id + 2) for doc_id in range(0, 18, 2)), (None, 1), (3, 777)]
    ranker = quality.fit(docs, spark.createDataFrame(pairs, "winner long, loser long"))
    assert sorted(
        collect_tuples(quality.score(docs, ranker, 0.25).where("score < 0.5"), "doc_id")
    ) == list(zip(range(15, 20)))


def test_rows_tied_at_quantile_all_pass(spark):
    strengths_df = spark.createDataFrame(
        [(1.0,), (2.0,), (2.0,), (1e9,)], "strength double"
    )
    assert [
        quality.strength_quantile(strengths_df, quantile)
        for quantile in (0, 0.25, 0.5, 0.75)
    ] == [0.5, 1.5, 1.5, 51]


@pytest.mark.parametrize(("known", "passes"), [([], True), ([(1, 0)], False)])
def test_scores_are_equal_when_a_class_is_missing(spark, known, passes):
    scored_df = quality.classify(
        make_corpus(spark, [(1, prose(1)), (2, None)]), make_labels(spark, known)
    )
    [(score,)] = set(collect_tuples(scored_df, "score"))
    assert (score >= 0.5) is passes


def test_handles_empty_corpus(spark):
    assert quality.classify(
        make_corpus(spark, []), make_labels(spark, [(1, 1), (2, 0)])
    ).isEmpty()
