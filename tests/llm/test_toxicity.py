"""Tests that the text CNN detects toxic words and phrases in unseen text and thresholds are set per language."""

from copy import deepcopy

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import toxicity
from cellmeter.llm.text_cnn import TextCnn, TrainingConfig, word_buckets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    make_labels,
    prose,
    collect_tuples,
)

# Made-up words used in place of real insults.
INSULTS = ["zorkhead", "quaxwit", "vexnoodle", "jyxling"]


def make_document_text(doc_id):
    return f"{prose(doc_id, 30)} {'' if doc_id % 5 else INSULTS[doc_id % 4]} {prose(doc_id + 1000, 30)}"


@pytest.fixture(scope="module")
def network(spark):
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (900, 0),
        (901, None),
        (None, 1),
        (7, 1),
    ]
    docs = make_corpus(
        spark,
        [
            *((doc_id, make_document_text(doc_id)) for doc_id in range(400)),
            *EDGE_CASE_ROWS,
        ],
    )
    return toxicity.train(docs, make_labels(spark, label_rows), max_labelled=500)


def test_classifies_unseen_documents_using_full_text(spark, network):
    rows = [
        *((doc_id, make_document_text(doc_id)) for doc_id in range(400, 600)),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (1, prose(1, 50_000) + " ZORKHEAD!"),
        (2, make_document_text(400), "another language"),
    ]
    scored = collect_tuples(
        toxicity.score(make_corpus(spark, rows), network), "doc_id", "score"
    )
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == (doc_id % 5 == 0) for doc_id in range(400, 600)]
        )
        >= 0.98
    )
    assert (
        scores[1] >= 0.5 > scores[907]
        and scores[2] == scores[400]
        and scores[900] == scores[901] < 0.5
    )


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    labels = np.arange(600) % 2
    phrases = ["away go", "go away"]
    texts = pa.array(
        [
            f"{prose(i, 4)} {phrases[label]} {prose(i + 1000, 4)}"
            for i, label in enumerate(labels)
        ]
    )
    model = TextCnn.fit([word_buckets(texts[:500])], labels[:500], TrainingConfig())
    assert (
        np.mean((model.scores(texts[500:]).to_numpy() >= 0.5) == labels[500:]) >= 0.95
    )


def test_training_step_matches_finite_difference_gradient(network):
    text = pa.array([make_document_text(405)])

    def compute_perturbed_loss(index, delta):
        perturbed_network = deepcopy(network)
        perturbed_network.filters[index] += delta
        return -np.log1p(-perturbed_network.scores(text)[0].as_py())

    updated_network = deepcopy(network)
    updated_network._descend(
        updated_network._padded_rows(word_buckets(text))[0],
        0,
        1.0,
        np.ones(1),
        np.ones_like(network.embeddings),
    )
    for index in [(0, 0, 0), (1, 0, 5), (2, 0, 11)]:
        gradient = (
            compute_perturbed_loss(index, 1e-3) - compute_perturbed_loss(index, -1e-3)
        ) / 2e-3
        assert network.filters[index] - updated_network.filters[index] == pytest.approx(
            gradient, abs=1e-2
        )


def test_calibrates_threshold_per_language_with_enough_labels(spark):
    scores_by_lang = {
        "shy": (0.05, 0.205),
        "loud": (0.705, 1.0),
        "plain": (0.1, 0.9),
        None: (0.705, 1.0),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1, 0, 1)
    ]
    rows += [("rare", 0.705, 0), ("rare", 0.9, 1)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, label int"
    )
    predictions_df = toxicity.apply_thresholds(
        scored_df, toxicity.calibrate_thresholds(scored_df, scored_df, min_examples=2)
    )
    assert dict(collect_tuples(predictions_df, "lang", "threshold")) == {
        "shy": 0.2,
        "loud": 0.71,
        "plain": 0.5,
        None: 0.5,
        "rare": 0.5,
    }
    assert set(
        collect_tuples(predictions_df.where("rejected <> (label = 1)"), "lang")
    ) == {(None,), ("rare",)}


def test_drop_toxic_preserves_remaining_rows_and_all_columns(spark, network):
    docs = make_corpus(
        spark,
        [
            (1, make_document_text(405), "a"),
            (2, make_document_text(405), "lenient"),
            (3, None),
            (3, None),
        ],
    )
    docs = docs.withColumns(
        dict.fromkeys(("score", "threshold", "rejected"), F.lit("own"))
    )
    thresholds_df = spark.createDataFrame(
        [("lenient", 1.1)], "lang string, threshold double"
    )
    filtered_df = toxicity.drop_toxic(docs, network, thresholds_df)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(collect_tuples(filtered_df, "doc_id", "score")) == [
        (2, "own"),
        (3, "own"),
        (3, "own"),
    ]
    assert_extra_columns_preserved(filtered_df)


def test_rejects_no_rows_when_training_data_is_empty(spark):
    empty_docs = make_corpus(spark, [])
    labels = make_labels(spark, [])
    untrained_network = toxicity.train(empty_docs, labels)
    thresholds_df = toxicity.calibrate_thresholds(
        toxicity.materialize_scores(empty_docs, untrained_network), labels
    )
    assert (
        toxicity.drop_toxic(
            make_corpus(spark, [(1, make_document_text(0)), (2, None)]),
            untrained_network,
            thresholds_df,
        ).count()
        == 2
    )
