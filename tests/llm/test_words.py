"""Tests that the vectorised helpers match their plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellmeter.llm.corpus import (
    clean_labels,
    with_row_key,
    sample_labels,
    unpack_rows,
    whole_text,
)
from cellmeter.llm.tasks import slice_batches
from cellmeter.llm.words import Words
from tests.llm.corpora import make_labels, collect_tuples, split_words

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x00é ", max_size=70) | st.text("a", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_counts_phrases_and_hashes_match_reference(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    bigram_starts = words.window_starts(2)
    assert [
        phrase.decode() for phrase in words.phrases(bigram_starts, bigram_starts + 2)
    ] == [" ".join(expected[start : start + 2]) for start in bigram_starts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_terms_ignore_case_and_punctuation():
    terms = Words.terms_of(pa.array(["“ÉTÉ”—don't, STOP…", "été don t stop"]))
    assert terms.counts.tolist() == [4, 4]
    assert np.array_equal(*terms.hashes().reshape(2, 4))


def test_slice_batches_preserves_rows_and_respects_target_size():
    batch = pa.record_batch({"text": ["x" * 40] * 10 + ["y" * 500, None]})
    slices = list(slice_batches([batch.slice(0, 0), batch], size=100))
    assert pa.concat_batches(slices) == batch and max(map(len, slices)) == 3


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff b").cast("string").alias("text")
    )
    assert collect_tuples(invalid_utf8_df, whole_text()) == [("a� b",)]


def test_result_replaces_existing_column_case_insensitively(spark):
    docs = spark.createDataFrame(
        [(1, "old", "t")], "doc_id long, Score string, text string"
    )
    assert unpack_rows(with_row_key(docs), score=F.lit(2)).first().asDict() == {
        "doc_id": 1,
        "score": 2,
        "text": "t",
    }


def test_drops_invalid_or_conflicting_labels_and_limits_sample_size(spark):
    labels = make_labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0), (6, 0)],
    )
    assert sorted(collect_tuples(clean_labels(labels))) == [(1, 1), (5, 0), (6, 0)]
    assert sorted(collect_tuples(sample_labels(labels, 2), "label")) == [(0,), (1,)]
