"""Test that the backtracking BPE encoder produces the same token IDs as tiktoken."""

import time
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import byte_bpe
from cellmeter.llm.byte_bpe import ByteBpe
from cellmeter.llm.queries import BYTE_BPE_FILE, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    collect_tuples,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    pattern = vocabulary.pattern.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteBpe.load(spark, tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(make_corpus(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_tuples(decoded_df, "doc_id", "ids", "decoded") == expected
    assert_extra_columns_preserved(decoded_df)


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.text()
        | st.text(
            "aeinstlZ'  \n\t\x1c\x85\xa0\u2003\u3000.@[09é²…\U000323b0", max_size=80
        )
    )
)
def test_arbitrary_text_matches_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    # These merges apply only when a character is in the same pre-token as the preceding letter or digit.
    byte_pairs = [
        bytes([prefix, lead_byte]) for prefix in b"a1" for lead_byte in range(256)
    ]
    tokenizer = ByteBpe(
        BYTE_RANKS | {token: rank for rank, token in enumerate(byte_pairs, start=256)}
    )
    text = " ".join(
        f"a{chr(code)} 1{chr(code)}"
        for code in [*range(0xD800), *range(0xE000, 0x40000, 7)]
    )
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        make_reference_encoder(tokenizer)(text)
    ]


def test_custom_split_pattern_matches_tiktoken():
    tokenizer = ByteBpe(
        BYTE_RANKS | {b"a ": 256, b"a b": 257, b"11": 258}, r"\d{1,3}|\D+"
    )
    texts = ["a b a 11111", "", "a b"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(tokenizer), texts)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
)
def test_handles_unreachable_tokens_and_out_of_order_ranks(tokens, text):
    tokenizer = ByteBpe(
        BYTE_RANKS
        | {token.encode(): rank for rank, token in enumerate(tokens, start=256)}
    )
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        make_reference_encoder(tokenizer)(text)
    ]


@pytest.mark.parametrize("unit", ["a", "-", "ab"])
def test_encode_piece_runs_in_linear_time(vocabulary, unit):
    def time_encoding(length):
        start_time = time.thread_time()
        vocabulary.encode_piece(unit * length)
        return time.thread_time() - start_time

    assert time_encoding(40_000) < 100 * time_encoding(2_000)


@pytest.mark.parametrize("unit", ["a", "-", "ab"])
def test_encode_piece_avoids_per_byte_object_allocation(vocabulary, expected_ids, unit):
    piece = unit * 40_000
    assert vocabulary.encode_piece(piece) == expected_ids(piece)
    tracemalloc.start()
    try:
        vocabulary.encode_piece(piece)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(piece)


def test_out_of_vocabulary_ids_decode_to_null(vocabulary):
    sequences = pa.array(
        [None, [], [-1], [0, None], [len(vocabulary.ranks)], [0]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(sequences).to_pylist() == [
        b"",
        b"",
        None,
        None,
        None,
        b"!",
    ]


def test_handles_empty_corpus_and_rejects_incomplete_byte_vocabulary(spark, vocabulary):
    assert byte_bpe.round_trip(make_corpus(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
