"""Tests that bit-packed files round-trip token IDs in order and support random access."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cellmeter.llm import bit_packing, token_files, tokenizing
from cellmeter.llm.queries import WORD_BPE_FILE, tokenizer_path
from cellmeter.llm.tokenizing import TextEncoder
from cellmeter.session import settings
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, prose, collect_tuples


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder.load(
        spark, tokenizer_path(WORD_BPE_FILE), end_id=1, by_word=True
    )


def reference_token_ids(encoder, texts):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 32))
def test_packs_ids_least_significant_bit_first(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1)
    packed = bit_packing.pack(ids, bits)
    assert packed == sum(
        int(value) << bits * i for i, value in enumerate(ids)
    ).to_bytes(3 * bits, "little")
    assert bit_packing.unpack(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_uses_minimal_bit_width_and_rejects_out_of_range_ids():
    assert list(map(bit_packing.bits_for, (1, 2, 3, 32_000, 65_536, 65_537))) == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    for invalid_id in (-1, 8):
        with pytest.raises(ValueError, match="must fit"):
            bit_packing.pack(np.array([invalid_id]), 3)


def test_reads_arbitrary_ranges_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(0, 2**13, 140_003)
    stream = pa.BufferOutputStream()
    batches = [
        pa.record_batch({"doc_id": [7], "ids": [chunk]})
        for chunk in (ids[:70_001], ids[70_001:])
    ]
    assert bit_packing.write(stream, batches, 13) == (2, len(ids))
    content = stream.getvalue()
    assert len(content) < len(ids) * 13 / 8 + 250
    packed_file = bit_packing.PackedFile(pa.BufferReader(content))
    for start, stop in [
        (0, 0),
        (3, 4),
        (65_530, 65_540),
        (69_999, 136_000),
        (140_002, 140_003),
        (0, 140_003),
    ]:
        assert np.array_equal(packed_file.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError, match="not a complete file"):
        bit_packing.PackedFile(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, encoder, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id * 37 % 101, prose(doc_id)) for doc_id in range(101)),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write_corpus(
            make_corpus(spark, rows), encoder, str(tmp_path), tokens_per_file=1
        )
    files = list(tmp_path.glob("*.ids"))
    assert len(files) > 2
    (tmp_path / "left-by-a-lost-task.ids").write_bytes(files[0].read_bytes())

    doc_ids, starts, sequences, checksums = zip(
        *collect_tuples(token_files.read(spark, str(tmp_path)).orderBy("start"))
    )
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert list(starts) == [0, *accumulate(map(len, sequences[:-1]))]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(encoder, (text for _, text in rows)),
        strict=True,
    )
    assert sorted(map(repr, zip(doc_ids, sequences, strict=True))) == sorted(
        map(repr, expected)
    )
    assert list(checksums) == [zlib.crc32(np.array(ids, "<u4")) for ids in sequences]
    assert np.array_equal(
        token_files.read_range(spark, str(tmp_path), 55, 10**9),
        np.concatenate(sequences)[55:],
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoding_matches_reference_tokenizer_after_cache_eviction(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    text_encoder = TextEncoder.load(spark, tokenizer_path(name), 0, by_word=by_word)
    texts = ["", " ", prose(1), prose(2)] * 2
    assert [
        text_encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == reference_token_ids(text_encoder, texts)


def test_writes_pre_encoded_ids_in_input_order(spark, encoder, tmp_path):
    rows = [(9, prose(9)), (2, None), (5, prose(5))]
    token_files.write(
        tokenizing.encode(make_corpus(spark, rows), encoder), str(tmp_path), bits=17
    )
    expected = np.concatenate(reference_token_ids(encoder, (text for _, text in rows)))
    assert np.array_equal(
        token_files.read_range(spark, str(tmp_path), 0, len(expected)), expected
    )


def test_writes_empty_corpus_and_rejects_overwrite(spark, encoder, tmp_path):
    token_files.write_corpus(make_corpus(spark, []), encoder, str(tmp_path))
    assert token_files.read(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_corpus(
            make_corpus(spark, [(1, "text")]), encoder, str(tmp_path)
        )
