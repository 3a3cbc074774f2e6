"""Tests that the word cache does not affect results and uses bounded memory."""

import numpy as np
import pyarrow as pa

from cellmeter.llm.arrays import to_lists
from cellmeter.llm.word_memo import MAX_CACHED_WORD_BYTES, WordCache


def encode_as_byte_values(cache, texts, cache_misses):
    def encode_words(words):
        cache_misses.extend(words)
        return [np.array(list(word), np.int32).tobytes() for word in words]

    return to_lists(
        *cache.ids(pa.array(texts, pa.list_(pa.binary())), encode_words)
    ).to_pylist()


def test_caches_short_words_and_reencodes_long_words_on_each_call():
    cache = WordCache(10)
    cache_misses = []
    long_word = b"x" * (MAX_CACHED_WORD_BYTES + 1)
    texts = [[b"a", b"", b"b\0"], [], [long_word, b"a", long_word]]
    for _ in range(2):
        assert encode_as_byte_values(cache, texts, cache_misses) == [
            list(b"".join(text)) for text in texts
        ]
    assert cache_misses == [b"a", b"", b"b\0", long_word, long_word]
    assert encode_as_byte_values(cache, [], cache_misses) == []


def test_full_cache_evicts_words_without_affecting_results():
    cache = WordCache(8)
    for step in range(30):
        words = [
            b"common",
            *(b"%d" % number for number in range(3 * step, 3 * step + 6)),
        ]
        assert encode_as_byte_values(cache, [words], []) == [list(b"".join(words))]
        assert len(cache) <= cache.capacity + len(words)
