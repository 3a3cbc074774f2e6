"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, compress, pairwise
from operator import not_
from string import ascii_lowercase, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cellmeter.folders import Folder
from cellmeter.llm.arrays import from_lists, offsets_of, to_lists
from cellmeter.llm.corpus import whole_text
from cellmeter.llm.tasks import map_slices
from cellmeter.llm.word_memo import WordCache

REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"
_IS_MARK, _IS_SPACE = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (_PUNCTUATION, whitespace)
)


@dataclass
class TextEncoder:
    """A serialized tokenizer and the end-of-document token id appended to every document.

    Set ``by_word`` only if the tokenizer discards whitespace and uses no context across it, as tokenizers with
    end-of-word markers do. Each distinct word is then tokenized once and cached, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, *, by_word: bool = False
    ) -> "TextEncoder":
        return cls(Folder(spark, path).read_text(), end_id, by_word)

    @property
    def vocabulary_size(self) -> int:
        """The largest possible token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = (
            self._encode_words(texts) if self.by_word else self._encode_texts(texts)
        )
        return to_lists(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(
            _normalize_texts(texts) if self._has_plain_words else texts
        )
        return self._memo.ids(words, self._packed_ids)

    def _packed_ids(self, words: Sequence[bytes]) -> Iterator[bytes]:
        """Yield each word's packed ids. Plain a-z words skip the costly preprocessing when it would be a no-op."""
        plain_mask = [
            self._has_plain_words and word.isalpha() and word.islower()
            for word in words
        ]
        fallback_ids = _pack(self._tokenizer, compress(words, map(not_, plain_mask)))
        tokenize = self._tokenizer.model.tokenize
        for word, is_plain in zip(words, plain_mask, strict=True):
            yield (
                array("i", [token.id for token in tokenize(word.decode())]).tobytes()
                if is_plain
                else next(fallback_ids)
            )

    @cached_property
    def _has_plain_words(self) -> bool:
        """Whether preprocessing lowercases text, keeps a-z runs intact and splits off trailing punctuation."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            not normalizer
            or not pre_tokenizer
            or any(
                text[0].isalpha() or set(text) & set(_PUNCTUATION)
                for text in added_tokens
            )
        ):
            return False
        probes = (
            pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"A{ascii_lowercase}{punct}")
            )
            for punct in _PUNCTUATION
        )
        pre_tokens = [[pre_token for pre_token, _ in probe] for probe in probes]
        return pre_tokens == [[f"a{ascii_lowercase}", punct] for punct in _PUNCTUATION]

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(REMEMBERED_WORDS)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add an ``ids`` column of token ids without a shuffle. Null or empty text yields only the end-of-document id."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    return docs.withColumn(
        "ids",
        map_slices(
            lambda texts: broadcast_encoder.value.encode(texts),
            "array<int>",
            whole_text(),
        ),
    )


def _pack(tokenizer: Tokenizer, words: Iterable[bytes]) -> Iterator[bytes]:
    """Yield each word's token ids as packed 32-bit integers."""
    for batch in batched(map(bytes.decode, words), _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            list(batch), is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, np.int32).tobytes()
        byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        yield from [
            packed_ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())
        ]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off trailing punctuation so that word variants share a cache entry."""
    text_bytes = np.frombuffer(
        b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""]), np.uint8
    ).copy()
    offsets = offsets_of(pc.binary_length(texts).to_numpy() + 1)
    upper_indices = np.flatnonzero(text_bytes - ord("A") < 26)
    # Skip capitals followed by non-ASCII bytes: a combining accent may compose only with the lowercase letter.
    text_bytes[
        upper_indices[
            _IS_SPACE[text_bytes[upper_indices - 1]]
            & (text_bytes[upper_indices + 1] < 0x80)
        ]
    ] |= 0x20
    punct_indices = np.flatnonzero(_IS_MARK[text_bytes])
    punct_indices = punct_indices[
        (text_bytes[punct_indices - 1] - ord("a") < 26)
        & _IS_SPACE[text_bytes[punct_indices + 1]]
    ]
    buffers = offsets + np.searchsorted(punct_indices, offsets), np.insert(
        text_bytes, punct_indices, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
