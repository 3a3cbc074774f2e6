"""Byte-level BPE encoding and decoding that matches the standard merge loop but runs in linear time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes in isolation yields the same two tokens. Each piece is therefore encoded left to right by greedily taking
the longest token compatible with the previous one, and backtracking when there is none. An Aho-Corasick automaton
finds the tokens at all positions in one pass. It operates on strings, so bytes are mapped to Latin-1 characters.

Every prefix has only one compatible encoding, so no position is entered twice and each match is tried once.
"""

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.folders import Folder
from cellmeter.llm.arrays import (
    from_lists,
    little_endian_rows,
    offsets_of,
    to_lists,
    to_struct,
)
from cellmeter.llm.corpus import whole_text, with_struct_fields
from cellmeter.llm.tasks import map_slices
from cellmeter.llm.word_memo import WordCache

# The pre-tokenization pattern published with the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED_WORDS = 450_000
PAIR_CACHE_SIZE = 1 << 18
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_NONCHARACTER = "\uffff"


class ByteBpe:
    """A byte-level BPE vocabulary in which each token's rank is both its id and its merge priority.

    The ``regex`` package adopts new Unicode versions before tokenizers do. To keep splits consistent with them, the
    pattern only treats a character as a letter or digit if it is also in Arrow's Unicode tables.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.pattern = regex.compile(pattern)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(
            None, map(str.split, Folder(spark, path).read_text().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Pattern matches are encoded separately, and there are no special tokens."""
        if self.pattern.pattern == SPLIT_PATTERN:
            return to_lists(
                *self._memo.ids(_split_at_match_boundaries(texts), self._packed_words)
            )
        pieces = pa.array(
            [list(self._pieces(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )
        return to_lists(*self._memo.ids(pieces, self._packed_pieces))

    def decode(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each sequence of token ids to bytes."""
        ids, offsets = from_lists(sequences)
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < len(self._tokens)), ids, len(self._tokens) - 1)
        )
        return pc.binary_join(to_lists(tokens, offsets), b"")

    def encode_piece(self, piece: str) -> list[int]:
        """Encode bytes, given as a Latin-1 string, to token ids. A piece that is itself a token is never split."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        # Store only the longest untried match at each position, since the others are its prefixes.
        candidates = [""] * len(piece)
        longest_prefix = self._shorter
        for end_index, token in self._automaton.iter(piece):
            candidates[end_index + 1 - len(token)] = token
        tokens = [""]
        position = 0
        is_compatible = self._remembered_pair
        while position < len(piece):
            if not (candidate := candidates[position]):
                position -= len(tokens.pop())
                continue
            candidates[position] = longest_prefix[candidate]
            if is_compatible(tokens[-1], candidate):
                tokens.append(candidate)
                position += len(candidate)
        return [self.ranks[token] for token in tokens[1:]]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether running BPE merges on the bytes of two tokens yields the same two tokens.

        The lowest rank merges first, with ties going to the leftmost pair. An empty ``left`` marks the start of a piece.
        """
        parts = list(left + right)
        get_rank = self.ranks.get
        pair_ranks = [get_rank(a + b, inf) for a, b in pairwise(parts)]
        while pair_ranks and (min_rank := min(pair_ranks)) < inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return parts == ([left, right] if left else [right])

    def _pieces(self, text: str) -> Iterator[bytes]:
        masked = (
            text
            if text.isascii() or text.isprintable()
            else "".join(map(_mask_unsupported_char, text))
        )
        return (
            text[match.start() : match.end()].encode()
            for match in self.pattern.finditer(masked, concurrent=False)
        )

    def _packed_pieces(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        return map(self._packed_ids, pieces)

    def _packed_words(self, words: Iterable[bytes]) -> Iterator[bytes]:
        """Yield packed token ids for each run of complete pattern matches. Most runs are one plain word (one match)."""
        for word in words:
            if word.removeprefix(b" ").isalpha():
                yield self._packed_ids(word)
            else:
                yield b"".join(self._packed_pieces(self._pieces(word.decode())))

    def _packed_ids(self, piece: bytes) -> bytes:
        return array("i", self.encode_piece(piece.decode("latin-1"))).tobytes()

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(REMEMBERED_WORDS)

    @cached_property
    def _remembered_pair(self):
        return lru_cache(PAIR_CACHE_SIZE)(self.compatible)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each token to its longest proper prefix that is also a token, or to an empty string for a single byte."""
        return {
            token: next(
                (
                    token[:-trim]
                    for trim in range(1, len(token))
                    if token[:-trim] in self.ranks
                ),
                "",
            )
            for token in self.ranks
        }

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Lookup table from token id to bytes. Unused ids and a trailing sentinel entry are null."""
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in self.ranks.items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )

    def __getstate__(self) -> dict:
        """Serialize only the ranks and pattern; each worker builds its own automaton and caches."""
        return {"ranks": self.ranks, "pattern": self.pattern}


def encode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add each document's token ``ids`` without a shuffle. Null or empty text yields an empty array."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.withColumn(
        "ids",
        map_slices(
            lambda texts: vocab_bc.value.encode(texts), "array<int>", whole_text()
        ),
    )


def decode(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    A null sequence is treated as empty. A sequence containing a null or an out-of-vocabulary id decodes to null.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.withColumn(
        "decoded",
        map_slices(lambda ids: vocab_bc.value.decode(ids), "binary", F.col("ids")),
    )


def round_trip(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to validate a corpus during tokenization.

    Adds ``ids``, ``n_tokens``, ``round_trips`` (whether the decoded bytes equal the original text), and the checksums
    ``decoded_sha256`` and ``ids_sha256``. The latter hashes the ids as little-endian unsigned 32-bit integers.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "ids array<int>, n_tokens long, round_trips boolean, ids_sha256 string, decoded_sha256 string"
    return with_struct_fields(
        docs,
        map_slices(
            lambda texts: _round_trip_batch(vocab_bc.value, texts), schema, whole_text()
        ),
    )


def _split_at_match_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split each text's bytes wherever two adjacent bytes guarantee the start of a ``SPLIT_PATTERN`` match.

    A match always starts at a space not followed by whitespace, and at the ASCII character that terminates a run of
    letters or digits.
    """
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    codes = np.frombuffer(data, np.uint8)
    text_starts = offsets_of(pc.binary_length(texts).to_numpy())
    is_letter = (codes | 0x20) - ord("a") < 26
    is_digit = codes - ord("0") < 10
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = (codes[1:] < 0x80) & (
        (is_letter[:-1] & ~is_letter[1:]) | (is_digit[:-1] & ~is_digit[1:])
    )
    spaces = np.flatnonzero(codes[:-1] == ord(" "))
    is_boundary[
        spaces[np.isin(codes[spaces + 1], list(_WHITESPACE_LEAD_BYTES), invert=True)]
    ] = True
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return to_lists(words, np.searchsorted(offsets, text_starts))


@lru_cache(1 << 16)
def _mask_unsupported_char(character: str) -> str:
    is_unsupported = (
        regex.match(r"[\p{L}\p{M}\p{N}]", character)
        and not pc.utf8_is_printable(character).as_py()
    )
    return _NONCHARACTER if is_unsupported else character


def _round_trip_batch(vocabulary: ByteBpe, texts: pa.Array) -> pa.StructArray:
    ids = vocabulary.encode(texts)
    decoded = vocabulary.decode(ids)
    return to_struct(
        ids=ids,
        n_tokens=ids.value_lengths().cast(pa.int64()),
        round_trips=pc.equal(decoded, texts.cast(pa.binary())),
        ids_sha256=[sha256(content).hexdigest() for content in little_endian_rows(ids)],
        decoded_sha256=[sha256(content).hexdigest() for content in decoded.to_pylist()],
    )
