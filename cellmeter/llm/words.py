"""Vectorized word splitting and hashing that avoids creating a Python string per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_of,
    parent_indices,
    concat_ranges,
)

# Translation tables that map word bytes and term bytes, respectively, to 1.
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 48
_PHRASE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Words:
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]:offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing them."""
        return cls._split(texts, _IS_WORD_BYTE)

    @classmethod
    def terms_of(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric terms, so that case and punctuation are ignored."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
            ),
            _IS_TERM_BYTE,
        )

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        # Surround every text with spaces, and pad the end so an 8-byte read from any word stays in bounds.
        data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        word_mask = np.frombuffer(data.translate(translation_table), bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets_of(pc.binary_length(texts).to_numpy() + 1)),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, deterministic across processes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_RATIO_64
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending_indices] - offset
            next_chunks = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ next_chunks)
            pending_indices = pending_indices[remaining > 8]
        for i in pending_indices:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that lies within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Join the words in each non-empty index range with single spaces."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        extra_separators = concat_ranges(
            self.ends[:-1] + 1, self.starts[1:] - self.ends[:-1] - 1
        )
        joined = np.delete(buffer, extra_separators).tobytes()
        byte_offsets = offsets_of(self.ends - self.starts + 1) + self.starts[:1].sum()
        batches = (
            slice(start, start + _PHRASE_BATCH_SIZE)
            for start in range(0, len(start_indices), _PHRASE_BATCH_SIZE)
        )
        slices = (
            map(
                slice,
                byte_offsets[start_indices[batch]].tolist(),
                (byte_offsets[stop_indices[batch]] - 1).tolist(),
            )
            for batch in batches
        )
        return map(joined.__getitem__, chain.from_iterable(slices))
