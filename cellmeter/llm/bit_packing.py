"""A file format that bit-packs token IDs at the minimum bit width for their vocabulary.

All numbers are little-endian. A file consists of:

    blocks          up to 65,536 tokens each, packed least significant bit first and padded to a multiple of eight
    block_starts    int64, the token offset of each block, followed by the total token count
    block_offsets   int64, the byte offset of each block, followed by the end offset of the last block
    doc_starts      int64, the token offset of each document, followed by the total token count
    doc_ids         int64, one per document
    null_mask       one byte per document: 1 if its ID is null
    footer          int64 bit width, block count and document count, then the eight magic bytes ``PACKIDS1``

Groups of eight token IDs are byte-aligned, so a block unpacks in eight vectorized operations and any token range
can be read without scanning the rest of the file.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from cellmeter.llm.arrays import from_lists, offsets_of, to_lists

BLOCK_IDS = 1 << 16
MAX_BITS = 31
_MAGIC = b"PACKIDS1"
_FOOTER = struct.Struct("<qqq8s")


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every token ID below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack token IDs into ``bits`` bits each, zero-padding to a multiple of eight IDs."""
    if (
        not 1 <= bits <= MAX_BITS
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >> bits
    ):
        raise ValueError(
            f"ids must fit {bits} bits, and widths range from 1 to {MAX_BITS}"
        )
    groups = np.pad(ids, (0, -len(ids) % 8)).astype("<u8").reshape(-1, 8)
    words = np.zeros((len(groups), bits // 8 + 1), "<u8")
    for lane in range(8):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= groups[:, lane] << shift
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, lane] >> (64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of eight token IDs, including any padding."""
    ids = np.empty((len(packed) // bits, 8), np.int32)
    padded = packed + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = np.ndarray(
            len(ids), "<u8", padded, byte_offset, (bits,)
        ) >> shift & ((1 << bits) - 1)
    return ids.ravel()


def write(
    stream: BinaryIO, batches: Iterable[pa.RecordBatch], bits: int
) -> tuple[int, int]:
    """Write batches of ``doc_id`` and ``ids`` as one file, and return the document and token counts."""
    block_sizes, block_bytes, doc_lengths, doc_ids = [], [], [], []
    for batch in batches:
        ids, offsets = from_lists(batch["ids"])
        for start in range(0, len(ids), BLOCK_IDS):
            block_sizes.append(min(BLOCK_IDS, len(ids) - start))
            block_bytes.append(stream.write(pack(ids[start : start + BLOCK_IDS], bits)))
        doc_lengths += np.diff(offsets).tolist()
        doc_ids += batch["doc_id"].to_pylist()
    for table in (
        *map(offsets_of, (block_sizes, block_bytes, doc_lengths)),
        [doc_id or 0 for doc_id in doc_ids],
    ):
        stream.write(np.asarray(table, "<i8").tobytes())
    stream.write(bytes(doc_id is None for doc_id in doc_ids))
    stream.write(_FOOTER.pack(bits, len(block_sizes), len(doc_ids), _MAGIC))
    return len(doc_ids), sum(block_sizes)


class PackedFile:
    """Random-access reader for an open bit-packed file. Only the index tables are held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete file of packed ids")
        self.bits, num_blocks, num_docs, _ = _FOOTER.unpack(footer)
        table_ends = np.cumsum([num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs])
        index_size = 8 * table_ends[-1] + num_docs
        index_bytes = file.read_at(index_size, footer_offset - index_size)
        self._block_starts, self._block_offsets, self.doc_starts, doc_ids = np.split(
            np.frombuffer(index_bytes, "<i8", table_ends[-1]), table_ends[:-1]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index_bytes[8 * table_ends[-1] :], bool)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"the file has {self._block_starts[-1]} ids")
        chunks = [np.empty(0, np.int32)]
        block = np.searchsorted(self._block_starts, start, side="right") - 1
        while start < stop:
            count = min(stop, self._block_starts[block + 1]) - start
            group, lane = divmod(start - self._block_starts[block], 8)
            size = (lane + count + 7) // 8 * self.bits
            offset = self._block_offsets[block] + group * self.bits
            chunks.append(
                unpack(self._file.read_at(size, offset), self.bits)[lane : lane + count]
            )
            start, block = start + count, block + 1
        return np.concatenate(chunks)

    def documents(self, start: int, stop: int) -> pa.ListArray:
        """Read the token IDs of the documents at indices ``[start, stop)``, one list per document."""
        offsets = self.doc_starts[start : stop + 1]
        return to_lists(self.ids(offsets[0], offsets[-1]), offsets - offsets[0])
