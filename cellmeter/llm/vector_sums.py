"""Gather and sum vectors by index, equivalent to multiplying by a sparse count matrix.

Memory access dominates the run time, so vectors are quantized to 16-bit integers and processed in *bands* of a few
dimensions. This keeps one band of all vectors in the CPU cache.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cellmeter.llm.arrays import offsets_of, concat_ranges

BAND_WIDTH = 16
CHUNK_SIZE = 32
_BLOCK_BYTES = 1 << 18


def split_into_bands(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        np.ascontiguousarray(vectors[:, start : start + BAND_WIDTH])
        for start in range(0, vectors.shape[1], BAND_WIDTH)
    )


def quantize(
    values: np.ndarray, max_summands: int, axis: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return int16 quantized values and their scale, chosen so a sum of ``max_summands`` values cannot overflow."""
    max_abs = np.maximum(values.max(axis), -values.min(axis))
    scale = np.maximum(
        max_abs / (np.iinfo(np.int16).max // max_summands), np.finfo(np.float32).tiny
    )
    scaled = values * (1 / scale)
    return np.rint(scaled, out=scaled).astype(np.int16), scale


def split_into_blocks(
    indices: np.ndarray, vector_bytes: int = 2 * BAND_WIDTH
) -> list[np.ndarray]:
    """Split rows of vector indices into small transposed blocks for ``sum_vectors``, one column per input row."""
    block_size = _BLOCK_BYTES // (vector_bytes * max(indices.shape[1], 1)) + 1
    return [
        indices[start : start + block_size].T.astype(np.intp, order="C")
        for start in range(0, len(indices), block_size)
    ]


def sum_vectors(vectors: np.ndarray, blocks: list[np.ndarray]) -> np.ndarray:
    """Sum the vectors indexed by each column of the blocks."""
    sums = np.empty(
        (sum(block.shape[1] for block in blocks), vectors.shape[1]), vectors.dtype
    )
    offset = 0
    for block in blocks:
        np.add.reduce(
            vectors.take(block, axis=0, mode="clip"),
            dtype=sums.dtype,
            out=sums[offset : offset + block.shape[1]],
        )
        offset += block.shape[1]
    return sums


@dataclass(frozen=True)
class Holders:
    """An inverted index from each id to the rows containing it, chunked so equal-sized chunks are summed together.

    Each id in ``frequent`` has full chunks of ``CHUNK_SIZE`` rows in ``wholes``, starting at its ``first_wholes``
    offset. Every id has one smaller, possibly empty remainder chunk in ``rests``, indexed by ``rest_places``.
    """

    frequent: np.ndarray
    wholes: list[np.ndarray]
    first_wholes: np.ndarray
    rests: list[np.ndarray]
    rest_places: np.ndarray

    @classmethod
    def of(cls, indices: np.ndarray, num_ids: int) -> "Holders":
        """Build the inverted index from rows of ids in ``[0, num_ids)``."""
        row_indices = np.argsort(indices.ravel(), kind="stable") // indices.shape[1]
        counts = np.bincount(indices.ravel(), minlength=num_ids)
        starts, (num_full, remainders) = offsets_of(counts)[:-1], np.divmod(
            counts, CHUNK_SIZE
        )

        def build_blocks(chunk_starts: np.ndarray, size: int) -> list[np.ndarray]:
            return split_into_blocks(
                row_indices.take(chunk_starts[:, None] + np.arange(size))
            )

        frequent_ids = np.flatnonzero(num_full)
        full_chunks = build_blocks(
            np.repeat(starts + remainders, num_full)
            + CHUNK_SIZE * concat_ranges(np.zeros_like(num_full), num_full),
            CHUNK_SIZE,
        )
        ids_by_remainder = [
            np.flatnonzero(remainders == size) for size in range(CHUNK_SIZE)
        ]
        remainder_chunks = [
            block
            for size, ids in enumerate(ids_by_remainder)
            for block in build_blocks(starts[ids], size)
        ]
        remainder_indices = np.empty(num_ids, np.intp)
        remainder_indices[np.concatenate(ids_by_remainder)] = np.arange(num_ids)
        return cls(
            frequent_ids,
            full_chunks,
            offsets_of(num_full)[frequent_ids],
            remainder_chunks,
            remainder_indices,
        )

    def add(self, vectors: np.ndarray, scale: np.float32, totals: np.ndarray) -> None:
        """Scatter-add each row's vector, multiplied by ``scale``, into ``totals`` at the ids in that row."""
        totals += (
            sum_vectors(vectors, self.rests).take(self.rest_places, axis=0) * scale
        )
        totals[self.frequent] += np.add.reduceat(
            sum_vectors(vectors, self.wholes) * scale, self.first_wholes
        )
