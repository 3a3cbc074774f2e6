"""A read-only map from 64-bit hashes to rows of counts, stored as sorted arrays in memory-mapped shard files.

Each shard is an Arrow file with four arrays. ``directory`` holds the start offset of each hash prefix bucket, so the
prefix bits need not be stored. ``remainders`` holds the bits after the prefix, in sorted order. There are few distinct
rows of counts, so they are losslessly dictionary-encoded: ``codes`` holds each hash's index into a ``palette`` of rows.
"""

from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cellmeter.llm import shared_files
from cellmeter.llm.arrays import column_hashes, run_starts, to_lists

DIRECTORY_BITS = 14
# Well below the operating system's per-process limit on memory maps.
MAX_MAPPED_SHARDS = 8192


@dataclass(frozen=True)
class HashArrays:
    """A sharded lookup table stored in a folder. Each hash belongs to shard ``hash % shards`` and has ``width`` counts.

    With 32-bit remainders and at most 2**18 shards, the false positive rate for missing hashes is about 1 in 10**8.
    With 64-bit remainders there are no false positives.
    """

    folder: str
    shards: int
    width: int
    remainder_bits: int = 32

    def write(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write one shard. ``hashes`` must be sorted and distinct, with one column of ``counts`` per hash."""
        _, first_indices, codes = np.unique(
            column_hashes(counts), return_index=True, return_inverse=True
        )
        directory = np.searchsorted(
            hashes >> (64 - DIRECTORY_BITS),
            np.arange((1 << DIRECTORY_BITS) + 1, dtype="u8"),
        )
        arrays = {
            "directory": _downcast(directory),
            "remainders": self._remainders(hashes),
            "codes": _downcast(codes),
            "palette": _downcast(counts[:, first_indices].T.ravel()),
        }
        batch = pa.record_batch(
            {
                name: to_lists(values, [0, len(values)])
                for name, values in arrays.items()
            }
        )
        with shared_files.created(self._path(shard)) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of counts per hash, with all zeros for missing hashes."""
        shard_ids = _downcast(hashes % self.shards)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order]
        hashes = hashes[order]
        buckets = (hashes >> (64 - DIRECTORY_BITS)).astype(np.intp)
        targets = self._remainders(hashes)
        counts = np.zeros((len(hashes), self.width), np.int64)
        for start, stop in pairwise([*run_starts(shard_ids), len(shard_ids)]):
            if arrays := self._arrays(int(shard_ids[start])):
                directory, remainders, codes, palette = arrays
                hit_indices, positions = _search_buckets(
                    directory, remainders, buckets[start:stop], targets[start:stop]
                )
                counts[order[start + hit_indices]] = palette.reshape(
                    -1, self.width
                ).take(codes[positions], axis=0)
        return counts.T

    def tallies(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct columns of counts and the number of hashes that map to each."""
        _, _, codes, palette = self._arrays(shard) or [np.empty(0, np.intp)] * 4
        return palette.reshape(-1, self.width).T.astype(np.int64), np.bincount(codes)

    @cached_property
    def _arrays(self):
        return lru_cache(MAX_MAPPED_SHARDS)(self._mapped)

    def _mapped(self, shard: int) -> list[np.ndarray] | None:
        batch = pa.ipc.open_file(
            shared_files.memory_map_file(self._path(shard))
        ).get_batch(0)
        return (
            [column.values.to_numpy() for column in batch.columns]
            if len(batch["codes"].values)
            else None
        )

    def _remainders(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes << DIRECTORY_BITS >> (64 - self.remainder_bits)).astype(
            f"u{self.remainder_bits // 8}"
        )

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:07}.arrow"

    def __reduce__(self):
        """Serialize only the dataclass fields, since memory maps are process-local."""
        return HashArrays, (self.folder, self.shards, self.width, self.remainder_bits)


def _search_buckets(
    directory: np.ndarray,
    remainders: np.ndarray,
    buckets: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each target remainder in its bucket using a vectorized binary search.

    Returns the indices of the targets that were found and their positions in ``remainders``.
    """
    positions = directory[buckets].astype(np.intp)
    last = directory[buckets + 1].astype(np.intp) - 1
    for power in reversed(range(int((last - positions).max()).bit_length())):
        candidates = np.minimum(positions + (1 << power), last)
        np.copyto(
            positions,
            candidates,
            where=(remainders[candidates] <= targets) & (candidates > positions),
        )
    hit_indices = np.flatnonzero(
        (positions <= last) & (remainders.take(positions, mode="clip") == targets)
    )
    return hit_indices, positions[hit_indices]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
