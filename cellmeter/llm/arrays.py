"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` values starting at each position. Windows at the end of the array are truncated."""
    combined = hashes.copy()
    for step in range(1, min(window_size, len(hashes))):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)


def column_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of an integer matrix."""
    hashes = np.zeros(matrix.shape[1], np.uint64)
    for row in matrix:
        hashes = mix64(hashes + row.astype(np.uint64) + GOLDEN_RATIO_64)
    return hashes


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Null lists become empty, and null values become -1."""
    return lists.flatten().fill_null(-1).to_numpy(), offsets_of(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def little_endian_rows(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list to a little-endian uint32 buffer, the usual encoding for checksums of token IDs."""
    values, offsets = from_lists(lists)
    return np.split(values.astype("<u4"), offsets)[1:-1]


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -values))
