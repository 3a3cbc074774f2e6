"""Document fingerprinting with consistent weighted sampling (weighted MinHash; Ioffe, 2010).

Each text is treated as a set of terms weighted by 1 + log(count). A sample selects a term and a quantized weight
level such that the collision probability of two texts equals their generalized Jaccard similarity: the sum of the
minimum weights divided by the sum of the maximum weights. A fingerprint is a sequence of independent samples, so
the fraction of matching positions in two fingerprints estimates that similarity.

All random numbers are derived from term hashes. A fingerprint therefore depends only on its text and is comparable
across runs and corpora.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.arrays import GOLDEN_RATIO_64, mix64, run_starts, to_struct
from cellmeter.llm.corpus import whole_text, with_struct_fields
from cellmeter.llm.tasks import SLICE_BYTES, map_slices
from cellmeter.llm.words import Words

SAMPLE_BYTES = 4
_TERM_BATCH_SIZE = 8192


def with_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None, samples: int = 128
) -> DataFrame:
    """Add a binary ``fingerprint`` of each row's ``text`` without a shuffle.

    ``columns`` optionally maps text columns to output column names; the columns share their random draws.
    Case and punctuation are ignored. Null texts and texts with no terms get an all-zero fingerprint.
    """
    columns = columns or {"text": "fingerprint"}
    fingerprint_fn = partial(_fingerprint_columns, list(columns.values()), samples)
    schema = ", ".join(f"`{name}` binary" for name in columns.values())
    return with_struct_fields(
        docs,
        map_slices(
            fingerprint_fn,
            schema,
            *map(whole_text, columns),
            size=SLICE_BYTES * len(columns),
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints, or null if either is null."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))

    def count_matches(acc: Column, start: Column) -> Column:
        is_match = left.substr(start, F.lit(SAMPLE_BYTES)) == right.substr(
            start, F.lit(SAMPLE_BYTES)
        )
        return acc + is_match.cast("int")

    return F.aggregate(starts, F.lit(0), count_matches) * SAMPLE_BYTES / F.length(left)


def sample_sets(
    terms: np.ndarray, weights: np.ndarray, set_starts: np.ndarray, samples: int
) -> np.ndarray:
    """Draw a row of samples per set of distinct, positively weighted term hashes. Sets begin at ``set_starts``."""
    _, unique_indices, inverse = np.unique(
        mix64(terms) ^ weights.view(np.uint64), return_index=True, return_inverse=True
    )
    terms, log_weights = terms[unique_indices], np.log(weights[unique_indices]).astype(
        np.float32
    )
    # Positive floats sort like their bit patterns, so one integer minimum finds both the lowest cost and its index.
    indexed_costs = np.zeros(len(terms), [("whose", "<u4"), ("cost", "<f4")])
    indexed_costs["whose"] = np.arange(len(terms))
    # Reuse buffers and draw in small batches, since allocating large arrays costs more than the arithmetic.
    levels = np.empty(len(terms), np.float32)
    candidates = np.empty(len(inverse), "<i8")
    batches = [
        slice(start, start + _TERM_BATCH_SIZE)
        for start in range(0, len(terms), _TERM_BATCH_SIZE)
    ]
    fingerprints = np.empty((len(set_starts), samples), "<u4")
    for i, seed in enumerate(
        np.arange(1, samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ):
        for batch in batches:
            step, scale, shift = _draw_variates(terms[batch] + seed)
            levels[batch] = np.floor(log_weights[batch] / step + shift)
            indexed_costs["cost"][batch] = scale * np.exp(
                step * (shift - levels[batch] - 1)
            )
        indexed_costs.view("<i8").take(inverse, out=candidates, mode="clip")
        min_indices = np.minimum.reduceat(candidates, set_starts) & 0xFFFFFFFF
        fingerprints[:, i] = mix64(
            terms[min_indices]
            + levels[min_indices].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
        )
    return fingerprints


def _draw_variates(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw two Gamma(2, 1) variates and one uniform variate per seed. Each gamma is a sum of two exponentials."""
    hashes = mix64(seeds)
    uniforms = _bits_to_uniform(hashes.view(np.uint16).reshape(-1, 4).T)
    gammas = -np.log(uniforms[:2] * uniforms[2:])
    return (
        gammas[0],
        gammas[1],
        _bits_to_uniform((hashes * GOLDEN_RATIO_64).view(np.uint16)[3::4]),
    )


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map 16 random bits to a float in the open interval (0, 1)."""
    return (bits.astype(np.float32, order="C") + 0.5) * 2.0**-16


def _fingerprint_columns(
    names: list[str], samples: int, *columns: pa.Array
) -> pa.StructArray:
    texts = pa.concat_arrays(columns).dictionary_encode()
    fingerprints = _fingerprint_texts(texts.dictionary, samples).take(texts.indices)
    num_rows = len(columns[0])
    return to_struct(
        **{
            name: fingerprints.slice(i * num_rows, num_rows)
            for i, name in enumerate(names)
        }
    )


def _fingerprint_texts(texts: pa.Array, samples: int) -> pa.BinaryArray:
    terms = Words.terms_of(texts)
    hashes, text_indices = terms.hashes(), terms.texts
    text_term_keys = hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(text_term_keys)
    group_starts = run_starts(text_term_keys[order])
    counts = np.zeros(len(hashes))
    counts[order[group_starts]] = np.diff(group_starts, append=len(order))
    unique_indices = np.flatnonzero(counts)
    fingerprints = np.zeros((len(texts), samples), "<u4")
    fingerprints[terms.counts > 0] = sample_sets(
        hashes[unique_indices],
        1 + np.log(counts[unique_indices]),
        run_starts(text_indices[unique_indices]),
        samples,
    )
    return pa.array([row.tobytes() for row in fingerprints], pa.binary())
