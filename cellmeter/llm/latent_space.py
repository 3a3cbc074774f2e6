"""Latent semantic vectors for the passages of a corpus: hashed TF-IDF, reduced by a randomised SVD.

Each text is split into 16-term segments called *strips*. A *passage* is a sliding window of two consecutive strips,
so adjacent passages overlap by half.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm.arrays import offsets_of, parent_indices, concat_ranges, run_starts
from cellmeter.llm.corpus import whole_text
from cellmeter.llm.shared_files import load_mapped_array, save_array
from cellmeter.llm.svd import right_singular_vectors
from cellmeter.llm.tasks import map_partitions, eager_shuffle_cleanup
from cellmeter.llm.vector_sums import (
    BAND_WIDTH,
    CHUNK_SIZE,
    Holders,
    split_into_bands,
    split_into_blocks,
    quantize,
    sum_vectors,
)
from cellmeter.llm.words import Words

STRIP_TERMS = 16
PASSAGE_TERMS = 2 * STRIP_TERMS
# Each SVD task outputs a full basis, so once every core has a task, grow tasks up to the maximum before adding more.
MIN_PASSAGES_PER_TASK = 20_000
MAX_PASSAGES_PER_TASK = 2_000_000
_VECTOR_BATCH_SIZE = 512
_STRIPS_PER_ROW = 128
_STRIP_SCHEMA = pa.schema(
    {
        "strips": pa.binary(),
        "begins": pa.binary(),
        "passages": pa.int64(),
        "holding": pa.list_(pa.int64()),
    }
)
# Batches with a larger scale ratio or mixed weights skip quantization, so small contributions are not rounded away.
_MAX_SCALE_RATIO = 128


@dataclass(frozen=True)
class Passages:
    """``strips`` holds zero-padded term column indices. Passage ``i`` spans strip ``firsts[i]`` and the next one."""

    strips: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, term_counts: np.ndarray, width: int) -> "Passages":
        """Build passages from term hashes and per-text term counts. A short text has one; an empty text has none."""
        passage_counts = np.where(
            term_counts, np.maximum((term_counts - 1) // STRIP_TERMS, 1), 0
        )
        offsets = offsets_of(passage_counts + (term_counts > 0))
        strips = np.zeros((offsets[-1], STRIP_TERMS), np.int32)
        strips.ravel()[concat_ranges(STRIP_TERMS * offsets[:-1], term_counts)] = (
            term_columns(hashes, width)
        )
        first_strips = concat_ranges(offsets[:-1], passage_counts)
        text_indices = parent_indices(passage_counts)
        return cls(
            strips,
            first_strips,
            text_indices,
            STRIP_TERMS * (first_strips - offsets[text_indices]),
        )

    def where(self, mask: np.ndarray) -> "Passages":
        return Passages(
            self.strips, self.firsts[mask], self.texts[mask], self.starts[mask]
        )

    def sums(self, term_vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sum each passage's term vectors, yielding (start index, sums) in blocks that fit in the CPU cache."""
        for start in range(0, len(self.firsts), _VECTOR_BATCH_SIZE):
            first_strips = self.firsts[start : start + _VECTOR_BATCH_SIZE]
            # The next passage adds one strip if it overlaps this one, and otherwise two.
            positions = offsets_of(np.minimum(np.diff(first_strips), 2))
            indices = np.empty(positions[-1] + 2, np.intp)
            indices[positions], indices[positions + 1] = first_strips, first_strips + 1
            sums = sum_vectors(
                term_vectors,
                split_into_blocks(
                    self.strips.take(indices, axis=0), term_vectors[0].nbytes
                ),
            )
            yield start, (sums[:-1] + sums[1:]).take(positions, axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """The IDF and the IDF-weighted latent vector of each term column.

    The vectors are stored in a memory-mapped file that all workers on a node share.
    """

    idf: np.ndarray
    path: str

    @cached_property
    def term_vectors(self) -> np.ndarray:
        return load_mapped_array(self.path)

    def __reduce__(self):
        return LatentSpace, (self.idf, self.path)

    def vector(self, hashes: np.ndarray) -> np.ndarray:
        """Return the latent vector of a single sequence of term hashes."""
        return self.term_vectors[term_columns(hashes, len(self.idf))].sum(axis=0)


def term_columns(hashes: np.ndarray, width: int) -> np.ndarray:
    return ((hashes >> 32) * (width - 1) >> 32).astype(np.int32) + 1


def fit(
    docs: DataFrame,
    query_docs: DataFrame,
    width: int,
    rank: int,
    max_passages: int | None = None,
) -> LatentSpace:
    """Fit a latent space for searching ``docs`` for the texts in ``query_docs``.

    IDF is computed over all of ``docs``, and the SVD covers every passage of both inputs. The inputs get equal total
    weight, so that the rare terms that distinguish the query texts survive the dimensionality reduction.

    For a quick trial, ``max_passages`` limits the SVD to a sample of documents with about that many passages in total.
    """
    spark = docs.sparkSession
    workspace = Workspace.fresh(spark, "passages")
    corpus, queries = workspace.save(_build_strips(docs, width)), workspace.save(
        _build_strips(query_docs, width)
    )
    idf, n_strips = _inverse_frequencies(corpus, width)
    if max_passages is not None:
        sampled_docs = docs.where(
            F.pmod(F.xxhash64("text"), F.lit(max(n_strips, 1))) < max_passages
        )
        corpus = workspace.save(_build_strips(sampled_docs, width))
    corpus, queries = (
        df.where(F.col("passages") > 0).drop("holding") for df in (corpus, queries)
    )
    passage_counts = [
        df.agg(F.sum("passages")).first()[0] or 0 for df in (corpus, queries)
    ]
    query_weight = math.sqrt(max(1.0, passage_counts[0] / max(passage_counts[1], 1)))
    matrix = corpus.withColumn("weight", F.lit(1.0)).union(
        queries.withColumn("weight", F.lit(query_weight))
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        sum(passage_counts) // MAX_PASSAGES_PER_TASK + 1,
    )
    matrix = matrix.coalesce(
        min(n_tasks, sum(passage_counts) // MIN_PASSAGES_PER_TASK + 1)
    )
    space = LatentSpace(idf, (workspace.folder / "term-vectors").uri)
    multiply = partial(_passage_product, idf)
    project = partial(_passage_projections, idf)
    with eager_shuffle_cleanup(spark):
        components = right_singular_vectors(
            matrix, width, rank, multiply=multiply, project=project
        )
    save_array(space.path, components * idf[:, None])
    workspace.discard_all_but(0)
    return space


def _build_strips(docs: DataFrame, width: int) -> DataFrame:
    """Encode all passages as strips, storing each term occurrence once, and compute the counts needed for IDF.

    Each row holds consecutive ``strips``, and ``begins`` flags those that start a passage. Every task emits one extra
    row with no passages, in which ``holding`` counts the task's strips that contain each term column. The padding
    column stores the total number of strips.
    """
    schema = "strips binary, begins binary, passages long, holding array<long>"
    return map_partitions(
        docs.select(whole_text()), partial(_build_strip_batches, width), schema
    )


def _build_strip_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    strip_freqs = np.zeros(width, np.int64)
    n_strips = 0
    for batch in batches:
        terms = Words.terms_of(batch[0])
        passages = Passages.of(terms.hashes(), terms.counts, width)
        sorted_terms = np.sort(passages.strips)
        strips = sorted_terms.astype(_column_index_dtype(width))
        is_start = np.zeros(len(sorted_terms), bool)
        is_start[passages.firsts] = True
        sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
        strip_freqs += np.bincount(sorted_terms.ravel(), minlength=width)
        n_strips += len(strips)
        rows = []
        for start in range(0, len(strips) - 1, _STRIPS_PER_ROW):
            # Include the first strip of the next row to complete this row's last passage.
            row_slice = slice(start, start + _STRIPS_PER_ROW + 1)
            start_flags = is_start[row_slice][:-1].tobytes() + b"\0"
            rows.append(
                {
                    "strips": strips[row_slice].tobytes(),
                    "begins": start_flags,
                    "passages": start_flags.count(1),
                }
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _STRIP_SCHEMA)
    if n_strips:
        strip_freqs[0] = n_strips
        yield pa.RecordBatch.from_pylist(
            [{"passages": 0, "holding": strip_freqs}], _STRIP_SCHEMA
        )


def _column_index_dtype(width: int) -> np.dtype:
    return np.min_scalar_type(width - 1)


def _inverse_frequencies(rows: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each term column, treating strips as documents, and the total number of strips."""
    partial_counts = rows.select(
        F.posexplode("holding").alias("column", "strips")
    ).where(F.col("strips") > 0)
    columns, counts = partial_counts.groupBy("column").sum("strips").toArrow().columns
    strip_freqs = np.bincount(columns.to_numpy(), counts.to_numpy(), width)
    idf = np.log((strip_freqs[0] + 2) / (strip_freqs + 1))
    idf[0] = 0
    return idf.astype(np.float32), int(strip_freqs[0])


def _tf_idf(batch: pa.RecordBatch, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's strips and, for each, the scale that gives the passage starting there a norm of ``weight``."""
    strips = np.frombuffer(
        b"".join(batch["strips"].to_pylist()), _column_index_dtype(len(idf))
    ).reshape(-1, STRIP_TERMS)
    start_flags = batch["begins"].to_pylist()
    weights = np.repeat(batch["weight"].to_numpy(), list(map(len, start_flags)))
    first_strips = np.flatnonzero(np.frombuffer(b"".join(start_flags), bool))
    scales = np.zeros(len(strips), np.float32)
    scales[first_strips] = (
        weights[first_strips] / _tf_idf_norms(strips, idf)[first_strips]
    )
    return strips, scales


def _tf_idf_norms(strips: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each pair of adjacent strips. A term's occurrences add 1, 3, 5, ..., summing to tf**2."""
    idf_sq = idf**2
    strip_sums = idf_sq.take(strips) @ np.ones(STRIP_TERMS, np.float32)
    columns = np.sort(np.hstack([strips[:-1], strips[1:]], dtype=np.int32)).ravel()
    is_duplicate = columns[1:] == columns[:-1]
    is_duplicate[PASSAGE_TERMS - 1 :: PASSAGE_TERMS] = False
    dup_indices = np.flatnonzero(is_duplicate)
    runs = run_starts(dup_indices - np.arange(len(dup_indices)))
    starts = dup_indices[runs]
    n_dups = np.diff(runs, append=len(dup_indices))
    correction = np.bincount(
        starts // PASSAGE_TERMS,
        idf_sq.take(columns[starts]) * n_dups * (n_dups + 1),
        len(strips) - 1,
    )
    return np.sqrt(strip_sums[:-1] + strip_sums[1:] + correction)


def _passage_product(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch], basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` to about three significant digits, where ``A`` is the passage TF-IDF matrix."""
    bands, steps = zip(
        *(
            quantize(band * idf[:, None], STRIP_TERMS, axis=0)
            for band in split_into_bands(basis)
        ),
        strict=True,
    )
    totals = [np.zeros(band.shape, np.float32) for band in bands]
    for batch in batches:
        strips, scales = _tf_idf(batch, idf)
        term_blocks = split_into_blocks(strips)
        inverted_index = Holders.of(strips, len(idf))
        scales_sq = np.repeat(scales[:-1, None] ** 2, BAND_WIDTH, axis=1)
        can_quantize = (
            len(batch["weight"].unique()) == 1
            and scales.max() <= _MAX_SCALE_RATIO * scales[scales > 0].min()
        )
        for band, total in zip(bands, totals, strict=True):
            strip_vectors = sum_vectors(band, term_blocks).astype(np.float32)
            passage_vectors = strip_vectors[:-1] + strip_vectors[1:]
            passage_vectors *= scales_sq[:, : band.shape[1]]
            strip_vectors[0], strip_vectors[-1] = (
                passage_vectors[0],
                passage_vectors[-1],
            )
            np.add(passage_vectors[:-1], passage_vectors[1:], out=strip_vectors[1:-1])
            vectors, step = (
                quantize(strip_vectors, CHUNK_SIZE)
                if can_quantize
                else (strip_vectors, np.float32(1))
            )
            inverted_index.add(vectors, step, total)
    product = np.hstack(totals)
    product *= np.concatenate(steps)
    product *= idf[:, None]
    return product


def _passage_projections(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch], basis: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``A @ basis`` in row blocks, with the same matrix and precision as ``_passage_product``."""
    term_vectors, steps = quantize(basis * idf[:, None], STRIP_TERMS, axis=0)
    for batch in batches:
        strips, scales = _tf_idf(batch, idf)
        for start in range(0, len(strips) - 1, _VECTOR_BATCH_SIZE):
            term_blocks = split_into_blocks(
                strips[start : start + _VECTOR_BATCH_SIZE + 1], term_vectors[0].nbytes
            )
            strip_vectors = sum_vectors(term_vectors, term_blocks) * steps
            passage_vectors = strip_vectors[:-1] + strip_vectors[1:]
            passage_vectors *= scales[start : start + len(passage_vectors), None]
            yield passage_vectors
