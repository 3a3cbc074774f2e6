"""Benchmark decontamination: find documents that quote or paraphrase an evaluation item.

Every passage of every document is compared with the items in a latent semantic space, which is robust to reordering
and small wording changes. Passages with a high enough cosine similarity become candidates. A candidate is confirmed as
a leak if the surrounding text shares a long enough common subsequence with the item, or a shorter one plus the item's
answer. Terms are IDF-weighted throughout, so common words contribute little.

The search needs no shuffle: the benchmark is broadcast in size-bounded blocks, with one corpus scan per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm import latent_space
from cellmeter.llm.arrays import parent_indices
from cellmeter.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    with_row_key,
    row_key,
    total_text_bytes,
    unpack_rows,
    whole_text,
)
from cellmeter.llm.latent_space import (
    PASSAGE_TERMS,
    LatentSpace,
    Passages,
    term_columns,
)
from cellmeter.llm.tasks import map_partitions
from cellmeter.llm.vector_sums import (
    BAND_WIDTH,
    split_into_bands,
    split_into_blocks,
    quantize,
    sum_vectors,
)
from cellmeter.llm.words import Words

# Longer items are split into equal parts, each short enough to match a single passage.
MAX_PROBE_TERMS = 2 * PASSAGE_TERMS

_PROBE_BATCH_SIZE = 4096
_PROBE_GROUPS = 8 * BAND_WIDTH
# With larger groups, the upper bound prunes too few passages to save any work.
_MAX_PROBES_PER_GROUP = 8
_CANDIDATE_BATCH_SIZE = 256
_BUCKET_BITS = 12
# Tolerance applied to bounds to allow for floating-point rounding.
_ROUNDING_TOLERANCE = 1e-3
_LEAK_SCHEMA = f"{ROW_KEY_SCHEMA}, item_id long, first_term long, cosine double, overlap double, answer_found boolean"


@dataclass(frozen=True)
class SearchConfig:
    """Latent space parameters (see ``latent_space.fit``), leak detection thresholds and broadcast block size.

    A single rare word can align a passage's vector with an item's, so a candidate's projection onto the item vector
    must also be at least ``min_projection`` times that vector's norm.

    Overlaps are fractions of an item's weight. Unless the whole item matches, the matched terms must also have a total
    weight of at least ``min_evidence``, since in a large corpus a few common words can mostly match by chance.
    """

    term_columns: int = 1 << 15
    rank: int = 192
    fit_passages: int | None = None
    min_cosine: float = 0.45
    min_projection: float = 0.2
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_answer_share: float = 0.8
    min_evidence: float = 30.0
    min_item_terms: int = 8
    block_bytes: int = 16 << 20


@dataclass(frozen=True)
class WeightedTerms:
    """A sequence of term hashes with its total IDF (``weight``) and each term's fraction of that total (``shares``)."""

    hashes: np.ndarray
    shares: np.ndarray
    weight: float

    @classmethod
    def of(cls, hashes: np.ndarray, space: LatentSpace) -> "WeightedTerms":
        weights = space.idf[term_columns(hashes, len(space.idf))].astype(np.float64)
        return cls(hashes, weights / weights.sum(), float(weights.sum()))

    def share_among(self, other_hashes: set[int]) -> float:
        """Return the weight fraction found in ``other_hashes`` in any order, an upper bound on ``share_in_order``."""
        return round(
            sum(
                map(self._share_by_term.get, self._share_by_term.keys() & other_hashes)
            ),
            9,
        )

    def share_in_order(self, other_hashes: np.ndarray) -> float:
        """Return the weight fraction covered by the weighted longest common subsequence with ``other_hashes``."""
        scores = np.zeros(len(other_hashes) + 1)
        for match_weights in (self.hashes[:, None] == other_hashes) * self.shares[
            :, None
        ]:
            scores[1:] = np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + match_weights)
            )
        return round(float(scores[-1]), 9)

    @cached_property
    def _share_by_term(self) -> dict[int, float]:
        unique_hashes, inverse = np.unique(self.hashes, return_inverse=True)
        return dict(
            zip(
                unique_hashes.tolist(),
                np.bincount(inverse, self.shares).tolist(),
                strict=True,
            )
        )


@dataclass(frozen=True)
class Probe:
    """A search query: a benchmark item (or one part of a long item) and the item's answer."""

    item_id: int | None
    text: WeightedTerms
    answer: WeightedTerms


@dataclass(frozen=True)
class Ceilings:
    """Upper bounds on each term's projection onto any probe in a group, as a fraction of that probe's norm.

    The bounds prune most passages far more cheaply than computing their vectors. ``bands`` stores them quantized to
    multiples of ``step``.
    """

    bands: list[np.ndarray]
    step: float

    @classmethod
    def of(cls, space: LatentSpace, probe_vectors: np.ndarray) -> "Ceilings | None":
        if not 0 < len(probe_vectors) <= _PROBE_GROUPS * _MAX_PROBES_PER_GROUP:
            return None
        num_groups = min(
            _PROBE_GROUPS, BAND_WIDTH * math.ceil(len(probe_vectors) / BAND_WIDTH)
        )
        shape = (
            math.ceil(len(probe_vectors) / num_groups),
            num_groups,
            probe_vectors.shape[1],
        )
        scaled = np.resize(
            probe_vectors / _l2_norms(probe_vectors)[:, None] ** 2, shape
        )
        bounds, step = quantize(
            reduce(np.maximum, (space.term_vectors @ chunk.T for chunk in scaled)),
            PASSAGE_TERMS,
        )
        return cls(list(split_into_bands(bounds)), float(step))

    def above(self, passages: Passages) -> np.ndarray:
        """Return an upper bound on each passage's relative projection onto any probe.

        Half a step is added per term to cover quantization error.
        """
        term_blocks = split_into_blocks(passages.strips)
        strip_sums = (sum_vectors(band, term_blocks) for band in self.bands)
        max_sums = reduce(np.maximum, (sums[:-1] + sums[1:] for sums in strip_sums))
        return (
            reduce(np.maximum, max_sums.T)[passages.firsts] + PASSAGE_TERMS / 2
        ) * self.step


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig | None = None
) -> DataFrame:
    """Return one row per document (identified by row key) and benchmark item that it leaks.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. If the answer is missing, the last
    quarter of the text is used instead, as in a completion task. Items with fewer than ``min_item_terms`` terms,
    including null and empty ones, are skipped because their matches are indistinguishable from chance. Documents
    without terms never match.

    Each row describes the best match, with ties going to the earliest: the passage's ``first_term`` and ``cosine``,
    the ``overlap`` (the fraction of the item's weight in the common subsequence) and ``answer_found``.
    """
    search = search or SearchConfig()
    spark = docs.sparkSession
    answer = whole_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        whole_text().alias("text"),
        answer.alias("answer"),
    )
    space = latent_space.fit(
        docs, items, search.term_columns, search.rank, search.fit_passages
    )
    num_blocks = (
        total_text_bytes(items.select(F.concat("text", "answer").alias("text")))
        // search.block_bytes
        + 1
    )
    workspace = Workspace.fresh(spark, "leaks")
    leak_dfs = []
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).distinct()
        probes = list(
            build_probes(
                block_items.toArrow().sort_by(
                    [(name, "ascending") for name in items.columns]
                ),
                space,
                search,
            )
        )
        vectors = np.array(
            [space.vector(probe.text.hashes) for probe in probes], np.float32
        ).reshape(-1, search.rank)
        shared = spark.sparkContext.broadcast(
            (space, probes, vectors, Ceilings.of(space, vectors))
        )
        texts = docs.select(*row_key(), whole_text().alias("text"))
        leak_dfs.append(
            workspace.save(
                map_partitions(
                    texts, partial(_find_leaks_in_batches, search, shared), _LEAK_SCHEMA
                )
            )
        )
        shared.destroy()
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the leaked ``item_ids`` and their maximum ``overlap``."""
    leaks = (
        find_leaks(docs, benchmark, search)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        )
    )
    joined = docs.select("doc_id", *row_key()).join(leaks, ROW_KEY, "left")
    return joined.select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("overlap").alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig | None = None
) -> DataFrame:
    """Drop rows that leak any benchmark item and return the rest unchanged."""
    contaminated_keys = find_leaks(docs, benchmark, search).select(*ROW_KEY).distinct()
    return unpack_rows(with_row_key(docs).join(contaminated_keys, ROW_KEY, "left_anti"))


def build_probes(
    items: pa.Table, space: LatentSpace, search: SearchConfig
) -> Iterator[Probe]:
    texts, answers = (
        _term_sequences(items[name].combine_chunks()) for name in ("text", "answer")
    )
    for item_id, text, answer in zip(
        items["item_id"].to_pylist(), texts, answers, strict=True
    ):
        if len(text) >= max(search.min_item_terms, 1):
            answer_terms = WeightedTerms.of(
                answer if len(answer) else text[-len(text) // 4 :], space
            )
            for part in np.array_split(text, math.ceil(len(text) / MAX_PROBE_TERMS)):
                yield Probe(item_id, WeightedTerms.of(part, space), answer_terms)


def verify_leak(
    probe: Probe, context: np.ndarray, search: SearchConfig
) -> tuple[float, bool] | None:
    """Return ``(overlap, answer_found)`` if the ``context`` terms leak the probe, otherwise ``None``."""
    context_terms = set(context.tolist())
    answer_found = probe.answer.share_among(context_terms) >= search.min_answer_share
    threshold = search.min_overlap_with_answer if answer_found else search.min_overlap
    threshold = max(threshold, min(1.0, search.min_evidence / probe.text.weight))
    if probe.text.share_among(context_terms) < threshold:
        return None
    overlap = probe.text.share_in_order(context)
    return (overlap, answer_found) if overlap >= threshold else None


def _term_sequences(texts: pa.Array) -> list[np.ndarray]:
    terms = Words.terms_of(texts)
    return np.split(terms.hashes(), terms.offsets)[1:-1]


def _find_leaks_in_batches(
    search: SearchConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        space, probes, vectors, upper_bounds = shared.value
        terms = Words.terms_of(batch["text"])
        hashes = terms.hashes()
        best_matches: dict[tuple[int, int | None], tuple[int, float, float, bool]] = {}
        passages = Passages.of(hashes, terms.counts, search.term_columns)
        if upper_bounds:
            passages = passages.where(
                upper_bounds.above(passages)
                >= search.min_projection - _ROUNDING_TOLERANCE
            )
        candidates = _find_candidates(space, passages, vectors, search)
        for doc_index, start, cosine, probe, context in _prefilter_candidates(
            candidates, probes, hashes, terms.offsets, search
        ):
            if leak := verify_leak(probe, context, search):
                match = (start, cosine, *leak)
                best_matches[doc_index, probe.item_id] = max(
                    best_matches.get((doc_index, probe.item_id), match),
                    match,
                    key=lambda m: m[2],
                )
        if best_matches:
            doc_indices, item_ids = zip(*best_matches, strict=True)
            columns = [
                *batch.select(ROW_KEY).take(list(doc_indices)).columns,
                pa.array(item_ids, pa.int64()),
            ]
            columns += map(pa.array, zip(*best_matches.values(), strict=True))
            yield pa.record_batch(
                columns, names=[field.split()[0] for field in _LEAK_SCHEMA.split(",")]
            )


def _find_candidates(
    space: LatentSpace,
    passages: Passages,
    probe_vectors: np.ndarray,
    search: SearchConfig,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (document index, first term, probe index, cosine) for each sufficiently similar passage-probe pair."""
    probe_norms = _l2_norms(probe_vectors)
    unit_probes = probe_vectors / probe_norms[:, None]
    for passage_offset, passage_vectors in passages.sums(space.term_vectors):
        passage_norms = _l2_norms(passage_vectors)
        for probe_offset in range(0, len(probe_vectors), _PROBE_BATCH_SIZE):
            probe_slice = slice(probe_offset, probe_offset + _PROBE_BATCH_SIZE)
            projections = passage_vectors @ unit_probes[probe_slice].T
            hit_indices = np.flatnonzero(
                projections >= search.min_projection * probe_norms[probe_slice]
            )
            rows, columns = np.unravel_index(hit_indices, projections.shape)
            cosines, passage_indices = (
                projections[rows, columns] / passage_norms[rows],
                rows + passage_offset,
            )
            fields = (
                passages.texts[passage_indices],
                passages.starts[passage_indices],
                columns + probe_offset,
                cosines,
            )
            yield from zip(
                *(values[cosines >= search.min_cosine].tolist() for values in fields),
                strict=True,
            )


def _prefilter_candidates(
    candidates: Iterator[tuple[int, int, int, float]],
    probes: list[Probe],
    hashes: np.ndarray,
    offsets: np.ndarray,
    search: SearchConfig,
) -> Iterator[tuple[int, int, float, Probe, np.ndarray]]:
    """Yield (document index, first term, cosine, probe, context terms) for candidates that may have enough overlap.

    Candidates are checked in batches using only the low bits of each hash, which can only overestimate the overlap.
    """
    threshold = (
        min(search.min_overlap, search.min_overlap_with_answer) - _ROUNDING_TOLERANCE
    )
    offsets = offsets.tolist()
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        records = []
        for doc_index, start, probe_index, cosine in batch:
            doc_hashes = hashes[offsets[doc_index] : offsets[doc_index + 1]]
            margin = len(probes[probe_index].text.hashes)
            records.append(
                (
                    doc_index,
                    start,
                    cosine,
                    probes[probe_index],
                    doc_hashes[max(start - margin, 0) : start + PASSAGE_TERMS + margin],
                )
            )
        probe_terms = [probe.text for *_, probe, _ in records]
        in_context = np.zeros(len(records) << _BUCKET_BITS, bool)
        in_context[_bucket_keys([context for *_, context in records])] = True
        keys = _bucket_keys([terms.hashes for terms in probe_terms])
        overlap_bounds = np.bincount(
            keys >> _BUCKET_BITS,
            in_context[keys] * np.concatenate([terms.shares for terms in probe_terms]),
        )
        yield from compress(records, overlap_bounds >= threshold)


def _bucket_keys(sequences: list[np.ndarray]) -> np.ndarray:
    """Build a bucket key for each hash by packing its sequence index above the hash's low bits."""
    low_bits = np.concatenate(sequences).view(np.int64) & (1 << _BUCKET_BITS) - 1
    return (
        parent_indices(np.array(list(map(len, sequences)))) << _BUCKET_BITS | low_bits
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-20)
