"""Near-duplicate detection using SimHash and an inverted index over fingerprint bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes, so
fingerprints are indexed by byte position and value. For each candidate pair in a posting list, the matching bytes
are counted, and the Hamming distance is checked only for pairs that reach this lower bound.

A single byte has only 256 values, so its posting lists grow with the corpus. Larger corpora are therefore indexed by
combinations of two or more byte positions, which keeps the lists short without false negatives. Lists that are still
skewed, for example by a large cluster of near duplicates, are split into blocks, and each pair of blocks (a tile) is
compared independently.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm.arrays import parent_indices, concat_ranges
from cellmeter.llm.components import connected_components, min_component_labels
from cellmeter.llm.corpus import ROW_KEY, with_row_key, row_key, unpack_rows, whole_text
from cellmeter.llm.tasks import map_slices, map_partitions
from cellmeter.llm.words import Words
from cellmeter.operators.joins import lookup
from cellmeter.session import shuffle_partitions

SHINGLE_SEED = 42
MEAN_POSTING_LIST_LENGTH = 64
BLOCK_LENGTH = 256

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_TILE_KEY = ["mask", "bytes", "low_block", "high_block"]


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    A shingle is ``shingle`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is one shingle.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates. Ties give a 0 bit,
    and a text with no words has fingerprint 0.
    """
    return map_slices(partial(_compute_fingerprints, shingle), "long", text)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    connected component, or null if all its ids are null. Texts without words have fingerprint 0 and are matched like
    any other text.
    """
    members_df = _assign_groups(docs, shingle, max_distance)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(members_df, component_ids_df, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``near_duplicate_groups`` group, unchanged."""
    min_row_key = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY))
    retained_keys_df = (
        _assign_groups(docs, shingle, max_distance)
        .groupBy("group")
        .agg(min_row_key.alias("first"))
        .select("first.*")
    )
    return unpack_rows(
        with_row_key(docs)
        .dropDuplicates(ROW_KEY)
        .join(retained_keys_df, ROW_KEY, "left_semi")
    )


def near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_positions: int,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Return edges with the same connected components as all distinct fingerprint pairs within ``max_distance`` bits.

    Each posting list is keyed on ``num_positions`` byte positions. A pair's first ``num_positions`` matching bytes
    fall within the first ``max_distance + num_positions`` bytes, so later bytes need no index. Each task emits only
    a spanning forest of its matches, so the number of edges is bounded by the number of postings.
    """
    byte_combinations = combinations(range(max_distance + num_positions), num_positions)
    masks = [
        sum(0xFF << 8 * pos for pos in byte_positions)
        for byte_positions in byte_combinations
    ]
    postings_df = fingerprints_df.withColumn(
        "mask", F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    )
    postings_df = postings_df.withColumn(
        "bytes", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    skewed_keys_df = (
        postings_df.groupBy("mask", "bytes")
        .agg(F.ceil(F.count("*") / block_length).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    tiles_df = (
        lookup(postings_df, skewed_keys_df, ["mask", "bytes"], "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("own", "other"),
                "high_block": F.greatest("own", "other"),
            }
        )
        .select(*_TILE_KEY, "fingerprint")
        .repartition(shuffle_partitions(fingerprints_df.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "fingerprint")
    )
    return map_partitions(
        tiles_df,
        partial(_build_spanning_forests, max_distance),
        "source long, target long",
    )


def positions_per_list(num_fingerprints: int, max_distance: int) -> int:
    """Return the fewest byte positions that keep posting lists short, capped at the guaranteed matching byte count."""
    min_matching_bytes = 8 - max_distance
    return next(
        (
            size
            for size in range(1, min_matching_bytes)
            if num_fingerprints <= MEAN_POSTING_LIST_LENGTH * 256**size
        ),
        min_matching_bytes,
    )


def _assign_groups(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Return each row's key, id, fingerprint and ``group``. Fingerprints are deduplicated before indexing."""
    if shingle < 1 or not 0 <= max_distance < 8:
        raise ValueError(
            "shingles need a word, and only distances from 0 to 7 guarantee a shared byte"
        )
    workspace = Workspace.fresh(docs.sparkSession, "simhash")
    fingerprints_df = workspace.save(
        docs.select(
            *row_key(),
            "doc_id",
            fingerprint(whole_text(), shingle).alias("fingerprint")
        )
    )
    distinct_df = workspace.save(fingerprints_df.select("fingerprint").distinct())
    num_positions = positions_per_list(distinct_df.count(), max_distance)
    # Each 8-byte fingerprint explodes into dozens of postings, so file size is a poor basis for the partition count.
    repartitioned_df = distinct_df.repartition(
        shuffle_partitions(docs.sparkSession), "fingerprint"
    )
    components_df = connected_components(
        near_duplicate_edges(repartitioned_df, max_distance, num_positions), workspace
    )
    joined_df = lookup(
        fingerprints_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined_df.withColumn("group", F.coalesce("group", "fingerprint"))


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(shingle_lengths, words.counts - shingle_lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_indices = parent_indices(shingle_counts)
    shingles = words.phrases(starts, starts + shingle_lengths[text_indices])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _build_spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges from batches sorted by tile.

    A tile can span batches, so the last tile of each batch is carried over and searched again with the next.
    """
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
        tile_ids = np.append(0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1)))
        carryover = [batch.slice(np.searchsorted(tile_ids, tile_ids[-1]))]
        fingerprints = batch["fingerprint"].to_numpy()
        roots = min_component_labels(
            *_find_close_pairs(fingerprints.view(np.uint64), tile_ids, max_distance),
            len(fingerprints)
        )
        non_root_mask = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {
                "source": fingerprints[non_root_mask],
                "target": fingerprints[roots[non_root_mask]],
            }
        )


def _find_close_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the index pairs within each tile that pass the matching-byte filter and the Hamming distance check."""
    pairs = [np.empty((2, 0), np.intp)]
    left = np.arange(len(fingerprints))
    remaining_in_tile = np.searchsorted(tile_ids, tile_ids, side="right") - left - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        left = left[remaining_in_tile[left] >= offset]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= 8 - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pairs.append(np.stack([matches, matches + offset]))
    return np.hstack(pairs)
