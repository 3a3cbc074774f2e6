"""Substring deduplication: remove every window of words that occurs more than once in the corpus.

Grouping all windows would shuffle several times the corpus size, even though nearly all are unique, so a count-min
sketch is used as a prefilter. Each partition sketches its own windows, the sketches are merged, and only windows with
an estimated count above 1 are grouped exactly in a second pass. The sketch never underestimates, so there are no
false negatives.

Two techniques keep the sketch scalable:

- It is sharded, and the shard count scales with the corpus. Each partition's sketch is shuffled to the shards in
  sparse form, and each shard is merged and queried in a single task. No machine holds the whole sketch.
- Each window is keyed by its *anchor* (a minimizer): the lowest-hashing n-gram that spans two thirds of the window.
  Equal windows have equal anchors at equal offsets, so an anchor occurs at least as often as any of its windows.
  Adjacent windows usually share an anchor, which leaves about one entry for every six windows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm.arrays import (
    from_lists,
    mix64,
    parent_indices,
    rolling_hashes,
    run_starts,
    to_lists,
    to_struct,
)
from cellmeter.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    with_row_key,
    row_key,
    total_text_bytes,
    unpack_rows,
    whole_text,
)
from cellmeter.llm.tasks import (
    chunk_by_size,
    map_slices,
    map_partitions,
    eager_shuffle_cleanup,
)
from cellmeter.llm.words import Words
from cellmeter.session import shuffle_partitions

# This much text yields about a million entries per shard, of which about one in 400 is overestimated.
TEXT_BYTES_PER_SHARD = 40 << 20
SKETCH_DEPTH = 4
CELLS_PER_ENTRY = 4
ENTRIES_PER_PARTITION_SKETCH = 1 << 20

_SKETCH_ENTRY_SCHEMA = f"{ROW_KEY_SCHEMA}, anchor int, key long, count byte"
_REMOVAL_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<first: long, stop: long>>, kept_text string"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def annotate_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` columns to each document.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a sequence of
    ``window`` consecutive words that also occurs elsewhere, in the same document or another. All occurrences are
    removed, so no tie-breaking is needed and no copy of a duplicate row is preferred. Windows are matched against the
    original input only and are compared by 128-bit digest.

    Spans are ranges of word positions. ``kept_text`` preserves the original whitespace between words and equals the
    original text if nothing is removed. A null text has no words and yields ``""``.
    """
    removal_cols = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return unpack_rows(
        _with_removals(docs, window),
        **removal_cols,
        kept_text=F.coalesce("cut.kept_text", whole_text("row.text")),
    )


def deduplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove the spans identified by ``annotate_repeats``, preserving the input columns.

    Documents with removed words get an updated ``text`` and, if the column exists, ``n_chars``. Documents that lose
    all their words are dropped. All others are unchanged, including null and empty texts.
    """
    kept_text = F.col("cut.kept_text")
    updated_cols = {"text": F.coalesce(kept_text, F.col("row.text"))}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.coalesce(F.length(kept_text), F.col("row.n_chars"))
    return unpack_rows(
        _with_removals(docs, window).where(kept_text.isNull() | (kept_text != "")),
        **updated_cols,
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def find_candidate_anchors(docs: DataFrame, window: int) -> DataFrame:
    """First pass: for each row key, return the positions of ``anchors`` that the merged sketch flags as repeated."""
    num_shards = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(total_text_bytes(docs) / TEXT_BYTES_PER_SHARD),
    )
    texts_df = docs.select(*row_key(), whole_text().alias("text"))
    entries_df = map_partitions(
        texts_df, partial(_partition_sketches, window), _SKETCH_ENTRY_SCHEMA
    ).repartition(num_shards, "key")
    candidates_df = map_partitions(
        entries_df, _merge_and_estimate, f"{ROW_KEY_SCHEMA}, anchor int"
    )
    return candidates_df.groupBy(*ROW_KEY).agg(F.collect_set("anchor").alias("anchors"))


def count_min_estimates(
    keys: np.ndarray, counts: np.ndarray, width: int, depth: int = SKETCH_DEPTH
) -> np.ndarray:
    """Build a count-min sketch and return each key's estimated count, an upper bound on its true total."""
    estimates = np.full(len(keys), np.inf)
    for _ in range(depth):
        keys = mix64(keys + 1)
        cells = (keys % width).astype(np.intp)
        np.minimum(estimates, np.bincount(cells, counts, width)[cells], out=estimates)
    return estimates


def _with_removals(docs: DataFrame, window: int) -> DataFrame:
    """Return each document as a ``row`` struct, with its removal results in a ``cut`` struct."""
    if window < 1:
        raise ValueError("a window has at least one word")
    with eager_shuffle_cleanup(docs.sparkSession):
        anchors_df = Workspace.fresh(docs.sparkSession, "repeats").save(
            find_candidate_anchors(docs, window)
        )
    # Both joins read all of these columns, so Spark can shuffle the texts once and reuse the exchange.
    keyed_df = with_row_key(docs)
    unique_windows_df = _find_unique_windows(keyed_df.join(anchors_df, ROW_KEY), window)
    joined_df = keyed_df.join(anchors_df, ROW_KEY, "left").join(
        unique_windows_df, ROW_KEY, "left"
    )
    removals = map_slices(
        partial(_remove_repeated_spans, window),
        _REMOVAL_SCHEMA,
        whole_text("row.text"),
        F.col("anchors"),
        F.col("unique"),
    )
    return joined_df.select("row", removals.alias("cut"))


def _anchor_slack(window: int) -> int:
    """Return the window length minus the anchor length, in words."""
    return window // 3


def _select_anchors(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct anchors of all windows, each with its position in the text and its hash as ``key``."""
    words = Words.of(batch["text"])
    hashes = rolling_hashes(words.hashes(), window - _anchor_slack(window))
    # Pack the position into the low bits so the minimum selects the lowest hash, with ties going to the leftmost.
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(words), dtype=np.uint64)
    rolling_min = sort_keys.copy()
    for shift in range(1, _anchor_slack(window) + 1):
        np.minimum(rolling_min[:-shift], sort_keys[shift:], out=rolling_min[:-shift])
    positions = (rolling_min[words.window_starts(window)] & _POSITION_MASK).astype(
        np.intp
    )
    positions = positions[run_starts(positions)]
    return _locate_words(batch, words, positions, "anchor").append_column(
        "key", pa.array(hashes[positions].view(np.int64))
    )


def _locate_words(
    batch: pa.RecordBatch, words: Words, positions: np.ndarray, col_name: str
) -> pa.RecordBatch:
    """Map batch-wide word positions to their row keys and positions within each text."""
    text_indices = words.texts[positions]
    return (
        batch.select(ROW_KEY)
        .take(text_indices)
        .append_column(
            col_name, pa.array(positions - words.offsets[text_indices], pa.int32())
        )
    )


def _partition_sketches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sparse sketches with one entry per key and counts capped at 2.

    Further occurrences of a key are already known to be duplicates. They are emitted under synthetic keys to avoid
    skew, since a passage found in most documents would otherwise overload one shard.
    """
    for chunk in chunk_by_size(
        map(partial(_select_anchors, window), batches), ENTRIES_PER_PARTITION_SKETCH
    ):
        entries = pa.concat_batches(chunk)
        keys = entries["key"].to_numpy()
        _, first_indices, inverse, key_counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        shuffle_keys = mix64(
            (entries["row_hash"].to_numpy() + entries["anchor"].to_numpy()).view(
                np.uint64
            )
        ).view(np.int64)
        shuffle_keys[first_indices] = keys[first_indices]
        counts = pa.array(np.minimum(key_counts, 2).astype(np.int8)[inverse])
        yield entries.drop_columns("key").append_column(
            "key", pa.array(shuffle_keys)
        ).append_column("count", counts)


def _merge_and_estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if shard_batches := list(batches):
        shard = pa.Table.from_batches(shard_batches)
        keys = shard["key"].to_numpy().view(np.uint64)
        counts = shard["count"].to_numpy()
        is_candidate = (
            count_min_estimates(keys, counts, CELLS_PER_ENTRY * len(keys)) > 1
        )
        yield from shard.select([*ROW_KEY, "anchor"]).filter(is_candidate).to_batches()


def _find_unique_windows(candidates_df: DataFrame, window: int) -> DataFrame:
    """Second pass: for each row key, return the starts of candidate windows that are ``unique`` (false positives).

    A unique window has only one location, which avoids joining each window back to all its occurrences.
    """
    texts_df = candidates_df.withColumn(
        "row", F.col("row").withField("text", whole_text("row.text"))
    )
    schema = f"{ROW_KEY_SCHEMA}, start int, high long, low long"
    return (
        map_partitions(
            texts_df, partial(map, partial(_hash_candidate_windows, window)), schema
        )
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("occurrences"),
            *(F.min(name).alias(name) for name in (*ROW_KEY, "start")),
        )
        .where(F.col("occurrences") == 1)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("start").alias("unique"))
    )


def _hash_candidate_windows(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["row"].field("text"))
    starts = np.flatnonzero(_candidate_start_mask(words, batch["anchors"], window))
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, words.phrases(starts, starts + window)),
        "S16",
        len(starts),
    )
    high, low = map(pa.array, digests.view(np.int64).reshape(-1, 2).T)
    return (
        _locate_words(batch, words, starts, "start")
        .append_column("high", high)
        .append_column("low", low)
    )


def _candidate_start_mask(
    words: Words, anchors: pa.ListArray, window: int
) -> np.ndarray:
    """Return a mask of the words that start a window containing a candidate anchor."""
    contains_anchor = _coverage_mask(
        np.maximum(_to_global_positions(words, anchors) - _anchor_slack(window), 0),
        _anchor_slack(window) + 1,
        len(words),
    )
    is_window_start = np.zeros(len(words), bool)
    is_window_start[words.window_starts(window)] = True
    return contains_anchor & is_window_start


def _to_global_positions(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text word positions to batch-wide positions."""
    values, offsets = from_lists(positions)
    return values + words.offsets[parent_indices(np.diff(offsets))]


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions, marking those covered by any range ``[start, start + length)``."""
    deltas = np.bincount(starts, minlength=size + length) - np.bincount(
        starts + length, minlength=size + length
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_repeated_spans(
    window: int, texts: pa.Array, anchors: pa.ListArray, unique: pa.ListArray
) -> pa.StructArray:
    """Return the removal results for each text. ``kept_text`` is null for unchanged texts to avoid sending them back."""
    words = Words.of(texts)
    is_repeat_start = _candidate_start_mask(words, anchors, window)
    is_repeat_start[_to_global_positions(words, unique)] = False
    word_removed = _coverage_mask(np.flatnonzero(is_repeat_start), window, len(words))
    text_indices = words.texts
    n_removed = np.bincount(text_indices[word_removed], minlength=len(texts))

    starts = run_starts(2 * text_indices + word_removed)
    stops = np.append(starts, len(words))[1:]
    run_removed = word_removed[starts]
    text_offsets = words.offsets[text_indices[starts[run_removed]]]
    spans = to_struct(
        first=starts[run_removed] - text_offsets, stop=stops[run_removed] - text_offsets
    )

    byte_offsets = np.append(words.starts, len(words.data))
    kept_runs = list(
        map(
            slice, byte_offsets[starts[~run_removed]], byte_offsets[stops[~run_removed]]
        )
    )
    kept_texts = [
        (
            b"".join(words.data[run] for run in kept_runs[start:stop]).rstrip()
            if count
            else None
        )
        for count, (start, stop) in zip(
            n_removed,
            pairwise(np.searchsorted(starts[~run_removed], words.offsets)),
            strict=True,
        )
    ]
    return to_struct(
        n_words=words.counts,
        n_removed=n_removed,
        removed_spans=to_lists(
            spans, np.searchsorted(starts[run_removed], words.offsets)
        ),
        kept_text=pa.array(kept_texts, pa.string()),
    )
