"""Distributed count aggregation for high-cardinality keys, with nearly as many keys as words in the corpus.

One Spark row per n-gram would shuffle several times the size of the text. Instead, each task pre-aggregates its
counts and emits one row per shard: a *packet* of all its keys for that shard, compressed to about four bytes per key.
Partitioning uses the hash of the full key, so frequent words or contexts do not cause skew.

A *table* is an unsigned integer array with one column per key. The leading rows hold the key and the rest hold counts.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.arrays import column_hashes, run_starts
from cellmeter.llm.tasks import chunk_by_size

PACKET_SCHEMA = "shard long, packet binary"
KEY_BATCH_SIZE = 1 << 20


def sum_by_key(table: np.ndarray, key_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key; return the sorted hashes of the distinct keys and the aggregated table."""
    hashes = column_hashes(table[:key_rows])
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    key_indices = order[group_starts]
    totals = np.empty((len(table), len(group_starts)), np.uint64)
    for i, row in enumerate(table):
        totals[i] = (
            row.take(key_indices)
            if i < key_rows
            else np.add.reduceat(row.take(order), group_starts)
        )
    return hashes[key_indices], totals


def pack_by_shard(table: np.ndarray, key_rows: int, n_shards: int) -> pa.RecordBatch:
    """Sum counts by key, hash-partition the keys and encode one packet per non-empty shard."""
    hashes, table = sum_by_key(table, key_rows)
    shard_ids = hashes % n_shards
    order = np.argsort(shard_ids << 32 | np.minimum(table[0], 0xFFFFFFFF))
    for row in (shard_ids, *table):
        row[:] = row.take(order)
    starts = run_starts(shard_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _packed(table[:, start:stop], compressor)
        for start, stop in pairwise([*starts, len(shard_ids)])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int64),
            "packet": pa.array(payloads, pa.binary()),
        }
    )


def reduce_shards(
    packets: DataFrame,
    n_shards: int,
    key_rows: int,
    count_rows: int,
    finalize: Callable[[int, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Aggregate the packets of every shard, including empty shards, and return the packets that ``finalize`` emits.

    ``finalize`` receives the shard id and the output of ``sum_by_key``. A task holds the distinct keys of only one
    shard in memory at a time.
    """

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        payloads = (
            packet.as_py()
            for part in ([first_batch], batches)
            for batch in part
            for packet in batch["packet"]
        )
        tables = (
            _decode_packet(payload, key_rows + count_rows)
            for payload in payloads
            if payload
        )
        hashes = np.empty(0, np.uint64)
        table = np.empty((key_rows + count_rows, 0), np.uint64)
        for parts in chunk_by_size(tables, KEY_BATCH_SIZE, lambda part: part.shape[1]):
            table = np.hstack([table, *parts])
            parts.clear()
            hashes, table = sum_by_key(table, key_rows)
        yield from finalize(first_batch["shard"][0].as_py(), hashes, table)

    empty_packets = packets.sparkSession.range(n_shards).select(
        F.col("id").alias("shard"), F.lit(b"").alias("packet")
    )
    return (
        packets.union(empty_packets)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, PACKET_SCHEMA)
    )


def _packed(table: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Encode a table as a header of per-row byte widths, then each row's byte planes, least significant first.

    Each plane is flushed separately so that it gets its own entropy coding. The first row is sorted, so it is
    delta-encoded.
    """
    rows = [np.diff(table[0], prepend=np.uint64(0)), *table[1:]]
    widths = [max(1, (int(row.max()).bit_length() + 7) // 8) for row in rows]
    stream = compressor.compressobj(sum(widths) * table.shape[1])
    parts = [bytes(widths)]
    for row, width in zip(rows, widths, strict=True):
        for plane in row.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def _decode_packet(payload: bytes, n_rows: int) -> np.ndarray:
    widths = payload[:n_rows]
    planes = np.frombuffer(zstandard.decompress(payload[n_rows:]), np.uint8).reshape(
        sum(widths), -1
    )
    table = np.zeros((n_rows, planes.shape[1]), "<u8")
    plane_iter = iter(planes)
    for row, width in zip(table, widths, strict=True):
        for byte in range(width):
            row.view(np.uint8)[byte::8] = next(plane_iter)
    np.cumsum(table[0], out=table[0])
    return table
