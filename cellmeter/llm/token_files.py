"""Write a corpus as a single ordered stream of bit-packed token ids, sharded across files, and read it back.

A folder contains the token files (see ``bit_packing``) and a Parquet ``manifest`` table that records each ``file``,
its ``start`` offset in the stream and its ``documents`` and ``tokens`` counts. Each task attempt uses unique file
names, and the manifest lists only files from committed attempts, so losing an executor does not affect the result.
"""

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter.folders import Folder
from cellmeter.llm import bit_packing, shared_files, tokenizing
from cellmeter.llm.arrays import little_endian_rows, run_starts
from cellmeter.llm.tasks import map_partitions
from cellmeter.llm.tokenizing import TextEncoder
from cellmeter.session import shuffle_partitions

TOKENS_PER_FILE = 1 << 28
_IDS_PER_BATCH = 1 << 20
_MANIFEST_SCHEMA = "file string, start long, documents long, tokens long"


def write_corpus(
    docs: DataFrame,
    encoder: TextEncoder,
    folder: str,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Encode all documents and write them in ascending ``doc_id`` order, using the minimum bit width per token id.

    Null document ids sort first, and ties are broken by a hash of the text. Sorting happens before encoding
    because a sort reads its input twice.
    """
    sorted_docs = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    write(
        tokenizing.encode(sorted_docs, encoder),
        folder,
        bit_packing.bits_for(encoder.vocabulary_size),
        tokens_per_file,
    )


def write(
    encoded_df: DataFrame,
    folder: str,
    bits: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write ``doc_id`` and ``ids`` rows in input order. The folder must not already contain a manifest.

    Files roll over at a document boundary shortly after reaching ``tokens_per_file`` ids. A null sequence is
    written as empty. A null token id, or one that does not fit in ``bits`` bits, fails the job.
    """
    output_dir = Folder(encoded_df.sparkSession, folder)
    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    schema = "task long, part long, file string, documents long, tokens long"
    files_df = map_partitions(
        tokens_df, partial(_write_files, output_dir.uri, bits, tokens_per_file), schema
    )
    preceding_window = Window.orderBy("task", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.zeroifnull(F.sum("tokens").over(preceding_window)).alias("start")
    files_df.select("file", start_offset, "documents", "tokens").write.parquet(
        (output_dir / "manifest").path
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, global ``start`` offset, ``ids`` and checksum.

    ``ids_crc32`` is computed over the ids as little-endian uint32 values, regardless of their stored bit width.
    """
    files_df = _read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    schema = "doc_id long, start long, ids array<int>, ids_crc32 long"
    return map_partitions(
        files_df, partial(_read_files, Folder(spark, folder).uri), schema
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> np.ndarray:
    """Return the token ids in ``[start, stop)``, clipped to the stream's bounds, reading only the bytes needed."""
    files_df = _read_manifest(spark, folder).where(
        (F.col("start") < stop) & (F.col("start") + F.col("tokens") > start)
    )
    chunks = [np.empty(0, np.int32)]
    for entry in files_df.orderBy("start").collect():
        with shared_files.open_input_file(
            f"{Folder(spark, folder).uri}/{entry.file}"
        ) as file:
            local_range = max(start - entry.start, 0), min(
                stop - entry.start, entry.tokens
            )
            chunks.append(bit_packing.PackedFile(file).ids(*local_range))
    return np.concatenate(chunks)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _write_files(
    folder: str, bits: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for part, first_batch in enumerate(batches):
        file_name = f"{partition_id:07}-{part:04}-{uuid.uuid4().hex}.ids"
        with shared_files.created(f"{folder}/{file_name}") as stream:
            num_docs, num_tokens = bit_packing.write(
                stream,
                _take_until_token_limit(chain([first_batch], batches), limit),
                bits,
            )
        entry = {
            "task": partition_id,
            "part": part,
            "file": file_name,
            "documents": num_docs,
            "tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _take_until_token_limit(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        limit -= len(batch["ids"].flatten())
        if limit <= 0:
            return


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(map(pa.RecordBatch.to_pylist, batches)):
        with shared_files.open_input_file(f"{folder}/{entry['file']}") as file:
            packed_file = bit_packing.PackedFile(file)
            doc_offsets = packed_file.doc_starts[:-1] + entry["start"]
            for start, stop in pairwise(
                [*run_starts(doc_offsets // _IDS_PER_BATCH), len(doc_offsets)]
            ):
                ids = packed_file.documents(start, stop)
                metadata = {
                    "doc_id": packed_file.doc_ids[start:stop],
                    "start": doc_offsets[start:stop],
                }
                yield pa.record_batch(
                    {
                        **metadata,
                        "ids": ids,
                        "ids_crc32": [*map(zlib.crc32, little_endian_rows(ids))],
                    }
                )
