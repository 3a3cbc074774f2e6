"""Utilities for running NumPy and Arrow code in Spark tasks on size-bounded slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.folders import Folder, new_work_folder
from cellmeter.session import settings

# Intermediate arrays are tens of times larger than a slice, so worker memory scales with this or the largest row.
SLICE_BYTES = 1 << 20

_PACKAGE = Path(__file__).parents[1]
_shipped_apps: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive Spark already ships."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_apps or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        target = Folder(spark, new_work_folder(spark, "code")) / "cellmeter-tasks.zip"
        target.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _shipped_apps.add(spark.sparkContext.applicationId)


def map_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes one Arrow array per input column and returns one value per row."""
    ship_package(SparkSession.active())

    def apply(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, inputs), size):
            yield func(*batch.columns)

    # Mark as nondeterministic so the optimiser does not duplicate the call in every filter and projection that uses it.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return udf(
        F.struct(*(column.alias(f"input_{i}") for i, column in enumerate(columns)))
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of size-bounded Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(slice_batches(batches))), schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices of about ``size`` bytes of string, binary and list data."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(sum(map(_row_bytes, batch.columns))) // size
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def chunk_by_size[T](
    items: Iterable[T], size: int, size_func: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once it reaches ``size``. The last chunk may be smaller."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action. Use when the result is persisted."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _row_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.zeros(len(column), np.int64)
