"""Direct file I/O from Spark tasks, on a mounted path or any file system that Arrow can open by URI."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cellmeter.folders import Folder, new_work_folder


@contextmanager
def created(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``path`` on success, so failed or retried tasks are safe."""
    filesystem, fs_path = _resolve(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve(path)
    return filesystem.open_input_file(fs_path)


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map a file read-only, so that all workers on a node share its pages.

    Remote files are first downloaded to the executor's ``SparkFiles`` root directory.
    """
    filesystem, fs_path = _resolve(path)
    if not isinstance(filesystem, fs.LocalFileSystem):
        fs_path = str(
            Path(
                SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(path.encode())
            ).absolute()
        )
        if not Path(fs_path).exists():
            with open_input_file(path) as source, created(fs_path) as local_copy:
                local_copy.write(source.read_buffer())
    with pa.memory_map(fs_path) as file:
        return file.read_buffer()


def save_array(path: str, values: np.ndarray) -> None:
    with created(path) as stream:
        pa.ipc.write_tensor(pa.Tensor.from_numpy(values), stream)


def load_mapped_array(path: str) -> np.ndarray:
    """Load an array written by ``save_array`` as a read-only, zero-copy view."""
    return pa.ipc.read_tensor(pa.BufferReader(memory_map_file(path))).to_numpy()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the URI of a new shared temporary directory, and delete it with its contents on exit."""
    uri = Folder(spark, new_work_folder(spark, purpose)).uri
    filesystem, fs_path = _resolve(uri)
    filesystem.create_dir(fs_path)
    try:
        yield uri
    finally:
        filesystem.delete_dir(fs_path)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path. Local paths are not parsed as URIs, as Hadoop does not percent-encode them."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), str(Path(path.removeprefix("file:")).absolute())
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
