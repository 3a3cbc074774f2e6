"""Path helpers for any file system Spark supports, and scratch space shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cellmeter.session import is_local, java_class


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return _call_filesystem(self, "makeQualified").toString().rstrip("/")

    def exists(self) -> bool:
        return _call_filesystem(self, "exists")

    def is_file(self) -> bool:
        return _call_filesystem(self, "isFile")

    def size(self) -> int:
        """Return the file size in bytes."""
        return _call_filesystem(self, "getFileStatus").getLen()

    def contains(self, other: "Folder") -> bool:
        """Check whether ``other`` is this folder or a descendant, comparing fully qualified URIs."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in _paths_from_statuses(
                self.spark, _call_filesystem(self, "listStatus")
            )
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        escaped = Folder(self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path))
        matches = _paths_from_statuses(
            self.spark, _call_filesystem(escaped / pattern, "globStatus")
        )
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
        )

    def entries(self) -> list["Folder"]:
        return [self / name for name in self.names()]

    def make(self) -> None:
        _call_filesystem(self, "mkdirs")

    def move_to(self, target: "Folder") -> None:
        """Rename a file within its file system, creating parent folders as needed. Never overwrites the target."""
        Folder(self.spark, target.path.rpartition("/")[0]).make()
        if target.exists() or not _call_filesystem(
            self, "rename", _hadoop_path(target)
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def touch(self) -> None:
        """Create an empty marker file at this path if it does not exist."""
        _call_filesystem(self, "createNewFile")

    def write_bytes(self, content: bytes) -> None:
        stream = _call_filesystem(self, "create")
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = _call_filesystem(self, "open")
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def is_complete(self) -> bool:
        """Check whether this folder has a ``_SUCCESS`` marker."""
        return (self / "_SUCCESS").exists()

    def mark_complete(self) -> None:
        (self / "_SUCCESS").touch()


class Workspace:
    """Intermediate tables materialized under one folder.

    Materializing a table truncates its lineage, and the data survives executor loss. An instance can delete only
    the tables that it wrote.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: list[Folder] = []

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Workspace":
        return cls(Folder(spark, new_work_folder(spark, prefix)))

    def save(
        self, df: DataFrame, name: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back. The target folder must not already exist."""
        target = self.folder / (name or uuid.uuid4().hex)
        df.write.parquet(
            target.path, "errorifexists", list(partition_by) or None, compression="zstd"
        )
        target.mark_complete()
        self._written.append(target)
        return self.folder.spark.read.schema(df.schema).parquet(target.path)

    def discard_all_but(self, num_to_keep: int) -> None:
        """Delete the tables saved by this instance, except for the ``num_to_keep`` most recent."""
        while len(self._written) > num_to_keep:
            _call_filesystem(self._written.pop(0), "delete", True)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A new path below the shared folder that the cluster names in ``spark.checkpoint.dir``.

    A local session that names none works in a temporary folder; its settings stay as they are.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _local_temp_folder()).rstrip('/')}/cellmeter/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="cellmeter-")


def _paths_from_statuses(spark: SparkSession, statuses) -> list[str]:
    """Return a listing's paths, joined in the JVM because fetching thousands one by one would take seconds."""
    paths = java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def _hadoop_path(folder: Folder):
    return java_class(folder.spark, "org.apache.hadoop.fs.Path")(folder.path)


def _call_filesystem(folder: Folder, method: str, *args):
    """Call a method of Hadoop's ``FileSystem`` on a folder's path."""
    path = _hadoop_path(folder)
    file_system = path.getFileSystem(folder.spark._jsc.hadoopConfiguration())
    return getattr(file_system, method)(path, *args)
