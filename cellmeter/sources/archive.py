"""Parquet archives partitioned by ``year=/month=/day=/hour=``.

Partitions contain only committed files, so reading an hour only needs to list that partition. Old partitions of a
live archive may have expired to a history archive. An expiry marker records its location, so reads include those rows.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter.folders import Folder, Workspace
from cellmeter.functions.time import (
    HOUR,
    Instant,
    epoch_seconds,
    in_hour_partitions,
    hour_partition_values,
)
from cellmeter.schemas import HOUR_PARTITION, STORED_USAGE

STREAM_METADATA_DIR = "_spark_metadata"
INCOMING_DIR = "_incoming"
EXPIRIES_DIR = "_expiries"
# In a history archive, this prefix distinguishes expired files from copies of live partitions.
EXPIRED_PREFIX = "expired-"
DATA_FILE_GLOB = "year=*/month=*/day=*/hour=*/[!_.]*"


@dataclass(frozen=True)
class Expiry:
    """Marker recording that files in partitions before ``cutoff`` may have been moved to ``history_root``."""

    cutoff: Instant
    history_root: str

    @classmethod
    def of(cls, archive: Folder) -> "Expiry | None":
        cutoffs = [
            int(name) for name in (archive / EXPIRIES_DIR).names() if name.isdigit()
        ]
        if not cutoffs:
            return None
        return cls(
            datetime.fromtimestamp(max(cutoffs), UTC),
            (archive / EXPIRIES_DIR / str(max(cutoffs))).read_text(),
        )

    def note_in(self, archive: Folder) -> None:
        markers = archive / EXPIRIES_DIR
        marker = markers / str(max(epoch_seconds(self.cutoff, HOUR), 0))
        temp_file = markers / f"draft-{uuid.uuid4().hex}"
        if not marker.exists():
            temp_file.write_text(self.history_root)
            temp_file.move_to(marker)


class ArchiveWriter:
    """Appends batches to a live archive idempotently, so retries do not create duplicates.

    Each batch is written to a staging directory hidden from readers, then its files are moved into their partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.archive = Folder(spark, root)
        validate_no_stream_metadata(self.archive)
        self.archive.make()
        self._incoming = Workspace(self.archive / INCOMING_DIR)

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch that includes the partition columns. Any retry must happen before the next batch starts.

        Late messages spread a batch over many hourly partitions. Rebalancing writes one file for each instead of one
        per task, while still splitting the current hour across as many tasks as its size requires.
        """
        attempts = [
            entry
            for entry in self._incoming.folder.entries()
            if entry.name.rpartition("-")[0] == batch_id
        ]
        staging_dir = next(filter(Folder.is_complete, attempts), None)
        if staging_dir is None:
            staging_dir = self._incoming.folder / f"{batch_id}-{uuid.uuid4().hex}"
            self._incoming.save(
                df.hint("rebalance", *HOUR_PARTITION.names),
                staging_dir.name,
                HOUR_PARTITION.names,
            )
        for file in staging_dir.matching(DATA_FILE_GLOB):
            (staging_dir / file).move_to(self.archive / file)
        self._incoming.discard_all_but(1)


def read_archive(
    spark: SparkSession, root: str, schema: StructType = STORED_USAGE
) -> DataFrame:
    """Read a full archive, including expired hours, or an unpartitioned export that has the partition columns."""
    return _union_expired(Folder(spark, root), schema, None)


def read_unexpired(
    spark: SparkSession, root: str, schema: StructType = STORED_USAGE
) -> DataFrame:
    """Read only the rows stored under ``root``, ignoring its history archive."""
    return _read(Folder(spark, root), schema, None)


def read_hours(
    spark: SparkSession,
    root: str,
    instants: Sequence[Instant],
    schema: StructType = STORED_USAGE,
) -> DataFrame:
    """Read the UTC hour partitions that contain ``instants``, regardless of the rows' event timestamps."""
    partitions = {
        "/".join(
            f"{name}={value}" for name, value in hour_partition_values(instant).items()
        )
        for instant in instants
    }
    return _union_expired(Folder(spark, root), schema, sorted(partitions)).where(
        in_hour_partitions(*instants)
    )


def read_hour(
    spark: SparkSession, root: str, instant: Instant, schema: StructType = STORED_USAGE
) -> DataFrame:
    """Read one hour with ``read_hours``, adding pushdown filters so unpartitioned exports can skip row groups."""
    df = read_hours(spark, root, [instant], schema)
    for name, value in hour_partition_values(instant).items():
        df = df.where(F.col(name) == value)
    return df


def overwrite_hour_partitions(
    df: DataFrame, root: str, *, rebalance: bool = True
) -> None:
    """Overwrite the hourly partitions present in ``df``, leaving all other partitions unchanged.

    Rebalancing writes one file for a small partition and splits a large one across as many tasks as its size
    requires. Data that is already range-partitioned by hour can skip that shuffle.
    """
    validate_no_stream_metadata(Folder(df.sparkSession, root))
    (
        (df.hint("rebalance", *HOUR_PARTITION.names) if rebalance else df)
        .write.partitionBy(*HOUR_PARTITION.names)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(root)
    )


def _union_expired(
    archive: Folder, schema: StructType, partitions: Sequence[str] | None
) -> DataFrame:
    """Union the live rows with any that have expired to the history archive.

    Live files are listed first, so a file that expires concurrently fails the read instead of being silently missed.
    """
    live_df = _read(archive, schema, partitions)
    if expiry := Expiry.of(archive):
        return live_df.union(
            _read(
                Folder(archive.spark, expiry.history_root),
                schema,
                partitions,
                f"{EXPIRED_PREFIX}*",
            )
        )
    return live_df


def _read(
    archive: Folder,
    schema: StructType,
    partitions: Sequence[str] | None,
    glob: str | None = None,
) -> DataFrame:
    """Read at least the given partitions. Unpartitioned exports and Spark file sink outputs are listed in full."""
    reader = archive.spark.read.schema(schema)
    names = archive.names()
    if (
        partitions is None
        or STREAM_METADATA_DIR in names
        or not any(name.startswith("year=") for name in names)
    ):
        return reader.parquet(archive.path, pathGlobFilter=glob).select(*schema.names)
    existing_paths = [
        (archive / partition).path
        for partition in partitions
        if (archive / partition).exists()
    ]
    return (
        reader.option("basePath", archive.path)
        .parquet(*existing_paths, pathGlobFilter=glob)
        .select(*schema.names)
    )


def validate_no_stream_metadata(archive: Folder) -> None:
    if (archive / STREAM_METADATA_DIR).exists():
        raise ValueError(
            f"{archive.path} is written by a stream whose log would hide other rows from readers"
        )
