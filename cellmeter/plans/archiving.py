"""Jobs to copy, expire and repair archives partitioned by hour."""

import re
from itertools import groupby
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter.folders import Folder
from cellmeter.functions.time import (
    Instant,
    is_partition_before,
    hour_partition_values,
    hour_partition_columns,
)
from cellmeter.operators.repeats import merge_duplicate_counts, with_duplicate_counts
from cellmeter.schemas import (
    BIGINT,
    HOUR_PARTITION,
    STORED_USAGE,
    USAGE_MESSAGE,
    columns,
)
from cellmeter.session import limit_task_size
from cellmeter.sources.archive import (
    DATA_FILE_GLOB,
    EXPIRED_PREFIX,
    Expiry,
    read_archive,
    read_hour,
    validate_no_stream_metadata,
    overwrite_hour_partitions,
)

REPAIRED_USAGE = columns(columns(USAGE_MESSAGE, copies=BIGINT), HOUR_PARTITION)
SUPERSEDED_PREFIX = "_superseded-"


def validate_no_overlap(
    spark: SparkSession, source_root: str, target_root: str
) -> None:
    """Raise ``ValueError`` if one archive is nested in the other, which would make the outer one unreadable."""
    source = Folder(spark, source_root)
    target = Folder(spark, target_root)
    if source.contains(target) or target.contains(source):
        raise ValueError(
            f"the archives {source_root} and {target_root} must not lie inside one another"
        )


def copy_to_history(
    spark: SparkSession,
    source_root: str,
    history_root: str,
    hour: Instant | None = None,
    schema: StructType = STORED_USAGE,
) -> None:
    """Copy one hourly partition, or the whole archive, to history, compacting files without changing rows.

    Recopying an hour overwrites only that partition. Hours that expire to this history are left to ``expire_partitions``.
    """
    validate_no_overlap(spark, source_root, history_root)
    df = (
        read_archive(spark, source_root, schema)
        if hour is None
        else read_hour(spark, source_root, hour, schema)
    )
    expiry = Expiry.of(Folder(spark, source_root))
    if expiry and expiry.history_root == Folder(spark, history_root).uri:
        df = df.where(~is_partition_before(expiry.cutoff))
    overwrite_hour_partitions(df, history_root)


def expire_partitions(
    spark: SparkSession, live_root: str, history_root: str, cutoff: Instant
) -> None:
    """Move the files of all partitions before the ``cutoff`` hour from a live archive to history.

    Files are renamed rather than copied, so each exists in exactly one archive at any time, no rows are read, and an
    interrupted or repeated run cannot lose or duplicate data. Both archives must therefore share a file system.
    Late-arriving rows are moved on the next run, and partitions with a null partition value never expire.

    An existing history copy of an expired partition may be missing late rows, so its files are hidden with the
    ``_superseded-`` prefix. Nothing is deleted.
    """
    validate_no_overlap(spark, live_root, history_root)
    live = Folder(spark, live_root)
    history = Folder(spark, history_root)
    validate_no_stream_metadata(live)
    if urlsplit(live.uri)[:2] != urlsplit(history.uri)[:2]:
        raise ValueError(
            f"{live_root} and {history_root} must be on the same file system"
        )
    if (
        previous_expiry := Expiry.of(live)
    ) and previous_expiry.history_root != history.uri:
        raise ValueError(
            f"{live_root} already expires to {previous_expiry.history_root}"
        )
    history.make()
    Expiry(cutoff, history.uri).note_in(live)

    cutoff_values = list(hour_partition_values(cutoff).values())
    for partition_path, files in groupby(
        live.matching(DATA_FILE_GLOB), lambda file: file.rpartition("/")[0]
    ):
        partition_values = list(map(int, re.findall(r"=(-?\d+)", partition_path)))
        if (
            len(partition_values) == len(cutoff_values)
            and partition_values < cutoff_values
        ):
            _move_hour([live / file for file in files], history / partition_path)


def _move_hour(files: list[Folder], target: Folder) -> None:
    for name in target.names():
        if not name.startswith((EXPIRED_PREFIX, "_", ".")):
            (target / name).move_to(target / f"{SUPERSEDED_PREFIX}{name}")
    for file in files:
        file.move_to(target / f"{EXPIRED_PREFIX}{file.name}")


def repair_archive(
    spark: SparkSession, source_root: str, repaired_root: str
) -> DataFrame:
    """Deduplicate messages, write them partitioned by UTC event hour, and return the new archive.

    ``copies`` records the number of source rows for each message.

    A single range shuffle both co-locates duplicates and limits each hour to a few tasks. A device's messages stay
    adjacent in the shuffle and the output files, so their repeated strings compress well.
    """
    validate_no_overlap(spark, source_root, repaired_root)
    sort_cols = [*HOUR_PARTITION.names, "id", "antenna_id", "app", "timestamp", "bytes"]
    counted = with_duplicate_counts(
        read_archive(spark, source_root).select(*USAGE_MESSAGE.names)
    )
    repartitioned = (
        counted.withColumns(hour_partition_columns("timestamp"))
        .sortWithinPartitions(*sort_cols)
        .repartitionByRange(*sort_cols)
    )
    deduplicated = (
        merge_duplicate_counts(repartitioned, sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*REPAIRED_USAGE.names)
    )
    with limit_task_size(spark):
        overwrite_hour_partitions(deduplicated, repaired_root, rebalance=False)
    return read_archive(spark, repaired_root, REPAIRED_USAGE)
