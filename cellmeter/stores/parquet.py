"""Parquet store under one root directory, for results too large for a database or when no database is available."""

import uuid
from collections.abc import Callable, Collection, Mapping

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cellmeter.folders import Folder, Workspace
from cellmeter.functions.time import DAY, HOUR, hour_of_day, utc_day
from cellmeter.stores.base import Hours, Store, merge_into_spans, is_within_spans
from cellmeter.stores.tables import Table

PERIOD_COLUMN = "period"
VERSION_COLUMN = "version"
# Older snapshot versions are retained because a reader may still be using one. The limit applies to the versions
# written by a single run, such as a stream; versions from other runs are never deleted.
RETAINED_VERSIONS = 3
# Replacements are staged under ``PENDING_DIR``, with a manifest of the partitions to replace and progress markers.
PENDING_DIR = "_pending"
REPLACES = "_replaces"
READY_MARKER = "_READY"
APPLIED_MARKER = "_APPLIED"


class ParquetStore(Store):
    """Stores time-series tables in ``<root>/<table>/period=<yyyymmdd or yyyymmddhh>`` partitions and snapshot
    tables in ``<root>/<table>/version=<n>`` partitions. Snapshot reads use the latest complete version.
    """

    def __init__(
        self, spark: SparkSession, root: str, names: Mapping[str, str] | None = None
    ):
        super().__init__(spark, names)
        self.root = Folder(spark, root)
        self._snapshots: dict[str, Workspace] = {}

    def folder(self, table: Table) -> Folder:
        return self.root / self.name_of(table)

    def prepare(self, table: Table) -> None:
        """Create the table if it is missing, and complete any replacement interrupted while swapping partitions."""
        if not self.folder(table).exists():
            table.no_rows(self.spark).write.parquet(
                self.folder(table).path, mode="ignore"
            )
        for staging_dir in (self.folder(table) / PENDING_DIR).entries():
            if (staging_dir / READY_MARKER).exists() and not (
                staging_dir / APPLIED_MARKER
            ).exists():
                self._apply(table, staging_dir)

    def read(
        self, table: Table, starts: Collection[int] | None = None, length: int = HOUR
    ) -> DataFrame:
        if not self.folder(table).exists():
            raise FileNotFoundError(f"no table at {self.folder(table).path}")
        if table.time is None:
            latest_version = self.version(table)
            return self._load(
                table, [self.folder(table) / latest_version] if latest_version else []
            )
        if starts is None:
            return self._load(table, [self.folder(table)])
        df = self._load(
            table, self._periods_of(table, {start - start % HOUR for start in starts})
        )
        return (
            df
            if length == table.folder_seconds
            else df.where(is_within_spans(table.time, merge_into_spans(starts, length)))
        )

    def version(self, table: Table) -> str | None:
        return next(
            (
                folder.name
                for folder in reversed(self._entries(table, VERSION_COLUMN))
                if folder.is_complete()
            ),
            None,
        )

    def occupied_hours(self, table: Table) -> set[int]:
        return {
            hour
            for partition in self._entries(table, PERIOD_COLUMN)
            for hour in _hours_in(table, partition)
        }

    def latest_second(self, table: Table) -> int | None:
        for partition in reversed(self._entries(table, PERIOD_COLUMN)):
            latest = (
                self._load(table, [partition])
                .agg(F.unix_seconds(F.max(table.time)))
                .first()[0]
            )
            if latest is not None:
                return latest
        return None

    def append(self, table: Table, rows: DataFrame) -> None:
        # Use a unique attempt ID: Hadoop commits all task output under that ID, even output left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)
        }
        _period_writer(table, rows).options(**attempt_options).mode("append").parquet(
            self.folder(table).path
        )

    def replace(self, table: Table, rows: DataFrame, hours: Hours) -> None:
        """Replace the given hours, fully staging the new partitions before swapping them in to avoid data loss."""
        partitions = self._periods_of(table, hours)
        if not partitions:
            self.append(table, rows)
            return
        retained_hours = {
            hour for partition in partitions for hour in _hours_in(table, partition)
        } - set(hours)
        workspace = Workspace(self.folder(table) / PENDING_DIR)
        staging_dir = workspace.folder / uuid.uuid4().hex
        workspace.save(
            table.conform(rows).union(self.read(table, retained_hours)),
            staging_dir.name,
        )
        (staging_dir / REPLACES).write_text(
            "\n".join(partition.name for partition in partitions)
        )
        (staging_dir / READY_MARKER).touch()
        self._apply(table, staging_dir)
        workspace.discard_all_but(0)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        versions = self._snapshots.setdefault(table.name, Workspace(self.folder(table)))
        latest_version = max(
            map(_parse_partition_value, self._entries(table, VERSION_COLUMN)), default=0
        )
        versions.save(table.conform(rows), f"{VERSION_COLUMN}={latest_version + 1}")
        versions.discard_all_but(RETAINED_VERSIONS)

    def stream_appender(self, table: Table) -> Callable[[DataFrame], None]:
        """Return an appender that compacts the previously latest partition once a newer one is created."""
        append = self.appender(table)
        latest = self._entries(table, PERIOD_COLUMN)[-1:]

        def append_and_compact(rows: DataFrame) -> None:
            nonlocal latest
            append(rows)
            previous, latest = latest, self._entries(table, PERIOD_COLUMN)[-1:]
            if (
                previous
                and previous != latest
                and sum(name.endswith(".parquet") for name in previous[0].names()) > 1
            ):
                self.replace(
                    table, self._load(table, previous), _hours_in(table, previous[0])
                )

        return append_and_compact

    def _apply(self, table: Table, staging_dir: Folder) -> None:
        names_to_replace = set((staging_dir / REPLACES).read_text().split())
        files_before = {
            partition: partition.names()
            for partition in self._entries(table, PERIOD_COLUMN)
            if partition.name in names_to_replace
        }
        writer = _period_writer(table, self._load(table, [staging_dir]))
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.folder(table).path
        )
        # Dynamic overwrite only replaces partitions that receive rows, so truncate the rest explicitly.
        for partition, files in files_before.items():
            if partition.names() == files:
                table.no_rows(self.spark).write.parquet(
                    partition.path, mode="overwrite"
                )
        (staging_dir / APPLIED_MARKER).touch()

    def _entries(self, table: Table, partition_col: str) -> list[Folder]:
        """List the table's period or version partitions, oldest first."""
        partitions = [
            entry
            for entry in self.folder(table).entries()
            if entry.name.startswith(f"{partition_col}=")
        ]
        return sorted(partitions, key=_parse_partition_value)

    def _periods_of(self, table: Table, hours: Hours) -> list[Folder]:
        requested_hours = set(hours)
        if not requested_hours:
            return []
        return [
            partition
            for partition in self._entries(table, PERIOD_COLUMN)
            if not requested_hours.isdisjoint(_hours_in(table, partition))
        ]

    def _load(self, table: Table, folders: list[Folder]) -> DataFrame:
        if not folders:
            return table.no_rows(self.spark)
        paths = [folder.path for folder in folders]
        return (
            self.spark.read.schema(table.schema)
            .parquet(*paths)
            .select(*table.schema.names)
        )


def _parse_partition_value(folder: Folder) -> int:
    return int(folder.name.partition("=")[2])


def _hours_in(table: Table, partition: Folder) -> range:
    date, hour = (
        (_parse_partition_value(partition), 0)
        if table.folder_seconds == DAY
        else divmod(_parse_partition_value(partition), 100)
    )
    day = np.datetime64(
        f"{date // 10_000:04}-{date // 100 % 100:02}-{date % 100:02}", "s"
    )
    start = int(day.astype(np.int64)) + hour * HOUR
    return range(start, start + table.folder_seconds, HOUR)


def _period_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by period.

    Rebalancing writes a small partition as one file and splits a large one across tasks according to its size.
    Files are sorted by time, so reading a range of a few seconds skips most Parquet pages.
    """
    epoch_seconds = F.unix_seconds(table.time)
    day = utc_day(epoch_seconds)
    period = (
        F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    )
    if table.folder_seconds != DAY:
        period = period * 100 + hour_of_day(epoch_seconds)
    rebalanced_df = (
        table.conform(rows)
        .withColumn(PERIOD_COLUMN, period)
        .hint("rebalance", PERIOD_COLUMN)
    )
    return rebalanced_df.sortWithinPartitions(
        PERIOD_COLUMN, table.time
    ).write.partitionBy(PERIOD_COLUMN)
