"""Start and monitor streaming queries, and write their output to tables with exactly-once semantics."""

import json
import threading
import uuid
import zlib
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellmeter.folders import Folder
from cellmeter.functions.time import hour_partition_columns, utc_day
from cellmeter.session import (
    cached,
    enable_overflow_checks,
    settings,
    shuffle_partitions,
)
from cellmeter.sources.archive import ArchiveWriter
from cellmeter.stores.base import Store
from cellmeter.stores.parquet import ParquetStore
from cellmeter.stores.tables import Table

POLL_SECONDS = 0.2
# RocksDB lets state exceed the heap size, and changelog checkpointing uploads only the changes on each commit.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Stateful queries run without AQE, but processing their output needs it to size files and split skewed partitions.
BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Neither overriding session settings to start a query nor PySpark's first ``foreachBatch`` call is thread-safe.
_START_LOCK = threading.Lock()

type BatchAction = Callable[[DataFrame, int], None]


def foreach_batch_writer(df: DataFrame, action: BatchAction) -> DataStreamWriter:
    """Return a writer that calls ``action`` with each micro-batch and its batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settings(batch_df.sparkSession, BATCH_SETTINGS):
            action(batch_df, batch_id)

    with _START_LOCK:
        return df.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True)
class Plan:
    """A streaming DataFrame that can become stale, such as one joined with a cached snapshot."""

    rows: DataFrame
    is_outdated: Callable[[], bool] = lambda: False
    release: Callable[[], object] = lambda: None

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Plan":
        return replace(self, rows=transform(self.rows))


class StalePlanError(Exception):
    """Raised before a micro-batch is processed, so the query can restart from that batch with a new plan."""


class _Query:
    """Wrapper around a running streaming query."""

    def __init__(self, query: StreamingQuery):
        self.running = query

    def attend[T](self, wait_fn: Callable[[StreamingQuery], T]) -> T:
        return wait_fn(self.running)

    def stop(self) -> None:
        self.running.stop()


class _RestartableQuery(_Query):
    """A query that restarts from its checkpoint when its plan is stale. The waiting thread performs the restart."""

    def __init__(
        self,
        make_plan: Callable[[], Plan],
        action: BatchAction,
        launch: Callable[..., StreamingQuery],
    ):
        self._make_plan = make_plan
        self._action = action
        self._launch = launch
        self._renewed_for: int | None = None
        self._start()

    def attend[T](self, wait_fn: Callable[[StreamingQuery], T]) -> T:
        while True:
            try:
                return wait_fn(self.running)
            except StreamingQueryException:
                if not self._outdated:
                    raise
            self.stop()
            self._start()

    def stop(self) -> None:
        self.running.stop()
        self._plan.release()

    def _start(self) -> None:
        self._plan, self._outdated = self._make_plan(), False
        self.running = self._launch(
            foreach_batch_writer(self._plan.rows, self._process)
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Refresh the plan at most once per micro-batch; otherwise a constantly changing table would stall the stream.
        if batch_id != self._renewed_for and self._plan.is_outdated():
            self._renewed_for, self._outdated = batch_id, True
            raise StalePlanError
        # Without the cache, every action on the batch would decode it and update the state again.
        with cached(batch_df):
            if batch_df.count():
                self._action(batch_df, batch_id)


class StreamGroup:
    """A group of streaming queries that run concurrently and fail as a unit.

    Each query checkpoints to its own directory under ``checkpoint_root`` and resumes from there. With a trigger
    ``interval`` such as ``"10 seconds"`` the queries run until they are stopped; without one they process the
    available data and terminate. Exiting a ``with`` block waits for all of them.

    ``state`` is a store next to the checkpoints, for job state that must be persisted permanently in tables.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_root: str, interval: str | None = None
    ):
        enable_overflow_checks(spark)
        self.spark = spark
        self.checkpoint_root = checkpoint_root.rstrip("/")
        self.state = ParquetStore(spark, f"{self.checkpoint_root}/state-tables")
        self._queries: list[_Query] = []
        self._trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    @property
    def queries(self) -> list[StreamingQuery]:
        return [query.running for query in self._queries]

    def start(self, name: str, writer: DataStreamWriter) -> None:
        self._queries.append(_Query(self._launch(name, None, writer)))

    def each_batch(
        self,
        name: str,
        source: DataFrame | Callable[[], Plan],
        action: BatchAction,
        sql_settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``action`` on each non-empty micro-batch. An interrupted batch is replayed on restart."""
        make_plan = partial(Plan, source) if isinstance(source, DataFrame) else source
        self._queries.append(
            _RestartableQuery(
                make_plan, action, partial(self._launch, name, sql_settings)
            )
        )

    def to_table(
        self,
        source: DataFrame | Callable[[], Plan],
        store: Store,
        table: Table,
        sql_settings: Mapping[str, str] | None = None,
    ) -> None:
        """Append a stream of unique keys, skipping any already written, even by a run whose checkpoint was lost."""
        append = store.stream_appender(table)
        self.each_batch(
            table.name, source, lambda batch_df, _: append(batch_df), sql_settings
        )

    def to_folder(self, name: str, df: DataFrame, root: str, by_day_of: str) -> None:
        """Write rows exactly once as Parquet, partitioned by the ``utc_day`` of the ``by_day_of`` timestamp column."""
        writer = df.withColumn(
            "utc_day", utc_day(F.unix_seconds(by_day_of))
        ).writeStream.partitionBy("utc_day")
        self.start(name, writer.format("parquet").option("path", root))

    def to_archive(
        self,
        name: str,
        messages: DataFrame,
        root: str,
        then: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Archive messages exactly once, partitioned by UTC hour. Invalid timestamps get null partition values.

        ``then`` is called with each micro-batch, including its partition columns, once it is visible to readers.
        """
        writer = ArchiveWriter(self.spark, root)
        stream_id = self.remembered(f"{name}-id", lambda: uuid.uuid4().hex)

        def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if then else nullcontext():
                writer.add(batch_df, f"{stream_id}-{batch_id}")
                if then:
                    then(batch_df)

        self.start(
            name,
            foreach_batch_writer(
                messages.withColumns(hour_partition_columns("timestamp")), archive_batch
            ),
        )

    def has_checkpoint(self, name: str) -> bool:
        """Return whether a checkpoint directory exists for the named query."""
        return (Folder(self.spark, self.checkpoint_root) / name).exists()

    def remembered[T](self, name: str, compute_value: Callable[[], T]) -> T:
        """Return a value that checkpointed state depends on. The first run saves it as JSON; later runs reuse it."""
        value_dir = Folder(self.spark, self.checkpoint_root) / name
        if not value_dir.is_complete():
            (value_dir / "value.json").write_text(json.dumps(compute_value()))
            value_dir.mark_complete()
        return json.loads((value_dir / "value.json").read_text())

    def dropped_as_late(self) -> int:
        """Count the rows dropped by the watermark in recent micro-batches. A row may aggregate several messages."""
        batches = [
            progress for query in self.queries for progress in query.recentProgress
        ]
        return sum(
            operator.numRowsDroppedByWatermark
            for batch in batches
            for operator in batch.stateOperators
        )

    def catch_up(self) -> None:
        """Block until the running queries have processed all available data."""
        for query in self._queries:
            query.attend(StreamingQuery.processAllAvailable)

    def wait(self) -> None:
        """Block until every query has terminated, and raise as soon as one of them fails."""
        pending, has_terminated = list(self._queries), partial(
            StreamingQuery.awaitTermination, timeout=POLL_SECONDS
        )
        while pending:
            pending = [query for query in pending if not query.attend(has_terminated)]

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def _launch(
        self,
        name: str,
        sql_settings: Mapping[str, str] | None,
        writer: DataStreamWriter,
    ) -> StreamingQuery:
        """Start a query. It copies the session's settings at startup, so ``sql_settings`` apply only to this query.

        Values set explicitly on the session take precedence over the library defaults.
        """
        defaults = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(shuffle_partitions(self.spark)),
        }
        configured_writer = (
            writer.queryName(f"{name}-{zlib.crc32(self.checkpoint_root.encode()):08x}")
            .option("checkpointLocation", f"{self.checkpoint_root}/{name}")
            .trigger(**self._trigger)
        )
        with _START_LOCK:
            unset_defaults = {
                key: value
                for key, value in defaults.items()
                if self.spark.conf.get(key, None) is None
            }
            with settings(self.spark, unset_defaults | dict(sql_settings or {})):
                return configured_writer.start()
