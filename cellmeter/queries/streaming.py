"""Streaming jobs that process all available records and then stop."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellmeter import metrics
from cellmeter.folders import new_work_folder
from cellmeter.functions.time import Instant
from cellmeter.plans.both_layers import archive_and_publish
from cellmeter.sources.archive import read_archive
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.topic import TopicAsOf
from cellmeter.stores import tables
from cellmeter.stores.jdbc import JdbcStore
from cellmeter.stores.parquet import ParquetStore
from cellmeter.streaming import antennas, quarantine, speed_layer
from cellmeter.streaming.alerts import start_clone_alerts, start_quota_alerts
from cellmeter.streaming.deduplication import start_deduplication
from cellmeter.streaming.pairing import PairedTopic
from cellmeter.streaming.runner import StreamGroup
from cellmeter.streaming.sessions import start_sessions

log = logging.getLogger(__name__)


@contextmanager
def _streaming_run(
    spark: SparkSession, purpose: str
) -> Iterator[tuple[StreamGroup, ParquetStore, str]]:
    """Yield a stream group, a store and their new working directory. Await stream termination on exit."""
    work_dir = new_work_folder(spark, purpose)
    with StreamGroup(spark, f"{work_dir}/checkpoints") as streams:
        yield streams, ParquetStore(spark, f"{work_dir}/tables"), work_dir


def _run_streaming_metric(
    spark: SparkSession, data_dir: str, metric: metrics.Metric
) -> DataFrame:
    data = Dataset(spark, data_dir)
    with _streaming_run(spark, metric.table.name) as (streams, store, _):
        speed_layer.start_metrics(
            streams, PairedTopic(data.topic, data.users), store, [metric]
        )
    return store.read(metric.table)


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer, which also archives the topic, and return the closed windows of its four tables."""
    data = Dataset(spark, data_dir)
    with _streaming_run(spark, "speed-layer") as (streams, store, work_dir):
        speed_layer.start_speed_layer(
            streams, PairedTopic(data.topic, data.users), store, f"{work_dir}/archive"
        )
    return metrics.read_metrics(store, metrics.SPEED_METRICS)


def stream_app_bytes_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum known users' bytes per app in each closed five-minute window."""
    return _run_streaming_metric(spark, data_dir, metrics.APP_5M)


def stream_antenna_bytes_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum known users' bytes per antenna in each closed one-minute window."""
    return _run_streaming_metric(spark, data_dir, metrics.ANTENNA_1M)


def stream_email_bytes_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum known users' bytes per e-mail in each closed one-minute window."""
    return _run_streaming_metric(spark, data_dir, metrics.EMAIL_1M)


def stream_user_quota_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming fraud check: flag e-mails that exceed their full quota within a closed one-minute window."""
    return _run_streaming_metric(spark, data_dir, metrics.QUOTA_1M)


def raw_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every topic record to a new archive partitioned by hour, and return the archived rows."""
    with _streaming_run(spark, "raw-archive") as (streams, _, work_dir):
        speed_layer.start_archive(
            streams, Dataset(spark, data_dir).topic, f"{work_dir}/archive"
        )
    return read_archive(spark, f"{work_dir}/archive")


def stream_to_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, build the four hourly tables from that archive, and return them."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "both-layers")
    store = ParquetStore(spark, f"{work_dir}/tables")
    archive_and_publish(data.topic, data.users, store, work_dir)
    return metrics.read_metrics(store, metrics.HOURLY_METRICS)


def stream_database_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    lost_at: Instant = "2021-02-16T12:00:00Z",
    table: str = "antenna_sum",
) -> DataFrame:
    """Recover from a lost checkpoint and return the antenna totals from the session's configured database.

    The first run publishes until ``lost_at``. The second has no checkpoint and replays the topic from the
    beginning, which backfills the missing windows without writing duplicates.
    """
    data = Dataset(spark, data_dir)
    store = JdbcStore.from_settings(spark, {tables.ANTENNA_SUM.name: table})
    for topic in (TopicAsOf(data.topic, lost_at), data.topic):
        with StreamGroup(spark, new_work_folder(spark, "replay")) as streams:
            speed_layer.start_metrics(
                streams, PairedTopic(topic, data.users), store, [metrics.ANTENNA_1M]
            )
    return store.read(tables.ANTENNA_SUM)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's valid messages and return the quarantined records with their rejection reasons."""
    with _streaming_run(spark, "quarantine") as (streams, _, work_dir):
        quarantine.start_quarantine(
            streams,
            Dataset(spark, data_dir).topic,
            f"{work_dir}/archive",
            f"{work_dir}/quarantine",
        )
    rejected = quarantine.read_quarantine(spark, f"{work_dir}/quarantine")
    log.warning(
        "records rejected per reason: %s", quarantine.count_rejects_per_reason(rejected)
    )
    return rejected.drop("received_at", "value")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages that have a valid timestamp, ignoring differences in payload formatting."""
    with _streaming_run(spark, "deduplication") as (streams, store, _):
        start_deduplication(streams, Dataset(spark, data_dir).topic, store)
    return store.read(tables.CLEAN_USAGE).drop("date")


def stream_hourly_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return alerts for accounts over quota, including those in the incomplete last hour."""
    data = Dataset(spark, data_dir)
    with _streaming_run(spark, "quota-alerts") as (streams, store, _):
        start_quota_alerts(streams, PairedTopic(data.topic, data.users), store)
    return store.read(tables.QUOTA_ALERTS)


def stream_clone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on suspected clones: known ids seen on four or more antennas within a closed one-minute window."""
    data = Dataset(spark, data_dir)
    with _streaming_run(spark, "clone-alerts") as (streams, store, _):
        start_clone_alerts(streams, PairedTopic(data.topic, data.users), store)
    return store.read(tables.CLONE_ALERTS)


def stream_antenna_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages and bytes per antenna in closed 15-minute windows that slide every five minutes."""
    data = Dataset(spark, data_dir)
    with _streaming_run(spark, "antenna-load") as (streams, store, _):
        speed_layer.start_antenna_load(
            streams, PairedTopic(data.topic, data.users), store
        )
    return store.read(tables.ANTENNA_LOAD)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic and return the device sessions closed by more than ten minutes of inactivity."""
    with _streaming_run(spark, "sessions") as (streams, store, _):
        start_sessions(streams, Dataset(spark, data_dir).topic, store)
    return store.read(tables.DEVICE_SESSIONS)


def stream_antenna_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each antenna's latest state and last error from reports that may arrive out of order."""
    with _streaming_run(spark, "antenna-state") as (streams, store, _):
        antennas.start_current_state(
            streams, Dataset(spark, data_dir).report_stream, store
        )
    return store.read(tables.ANTENNA_STATE)


def stream_usage_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an antenna's messages in the 20 minutes up to each of its errors, using a stream-stream join."""
    data = Dataset(spark, data_dir)
    with _streaming_run(spark, "usage-before-errors") as (streams, store, _):
        antennas.start_usage_before_errors(
            streams, data.topic, data.report_stream, store
        )
    return store.read(tables.USAGE_BEFORE_ERRORS)
