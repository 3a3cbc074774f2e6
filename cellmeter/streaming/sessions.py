"""Sessionize device messages and emit a usage record for each session after an inactivity gap."""

from pyspark.sql import functions as F

from cellmeter.operators.lateness import with_watermark
from cellmeter.operators.messages import (
    decode,
    is_future_dated,
    filter_valid_timestamps,
)
from cellmeter.reports.mobility import SESSION_GAP_SECONDS
from cellmeter.sources.topic import Topic
from cellmeter.stores.base import Store
from cellmeter.stores.tables import DEVICE_SESSIONS
from cellmeter.streaming.clock_guard import start_clock_guard
from cellmeter.streaming.runner import StreamGroup

# Without this, all messages from a high-volume gateway would be shuffled to one task before any of them are merged.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sessions(
    streams: StreamGroup,
    topic: Topic,
    store: Store,
    gap_seconds: int = SESSION_GAP_SECONDS,
    max_lead_seconds: int | None = None,
) -> None:
    """Append each session to ``device_sessions`` once event time is ``gap_seconds`` plus one minute past its end."""
    messages = (
        filter_valid_timestamps(decode(topic.stream(), "received_at"))
        .where(~is_future_dated(max_lead_seconds))
        .dropna(subset="id")
    )
    sessions = (
        with_watermark(
            messages.withColumn("event_time", F.timestamp_seconds("timestamp"))
        )
        .groupBy("id", F.session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.timestamp_seconds(F.min("timestamp")).alias("started_at"),
            F.timestamp_seconds(F.max("timestamp")).alias("ended_at"),
            F.count("*").alias("messages"),
            F.sum("bytes").alias("total_bytes"),
        )
        .drop("session_window")
    )
    start_clock_guard(streams, topic, store, DEVICE_SESSIONS.name, max_lead_seconds)
    streams.to_table(sessions, store, DEVICE_SESSIONS, _MERGE_BEFORE_SHUFFLE)
