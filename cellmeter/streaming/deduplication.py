"""Deduplicate messages that devices sent more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.messages import decode, filter_valid_timestamps
from cellmeter.sources.topic import Topic
from cellmeter.stores.base import Store
from cellmeter.stores.tables import CLEAN_USAGE
from cellmeter.streaming.runner import StreamGroup


def start_deduplication(streams: StreamGroup, topic: Topic, store: Store) -> None:
    """Append messages with valid timestamps to ``clean_usage``, dropping duplicates however late they arrive.

    Streaming state would either grow without bound or expire after a watermark delay. The target table already
    holds every message, so each micro-batch is deduplicated against the stored messages for the same seconds.
    The check is skipped for seconds after the table's latest timestamp.
    """

    def append_new_messages(batch_df: DataFrame, _: int) -> None:
        store.append_new(
            CLEAN_USAGE,
            batch_df.distinct().withColumn("date", F.timestamp_seconds("timestamp")),
        )

    store.prepare(CLEAN_USAGE)
    streams.each_batch(
        CLEAN_USAGE.name,
        filter_valid_timestamps(decode(topic.stream())),
        append_new_messages,
    )
