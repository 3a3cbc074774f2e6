"""Run the streaming and batch layers in sequence, for scheduled rather than continuous deployments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cellmeter.metrics import HOURLY_METRICS
from cellmeter.operators.messages import decode
from cellmeter.plans.hourly import publish_folders
from cellmeter.schemas import HOUR_PARTITION
from cellmeter.session import side_by_side
from cellmeter.sources.topic import Topic
from cellmeter.stores.base import Store
from cellmeter.streaming.runner import StreamGroup


def archive_and_publish(
    topic: Topic, users: DataFrame, store: Store, storage_root: str
) -> None:
    """Append new topic records to the archive under ``storage_root`` and restate the affected hours.

    A micro-batch is committed only after its hours are published, so a failure in between is recovered on the next run.
    """
    archive_root = f"{storage_root}/archive"

    def publish_affected_partitions(batch_df: DataFrame) -> None:
        partitions = (
            batch_df.select(*HOUR_PARTITION.names).dropna().distinct().collect()
        )
        publish_folders(
            archive_root,
            [datetime(*partition, tzinfo=UTC) for partition in partitions],
            users,
            store,
        )

    side_by_side(
        store.spark, store.prepare, [metric.table for metric in HOURLY_METRICS]
    )
    with StreamGroup(store.spark, f"{storage_root}/checkpoints") as streams:
        streams.to_archive(
            "archive",
            decode(topic.stream()),
            archive_root,
            then=publish_affected_partitions,
        )
