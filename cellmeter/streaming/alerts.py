"""Fraud alerts raised as messages arrive, without waiting for the batch layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.labels import is_over_quota
from cellmeter.functions.time import truncate_to_hour
from cellmeter.operators.lateness import with_watermark
from cellmeter.reports.mobility import MIN_CLONE_ANTENNAS
from cellmeter.stores.base import Store, collect_distinct_hours
from cellmeter.stores.tables import CLONE_ALERTS, QUOTA_ALERTS, RUNNING_TOTALS
from cellmeter.streaming.clock_guard import start_clock_guard
from cellmeter.streaming.pairing import PairedTopic
from cellmeter.streaming.runner import StreamGroup


def start_quota_alerts(
    streams: StreamGroup, paired_topic: PairedTopic, store: Store
) -> None:
    """Maintain one row in ``quota_alerts`` for each (email, quota, hour) that is currently over quota.

    An alert is updated with its running total and retracted if negative bytes bring the total back within quota.
    Late messages are never dropped: hourly totals are stored in a state table, and each micro-batch upserts only the
    affected hours. Each total records the ID of the last micro-batch applied, which makes replays idempotent.
    """

    def select_quota_usage(messages_df: DataFrame) -> DataFrame:
        valid_df = messages_df.dropna(subset=["quota", "paired_bytes"])
        return valid_df.select(
            "email",
            "quota",
            truncate_to_hour("event_time").alias("date"),
            "paired_bytes",
        )

    def upsert_totals_and_alerts(batch_df: DataFrame, batch_id: int) -> None:
        hours = collect_distinct_hours(batch_df)
        delta_bytes = F.when(
            ~F.max("batch").eqNullSafe(batch_id), F.sum("paired_bytes")
        )
        totals_df = (
            batch_df.unionByName(
                streams.state.read(RUNNING_TOTALS, hours), allowMissingColumns=True
            )
            .groupBy(*RUNNING_TOTALS.key)
            .agg(
                (F.zeroifnull(F.sum("total_bytes")) + F.zeroifnull(delta_bytes)).alias(
                    "total_bytes"
                )
            )
        )
        streams.state.replace(
            RUNNING_TOTALS, totals_df.withColumn("batch", F.lit(batch_id)), hours
        )
        store.replace(
            QUOTA_ALERTS,
            streams.state.read(RUNNING_TOTALS, hours)
            .where(is_over_quota())
            .drop("batch"),
            hours,
        )

    store.prepare(QUOTA_ALERTS)
    streams.state.prepare(RUNNING_TOTALS)
    start_clock_guard(
        streams,
        paired_topic.topic,
        store,
        QUOTA_ALERTS.name,
        paired_topic.max_lead_seconds,
    )
    streams.each_batch(
        QUOTA_ALERTS.name,
        lambda: paired_topic.plan(["email", "quota"]).then(select_quota_usage),
        upsert_totals_and_alerts,
    )


def start_clone_alerts(
    streams: StreamGroup,
    paired_topic: PairedTopic,
    store: Store,
    min_antennas: int = MIN_CLONE_ANTENNAS,
) -> None:
    """Append to ``clone_alerts`` when a known ID uses at least ``min_antennas`` antennas in a closed one-minute window.

    Streaming does not support distinct counts, so one aggregation groups by antenna and a second counts the antennas.
    """

    def detect_clones(messages_df: DataFrame) -> DataFrame:
        return (
            with_watermark(messages_df)
            .groupBy("id", "antenna_id", F.window("event_time", "1 minute"))
            .agg(F.count("*").alias("messages"))
            .groupBy("id", "window")
            .agg(
                F.count("antenna_id").alias("antennas"),
                F.sum("messages").alias("messages"),
            )
            .where(F.col("antennas") >= min_antennas)
            .select("id", F.col("window.start").alias("date"), "antennas", "messages")
        )

    start_clock_guard(
        streams,
        paired_topic.topic,
        store,
        CLONE_ALERTS.name,
        paired_topic.max_lead_seconds,
    )
    streams.to_table(
        lambda: paired_topic.plan().then(detect_clones), store, CLONE_ALERTS
    )
