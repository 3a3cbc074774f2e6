"""Serving view, reconciliation and late-data reports across the batch and speed layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.sums import sum_if, sum_or_zero
from cellmeter.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    Instant,
    epoch_seconds,
    truncate_to_hour,
    round_down,
    window_start,
)
from cellmeter.metrics import APP_1H, APP_5M
from cellmeter.operators.joins import lookup
from cellmeter.operators.lateness import (
    LATENESS_SECONDS,
    delivery_cutoff,
    is_closed,
    latest_per_delivery,
)
from cellmeter.operators.messages import decode, filter_valid_timestamps
from cellmeter.operators.users import join_users


def serving_series(
    usage: DataFrame, records: DataFrame, users: DataFrame, cutoff: Instant
) -> DataFrame:
    """Return hourly bytes per app from the archive before the ``cutoff`` hour, then from closed streaming windows."""
    cutoff_hour = epoch_seconds(cutoff, HOUR)
    batch = APP_1H.compute(
        usage.where(F.col("timestamp") < cutoff_hour), users
    ).withColumn("layer", F.lit("batch"))

    windows = _live_windows(decode(records), users, "app", APP_5M.seconds)
    max_timestamp = windows.agg(F.max("timestamp")).scalar()
    speed = (
        windows.where(
            (F.col("timestamp") >= cutoff_hour)
            & is_closed(max_timestamp - LATENESS_SECONDS, APP_5M.seconds)
        )
        .groupBy("app", window_start("timestamp", HOUR).alias("date"))
        .agg(F.sum("bytes").alias("total_bytes"), F.lit("speed").alias("layer"))
    )
    return batch.unionByName(speed).select("app", "date", "layer", "total_bytes")


def reconcile_speed_and_batch(
    records: DataFrame, users: DataFrame, delivery: Column
) -> DataFrame:
    """Split each hourly batch total into bytes published, dropped as late or still in open one-minute windows."""
    windows = _live_windows(
        decode(records.withColumn("delivery", delivery), "delivery"),
        users,
        "delivery",
        MINUTE,
    )
    max_timestamps = latest_per_delivery(windows)
    is_late = is_closed(delivery_cutoff(max_timestamps))
    is_finalized = is_closed(
        F.lit(max(max_timestamps.values(), default=0) - LATENESS_SECONDS)
    )
    return windows.groupBy(window_start("timestamp", HOUR).alias("date")).agg(
        sum_or_zero("bytes").alias("batch_bytes"),
        sum_if(~is_late & is_finalized, "bytes").alias("speed_bytes"),
        sum_if(is_late, "bytes").alias("late_bytes"),
        sum_if(~is_finalized, "bytes").alias("open_bytes"),
    )


def _live_windows(
    messages: DataFrame, users: DataFrame, key: str, window_seconds: int
) -> DataFrame:
    """Materialize known users' ``bytes`` and latest ``timestamp`` per key and window, to avoid repeated decoding."""
    windows = (
        join_users(filter_valid_timestamps(messages), users)
        .groupBy(key, round_down("timestamp", window_seconds).alias("window"))
        .agg(
            F.sum(F.col("bytes") * F.col("copies")).alias("bytes"),
            F.max("timestamp").alias("timestamp"),
        )
    )
    return Workspace.fresh(messages.sparkSession, "live-windows").save(windows)


def lateness_profile(records: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from event time to broker arrival, per arrival hour.

    The percentiles are exact and are computed from a histogram with one row per second of delay.
    """
    delay = F.col("delay")
    message_count = F.col("messages")
    histogram = _with_cumulative_counts(
        filter_valid_timestamps(decode(records, "received_at"))
        .withColumn("delay", F.unix_seconds("received_at") - F.col("timestamp"))
        .groupBy(truncate_to_hour("received_at").alias("date"), "delay")
        .agg(F.count("*").alias("messages"))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all") * percent, delay)
        ).alias(f"delay_p{percent}")

    return histogram.groupBy("date").agg(
        F.sum(message_count).alias("messages"),
        sum_if(delay < 0, "messages").alias("ahead"),
        sum_if(delay > MINUTE, "messages").alias("over_minute"),
        percentile(50),
        percentile(99),
        F.max(delay).alias("delay_max"),
    )


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    """Add each hour's cumulative message count by delay (``so_far``) and total message count (``all``).

    Clock skew can spread delays over years, so running totals are computed in parallel within one-day buckets.
    """
    bucketed = histogram.withColumn("band", round_down("delay", DAY))
    hour_window = Window.partitionBy("date")
    message_count = F.sum("messages")
    preceding_count = message_count.over(hour_window.orderBy("band")) - F.col(
        "messages"
    )
    buckets = (
        bucketed.groupBy("date", "band")
        .agg(message_count.alias("messages"))
        .select(
            "date",
            "band",
            preceding_count.alias("below"),
            message_count.over(hour_window).alias("all"),
        )
    )
    cumsum = message_count.over(Window.partitionBy("date", "band").orderBy("delay"))
    return lookup(bucketed, buckets, ["date", "band"], match_nulls=True).withColumn(
        "so_far", F.col("below") + cumsum
    )
