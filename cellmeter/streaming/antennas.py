"""Streaming views built from antenna status reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.labels import (
    ERROR,
    STATES,
    is_error_code,
    severity,
    state_name,
    state_severity,
)
from cellmeter.functions.time import MICROS_PER_SECOND, MINUTE, round_down
from cellmeter.operators.joins import lookup
from cellmeter.operators.messages import decode, filter_valid_timestamps
from cellmeter.operators.status import filter_status_reports
from cellmeter.schemas import TOPIC_POSITION
from cellmeter.sources.topic import Topic
from cellmeter.stores.base import Store, collect_distinct_hours
from cellmeter.stores.tables import (
    ANTENNA_STATE,
    SEEN_ERRORS,
    SEEN_USAGE,
    USAGE_BEFORE_ERRORS,
)
from cellmeter.streaming.runner import StreamGroup

LOOK_BACK_SECONDS = 20 * MINUTE


def start_current_state(streams: StreamGroup, reports: DataFrame, store: Store) -> None:
    """Maintain one row per antenna in ``antenna_state`` with its latest state and last error time.

    Each micro-batch is upserted using max aggregations, so updates are idempotent and independent of arrival order.
    """

    def upsert_state(batch_df: DataFrame, _: int) -> None:
        existing_df = (
            store.read(ANTENNA_STATE)
            .withColumn("severity", state_severity("state"))
            .drop("state")
        )
        merged_df = (
            batch_df.unionByName(existing_df)
            .groupBy("id")
            .agg(
                F.max(F.struct("reported_at", "severity")).alias("latest"),
                F.max("last_error_at").alias("error_at"),
            )
            .select(
                "id", "latest.reported_at", state_name("latest.severity"), "error_at"
            )
        )
        store.overwrite(ANTENNA_STATE, merged_df.toDF(*ANTENNA_STATE.schema.names))

    statuses_df = filter_status_reports(reports.where(F.col("id").isNotNull())).select(
        "id",
        F.col("timestamp").alias("reported_at"),
        severity().alias("severity"),
        F.when(severity() == STATES.index(ERROR), F.col("timestamp")).alias(
            "last_error_at"
        ),
    )
    store.prepare(ANTENNA_STATE)
    streams.each_batch(ANTENNA_STATE.name, statuses_df, upsert_state)


def start_usage_before_errors(
    streams: StreamGroup, topic: Topic, reports: DataFrame, store: Store
) -> None:
    """Append to ``usage_before_errors`` each pair of an error and a message of its antenna in the 20 minutes up to it.

    Either may come first, by any delay. Both streams are therefore filed by the hour in tables instead of state,
    and what is new on each side is joined with only those hours of the other side that are near it.
    """

    def join_batch(batch_df: DataFrame, _: int) -> None:
        is_error = F.col("error_at").isNotNull()
        usage_df = batch_df.where(~is_error).select(*SEEN_USAGE.schema.names)
        errors_df = (
            batch_df.where(is_error).select(*SEEN_ERRORS.schema.names).distinct()
        )
        # A replayed micro-batch duplicates rows in the state tables, which is safe because the output is deduplicated.
        state_store.append(SEEN_USAGE, usage_df)
        seen_errors_df = state_store.read(
            SEEN_ERRORS, _collect_overlapping_hours(usage_df, "date", LOOK_BACK_SECONDS)
        ).distinct()
        seen_usage_df = state_store.read(
            SEEN_USAGE,
            _collect_overlapping_hours(errors_df, "error_at", -LOOK_BACK_SECONDS),
        )
        joined_df = _join_usage_to_errors(usage_df, seen_errors_df).union(
            _join_usage_to_errors(seen_usage_df, errors_df)
        )
        store.append_new(USAGE_BEFORE_ERRORS, joined_df.distinct())
        state_store.append(SEEN_ERRORS, errors_df)

    state_store = streams.state
    state_store.prepare(SEEN_USAGE)
    state_store.prepare(SEEN_ERRORS)
    store.prepare(USAGE_BEFORE_ERRORS)
    messages_df = filter_valid_timestamps(
        decode(topic.stream(), *TOPIC_POSITION.names)
    ).withColumn("date", F.timestamp_seconds("timestamp"))
    error_reports_df = (
        reports.where(is_error_code())
        .select("id", "timestamp")
        .toDF("antenna_id", "error_at")
        .dropna()
    )
    combined_df = (
        messages_df.drop("app")
        .dropna(subset="antenna_id")
        .unionByName(error_reports_df, allowMissingColumns=True)
    )
    streams.each_batch(USAGE_BEFORE_ERRORS.name, combined_df, join_batch)


def _collect_overlapping_hours(
    df: DataFrame, time_col: str, offset_seconds: int
) -> set[int]:
    """Return the hours overlapping the interval between each row's time and that time plus ``offset_seconds``.

    The offset may be negative, but its magnitude must be less than an hour.
    """
    bounds = F.array(
        time_col, F.col(time_col) + F.make_dt_interval(secs=F.lit(offset_seconds))
    )
    return collect_distinct_hours(df.select(F.explode(bounds).alias("date")))


def _join_usage_to_errors(usage_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Range join usage to errors by antenna, using 20-minute buckets to split up high-volume antennas.

    Each error is compared only with messages in its own bucket and the previous one.
    """
    error_bucket = round_down(F.unix_seconds("error_at"), LOOK_BACK_SECONDS)
    bucketed_errors_df = errors_df.withColumn(
        "slot", F.explode(F.array(error_bucket - LOOK_BACK_SECONDS, error_bucket))
    )
    candidates_df = lookup(
        usage_df.withColumn("slot", round_down("timestamp", LOOK_BACK_SECONDS)),
        bucketed_errors_df,
        ["antenna_id", "slot"],
    )
    age_micros = F.unix_micros("error_at") - F.unix_micros("date")
    return candidates_df.where(
        age_micros.between(0, LOOK_BACK_SECONDS * MICROS_PER_SECOND)
    ).select(*USAGE_BEFORE_ERRORS.schema.names)
