"""Skew-resistant time series operations that never send all of a key's rows to one task.

Each operation partitions a key's history by hour and processes the hours in parallel. State is carried across
hour boundaries in at most two rows per key and hour, so the only window over an entire key scales with the time
range rather than the event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.time import HOUR, truncate_to_hour, round_down
from cellmeter.operators.joins import lookup

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def collapse_runs(
    events: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive events with equal ``value_cols`` into periods, using null-safe equality.

    The input must have one row per key and timestamp. Each period has ``started_at``, an ``events`` count, and
    ``ended_at``, which is the start of the key's next period or null for the last one.
    """
    hourly_runs = _collapse_runs_within_hours(
        events.select(
            key, F.col(time_col).alias("at"), F.struct(*value_cols).alias("state")
        ),
        key,
    )

    # Only an hour's first and last runs can merge across hours; each interior run gets its own window partition.
    is_interior = ~F.col("first_of_hour") & F.col("until").isNotNull()
    boundary_window = Window.partitionBy(key, "alone").orderBy("at")
    is_continuation = F.col("first_of_hour") & F.lag("state").over(
        boundary_window
    ).eqNullSafe(F.col("state"))
    return (
        hourly_runs.withColumn("alone", F.when(is_interior, F.col("at")))
        .withColumns(
            {
                "continues": is_continuation,
                "until": F.coalesce("until", F.lead("at").over(boundary_window)),
            }
        )
        .withColumn(
            "started_at",
            F.max(F.when(~F.col("continues"), F.col("at"))).over(
                boundary_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
        )
        .groupBy(key, "alone", "started_at", "state")
        .agg(F.max_by("until", "at").alias("ended_at"), F.sum("events").alias("events"))
        .select(key, "started_at", "ended_at", "state.*", "events")
    )


def _collapse_runs_within_hours(events: DataFrame, key: str) -> DataFrame:
    hour_window = Window.partitionBy(key, "hour").orderBy("at")
    numbered = events.withColumn("hour", truncate_to_hour("at")).withColumns(
        {
            "position": F.row_number().over(hour_window),
            "repeats": F.lag("state").over(hour_window).eqNullSafe(F.col("state")),
            "hour_events": F.count("*").over(
                hour_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
        }
    )
    next_position = F.coalesce(
        F.lead("position").over(hour_window), F.col("hour_events") + 1
    )
    return numbered.where(~F.col("repeats")).select(
        key,
        "at",
        "state",
        F.lead("at").over(hour_window).alias("until"),
        (next_position - F.col("position")).alias("events"),
        (F.col("position") == 1).alias("first_of_hour"),
    )


def with_previous(
    events: DataFrame,
    key: str,
    value_col: str,
    lookback_seconds: int,
    *,
    distinct: bool = False
) -> DataFrame:
    """Add ``previous``: the value of the key's preceding event, or null if there is none within ``lookback_seconds``.

    Events are ordered by ``timestamp`` (epoch seconds) and then by value. Events near the end of an hour are
    replicated into the next hour's partition, so each partition contains its full lookback range.

    With ``distinct``, events are also deduplicated by key, timestamp and value, without an extra shuffle.
    """
    if lookback_seconds > HOUR:
        raise ValueError("events can look back one hour at most")
    event_hour = round_down("timestamp", HOUR)
    last_overlap_hour = round_down(F.col("timestamp") + lookback_seconds, HOUR)
    hour_window = Window.partitionBy(key, "_hour").orderBy("timestamp", value_col)
    is_within_lookback = (
        F.col("timestamp") - F.lag("timestamp").over(hour_window) <= lookback_seconds
    )
    same_time, same_value = (
        F.lag(name).over(hour_window).eqNullSafe(F.col(name))
        for name in ("timestamp", value_col)
    )
    is_duplicate = same_time & same_value if distinct else F.lit(False)
    return (
        events.withColumn(
            "_hour", F.explode(F.sequence(event_hour, last_overlap_hour, F.lit(HOUR)))
        )
        .withColumns(
            {
                "previous": F.when(
                    is_within_lookback, F.lag(value_col).over(hour_window)
                ),
                "_repeats": is_duplicate,
            }
        )
        .where((F.col("_hour") == event_hour) & ~F.col("_repeats"))
        .drop("_hour", "_repeats")
    )


def truncate_unchanged_hours(
    events: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Truncate ``timestamp`` to the hour wherever the key has no change in that hour.

    This allows the rows to be pre-aggregated without affecting which change ``as_of_join`` matches them to.
    """
    hour = round_down("timestamp", HOUR)
    changed_hours = (
        changes.select(key, hour.alias("_hour"))
        .distinct()
        .withColumn("_eventful", F.lit(True))
    )
    return (
        lookup(events.withColumn("_hour", hour), changed_hours, [key, "_hour"], "left")
        .withColumn(
            "timestamp",
            F.when(F.col("_eventful"), F.col("timestamp")).otherwise(F.col("_hour")),
        )
        .drop("_hour", "_eventful")
    )


def as_of_join(
    events: DataFrame, changes: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add the struct ``in_force``: the ``value_cols`` of the key's latest change at or before each event, or null.

    Both inputs must have at most one row per key and ``timestamp`` (epoch seconds), which bounds the size of each
    hourly partition.
    """
    change = F.struct("timestamp", *value_cols)
    timeline = (
        events.withColumn("_is_moment", F.lit(True))
        .unionByName(
            changes.select(key, "timestamp", change.alias("in_force")),
            allowMissingColumns=True,
        )
        .withColumn("_hour", round_down("timestamp", HOUR))
    )
    prior_hours_window = (
        Window.partitionBy(key).orderBy("_hour").rowsBetween(*_PRECEDING_FRAME)
    )
    carried_forward = (
        timeline.groupBy(key, "_hour")
        .agg(F.max("in_force").alias("in_force"))
        .withColumn("in_force", F.max("in_force").over(prior_hours_window))
        .where(F.col("in_force").isNotNull())
    )
    # Nulls sort first, so the carried-forward change is first in its hour and changes precede events on timestamp ties.
    hour_window = (
        Window.partitionBy(key, "_hour")
        .orderBy("timestamp", "_is_moment")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        timeline.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("in_force", F.last("in_force", ignorenulls=True).over(hour_window))
        .where("_is_moment")
        .select(*events.columns, "in_force")
    )
