"""Byte aggregations for known users, shared by all usage metrics in the batch layer.

Throughout this module, ``keys`` may include both usage columns and user detail columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.time import round_down
from cellmeter.operators.joins import fits_broadcast, lookup
from cellmeter.operators.messages import filter_valid_timestamps
from cellmeter.operators.users import USER_DETAILS, count_user_duplicates, join_users
from cellmeter.session import enable_overflow_checks

# Each window uses one bit of a 64-bit mask to record whether it has any rows.
WINDOWS_PER_ROW = 30


def align_to_windows(usage: DataFrame, window_seconds: int) -> DataFrame:
    """Filter to rows with a valid ``timestamp`` and round it down to the start of its tumbling window."""
    return filter_valid_timestamps(usage).withColumn(
        "timestamp", round_down("timestamp", window_seconds)
    )


def device_totals(usage: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate usage into ``bytes`` and ``messages`` by id and ``group_cols``.

    Partial aggregation runs before the shuffle, reducing a gateway with billions of rows to a few rows per group.
    """
    enable_overflow_checks(usage.sparkSession)
    return usage.groupBy("id", *group_cols).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("messages")
    )


def join_users_for_aggregation(
    usage: DataFrame, users: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join usage to users, returning ``bytes``, ``messages`` and user ``copies`` for aggregation by ``keys``.

    Users are broadcast if small enough, so the caller's aggregation is the only shuffle. Otherwise both sides are
    pre-aggregated by device before the join, and adaptive query execution handles any remaining skew.
    Usage is scanned once in either case.
    """
    enable_overflow_checks(usage.sparkSession)
    detail_cols = [key for key in keys if key in USER_DETAILS]
    user_counts = count_user_duplicates(users, detail_cols)
    if fits_broadcast(users.select("id", *detail_cols)):
        return usage.withColumn("messages", F.lit(1)).join(
            F.broadcast(user_counts), "id", how
        )
    per_device = device_totals(usage, [key for key in keys if key not in detail_cols])
    return lookup(per_device, user_counts, ["id"], how)


def paired(usage: DataFrame, users: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``bytes`` and ``messages``, summed by ``keys``, match an inner join of usage and users."""
    return _scale_by_copies(join_users_for_aggregation(usage, users, keys), keys)


def paired_per_message(
    usage: DataFrame, users: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``paired``, for high-cardinality ``keys`` where pre-aggregation would add a shuffle for little gain."""
    enable_overflow_checks(usage.sparkSession)
    detail_cols = [key for key in keys if key in USER_DETAILS]
    return _scale_by_copies(
        join_users(usage, users, detail_cols).withColumn("messages", F.lit(1)), keys
    )


def device_totals_with_users(
    usage: DataFrame, users: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like ``paired``, but with exactly one row per id and ``group_cols``, so that devices can be counted."""
    return _scale_by_copies(
        join_users(device_totals(usage, group_cols), users), ["id", *group_cols]
    )


def windowed_bytes(
    usage: DataFrame, users: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Compute ``total_bytes`` for known users by ``keys`` and tumbling window, with ``date`` as the window start.

    Null keys form their own group, and a group with only null bytes has a null total.
    """
    return (
        paired(align_to_windows(usage, window_seconds), users, [*keys, "timestamp"])
        .groupBy(*keys, F.timestamp_seconds("timestamp").alias("date"))
        .agg(F.sum("bytes").alias("total_bytes"))
    )


def short_window_bytes(
    df: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Sum ``bytes`` into ``total_bytes`` by ``keys`` and ``date``, which is a multiple of ``window_seconds``.

    Consecutive windows for a key are pivoted into one row, so its string columns are shuffled once for all of them.
    This also keeps the results adjacent, which improves compression in files and later shuffles.
    """
    unix_time = F.unix_seconds("date")
    span = window_seconds * WINDOWS_PER_ROW
    slots = range(WINDOWS_PER_ROW)
    totals = F.array(
        *(F.sum(F.when(F.col("slot") == slot, F.col("bytes"))) for slot in slots)
    )
    window_start = F.timestamp_seconds(F.col("first") + F.col("slot") * window_seconds)
    return (
        df.withColumns(
            {
                "first": round_down(unix_time, span),
                "slot": (F.pmod(unix_time, span) / window_seconds).cast("int"),
            }
        )
        .groupBy(*keys, "first")
        .agg(
            totals.alias("totals"),
            F.bit_or(F.expr("shiftleft(1L, slot)")).alias("occupied"),
        )
        .select(
            *keys,
            "first",
            "occupied",
            F.posexplode("totals").alias("slot", "total_bytes")
        )
        .where(F.bit_get("occupied", "slot") == 1)
        .select(*keys, window_start.alias("date"), "total_bytes")
    )


def _scale_by_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys,
        *((F.col(name) * F.col("copies")).alias(name) for name in ("bytes", "messages"))
    )
