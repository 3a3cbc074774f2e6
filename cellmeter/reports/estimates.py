"""Approximate aggregations that use fixed-size sketches to avoid shuffling every device id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.time import DAY, HOUR, utc_day, window_start
from cellmeter.operators.messages import filter_valid_timestamps
from cellmeter.operators.totals import windowed_bytes
from cellmeter.reports.quota import ACCOUNT, with_bytes

# 2**12 HyperLogLog registers: a sketch of at most 4 KB with a standard error of 1.6%.
SKETCH_BITS = 12
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A frequent-items sketch of this size has a count error below 0.2% of its input rows.
TRACKED_DEVICES = 1_000


def devices_per_antenna(usage: DataFrame) -> DataFrame:
    """Return the exact message count and approximate distinct device count per antenna and hour."""
    return (
        filter_valid_timestamps(usage)
        .where(F.col("id").isNotNull() & F.col("antenna_id").isNotNull())
        .groupBy("antenna_id", window_start("timestamp", HOUR).alias("date"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_estimate(_device_sketch()).alias("devices"),
        )
    )


def audience_sketches(usage: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``devices`` per app and day, with ``date`` as the start of the day."""
    return (
        filter_valid_timestamps(usage)
        .where(F.col("id").isNotNull())
        .groupBy("app", window_start("timestamp", DAY).alias("date"))
        .agg(_device_sketch().alias("devices"))
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct devices per app and active day, using only daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "app", F.date_add(utc_day(F.unix_seconds("date")), "age").alias("usage_day")
        )
        .agg(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("devices")))
            ).alias("devices_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_7d"),
        )
        .where(F.col("devices_1d") > 0)
        .withColumn("devices_7d", F.greatest("devices_1d", "devices_7d"))
    )


def usage_quantiles(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Count active account-hours per quota level and estimate the p50, p90 and p99 of their bytes."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    values = F.percentile_approx(
        "total_bytes", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        windowed_bytes(with_bytes(usage), users, ACCOUNT, HOUR)
        .groupBy("quota")
        .agg(
            F.count("*").alias("user_hours"),
            *(values[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def heavy_devices(usage: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find heavy hitters: ids whose estimated ``messages`` make up at least ``min_share`` of an app's messages."""
    top_devices = F.call_function(
        "approx_top_k",
        F.col("id"),
        F.lit(int(1 / min_share) + 1),
        F.lit(TRACKED_DEVICES),
    )
    return (
        usage.where(F.col("id").isNotNull() & F.col("app").isNotNull())
        .groupBy("app")
        .agg(top_devices.alias("leaders"), F.count("*").alias("app_messages"))
        .select("app", F.inline("leaders").alias("id", "messages"), "app_messages")
        .where(F.col("messages") >= F.col("app_messages") * min_share)
    )


def _device_sketch() -> Column:
    """Build a HyperLogLog sketch of device ids, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("id"), SKETCH_BITS)
