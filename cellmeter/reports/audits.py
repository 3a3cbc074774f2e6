"""Data quality checks to run on the inputs before relying on downstream metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.sums import sum_if, sum_or_zero
from cellmeter.functions.time import DAY, HOUR, hour_partition_columns, is_valid_epoch
from cellmeter.operators.joins import fits_broadcast, lookup
from cellmeter.operators.messages import decode
from cellmeter.operators.repeats import merge_duplicate_counts, with_duplicate_counts
from cellmeter.operators.totals import align_to_windows, join_users_for_aggregation
from cellmeter.operators.users import count_user_duplicates
from cellmeter.schemas import HOUR_PARTITION, STORED_USAGE, USER
from cellmeter.session import limit_task_size


def reconcile_user_join(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Report the hourly bytes that the user join drops for unmatched ids and adds for duplicate user rows."""
    match_count = F.col("copies")
    return (
        join_users_for_aggregation(
            align_to_windows(usage, HOUR), users, ["timestamp"], "left"
        )
        .groupBy(F.timestamp_seconds("timestamp").alias("date"))
        .agg(
            F.sum("messages").alias("stored_rows"),
            sum_or_zero("bytes").alias("stored_bytes"),
            sum_if(match_count.isNull(), "messages").alias("unmatched_rows"),
            sum_if(match_count.isNull(), "bytes").alias("unmatched_bytes"),
            sum_or_zero(F.col("bytes") * (match_count - 1)).alias("surplus_bytes"),
            sum_or_zero(F.col("bytes") * match_count).alias("joined_bytes"),
        )
    )


def unknown_devices(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate usage per id with no user record, which metrics and quota checks miss. Null ids form one row.

    If the user ids can be broadcast, known devices are filtered out during the scan. Otherwise all devices are
    aggregated first to keep the anti join small. Each task holds all of its distinct device-antenna pairs, so the
    result is materialized with a limited task size.
    """
    spark = usage.sparkSession
    known_ids = count_user_duplicates(users)
    can_broadcast = fits_broadcast(users.select("id"))
    if can_broadcast:
        usage = usage.join(F.broadcast(known_ids), "id", "left_anti")
    per_device = usage.groupBy("id").agg(
        F.count("*").alias("messages"),
        F.sum("bytes").alias("total_bytes"),
        F.count_distinct("antenna_id").alias("antennas"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    unmatched_devices = (
        per_device if can_broadcast else per_device.join(known_ids, "id", "left_anti")
    )
    with limit_task_size(spark):
        return Workspace.fresh(spark, "unknown-devices").save(unmatched_devices)


def audit_users(users: DataFrame) -> DataFrame:
    """Return one row per id and ``problem`` in the user table, with the number of affected rows.

    'repeated_id' and 'conflicting_id' cause double counting, 'shared_email' merges accounts, 'null_email' and
    'null_quota' leave a quota check with a null e-mail or result, and 'null_id' rows never match in a join.
    """
    distinct_users = users.groupBy(*USER.names).agg(F.count("*").alias("rows"))
    shared_emails = (
        users.dropna(subset=["id", "email"])
        .groupBy("email")
        .agg((F.count_distinct("id") > 1).alias("shared"))
        .where("shared")
    )
    row_count = F.sum("rows")
    has_id = F.col("id").isNotNull()
    problem_counts = {
        "null_id": F.when(~has_id, row_count),
        "repeated_id": F.when(
            has_id & (F.count("*") == 1) & (row_count > 1), row_count
        ),
        "conflicting_id": F.when(has_id & (F.count("*") > 1), row_count),
        "shared_email": sum_if(has_id & F.col("shared"), "rows"),
        "null_email": sum_if(has_id & F.col("email").isNull(), "rows"),
        "null_quota": sum_if(has_id & F.col("quota").isNull(), "rows"),
    }
    return (
        lookup(distinct_users, shared_emails, ["email"], "left")
        .groupBy("id")
        .agg(*(count.alias(problem) for problem, count in problem_counts.items()))
        .unpivot("id", list(problem_counts), "problem", "affected_rows")
        .where(F.col("affected_rows") > 0)
    )


def audit_archive_partitions(usage: DataFrame) -> DataFrame:
    """Count the rows per hourly partition that are distinct, lack a valid timestamp or belong in another partition."""
    has_valid_ts = is_valid_epoch("timestamp").eqNullSafe(True)
    expected_hour = F.struct(
        *(
            value.alias(name)
            for name, value in hour_partition_columns("timestamp").items()
        )
    )
    return (
        merge_duplicate_counts(
            with_duplicate_counts(usage.select(*STORED_USAGE.names)), STORED_USAGE.names
        )
        .groupBy(*HOUR_PARTITION.names)
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
            sum_if(~has_valid_ts, "copies").alias("untimed_rows"),
            sum_if(
                has_valid_ts & (expected_hour != F.struct(*HOUR_PARTITION.names)),
                "copies",
            ).alias("misfiled_rows"),
        )
    )


def partition_inventory(usage: DataFrame) -> DataFrame:
    """Compute summary statistics for each hourly partition of an archive."""
    return usage.groupBy(*HOUR_PARTITION.names).agg(
        F.count("*").alias("archived_rows"),
        F.sum("bytes").alias("total_bytes"),
        F.count_distinct("id").alias("devices"),
        F.count_distinct("app").alias("apps"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def tier_inventory(live: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize rows, devices and bytes per hourly partition and archive ``tier`` (live or history)."""
    all_tiers = live.withColumn("tier", F.lit("live")).unionByName(
        history.withColumn("tier", F.lit("history"))
    )
    return all_tiers.groupBy(*HOUR_PARTITION.names, "tier").agg(
        F.count("*").alias("archived_rows"),
        F.count_distinct("id").alias("devices"),
        F.sum("bytes").alias("total_bytes"),
    )


def audit_topic_partitions(records: DataFrame) -> DataFrame:
    """Count the offsets missing from each topic partition's offset range, and compute its ``share`` of all records."""
    first_offset = F.min("topic_offset")
    last_offset = F.max("topic_offset")
    return (
        records.groupBy("topic_partition")
        .agg(
            F.count("*").alias("records"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - (F.count("*") - 1)).alias("missing_offsets"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("share", F.col("records") / records.agg(F.count("*")).scalar())
    )


def audit_device_clocks(records: DataFrame) -> DataFrame:
    """Find devices with event times that are missing or invalid, ahead of arrival time or over a day behind it."""
    clock_skew = F.when(
        is_valid_epoch("timestamp"), F.col("timestamp") - F.unix_seconds("received_at")
    )
    checks = {
        "untimed": clock_skew.isNull(),
        "ahead": clock_skew > 0,
        "behind": clock_skew < -DAY,
    }
    return (
        decode(records, "received_at")
        .dropna(subset="id")
        .groupBy("id")
        .agg(
            F.count("*").alias("messages"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
            F.max(clock_skew).alias("max_lead_seconds"),
        )
        .where(F.greatest(*checks) > 0)
    )
