"""Antenna network health reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.labels import (
    ENABLE,
    ERROR,
    is_error_code,
    is_status,
    state_name,
)
from cellmeter.functions.sums import sum_or_zero
from cellmeter.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    ceil_epoch_seconds,
    round_down,
    utc_day,
)
from cellmeter.operators.graph import connected_components
from cellmeter.operators.joins import lookup
from cellmeter.operators.messages import filter_valid_timestamps
from cellmeter.operators.status import (
    deduplicate_antennas,
    failing_hours,
    worst_severity_per_timestamp,
)
from cellmeter.operators.timeline import (
    as_of_join,
    truncate_unchanged_hours,
    collapse_runs,
)
from cellmeter.operators.totals import device_totals
from cellmeter.reports.mobility import neighbour_edges


def state_periods(reports: DataFrame) -> DataFrame:
    """Collapse each antenna's consecutive reports of the same ``state`` into periods, ignoring reporting gaps."""
    return collapse_runs(
        worst_severity_per_timestamp(reports), "id", "timestamp", ["severity"]
    ).select(
        "id",
        "started_at",
        "ended_at",
        state_name("severity").alias("state"),
        F.col("events").alias("instants"),
    )


def outages(reports: DataFrame) -> DataFrame:
    """Return the periods in which an antenna was disabled or in error. Ongoing outages have a null ``ended_at``."""
    return state_periods(reports).where(F.col("state") != ENABLE)


def usage_by_state(usage: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate usage by antenna and its state as of the event time, using 'unknown' before its first report."""
    workspace = Workspace.fresh(usage.sparkSession, "usage-by-state")
    changes = workspace.save(
        state_periods(reports)
        .where(
            ~ceil_epoch_seconds("started_at").eqNullSafe(ceil_epoch_seconds("ended_at"))
        )
        .select(
            F.col("id").alias("antenna_id"),
            ceil_epoch_seconds("started_at").alias("timestamp"),
            "state",
        )
    )
    join_keys = ["antenna_id", "timestamp"]
    valid_usage = filter_valid_timestamps(usage).where(F.col("antenna_id").isNotNull())
    per_device = workspace.save(
        device_totals(
            truncate_unchanged_hours(valid_usage, changes, "antenna_id"), join_keys
        )
    )
    states = as_of_join(
        per_device.select(*join_keys).distinct(), changes, "antenna_id", ["state"]
    )
    return (
        lookup(per_device, states, join_keys)
        .groupBy(
            "antenna_id", F.coalesce("in_force.state", F.lit("unknown")).alias("state")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("id").alias("devices"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def silent_gaps(
    reports: DataFrame, antennas: DataFrame, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Find reporting gaps longer than ``max_gap_seconds``, and registered antennas that never reported.

    A gap ends at the next report or at the end of the data. It cannot fit inside a time bucket of
    ``max_gap_seconds``, so only the first and last report of each bucket are needed.
    """
    valid_reports = reports.where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull()
    )
    max_timestamp = valid_reports.agg(F.max("timestamp")).scalar()
    registered_ids = antennas.select("id").where(F.col("id").isNotNull())
    antenna_window = Window.partitionBy("id").orderBy("slot")
    gap_micros = F.unix_micros(F.coalesce("next_heard", max_timestamp)) - F.unix_micros(
        "last_heard"
    )
    # Each registered antenna adds a null bucket, which sorts first and has a next row only if the antenna reported.
    never_reported = F.col("last_heard").isNull() & F.col("next_heard").isNull()
    return (
        valid_reports.unionByName(registered_ids, allowMissingColumns=True)
        .groupBy(
            "id", round_down(F.unix_seconds("timestamp"), max_gap_seconds).alias("slot")
        )
        .agg(
            F.min("timestamp").alias("first_heard"),
            F.max("timestamp").alias("last_heard"),
        )
        .select(
            "id",
            "last_heard",
            F.lead("first_heard").over(antenna_window).alias("next_heard"),
        )
        .where((gap_micros > max_gap_seconds * MICROS_PER_SECOND) | never_reported)
    )


def reliability(reports: DataFrame, antennas: DataFrame) -> DataFrame:
    """Compute fleet size and the percentage of status reports with an error code, per model and version."""
    per_antenna = (
        reports.where(is_status())
        .groupBy("id")
        .agg(F.count("*").alias("reports"), F.count_if(is_error_code()).alias("errors"))
    )
    return (
        lookup(deduplicate_antennas(antennas), per_antenna, ["id"], "left")
        .groupBy("model", "version")
        .agg(
            F.count("*").alias("antennas"),
            F.count_if(F.col("errors") > 0).alias("failing_antennas"),
            sum_or_zero("reports").alias("reports"),
            sum_or_zero("errors").alias("error_reports"),
            (F.sum("errors") * 100.0 / F.sum("reports")).alias("error_percent"),
        )
    )


def repair_times(reports: DataFrame, antennas: DataFrame) -> DataFrame:
    """Count faults per model and version, with the mean and maximum repair time in seconds for resolved faults."""
    repair_seconds = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    return (
        lookup(
            state_periods(reports).where(F.col("state") == ERROR),
            deduplicate_antennas(antennas),
            ["id"],
        )
        .groupBy("model", "version")
        .agg(
            F.count("*").alias("faults"),
            F.count_if(F.col("ended_at").isNull()).alias("open_faults"),
            F.avg(repair_seconds).alias("mean_repair_seconds"),
            F.max(repair_seconds).alias("max_repair_seconds"),
        )
    )


def daily_measurements(reports: DataFrame) -> DataFrame:
    """Compute the count, minimum, mean and maximum of readings per antenna, day and non-status metric."""
    exact_sum = F.sum(F.col("value").cast("decimal(19, 0)"))
    return (
        reports.where(
            ~is_status() & F.col("id").isNotNull() & F.col("timestamp").isNotNull()
        )
        .groupBy(
            "id", "metric", utc_day(F.unix_seconds("timestamp")).alias("report_day")
        )
        .agg(
            F.count("value").alias("readings"),
            F.min("value").alias("min_value"),
            (exact_sum.cast("double") / F.count("value")).alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def incidents(usage: DataFrame, reports: DataFrame) -> DataFrame:
    """Assign each failing antenna and hour to a cluster of neighbouring antennas that failed in the same hour."""
    failures = Workspace.fresh(usage.sparkSession, "incidents").save(
        failing_hours(reports)
    )
    candidate_edges = lookup(
        neighbour_edges(usage), failures.withColumnRenamed("id", "source"), ["source"]
    )
    failed_pairs = lookup(
        candidate_edges,
        failures.withColumnRenamed("id", "target"),
        ["target", "date"],
        "left_semi",
    )
    endpoints = [
        F.struct("date", F.col(endpoint).alias("id")).alias(endpoint)
        for endpoint in ("source", "target")
    ]
    clusters = connected_components(failed_pairs.select(*endpoints)).select(
        "node.*", "component", "size"
    )
    return failures.join(clusters, ["date", "id"], "left").select(
        "date",
        F.col("id").alias("antenna_id"),
        F.coalesce("component.id", "id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
