"""Device session and mobility reports, covering all devices whether or not they belong to a known user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.time import MINUTE, round_down, window_start
from cellmeter.operators.graph import page_rank
from cellmeter.operators.joins import lookup
from cellmeter.operators.messages import filter_valid_timestamps
from cellmeter.operators.timeline import with_previous

SESSION_GAP_SECONDS = 10 * MINUTE
# A single device cannot connect to this many antennas within a minute.
MIN_CLONE_ANTENNAS = 4


def sessions(usage: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize usage per device, starting a new session after more than ``gap_seconds`` of inactivity.

    Rows in the same ``gap_seconds`` time slot always share a session, so session boundaries are computed from one
    row per device and slot, regardless of message volume.
    """
    slotted = (
        filter_valid_timestamps(usage)
        .dropna(subset="id")
        .withColumn("slot", round_down("timestamp", gap_seconds))
    )
    slot_totals = slotted.groupBy("id", "slot", "antenna_id").agg(
        F.max("timestamp").alias("last"),
        F.count("*").alias("messages"),
        F.sum("bytes").alias("bytes"),
    )
    device_window = Window.partitionBy("id").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(device_window) <= gap_seconds
    session_starts = (
        slotted.groupBy("id", "slot")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .withColumn("opening", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            "id",
            "slot",
            F.timestamp_seconds(F.max("opening").over(device_window)).alias(
                "started_at"
            ),
        )
    )
    return (
        lookup(slot_totals, session_starts, ["id", "slot"])
        .groupBy("id", "started_at")
        .agg(
            F.timestamp_seconds(F.max("last")).alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.count_distinct("antenna_id").alias("antennas"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def clone_suspects(
    usage: DataFrame, min_antennas: int = MIN_CLONE_ANTENNAS
) -> DataFrame:
    """Return device IDs seen on at least ``min_antennas`` antennas in one clock minute, with occurrence counts."""
    suspect_minute = F.when(F.col("antennas") >= min_antennas, F.col("minute"))
    return (
        _filter_valid_sightings(usage)
        .groupBy("id", window_start("timestamp", MINUTE).alias("minute"))
        .agg(F.count_distinct("antenna_id").alias("antennas"))
        .groupBy("id")
        .agg(
            F.count(suspect_minute).alias("suspect_minutes"),
            F.count("*").alias("active_minutes"),
            F.max("antennas").alias("max_antennas"),
            F.min(suspect_minute).alias("first_minute"),
            F.max(suspect_minute).alias("last_minute"),
        )
        .where(F.col("suspect_minutes") > 0)
    )


def device_transitions(usage: DataFrame) -> DataFrame:
    """Return each distinct device sighting with its previous (``source``) and current (``target``) antenna.

    The two differ for a handover. They are equal if the device did not move or was not seen within the session gap.
    """
    sightings = _filter_valid_sightings(usage).select("id", "timestamp", "antenna_id")
    return with_previous(
        sightings, "id", "antenna_id", SESSION_GAP_SECONDS, distinct=True
    ).select(
        "id",
        F.coalesce("previous", "antenna_id").alias("source"),
        F.col("antenna_id").alias("target"),
    )


def handover_counts(usage: DataFrame) -> DataFrame:
    """Count handovers and distinct devices for each ordered pair of antennas."""
    return (
        _handovers(usage)
        .groupBy(
            F.col("source").alias("from_antenna"), F.col("target").alias("to_antenna")
        )
        .agg(F.count("*").alias("handovers"), F.count_distinct("id").alias("devices"))
    )


def neighbour_edges(usage: DataFrame) -> DataFrame:
    """Return undirected antenna edges, with the smaller ID as ``source`` and the handover count as ``weight``."""
    return (
        _handovers(usage)
        .groupBy(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )


def antenna_centrality(usage: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the handover-weighted PageRank ``score`` of every antenna on which a device was seen."""
    handover_count = F.count_if(F.col("source") != F.col("target"))
    edges = (
        device_transitions(usage)
        .groupBy("source", "target")
        .agg(handover_count.alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "antenna_id")


def _filter_valid_sightings(usage: DataFrame) -> DataFrame:
    return filter_valid_timestamps(usage).where(
        F.col("id").isNotNull() & F.col("antenna_id").isNotNull()
    )


def _handovers(usage: DataFrame) -> DataFrame:
    return device_transitions(usage).where(F.col("source") != F.col("target"))
