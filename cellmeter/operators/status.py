"""Metrics computed from antenna status reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.labels import STATES, is_error_code, is_status, severity
from cellmeter.functions.time import truncate_to_hour
from cellmeter.operators.joins import lookup
from cellmeter.schemas import ANTENNA


def filter_status_reports(reports: DataFrame) -> DataFrame:
    """Return the status reports with a non-null timestamp."""
    return reports.where(is_status() & F.col("timestamp").isNotNull())


def worst_severity_per_timestamp(reports: DataFrame) -> DataFrame:
    """Return one ``severity`` per antenna and timestamp, taking the highest when reports conflict."""
    return (
        filter_status_reports(reports)
        .where(F.col("id").isNotNull())
        .groupBy("id", "timestamp")
        .agg(F.max(severity()).alias("severity"))
    )


def failing_hours(reports: DataFrame) -> DataFrame:
    """Return one row per antenna ``id`` and hour (starting at ``date``) in which it reported the error code."""
    errors = reports.where(is_error_code()).dropna(subset=["id", "timestamp"])
    return errors.select("id", truncate_to_hour("timestamp").alias("date")).distinct()


def deduplicate_antennas(antennas: DataFrame) -> DataFrame:
    """Drop duplicate rows and null ids from the inventory. An antenna listed under two versions keeps both rows."""
    return antennas.where(F.col("id").isNotNull()).select(*ANTENNA.names).distinct()


def status_counts(reports: DataFrame) -> DataFrame:
    """Count status reports per hour and antenna, with one ``<state>_reports`` column for each state."""
    counts = [
        F.count_if(severity() == index).alias(f"{state}_reports")
        for index, state in enumerate(STATES)
    ]
    return (
        filter_status_reports(reports)
        .groupBy(truncate_to_hour("timestamp").alias("date"), "id")
        .agg(*counts)
    )


def percentages_of(counts: DataFrame) -> DataFrame:
    """Sum partial ``status_counts`` rows per hour and antenna and return the percentage of each state."""
    state_totals = {state: F.sum(f"{state}_reports") for state in STATES}
    percentages = [
        (total * 100.0 / sum(state_totals.values())).alias(state)
        for state, total in state_totals.items()
    ]
    return counts.groupBy("date", "id").agg(*percentages)


def status_percentages(reports: DataFrame) -> DataFrame:
    """Return the percentages of enable, disable and error status reports per hour and antenna."""
    return percentages_of(status_counts(reports))


def failing_hours_with_model(reports: DataFrame, antennas: DataFrame) -> DataFrame:
    """Inner join ``failing_hours`` to the antenna inventory to add model and version."""
    return lookup(failing_hours(reports), deduplicate_antennas(antennas), ["id"])


def antennas_per_model(failing: DataFrame, relative_error: float = 0.03) -> DataFrame:
    """Estimate the distinct antenna count per model, version and hour from ``failing_hours_with_model`` rows."""
    return (
        failing.groupBy("model", "version", "date")
        .agg(F.approx_count_distinct("id", relative_error).alias("antennas_num"))
        .select("model", "version", "antennas_num", "date")
    )


def approx_count_failing_antennas(
    reports: DataFrame, antennas: DataFrame, relative_error: float = 0.03
) -> DataFrame:
    """Estimate how many antennas in the inventory reported the error code, per model, version and hour."""
    return antennas_per_model(
        failing_hours_with_model(reports, antennas), relative_error
    )
