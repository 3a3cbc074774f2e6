"""Model entry points: prediction, segmentation, anomaly detection and network planning."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.time import Instant
from cellmeter.models.anomalies import score_hours
from cellmeter.models.antenna_failure import predict_failures
from cellmeter.models.quota_breach import predict_breaches
from cellmeter.models.segments import segment_devices
from cellmeter.models.tracking_areas import plan_areas
from cellmeter.models.traffic_forecast import forecast_traffic
from cellmeter.sources.dataset import Dataset


def quota_breach_prediction(
    spark: SparkSession, data_dir: str, *, day: Instant = "2021-02-15T00:00Z"
) -> DataFrame:
    """Predict each active account's hourly quota breach probability for ``day``, alongside the actual outcome."""
    dataset = Dataset(spark, data_dir)
    return predict_breaches(dataset.usage, dataset.users, day)


def antenna_traffic_forecast(
    spark: SparkSession, data_dir: str, *, day: Instant = "2021-02-15T00:00Z"
) -> DataFrame:
    """Forecast each antenna's hourly bytes for ``day`` from the previous week, alongside the actual bytes."""
    return forecast_traffic(Dataset(spark, data_dir).usage, day)


def antenna_failure_prediction(
    spark: SparkSession, data_dir: str, *, day: Instant = "2021-02-16T00:00Z"
) -> DataFrame:
    """Predict the probability of failure within six hours per healthy antenna and hour, alongside the actual outcome."""
    dataset = Dataset(spark, data_dir)
    return predict_failures(dataset.reports, dataset.antennas, day)


def device_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster known devices into five segments by app usage, with each device's distance to its centroid."""
    dataset = Dataset(spark, data_dir)
    return segment_devices(dataset.usage, dataset.users)


def usage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known device's hourly deviation from its baseline volume, apps and antennas."""
    dataset = Dataset(spark, data_dir)
    return score_hours(dataset.usage, dataset.users)


def antenna_tracking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group antennas into tracking areas with balanced load and few handovers between areas."""
    return plan_areas(Dataset(spark, data_dir).usage)
