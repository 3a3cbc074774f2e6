"""Reports for dashboards, fraud investigation, network operations and data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmeter.folders import new_work_folder
from cellmeter.functions.time import Instant, delivery_number
from cellmeter.plans.audiences import update_audiences
from cellmeter.reports import (
    accounts,
    antennas,
    audits,
    estimates,
    layers,
    mobility,
    quota,
    traffic,
)
from cellmeter.sources.dataset import Dataset
from cellmeter.stores.parquet import ParquetStore
from cellmeter.stores.tables import APP_AUDIENCES

DELIVERY_STARTS = (
    "2021-02-16T06:00:00Z",
    "2021-02-16T12:00:00Z",
    "2021-02-16T18:00:00Z",
)


def serving_view(
    spark: SparkSession, data_dir: str, *, cutoff: Instant = "2021-02-16T00:00:00Z"
) -> DataFrame:
    """Return the dashboard's hourly series per app: batch layer before the cutoff, speed layer from then on."""
    data = Dataset(spark, data_dir)
    return layers.serving_series(data.usage, data.records, data.users, cutoff)


def speed_batch_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_starts: Sequence[Instant] = DELIVERY_STARTS
) -> DataFrame:
    """Split the topic's hourly bytes by speed layer outcome: published, dropped as late or still in open windows."""
    data = Dataset(spark, data_dir)
    return layers.reconcile_speed_and_batch(
        data.records, data.users, delivery_number(*delivery_starts)
    )


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message arrival delays per hour, to check whether a one-minute watermark delay is enough."""
    return layers.lateness_profile(Dataset(spark, data_dir).records)


def app_evolution_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bytes per app and five-minute window, with the change, trailing-hour usage and traffic share."""
    data = Dataset(spark, data_dir)
    return traffic.app_evolution(data.usage, data.users)


def usage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's drill-down cube of messages, devices and bytes over day, app and antenna."""
    data = Dataset(spark, data_dir)
    return traffic.subtotals(data.usage, data.users)


def top_emails_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten e-mails by bytes, with their share of the daily total."""
    data = Dataset(spark, data_dir)
    return traffic.top_emails(data.usage, data.users)


def top_apps_per_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three apps by bytes for each antenna."""
    data = Dataset(spark, data_dir)
    return traffic.top_apps(data.usage, data.users)


def antenna_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each antenna's daily peak hour, for capacity planning."""
    data = Dataset(spark, data_dir)
    return traffic.busy_hours(data.usage, data.users)


def antenna_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an antenna's traffic exceeded five times its hourly mean for the previous day."""
    data = Dataset(spark, data_dir)
    return traffic.traffic_spikes(data.usage, data.users)


def monthly_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a usage statement per e-mail, quota and month, with the hours and bytes over quota."""
    data = Dataset(spark, data_dir)
    return quota.monthly_statements(data.usage, data.users)


def quota_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a quota covering 95% of each account's active hours, and whether to raise or lower the current one."""
    data = Dataset(spark, data_dir)
    return quota.recommended_quotas(data.usage, data.users)


def quota_crossing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second at which an account exceeded its hourly quota, and the bytes it used afterwards."""
    data = Dataset(spark, data_dir)
    return quota.crossing_times(data.usage, data.users)


def quota_offender_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that were over quota for two or more consecutive hours."""
    data = Dataset(spark, data_dir)
    return quota.offender_streaks(data.usage, data.users)


def quota_breach_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top app by bytes for each hourly quota breach, and whether it alone caused the breach."""
    data = Dataset(spark, data_dir)
    return quota.breaches_by_app(data.usage, data.users)


def quota_minute_vs_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which breaches the streaming per-minute check detects and which only the hourly check does."""
    data = Dataset(spark, data_dir)
    return quota.minute_versus_hour(data.usage, data.users)


def quota_check_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly fraud check using the user feed's e-mail and quota as of the event time."""
    data = Dataset(spark, data_dir)
    return quota.verdicts_as_of(data.usage, data.users, data.feed)


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's name, e-mail and quota history, with the validity period of each version."""
    return accounts.version_history(Dataset(spark, data_dir).feed)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that are transitively linked by shared e-mails into accounts."""
    data = Dataset(spark, data_dir)
    return accounts.linked_ids(data.users, data.feed)


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fraud case per group of linked devices, combining its quota breaches and cloned devices."""
    data = Dataset(spark, data_dir)
    return accounts.build_fraud_cases(data.usage, data.users, data.feed)


def join_reconciliation_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored and joined bytes per hour: unknown ids drop bytes and duplicate user rows add them."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_user_join(data.usage, data.users)


def unknown_device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage of devices with no matching user record."""
    data = Dataset(spark, data_dir)
    return audits.unknown_devices(data.usage, data.users)


def user_metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user records that distort totals or quota checks, by id and problem."""
    return audits.audit_users(Dataset(spark, data_dir).users)


def archive_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hourly partition for duplicates, invalid timestamps and rows that belong in another partition."""
    return audits.audit_archive_partitions(Dataset(spark, data_dir).usage)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's missing offsets, latest arrival time and share of records."""
    return audits.audit_topic_partitions(Dataset(spark, data_dir).records)


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clock skew puts usage in the wrong window or closes streaming windows early."""
    return audits.audit_device_clocks(Dataset(spark, data_dir).records)


def antenna_outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each antenna was disabled or in error."""
    return antennas.outages(Dataset(spark, data_dir).reports)


def usage_by_antenna_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and devices by antenna and its last reported state as of the event time."""
    data = Dataset(spark, data_dir)
    return antennas.usage_by_state(data.usage, data.reports)


def antenna_silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find antenna reporting gaps longer than an hour, and registered antennas that never reported."""
    data = Dataset(spark, data_dir)
    return antennas.silent_gaps(data.reports, data.antennas)


def model_version_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare antenna models and firmware versions by fleet size and error rate."""
    data = Dataset(spark, data_dir)
    return antennas.reliability(data.reports, data.antennas)


def model_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fault counts and repair times per antenna model and firmware version."""
    data = Dataset(spark, data_dir)
    return antennas.repair_times(data.reports, data.antennas)


def antenna_metric_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for each antenna's temperature, connections and other measurements."""
    return antennas.daily_measurements(Dataset(spark, data_dir).reports)


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group antennas that fail in the same hour and are linked by handovers into incidents."""
    data = Dataset(spark, data_dir)
    return antennas.incidents(data.usage, data.reports)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's stored usage, splitting on inactivity gaps longer than ten minutes."""
    return mobility.sessions(Dataset(spark, data_dir).usage)


def cloned_device_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected clones: ids seen on four or more antennas within a minute."""
    return mobility.clone_suspects(Dataset(spark, data_dir).usage)


def antenna_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers, where a device moves from one antenna to another within ten minutes."""
    return mobility.handover_counts(Dataset(spark, data_dir).usage)


def antenna_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each antenna's PageRank centrality in the handover graph."""
    return mobility.antenna_centrality(Dataset(spark, data_dir).usage)


def approx_antenna_devices_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices per antenna and hour."""
    return estimates.devices_per_antenna(Dataset(spark, data_dir).usage)


def approx_app_reach_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily device sketches per app and use them to estimate daily and seven-day audiences."""
    store = ParquetStore(spark, new_work_folder(spark, "audiences"))
    update_audiences(Dataset(spark, data_dir).usage, store)
    return estimates.weekly_reach(store.read(APP_AUDIENCES))


def approx_usage_quantiles_by_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly usage quantiles per quota level, to check whether each quota fits its users."""
    data = Dataset(spark, data_dir)
    return estimates.usage_quantiles(data.usage, data.users)


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each app's heavy hitters: all devices with over 2% of its messages, and none with under 1%."""
    return estimates.heavy_devices(Dataset(spark, data_dir).usage)
