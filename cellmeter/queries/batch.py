"""Batch layer entry points: metrics, jobs, and maintenance of the archive and user table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmeter import metrics
from cellmeter.folders import new_work_folder
from cellmeter.functions.time import Instant
from cellmeter.operators import status
from cellmeter.operators.messages import decode
from cellmeter.operators.users import enrich
from cellmeter.plans import archiving, hourly, provisioning, restatement
from cellmeter.plans.backfill import backfill
from cellmeter.plans.over_quota import export_over_quota
from cellmeter.reports.audits import partition_inventory
from cellmeter.schemas import TOPIC_POSITION
from cellmeter.sources.archive import read_archive, read_hour
from cellmeter.sources.dataset import Dataset
from cellmeter.stores import tables
from cellmeter.stores.jdbc import JdbcStore
from cellmeter.stores.parquet import ParquetStore

RUN_HOUR = "2021-02-15T14:00:00Z"


def app_bytes_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum known users' bytes by application and hour."""
    dataset = Dataset(spark, data_dir)
    return metrics.APP_1H.compute(dataset.usage, dataset.users)


def antenna_bytes_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum known users' bytes by antenna and hour."""
    dataset = Dataset(spark, data_dir)
    return metrics.ANTENNA_1H.compute(dataset.usage, dataset.users)


def email_bytes_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum known users' bytes by email and hour, combining devices that share an address."""
    dataset = Dataset(spark, data_dir)
    return metrics.EMAIL_1H.compute(dataset.usage, dataset.users)


def user_quota_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud flag by email, quota and hour. An hour is flagged if its bytes exceed the quota."""
    dataset = Dataset(spark, data_dir)
    return metrics.QUOTA_1H.compute(dataset.usage, dataset.users)


def error_antennas_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct antennas that reported the error code, by model, version and hour."""
    dataset = Dataset(spark, data_dir)
    return status.approx_count_failing_antennas(dataset.reports, dataset.antennas)


def status_percent_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of enabled, disabled and error status reports by antenna and hour."""
    return status.status_percentages(Dataset(spark, data_dir).reports)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message in every topic record. Values that cannot be parsed are null."""
    return decode(Dataset(spark, data_dir).records, *TOPIC_POSITION.names)


def enrich_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored usage with the name, email and quota of every user row with a matching id."""
    dataset = Dataset(spark, data_dir)
    return enrich(dataset.usage, dataset.users)


def read_hour_with_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: Instant = "2021-02-13T01:45:00+05:30",
) -> DataFrame:
    """Read the usage partition for the UTC hour containing ``instant``, which may have any UTC offset."""
    return read_hour(spark, Dataset(spark, data_dir).path("stored_usage"), instant)


def batch_layer_job(
    spark: SparkSession, data_dir: str, *, run_hour: Instant = RUN_HOUR
) -> DataFrame:
    """Run the hourly usage job, which also copies the partition to history, and return its four tables."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "usage-hour")
    store = ParquetStore(spark, f"{work_dir}/tables")
    hourly.run_usage_hour(
        spark,
        run_hour,
        dataset.path("stored_usage"),
        f"{work_dir}/history",
        dataset.users,
        store,
    )
    return metrics.read_metrics(store, metrics.HOURLY_METRICS)


def batch_status_job(
    spark: SparkSession, data_dir: str, *, run_hour: Instant = RUN_HOUR
) -> DataFrame:
    """Run the hourly antenna status job, which also copies the partition to history, and return its two tables."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "status-hour")
    store = ParquetStore(spark, f"{work_dir}/tables")
    hourly.run_status_hour(
        spark,
        run_hour,
        dataset.path("antenna_reports"),
        f"{work_dir}/history",
        dataset.antennas,
        store,
    )
    return hourly.read_status(store)


def batch_backfill_job(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Backfill the four hourly tables from stored usage, optionally within a time range, and return them."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "backfill")
    store = ParquetStore(spark, f"{work_dir}/tables")
    backfill(
        dataset.usage,
        dataset.users,
        store,
        f"{work_dir}/progress",
        start=start,
        end=end,
    )
    return metrics.read_metrics(store, metrics.HOURLY_METRICS)


def batch_hour_after_misfiled_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_hours: Sequence[Instant] = (RUN_HOUR, "2021-02-15T15:00:00Z", RUN_HOUR),
) -> DataFrame:
    """Backfill partitions before the first run hour, run the hourly job per run hour, and return the four tables."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "successive-hours")
    store = ParquetStore(spark, f"{work_dir}/tables")
    backfill(
        dataset.usage,
        dataset.users,
        store,
        f"{work_dir}/progress",
        folders_before=run_hours[0],
    )
    for run_hour in run_hours:
        hourly.run_usage_hour(
            spark,
            run_hour,
            dataset.path("stored_usage"),
            f"{work_dir}/history",
            dataset.users,
            store,
        )
    return metrics.read_metrics(store, metrics.HOURLY_METRICS)


def speed_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the speed layer's four tables from the archive, which includes the late-arriving rows they missed."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "speed-rebuild")
    store = ParquetStore(spark, f"{work_dir}/tables")
    backfill(
        dataset.usage,
        dataset.users,
        store,
        f"{work_dir}/progress",
        metrics=metrics.SPEED_METRICS,
    )
    return metrics.read_metrics(store, metrics.SPEED_METRICS)


def late_usage_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly antenna totals from the archive, merge in topic records, and label each row's change type."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "restatement")
    store = ParquetStore(spark, f"{work_dir}/tables")
    backfill(
        dataset.usage,
        dataset.users,
        store,
        f"{work_dir}/progress",
        metrics=[metrics.ANTENNA_1H],
    )
    restatement.merge_messages(
        dataset.records, dataset.users, store, [metrics.ANTENNA_1H]
    )
    return restatement.restated_totals(store)


def historical_archive_job(
    spark: SparkSession, data_dir: str, *, run_hour: Instant = RUN_HOUR
) -> DataFrame:
    """Copy all stored usage to a compacted history archive, recopy one hour, and return the partition inventory."""
    source_root = Dataset(spark, data_dir).path("stored_usage")
    history_root = new_work_folder(spark, "history")
    archiving.copy_to_history(spark, source_root, history_root)
    archiving.copy_to_history(spark, source_root, history_root, run_hour)
    return partition_inventory(read_archive(spark, history_root))


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new, deduplicated archive partitioned by event hour, and return its rows."""
    return archiving.repair_archive(
        spark,
        Dataset(spark, data_dir).path("stored_usage"),
        new_work_folder(spark, "repair"),
    )


def provision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a new serving store from the user feed and return its users, one row per id."""
    store = ParquetStore(spark, new_work_folder(spark, "provision"))
    provisioning.provision(store, Dataset(spark, data_dir).feed)
    return store.read(tables.USERS)


def user_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user feed into a copy of the user table and return its rows, marked kept, updated or inserted."""
    dataset = Dataset(spark, data_dir)
    store = ParquetStore(spark, new_work_folder(spark, "users"))
    provisioning.import_users(store, dataset.users)
    return provisioning.upsert_users(store, dataset.feed)


def over_quota_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    users_table: str = "over_quota_users",
    result_table: str = "over_quota",
) -> DataFrame:
    """Load users into the session's database, append their hourly quota breaches, and return the result table.

    ``users_table`` is overwritten, so it defaults to a separate copy rather than the table that other jobs read.
    """
    table_names = {tables.USERS.name: users_table, tables.OVER_QUOTA.name: result_table}
    dataset = Dataset(spark, data_dir)
    store = JdbcStore.from_settings(spark, table_names)
    provisioning.import_users(store, dataset.users)
    export_over_quota(dataset.usage, store)
    return store.read(tables.OVER_QUOTA)
