"""Batch layer jobs, scheduled once per hourly archive partition."""

import logging
from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.labels import STATES
from cellmeter.functions.time import Instant, in_hour_partitions, hour_partition_values
from cellmeter.metrics import HOURLY_METRICS, aggregate_shared_totals
from cellmeter.operators import status
from cellmeter.operators.joins import lookup
from cellmeter.operators.messages import filter_valid_timestamps
from cellmeter.plans.archiving import copy_to_history, validate_no_overlap
from cellmeter.plans.ledger import Ledger, write_ledger_totals
from cellmeter.schemas import (
    ANTENNA,
    ANTENNA_REPORT,
    BIGINT,
    HOUR_PARTITION,
    TEXT,
    TIMESTAMP,
    columns,
)
from cellmeter.session import cached, side_by_side
from cellmeter.sources.archive import read_hour, read_hours
from cellmeter.stores.base import Store, collect_distinct_hours
from cellmeter.stores.tables import ANTENNA_ERRORS_AGG, ANTENNA_PERCENT_AGG

log = logging.getLogger(__name__)

_STATUS_COUNTS = columns(
    date=TIMESTAMP, id=TEXT, **{f"{state}_reports": BIGINT for state in STATES}
)
PERCENT_LEDGER = Ledger(ANTENNA_PERCENT_AGG, _STATUS_COUNTS, status.percentages_of)
ERRORS_LEDGER = Ledger(
    ANTENNA_ERRORS_AGG, columns(ANTENNA, date=TIMESTAMP), status.antennas_per_model
)


def run_usage_hour(
    spark: SparkSession,
    run_hour: Instant,
    archive_root: str,
    history_root: str,
    users: DataFrame,
    store: Store,
) -> None:
    """Publish the four hourly metrics for one usage archive partition and copy the partition to history."""
    validate_no_overlap(spark, archive_root, history_root)
    publish = partial(publish_folders, archive_root, [run_hour], users, store)
    side_by_side(
        spark,
        call,
        [
            publish,
            partial(copy_to_history, spark, archive_root, history_root, run_hour),
        ],
    )


def publish_folders(
    archive_root: str, folder_hours: Sequence[Instant], users: DataFrame, store: Store
) -> None:
    """Update the four hourly tables from the given partitions, using one shared join and aggregation.

    A mispartitioned row restates its event hour, regardless of which job published it. Other hours are unchanged.
    """
    usage = read_hours(store.spark, archive_root, folder_hours)
    # Collect hours before the join, so that a rerun also clears an hour whose only user has since been removed.
    hours = collect_distinct_hours(
        filter_valid_timestamps(usage).select(
            F.timestamp_seconds("timestamp").alias("date")
        )
    )
    with cached(
        aggregate_shared_totals(usage, users, HOURLY_METRICS, per=HOUR_PARTITION.names)
    ) as totals:
        write_ledger_totals(
            store,
            HOURLY_METRICS,
            totals,
            hours,
            replacing=in_hour_partitions(*folder_hours),
        )
    log.info("published %d hours from %d folders", len(hours), len(folder_hours))


def run_status_hour(
    spark: SparkSession,
    run_hour: Instant,
    archive_root: str,
    history_root: str,
    antennas: DataFrame,
    store: Store,
) -> None:
    """Publish the status of known antennas for one report archive partition and copy the partition to history."""
    validate_no_overlap(spark, archive_root, history_root)
    reports = read_hour(spark, archive_root, run_hour, ANTENNA_REPORT)
    hours = collect_distinct_hours(status.filter_status_reports(reports), "timestamp")
    origin_cols = {
        name: F.lit(value) for name, value in hour_partition_values(run_hour).items()
    }
    counts = lookup(
        status.status_counts(reports),
        antennas.select("id").distinct(),
        ["id"],
        "left_semi",
    )

    def update_ledger(entry: tuple[Ledger, DataFrame]) -> None:
        ledger, partials = entry
        ledger.enter(
            store,
            partials.withColumns(origin_cols),
            hours,
            replacing=in_hour_partitions(run_hour),
        )

    side_by_side(
        spark,
        update_ledger,
        [
            (PERCENT_LEDGER, counts),
            (ERRORS_LEDGER, status.failing_hours_with_model(reports, antennas)),
        ],
    )
    copy_to_history(spark, archive_root, history_root, run_hour, ANTENNA_REPORT)


def read_status(store: Store) -> DataFrame:
    """Union both status tables. ``result`` holds each row's source table, and missing columns are null."""
    percentages, errors = (
        store.read(table).withColumn("result", F.lit(table.name))
        for table in (ANTENNA_PERCENT_AGG, ANTENNA_ERRORS_AGG)
    )
    combined = percentages.unionByName(errors, allowMissingColumns=True)
    return combined.select(
        "result", "id", "model", "version", "date", *STATES, "antennas_num"
    )
