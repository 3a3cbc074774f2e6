"""Restate published hourly totals with messages that were missing from the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.metrics import (
    ANTENNA_1H,
    HOURLY_METRICS,
    Metric,
    aggregate_shared_totals,
)
from cellmeter.operators.joins import lookup
from cellmeter.operators.messages import decode, filter_valid_timestamps
from cellmeter.plans.ledger import Ledger, write_ledger_totals, is_merged
from cellmeter.schemas import TOPIC_POSITION
from cellmeter.session import cached
from cellmeter.stores.base import Store, collect_distinct_hours
from cellmeter.stores.tables import MERGED_RECORDS


def merge_messages(
    records: DataFrame,
    users: DataFrame,
    store: Store,
    metrics: Sequence[Metric] = HOURLY_METRICS,
) -> None:
    """Merge topic records into the hourly tables, rewriting only the affected hours.

    Records are deduplicated by topic position, and each hour's merged partial aggregate is recomputed from all its
    records. The merge is therefore idempotent: it is safe to replay records or retry after a partial failure.
    """
    messages = filter_valid_timestamps(
        decode(records, *TOPIC_POSITION.names)
    ).withColumn("date", F.timestamp_seconds("timestamp"))
    with cached(messages):
        hours = collect_distinct_hours(messages)
        store.append_new(MERGED_RECORDS, messages)
    totals = aggregate_shared_totals(
        store.read(MERGED_RECORDS, hours).drop("date"), users, metrics
    )
    with cached(totals.withColumn("merged", F.lit(True))) as merged_totals:
        write_ledger_totals(store, metrics, merged_totals, hours, replacing=is_merged())


def restated_totals(store: Store, metric: Metric = ANTENNA_1H) -> DataFrame:
    """Return a metric's rows, marked 'kept' (archive only), 'inserted' (merged messages only) or 'updated' (both)."""
    change = F.when(F.bool_and(is_merged()), "inserted").when(
        F.bool_or(is_merged()), "updated"
    )
    changes = (
        store.read(Ledger.of(metric).parts_table(store))
        .groupBy(*metric.table.key)
        .agg(change.alias("change"))
    )
    joined = lookup(
        store.read(metric.table), changes, metric.table.key, "left", match_nulls=True
    )
    return joined.fillna({"change": "kept"})
