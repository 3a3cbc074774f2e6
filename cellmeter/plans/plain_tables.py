"""Load externally managed hourly tables, such as those owned by a dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.time import HOUR, Instant, epoch_seconds
from cellmeter.metrics import (
    ANTENNA_1H,
    APP_1H,
    EMAIL_1H,
    Metric,
    aggregate_shared_totals,
)
from cellmeter.session import cached, side_by_side
from cellmeter.stores.base import Store, collect_distinct_hours

PLAIN_METRICS = (APP_1H, ANTENNA_1H, EMAIL_1H)


def append_missing_totals(
    usage: DataFrame,
    users: DataFrame,
    store: Store,
    metrics: Sequence[Metric] = PLAIN_METRICS,
    start: Instant | None = None,
) -> None:
    """Append hourly totals for keys missing from each table, for all of ``usage`` or from the ``start`` hour onward.

    The load is insert-only: it needs no ledger and never modifies existing rows or schemas, regardless of the writer.
    Existing totals are therefore never corrected, so pass only complete hours.
    """
    if start is not None:
        usage = usage.where(F.col("timestamp") >= epoch_seconds(start, HOUR))
    with cached(aggregate_shared_totals(usage, users, metrics)) as totals:
        hours = collect_distinct_hours(totals)

        def append_metric(metric: Metric) -> None:
            store.append_new(metric.table, metric.from_shared(totals, metrics), hours)

        side_by_side(store.spark, append_metric, metrics)
