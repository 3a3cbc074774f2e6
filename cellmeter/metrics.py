"""The four usage metrics, each defined at speed-layer and hourly granularity.

The metrics are bytes per application, per antenna and per e-mail, plus the quota check per e-mail. The batch and
speed layers share these definitions, so batch jobs can rebuild the speed layer's tables and the two stay consistent.

Jobs that publish several metrics read, join and aggregate usage once into *shared totals*: long-format rows with a
``dimension`` (app, antenna_id or email), its value in ``name`` and, for e-mails, the ``quota``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.labels import quota_fraud_label
from cellmeter.functions.time import HOUR, MINUTE, window_start
from cellmeter.operators.totals import (
    align_to_windows,
    paired,
    paired_per_message,
    short_window_bytes,
    windowed_bytes,
)
from cellmeter.schemas import BIGINT, TEXT, TIMESTAMP, columns
from cellmeter.stores import tables
from cellmeter.stores.base import Store

SHARED_KEY = ("dimension", "name", "quota")
SHARED_TOTALS_SCHEMA = columns(
    dimension=TEXT, name=TEXT, quota=BIGINT, date=TIMESTAMP, total_bytes=BIGINT
)


@dataclass(frozen=True)
class Metric:
    """Total bytes of known users, grouped by the ``dimension`` column and clock-aligned windows of ``seconds``."""

    table: tables.Table
    dimension: str
    seconds: int
    checks_quota: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.dimension, "quota") if self.checks_quota else (self.dimension,)

    def compute(self, usage: DataFrame, users: DataFrame) -> DataFrame:
        """Compute the metric over a batch of usage records."""
        return self.from_totals(windowed_bytes(usage, users, self.keys, self.seconds))

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Build the metric's output columns from rows containing its keys, ``date`` and ``total_bytes``."""
        metric_df = totals.select(*self.keys, "date", "total_bytes")
        return (
            metric_df.withColumn("fraude", quota_fraud_label())
            if self.checks_quota
            else metric_df
        )

    def added_up(self, partial_totals: DataFrame) -> DataFrame:
        """Sum partial totals per key and window, then apply ``from_totals``."""
        return self.from_totals(
            partial_totals.groupBy(*self.keys, "date").agg(
                F.sum("total_bytes").alias("total_bytes")
            )
        )

    def own_totals(self, totals: DataFrame) -> DataFrame:
        """Filter the shared totals to this metric's dimension and rename ``name`` to that dimension."""
        return totals.where(F.col("dimension") == self.dimension).withColumnRenamed(
            "name", self.dimension
        )

    def from_shared(self, totals: DataFrame, metrics: Sequence["Metric"]) -> DataFrame:
        """Derive this metric from the shared totals computed for ``metrics``, which include it."""
        filtered_df = self.own_totals(totals)
        return (
            self.added_up(filtered_df)
            if self.is_split_by_quota(metrics)
            else self.from_totals(filtered_df)
        )

    def is_split_by_quota(self, metrics: Sequence["Metric"]) -> bool:
        """Return whether another metric groups the shared totals by quota, so this one must re-aggregate them."""
        return not self.checks_quota and any(
            metric.checks_quota and metric.dimension == self.dimension
            for metric in metrics
        )


APP_5M = Metric(tables.APP_SUM, "app", 5 * MINUTE)
ANTENNA_1M = Metric(tables.ANTENNA_SUM, "antenna_id", MINUTE)
EMAIL_1M = Metric(tables.EMAIL_SUM, "email", MINUTE)
QUOTA_1M = Metric(tables.USER_QUOTES, "email", MINUTE, checks_quota=True)
SPEED_METRICS = (APP_5M, ANTENNA_1M, EMAIL_1M, QUOTA_1M)

APP_1H = Metric(tables.APP_1H_SUM, "app", HOUR)
ANTENNA_1H = Metric(tables.ANTENNA_1H_SUM, "antenna_id", HOUR)
EMAIL_1H = Metric(tables.EMAIL_1H_SUM, "email", HOUR)
QUOTA_1H = Metric(tables.USER_QUOTES_1H, "email", HOUR, checks_quota=True)
HOURLY_METRICS = (APP_1H, ANTENNA_1H, EMAIL_1H, QUOTA_1H)


def metric_keys(metrics: Sequence[Metric]) -> list[str]:
    return sorted({key for metric in metrics for key in metric.keys})


def explode_dimensions(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Unpivot each batch or streaming row into one row per metric dimension, keyed by ``SHARED_KEY``."""
    dimensions = sorted({metric.dimension for metric in metrics})
    quota_dims = [metric.dimension for metric in metrics if metric.checks_quota]
    quota = (
        F.when(F.col("dimension").isin(quota_dims), F.col("quota"))
        if quota_dims
        else F.lit(None).cast("bigint")
    )
    id_columns = [name for name in df.columns if name not in dimensions]
    return df.unpivot(id_columns, dimensions, "dimension", "name").withColumn(
        "quota", quota
    )


def aggregate_shared_totals(
    usage: DataFrame,
    users: DataFrame,
    metrics: Sequence[Metric],
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute shared totals for ``metrics`` in one pass over a usage batch, also grouping by the ``per`` columns."""
    window_seconds = {metric.dimension: metric.seconds for metric in metrics}
    if any(metric.seconds != window_seconds[metric.dimension] for metric in metrics):
        raise ValueError(
            "metrics that are computed together need one window length per dimension"
        )
    window_starts = [
        F.when(F.col("dimension") == name, window_start("timestamp", seconds))
        for name, seconds in window_seconds.items()
    ]
    min_window_seconds = min(window_seconds.values())
    join_users = paired_per_message if min_window_seconds < HOUR else paired
    joined_df = join_users(
        align_to_windows(usage, min_window_seconds),
        users,
        [*metric_keys(metrics), *per, "timestamp"],
    )
    joined_df = explode_dimensions(joined_df, metrics).withColumn(
        "date", F.coalesce(*window_starts)
    )
    if min_window_seconds < HOUR:
        totals = short_window_bytes(
            joined_df, [*SHARED_KEY, *per], math.gcd(*window_seconds.values())
        )
        return totals.select(*SHARED_KEY, "date", *per, "total_bytes")
    return joined_df.groupBy(*SHARED_KEY, "date", *per).agg(
        F.sum("bytes").alias("total_bytes")
    )


def read_metrics(store: Store, metrics: Sequence[Metric]) -> DataFrame:
    """Union several metric tables, with the table name in ``metric`` and the app, antenna or e-mail in ``name``."""

    def read_metric(metric: Metric) -> DataFrame:
        quota, fraud_label = (
            F.col(name) if metric.checks_quota else F.lit(None)
            for name in ("quota", "fraude")
        )
        return store.read(metric.table).select(
            F.lit(metric.table.name).alias("metric"),
            F.col(metric.dimension).alias("name"),
            quota.cast("bigint").alias("quota"),
            "date",
            "total_bytes",
            fraud_label.cast("string").alias("fraude"),
        )

    return reduce(DataFrame.union, map(read_metric, metrics))
