"""Rebuild metric tables from the full archive in resumable steps.

Mispartitioned rows and clock skew mean that an hour's usage can be in any partition. To avoid rescanning the
archive for every hour, a backfill runs in two phases that each read their input once:

1. Aggregate batches of daily partitions for all metrics together, and stage the totals partitioned by event day.
2. Overwrite batches of days in each metric's table. Totals for hourly tables go through the ledger, by source
   partition, so that hourly runs and restatements before or after a backfill are not double-counted.

Each completed step writes a marker to the progress directory. A call resumes the latest run if it is
incomplete, and otherwise starts a new one.
"""

import hashlib
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Folder, Workspace
from cellmeter.functions.time import (
    DAY,
    HOUR,
    LAST_SECOND_OF_9999,
    Instant,
    epoch_seconds,
    is_partition_before,
    truncate_to_hour,
    round_down,
)
from cellmeter.metrics import (
    HOURLY_METRICS,
    SHARED_TOTALS_SCHEMA,
    Metric,
    aggregate_shared_totals,
)
from cellmeter.plans.ledger import write_ledger_totals, is_merged
from cellmeter.schemas import BIGINT, HOUR_PARTITION, columns
from cellmeter.session import side_by_side, limit_task_size
from cellmeter.stores.base import Store

log = logging.getLogger(__name__)

# Days are added to a step until it has this many files, which roughly bounds the work lost on failure.
FILES_PER_STEP = 5_000

_DAY_START_COLUMN = "day_start"
_PARTITION_TOTALS_SCHEMA = columns(
    SHARED_TOTALS_SCHEMA, HOUR_PARTITION, day_start=BIGINT
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def backfill(
    usage: DataFrame,
    users: DataFrame,
    store: Store,
    progress_root: str,
    *,
    metrics: Sequence[Metric] = HOURLY_METRICS,
    start: Instant | None = None,
    end: Instant | None = None,
    folders_before: Instant | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> None:
    """Overwrite metric rows from ``start`` up to ``end``, expanded to whole hours. Defaults to all rows.

    If ``folders_before`` is set, only earlier partitions are read, and hourly run results from the rest are preserved.
    """
    hours = _aligned_hour_range(start, end)
    partition_filter = (
        F.lit(True) if folders_before is None else is_partition_before(folders_before)
    )
    backfill_id = _fingerprint(
        [hours, folders_before, *(store.name_of(metric.table) for metric in metrics)]
    )
    run = _BackfillRun(
        _open_run(Folder(store.spark, progress_root) / backfill_id),
        store,
        metrics,
        hours,
        partition_filter,
    )

    usage_filter = (
        partition_filter
        & (F.col("timestamp") >= hours.start)
        & (F.col("timestamp") < hours.stop)
    )
    # Sub-hourly windows produce nearly as many aggregate rows as there are messages.
    with (
        limit_task_size(store.spark)
        if any(metric.seconds < HOUR for metric in metrics)
        else nullcontext()
    ):
        for step in _plan_steps(usage, ["year", "month", "day"], files_per_step):
            run.add_sums(usage.where(usage_filter & step.holds), users, step.name)

        day_batches = [
            list(map(int, step.folders))
            for step in _plan_steps(run.sums(), [_DAY_START_COLUMN], files_per_step)
        ]
        for days in day_batches:
            run.publish(days)
    # Clear previously published rows for days that no longer have any usage.
    run.publish(sorted(run.published_days().difference(*day_batches)))
    run.finish()


@dataclass(frozen=True)
class _BackfillStep:
    """A batch of input partitions, the predicate that selects their rows, and a fingerprint of their file paths."""

    folders: list[str]
    holds: Column
    name: str


class _BackfillRun:
    """A backfill run tracked in a progress directory. Steps completed by an earlier attempt are skipped."""

    def __init__(
        self,
        folder: Folder,
        store: Store,
        metrics: Sequence[Metric],
        hours: range,
        partition_filter: Column,
    ):
        self.folder = folder
        self.store = store
        self.metrics = metrics
        self.hours = hours
        self.covered = partition_filter
        self._workspace = Workspace(folder)
        self._parts: list[Folder] = []
        # Only ledger-backed metrics need totals grouped by source partition.
        self._per = (
            HOUR_PARTITION.names
            if any(metric in HOURLY_METRICS for metric in metrics)
            else []
        )

    def add_sums(self, usage: DataFrame, users: DataFrame, step_name: str) -> None:
        step_dir = self.folder / f"sums-{_fingerprint([step_name, *self._per])}"
        attempts = step_dir.entries()
        if not attempts or not attempts[-1].is_complete():
            log.info("summing usage into %s", step_dir.path)
            attempts.append(step_dir / f"{len(attempts) + 1:06}")
            totals = aggregate_shared_totals(usage, users, self.metrics, per=self._per)
            totals_with_day = totals.withColumn(
                _DAY_START_COLUMN, round_down(F.unix_seconds("date"), DAY)
            )
            # Partition by dimension so that each metric can prune the other dimensions' totals.
            self._workspace.save(
                totals_with_day,
                f"{step_dir.name}/{attempts[-1].name}",
                [_DAY_START_COLUMN, "dimension"],
            )
        self._parts.append(attempts[-1])

    def sums(self) -> DataFrame:
        reader = self.folder.spark.read.schema(_PARTITION_TOTALS_SCHEMA)
        return reduce(
            DataFrame.unionByName, [reader.parquet(part.path) for part in self._parts]
        )

    def publish(self, days: Sequence[int]) -> None:
        if not days:
            return
        totals = self.sums().where(F.col(_DAY_START_COLUMN).isin(days))
        hours = [
            hour
            for day in days
            for hour in range(day, day + DAY, HOUR)
            if hour in self.hours
        ]
        step_id = _fingerprint([*days, *(part.path for part in self._parts)])

        def publish_metric(metric: Metric) -> None:
            marker = self.folder / f"{metric.table.name}-{step_id}"
            if not marker.is_complete():
                if metric in HOURLY_METRICS:
                    write_ledger_totals(
                        self.store,
                        [metric],
                        totals,
                        hours,
                        replacing=self.covered & ~is_merged(),
                    )
                else:
                    self.store.prepare(metric.table)
                    self.store.replace(
                        metric.table, self._rows_of(metric, totals), hours
                    )
                marker.mark_complete()
                log.info(
                    "replaced %d hours of %s",
                    len(hours),
                    self.store.name_of(metric.table),
                )

        side_by_side(self.folder.spark, publish_metric, self.metrics)

    def published_days(self) -> set[int]:
        """Return the days in the run's range for which any of its tables may have rows."""
        days = set()
        for metric in self.metrics:
            self.store.prepare(metric.table)
            days |= {
                hour - hour % DAY
                for hour in self.store.occupied_hours(metric.table)
                if hour in self.hours
            }
        return days

    def finish(self) -> None:
        self.folder.mark_complete()
        self._workspace.discard_all_but(0)

    def _rows_of(self, metric: Metric, totals: DataFrame) -> DataFrame:
        """Build a metric's rows. When re-aggregating, co-locate windows by key and hour for better compression."""
        metric_totals = metric.own_totals(totals)
        if (
            len(self._parts) == 1
            and not self._per
            and not metric.is_split_by_quota(self.metrics)
        ):
            return metric.from_totals(metric_totals)
        by_hour = metric_totals.withColumn(
            "hour", truncate_to_hour("date")
        ).repartition(metric.dimension, "hour")
        by_window = by_hour.groupBy(*metric.keys, "hour", "date")
        return metric.from_totals(
            by_window.agg(F.sum("total_bytes").alias("total_bytes"))
        )


def _aligned_hour_range(start: Instant | None, end: Instant | None) -> range:
    start_epoch = 0 if start is None else epoch_seconds(start, HOUR)
    end_epoch = (
        LAST_SECOND_OF_9999 + 1
        if end is None
        else epoch_seconds(end) + -epoch_seconds(end) % HOUR
    )
    if end_epoch <= start_epoch:
        raise ValueError(f"the range from {start} to {end} is empty")
    return range(start_epoch, end_epoch, HOUR)


def _fingerprint(inputs: Iterable[object]) -> str:
    """Hash the inputs of a unit of work into an id, so that changed inputs never match a stale marker."""
    return hashlib.sha256(repr(list(inputs)).encode()).hexdigest()[:16]


def _open_run(backfill_dir: Folder) -> Folder:
    runs = backfill_dir.entries()
    if runs and not runs[-1].is_complete():
        log.info("resuming %s", runs[-1].path)
        return runs[-1]
    return backfill_dir / f"{int(runs[-1].name) + 1 if runs else 1:06}"


def _plan_steps(
    df: DataFrame, partition_cols: Sequence[str], files_per_step: int
) -> list[_BackfillStep]:
    """Group input files by ``partition_cols`` and batch them into steps using only their paths, reading no rows.

    Input without these partitions becomes a single step with a random name, since changes to it cannot be detected.
    """
    pattern = re.compile(
        "".join(f"/{col_name}=0*([^/]+)" for col_name in partition_cols)
    )
    files_by_partition: dict[str | None, list[str]] = defaultdict(list)
    for file in sorted(df.inputFiles()):
        match = pattern.search(file)
        files_by_partition["/".join(match.groups()) if match else None].append(file)
    if not files_by_partition or None in files_by_partition:
        return [_BackfillStep([], F.lit(True), uuid.uuid4().hex)]

    partition_key = F.concat_ws(
        "/",
        *(
            F.coalesce(F.col(col_name).cast("string"), F.lit(_NULL_PARTITION))
            for col_name in partition_cols
        ),
    )
    steps, partitions, files = [], [], []
    for partition, partition_files in files_by_partition.items():
        partitions = [*partitions, partition]
        files = [*files, *partition_files]
        if len(files) >= files_per_step or partition == next(
            reversed(files_by_partition)
        ):
            steps.append(
                _BackfillStep(
                    partitions, partition_key.isin(partitions), _fingerprint(files)
                )
            )
            partitions, files = [], []
    return steps
