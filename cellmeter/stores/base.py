"""The storage interface that jobs use to read and write tables. Hours are identified by their first epoch second."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.time import HOUR, MICROS_PER_SECOND, MINUTE, round_down
from cellmeter.operators.joins import null_safe_anti_join
from cellmeter.session import cached
from cellmeter.stores.tables import Table

type Hours = Collection[int]
type Span = tuple[int, int]

# Look up existing rows at the finest granularity that keeps a batch within MAX_LISTED_PERIODS, falling back to hours.
PERIOD_LENGTHS = (1, MINUTE)
MAX_LISTED_PERIODS = 500


def collect_distinct_hours(rows: DataFrame, time_col: str = "date") -> set[int]:
    """Collect the distinct hours in ``rows``. The result size is bounded by the time range, not the row count."""
    hours = (
        rows.select(round_down(F.unix_seconds(time_col), HOUR).alias("hour"))
        .dropna()
        .distinct()
    )
    return {row.hour for row in hours.collect()}


def merge_into_spans(starts: Collection[int], length: int = HOUR) -> list[Span]:
    """Merge adjacent periods of ``length`` seconds into spans, each given by its first and last epoch microsecond.

    The end is inclusive because databases cannot represent timestamps after the year 9999.
    """
    spans: list[Span] = []
    for start in sorted(set(starts)):
        start_us = start * MICROS_PER_SECOND
        end_us = (start + length) * MICROS_PER_SECOND - 1
        spans.append(
            (
                spans.pop()[0] if spans and spans[-1][1] == start_us - 1 else start_us,
                end_us,
            )
        )
    return spans


def is_within_spans(time_col: str, spans: Sequence[Span]) -> Column:
    """Build a predicate for timestamps in any of the spans, using plain ranges so Parquet can skip files and pages."""

    # A balanced OR tree keeps the expression shallow when clock skew spreads rows over thousands of hours.
    def build_predicate(spans: Sequence[Span]) -> str:
        if len(spans) > 1:
            middle = len(spans) // 2
            return f"({build_predicate(spans[:middle])} OR {build_predicate(spans[middle:])})"
        start_us, end_us = spans[0]
        return f"`{time_col}` >= timestamp_micros({start_us}) AND `{time_col}` <= timestamp_micros({end_us})"

    return F.expr(build_predicate(spans)) if spans else F.lit(False)


class Store(ABC):
    """Base class for table stores. Assumes one writer per table at a time; ``names`` maps logical to physical names."""

    def __init__(self, spark: SparkSession, names: Mapping[str, str] | None = None):
        self.spark = spark
        self._names = dict(names or {})

    def name_of(self, table: Table) -> str:
        return self._names.get(table.name, table.name)

    @abstractmethod
    def prepare(self, table: Table) -> None:
        """Prepare a table for writing, creating it with its declared schema if it does not exist."""

    @abstractmethod
    def read(
        self, table: Table, starts: Collection[int] | None = None, length: int = HOUR
    ) -> DataFrame:
        """Read a whole table, or only the periods of ``length`` seconds (at most an hour) that begin at ``starts``."""

    @abstractmethod
    def version(self, table: Table) -> object:
        """Return a version token that changes whenever a snapshot table's contents change."""

    @abstractmethod
    def occupied_hours(self, table: Table) -> set[int]:
        """Return a set of hours covering all of the table's rows. Some of these hours may be empty."""

    @abstractmethod
    def latest_second(self, table: Table) -> int | None:
        """Return the table's latest timestamp in epoch seconds, or None if the table is empty."""

    @abstractmethod
    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. Task retries do not create duplicates."""

    @abstractmethod
    def replace(self, table: Table, rows: DataFrame, hours: Hours) -> None:
        """Overwrite ``hours`` with ``rows``, which must fall within those hours and may be derived from the table."""

    @abstractmethod
    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Atomically overwrite a snapshot table with ``rows``, which may be derived from the table."""

    def appender(
        self, table: Table, hours: Hours | None = None
    ) -> Callable[[DataFrame], None]:
        """Return a function that appends rows, skipping keys that are already in the table when it is created.

        Deduplication only reads existing rows from the same seconds as the batch, falling back to minutes or hours if
        there are too many. Rows newer than the table's initial high-water mark need no check, so a stream stops
        reading the table once it has passed the data published before it started.

        If ``hours`` is given, it must cover all incoming rows. Those hours are then read in full, which avoids
        caching the batch and scanning it for timestamps.
        """
        self.prepare(table)
        high_water_mark = self.latest_second(table)

        def append_if_absent(rows: DataFrame) -> None:
            if high_water_mark is None:
                self.append(table, rows)
                return
            with cached(rows) if hours is None else nullcontext():
                existing_rows = self._at_times_of(table, rows, hours, high_water_mark)
                self.append(table, null_safe_anti_join(rows, existing_rows, table.key))

        return append_if_absent

    def stream_appender(self, table: Table) -> Callable[[DataFrame], None]:
        """Return an ``appender`` for micro-batches that arrive in time order."""
        return self.appender(table)

    def append_new(
        self, table: Table, rows: DataFrame, hours: Hours | None = None
    ) -> None:
        """Idempotently append the rows whose keys are not already in the table; see ``appender``."""
        self.appender(table, hours)(rows)

    def _at_times_of(
        self, table: Table, rows: DataFrame, hours: Hours | None, high_water_mark: int
    ) -> DataFrame:
        if hours is not None:
            return self.read(table, [hour for hour in hours if hour <= high_water_mark])
        rows = rows.where(F.unix_seconds(table.time) <= high_water_mark)
        for length in PERIOD_LENGTHS:
            starts = (
                rows.select(round_down(F.unix_seconds(table.time), length))
                .distinct()
                .take(MAX_LISTED_PERIODS + 1)
            )
            if len(starts) <= MAX_LISTED_PERIODS:
                return self.read(table, [start for (start,) in starts], length)
        return self.read(table, collect_distinct_hours(rows, table.time))
