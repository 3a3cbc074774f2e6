"""UTC calendar arithmetic on epoch seconds. All results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LAST_SECOND_OF_9999 = 253_402_300_799

type Instant = str | datetime


def parse_instant(instant: Instant) -> datetime:
    """Parse an ISO-8601 datetime and convert it to UTC. Values without an offset are rejected as ambiguous."""
    parsed = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if parsed.utcoffset() is None:
        raise ValueError(f"{instant} has no UTC offset; add one, such as Z or +01:00")
    return parsed.astimezone(UTC)


def epoch_seconds(instant: Instant, granularity_seconds: int = 1) -> int:
    """Convert an instant to epoch seconds, rounded down to a granularity such as an hour or a day."""
    return (
        (parse_instant(instant) - EPOCH)
        // timedelta(seconds=granularity_seconds)
        * granularity_seconds
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_valid_epoch(seconds: Column | str) -> Column:
    """Check whether epoch seconds fall in the years 1970 to 9999; null for null input."""
    return _to_column(seconds).between(0, LAST_SECOND_OF_9999)


def round_down(seconds: Column | str, window_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``window_seconds``."""
    return _to_column(seconds) - F.pmod(seconds, F.lit(window_seconds))


def window_start(seconds: Column | str, window_seconds: int) -> Column:
    """Return the start timestamp of the epoch-aligned tumbling window that contains ``seconds``."""
    return F.timestamp_seconds(round_down(seconds, window_seconds))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return window_start(F.unix_seconds(timestamp), HOUR)


def ceil_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return F.unix_seconds(
        F.timestamp_micros(F.unix_micros(timestamp) + (MICROS_PER_SECOND - 1))
    )


def utc_day(seconds: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(_to_column(seconds) / DAY).cast("int"))


def hour_of_day(seconds: Column | str) -> Column:
    return F.floor(F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def hour_partition_columns(seconds: Column | str) -> dict[str, Column]:
    """Derive the archive's partition columns from an event time in epoch seconds; all null if it is invalid."""
    valid_epoch = F.when(is_valid_epoch(seconds), _to_column(seconds))
    day = utc_day(valid_epoch)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": hour_of_day(valid_epoch),
    }


def hour_partition_values(instant: Instant) -> dict[str, int]:
    """Return the partition values for the UTC hour that contains an instant."""
    utc = parse_instant(instant)
    return {"year": utc.year, "month": utc.month, "day": utc.day, "hour": utc.hour}


def in_hour_partitions(*instants: Instant) -> Column:
    """Check whether a row is in the hourly partition of any of the instants; never null.

    Each column also gets its own predicate, since only those can be pushed down to skip Parquet row groups.
    """
    columns = list(hour_partition_values(EPOCH))
    partitions = [hour_partition_values(instant) for instant in instants]
    predicates = [
        F.col(column).isin(sorted({partition[column] for partition in partitions}))
        for column in columns
    ]
    paths = ["/".join(map(str, partition.values())) for partition in partitions]
    return reduce(and_, predicates) & F.concat_ws("/", *columns).isin(paths)


def is_partition_before(instant: Instant) -> Column:
    """Check whether a row's partition precedes that of an instant; false if any partition column is null.

    The columns are compared individually, so that Parquet can skip row groups and Spark can compile the predicate.
    """
    cutoff = hour_partition_values(instant)
    is_before = F.lit(False)
    for column, value in reversed(cutoff.items()):
        is_before = (F.col(column) < value) | ((F.col(column) == value) & is_before)
    return reduce(and_, map(F.isnotnull, cutoff)) & is_before


def delivery_number(*start_times: Instant) -> Column:
    """Bucket topic records by arrival time into deliveries numbered from 1, split at each of ``start_times``."""
    started_flags = [
        (F.col("received_at") >= F.lit(parse_instant(start))).cast("int")
        for start in start_times
    ]
    return sum(started_flags, F.lit(1))
