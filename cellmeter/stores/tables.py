"""Output table definitions, including schemas and keys."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter.functions.time import DAY, HOUR
from cellmeter.schemas import (
    ANTENNA,
    BIGINT,
    BINARY,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    TOPIC_POSITION,
    USAGE_MESSAGE,
    USER,
    columns,
)


@dataclass(frozen=True)
class Table:
    """A table definition.

    A table with a ``time`` column is a time series that is read and replaced by the hour; in Parquet, each partition
    covers ``folder_seconds``. A table without one is a snapshot that is always fully overwritten.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    time: str | None = "date"
    folder_seconds: int = DAY

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the table schema. Fill missing columns with null and reject unknown ones."""
        input_columns = set(df.columns)
        if unknown_columns := input_columns - set(self.schema.names):
            raise ValueError(
                f"table {self.name} has no column {sorted(unknown_columns)}"
            )
        missing_columns = {
            name: F.lit(None) for name in self.schema.names if name not in input_columns
        }
        return df.withColumns(missing_columns).to(self.schema)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).select().limit(0))


_APP_SCHEMA = columns(app=TEXT, date=TIMESTAMP, total_bytes=BIGINT)
_ANTENNA_SCHEMA = columns(antenna_id=TEXT, date=TIMESTAMP, total_bytes=BIGINT)
_EMAIL_SCHEMA = columns(email=TEXT, date=TIMESTAMP, total_bytes=BIGINT)
_QUOTA_SCHEMA = columns(email=TEXT, quota=BIGINT, date=TIMESTAMP, total_bytes=BIGINT)
_VERDICT_SCHEMA = columns(_QUOTA_SCHEMA, fraude=TEXT)
_ERROR_SCHEMA = columns(antenna_id=TEXT, error_at=TIMESTAMP)
_USAGE_RECORD_SCHEMA = columns(TOPIC_POSITION, timestamp=BIGINT, id=TEXT, bytes=BIGINT)
_QUOTA_KEY = ("email", "quota", "date")
_RECORD_KEY = tuple(TOPIC_POSITION.names)

USERS = Table("user_metadata", USER, key=(), time=None)
ANTENNAS = Table("antenna_metadata", ANTENNA, key=(), time=None)

# Speed layer outputs.
APP_SUM = Table("app_sum", _APP_SCHEMA, ("app", "date"), folder_seconds=HOUR)
ANTENNA_SUM = Table(
    "antenna_sum", _ANTENNA_SCHEMA, ("antenna_id", "date"), folder_seconds=HOUR
)
EMAIL_SUM = Table("email_sum", _EMAIL_SCHEMA, ("email", "date"), folder_seconds=HOUR)
USER_QUOTES = Table("user_quotes", _VERDICT_SCHEMA, _QUOTA_KEY, folder_seconds=HOUR)

# Batch layer outputs, with one row per key. Run lineage is tracked separately in each table's ledger.
APP_1H_SUM = replace(APP_SUM, name="app_1h_sum")
ANTENNA_1H_SUM = replace(ANTENNA_SUM, name="antenna_1h_sum")
EMAIL_1H_SUM = replace(EMAIL_SUM, name="email_1h_sum")
USER_QUOTES_1H = replace(USER_QUOTES, name="userQuotes_1h")
ANTENNA_PERCENT_AGG = Table(
    "antenna_percent_agg",
    columns(date=TIMESTAMP, id=TEXT, enable=DOUBLE, disable=DOUBLE, error=DOUBLE),
    ("id", "date"),
)
ANTENNA_ERRORS_AGG = Table(
    "antenna_errors_agg",
    columns(model=TEXT, version=TEXT, antennas_num=BIGINT, date=TIMESTAMP),
    ("model", "version", "date"),
)

APP_AUDIENCES = Table(
    "app_audiences", columns(app=TEXT, date=TIMESTAMP, devices=BINARY), ("app", "date")
)
OVER_QUOTA = Table("over_quota", _QUOTA_SCHEMA, _QUOTA_KEY)
QUOTA_ALERTS = Table("quota_alerts", _QUOTA_SCHEMA, _QUOTA_KEY, folder_seconds=HOUR)
CLONE_ALERTS = Table(
    "clone_alerts",
    columns(id=TEXT, date=TIMESTAMP, antennas=BIGINT, messages=BIGINT),
    ("id", "date"),
)
MERGED_RECORDS = Table(
    "merged_records",
    columns(TOPIC_POSITION, USAGE_MESSAGE, date=TIMESTAMP),
    _RECORD_KEY,
    folder_seconds=HOUR,
)
CLEAN_USAGE = Table(
    "clean_usage",
    columns(USAGE_MESSAGE, date=TIMESTAMP),
    tuple(USAGE_MESSAGE.names),
    folder_seconds=HOUR,
)
LATE_MESSAGES = Table(
    "late_messages",
    columns(
        TOPIC_POSITION,
        delivery=INT,
        timestamp=BIGINT,
        id=TEXT,
        bytes=BIGINT,
        cutoff=BIGINT,
        received_at=TIMESTAMP,
    ),
    _RECORD_KEY,
    time="received_at",
)
ANTENNA_LOAD = Table(
    "antenna_load",
    columns(antenna_id=TEXT, date=TIMESTAMP, messages=BIGINT, total_bytes=BIGINT),
    ("antenna_id", "date"),
)
DEVICE_SESSIONS = Table(
    "device_sessions",
    columns(
        id=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        messages=BIGINT,
        total_bytes=BIGINT,
    ),
    ("id", "started_at"),
    time="started_at",
)
ANTENNA_STATE = Table(
    "antenna_state",
    columns(id=TEXT, reported_at=TIMESTAMP, state=TEXT, last_error_at=TIMESTAMP),
    ("id",),
    time=None,
)
USAGE_BEFORE_ERRORS = Table(
    "usage_before_errors",
    columns(_ERROR_SCHEMA, _USAGE_RECORD_SCHEMA),
    ("error_at", *_RECORD_KEY),
    "error_at",
)

# State tables that streaming jobs maintain alongside their checkpoints.
DELIVERY_WATERMARKS = Table(
    "delivery_marks", columns(delivery=INT, timestamp=BIGINT), ("delivery",), time=None
)
RUNNING_TOTALS = Table(
    "running_totals",
    columns(_QUOTA_SCHEMA, batch=BIGINT),
    _QUOTA_KEY,
    folder_seconds=HOUR,
)
SEEN_ERRORS = Table(
    "seen_errors", _ERROR_SCHEMA, tuple(_ERROR_SCHEMA.names), time="error_at"
)
SEEN_USAGE = Table(
    "seen_usage",
    columns(_USAGE_RECORD_SCHEMA, antenna_id=TEXT, date=TIMESTAMP),
    _RECORD_KEY,
    folder_seconds=HOUR,
)
