"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cellmeter import schemas
from cellmeter.sources.topic import FileTopic

FEB_15 = 1_613_347_200
FEB_16 = FEB_15 + 86_400
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

TABLES = {
    "usage_messages": schemas.TOPIC_RECORD,
    "stored_usage": schemas.STORED_USAGE,
    "user_metadata": schemas.USER,
    "user_feed": schemas.USER_REQUEST,
    "antenna_reports": schemas.ANTENNA_REPORT,
    "antenna_metadata": schemas.ANTENNA,
}


def utc_datetime(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_usage_row(
    second, device="a", size=10, *, antenna="n1", app="chat", filed_at=None
):
    """Build a stored usage row, partitioned by ``filed_at`` (epoch seconds) if given, otherwise by event time."""
    partition_time = utc_datetime(second if filed_at is None else filed_at)
    return (
        second,
        device,
        antenna,
        size,
        app,
        partition_time.year,
        partition_time.month,
        partition_time.day,
        partition_time.hour,
    )


def make_message(second, device="a", size=10, *, antenna="n1", app="chat"):
    return {
        "timestamp": second,
        "id": device,
        "antenna_id": antenna,
        "bytes": size,
        "app": app,
    }


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_usage_df(spark, *rows):
    return create_df(spark, schemas.STORED_USAGE, rows)


def add_parquet_file(folder, table):
    """Atomically add a Parquet file to a directory, so a stream watching it never sees a partial file."""
    folder.mkdir(exist_ok=True)
    name = f"{len(list(folder.iterdir())):04}.parquet"
    pq.write_table(table, folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


class Producer:
    """Sends messages to a file-backed topic, writing one file per call."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder = folder
        self.topic = FileTopic(spark, str(folder))
        self._sent = 0

    def send(self, *messages, received=None):
        records = [
            (
                0,
                offset,
                utc_datetime(received or message["timestamp"]),
                json.dumps(message).encode(),
            )
            for offset, message in enumerate(messages, start=self._sent)
        ]
        self._sent += len(records)
        add_parquet_file(self.folder, create_arrow_table(schemas.TOPIC_RECORD, records))


class Interruption(Exception):
    """Simulates a crash of the process running a job."""


def crash_after(monkeypatch, target, method_name, calls=1):
    """Patch a method to run normally but raise ``Interruption`` after call number ``calls`` completes."""
    original = getattr(target, method_name)
    completed_calls = []

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        completed_calls.append(method_name)
        if len(completed_calls) == calls:
            raise Interruption
        return result

    monkeypatch.setattr(target, method_name, call_then_crash)


def write_dataset(folder, **rows_by_table):
    """Write all six input tables as Parquet, leaving a table empty if no rows are given for it."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def _strip_timezones(table):
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(df):
    """Return the rows of a DataFrame as a multiset of tuples, with timestamps in UTC."""
    return Counter(_to_tuples(df.toArrow()))


def index_by_key(table, *key_columns):
    """Index the rows of an Arrow table by the given key, which must be unique."""
    rows_by_key = {
        tuple(row[name] for name in key_columns): row
        for row in _strip_timezones(table).to_pylist()
    }
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def assert_rows(actual, *expected):
    assert to_multiset(actual) == Counter(expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def assert_same_rows(actual, expected):
    """Assert a DataFrame matches an Arrow table's column names, types and rows, ignoring row order and float rounding."""
    tables = [_strip_timezones(table) for table in (actual.toArrow(), expected)]
    dtypes = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert dtypes[0] == dtypes[1]

    exact_columns = [
        name for name, data_type in dtypes[0] if not pa.types.is_floating(data_type)
    ]
    actual_counts, expected_counts = (
        Counter(_to_tuples(table.select(exact_columns))) for table in tables
    )
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"

    sorted_tables = [
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in tables
    ]
    for name in set(expected.column_names) - set(exact_columns):
        for actual_value, expected_value in zip(
            *(table[name].to_pylist() for table in sorted_tables), strict=True
        ):
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), (name, actual_value, expected_value)
