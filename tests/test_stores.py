"""Tests that the Parquet and JDBC stores behave the same, including on interrupted or retried writes."""

import pytest
from pyspark.sql import functions as F

from cellmeter.folders import Folder
from cellmeter.functions.time import DAY, HOUR
from cellmeter.stores.base import MAX_LISTED_PERIODS
from cellmeter.stores.jdbc import JdbcStore
from cellmeter.stores.parquet import RETAINED_VERSIONS, ParquetStore
from cellmeter.stores.tables import APP_SUM, QUOTA_ALERTS, USERS
from tests.support import (
    FEB_15,
    Interruption,
    assert_rows,
    utc_datetime,
    crash_after,
    create_df,
)

FIRST = FEB_15
SECOND = FEB_15 + HOUR
NEXT_DAY = FEB_15 + DAY
STORED_ROWS = [
    ("chat", utc_datetime(FIRST), 1),
    ("chat", utc_datetime(SECOND + 300), 2),
    (None, utc_datetime(NEXT_DAY), 3),
]


def create_totals_df(store, *rows):
    return create_df(store.spark, APP_SUM.schema, rows)


def populated_store(store):
    store.append_new(APP_SUM, create_totals_df(store, *STORED_ROWS))
    return store


def test_new_table_is_empty_and_has_declared_schema(store):
    for table in (APP_SUM, USERS):
        store.prepare(table)
        assert store.read(table).schema.simpleString() == table.schema.simpleString()
        assert store.read(table).isEmpty()
    assert store.latest_second(APP_SUM) is None


def test_edge_case_values_round_trip(store):
    names = [
        None,
        "",
        " ",
        "a",
        "a ",
        "A",
        "null",
        "it's\n",
        "café",
        "\U0001f4e1",
        "x" * 40_000,
    ]
    timestamps = [
        utc_datetime(-600),
        utc_datetime(0),
        utc_datetime(FIRST + 0.25),
        utc_datetime(253_402_300_799),
    ]
    rows = [
        (name, timestamps[index % 4], [None, -(2**63), 2**63 - 1][index % 3])
        for index, name in enumerate(names)
    ]
    store.append_new(APP_SUM, create_totals_df(store, *rows))
    assert_rows(store.read(APP_SUM), *rows)


def test_read_returns_all_users_regardless_of_id_prefix(store):
    rows = [
        (device, None, None, 1)
        for device in [*"0123456789abcdef", "a", "A", "z", "%", " ", "", None]
    ]
    store.prepare(USERS)
    store.overwrite(USERS, create_df(store.spark, USERS.schema, rows))
    assert_rows(store.read(USERS), *rows)


def test_append_new_skips_existing_keys_including_nulls(store):
    new_rows = [
        ("chat ", utc_datetime(FIRST), 9),
        ("chat", utc_datetime(NEXT_DAY + 60), 9),
    ]
    populated_store(store).append_new(
        APP_SUM,
        create_totals_df(
            store,
            ("chat", utc_datetime(FIRST), 9),
            (None, utc_datetime(NEXT_DAY), 9),
            *new_rows,
        ),
    )
    assert_rows(store.read(APP_SUM), *STORED_ROWS, *new_rows)


def test_read_filters_by_hour(store):
    assert_rows(
        populated_store(store).read(APP_SUM, [SECOND, NEXT_DAY, NEXT_DAY + DAY]),
        *STORED_ROWS[1:],
    )
    assert store.read(APP_SUM, []).isEmpty()
    assert store.occupied_hours(APP_SUM) >= {FIRST, SECOND, NEXT_DAY}
    assert store.latest_second(APP_SUM) == NEXT_DAY


def test_read_filters_by_second(store):
    assert_rows(
        populated_store(store).read(
            APP_SUM, [FIRST + 1, SECOND, SECOND + 300], length=1
        ),
        STORED_ROWS[1],
    )


def test_append_new_with_many_timestamps_reads_only_affected_minutes(
    store, monkeypatch
):
    batch = [
        ("chat", utc_datetime(FIRST + second), 1)
        for second in range(MAX_LISTED_PERIODS + 1)
    ]
    later_row = ("chat", utc_datetime(SECOND - 1), 7)
    store.append_new(APP_SUM, create_totals_df(store, batch[-1], later_row))
    original_read, row_counts = store.read, []

    def counting_read(*args):
        row_counts.append(original_read(*args).count())
        return original_read(*args)

    monkeypatch.setattr(store, "read", counting_read)
    store.append_new(APP_SUM, create_totals_df(store, *batch))
    assert row_counts == [1]
    assert_rows(original_read(APP_SUM), *batch, later_row)


def test_jdbc_occupied_hours_does_not_fetch_every_timestamp(spark, monkeypatch):
    store = JdbcStore.embedded(spark)
    seconds = [-1, *range(FIRST, SECOND + 1, 5), 253_402_300_799]
    store.append_new(
        APP_SUM,
        create_totals_df(
            store, *(("chat", utc_datetime(second), 1) for second in seconds)
        ),
    )
    original_read, row_counts = store._read, []

    def counting_read(source):
        row_counts.append(original_read(source).count())
        return original_read(source)

    monkeypatch.setattr(store, "_read", counting_read)
    assert store.occupied_hours(APP_SUM) == {
        second - second % HOUR for second in seconds
    }
    assert row_counts == [7]


def test_snapshot_version_changes_only_after_update(store, users):
    store.prepare(USERS)
    store.overwrite(USERS, users)
    initial_version = store.version(USERS)
    unchanged_version = store.version(USERS)
    store.overwrite(USERS, users.withColumn("quota", F.lit(1)))
    assert initial_version == unchanged_version != store.version(USERS)


def test_replace_overwrites_only_target_hours_and_clears_those_without_new_rows(store):
    doubled_df = (
        populated_store(store)
        .read(APP_SUM, [SECOND])
        .withColumn("total_bytes", F.col("total_bytes") * 2)
    )
    store.replace(APP_SUM, doubled_df, [SECOND, NEXT_DAY])
    assert_rows(
        store.read(APP_SUM), STORED_ROWS[0], ("chat", utc_datetime(SECOND + 300), 4)
    )
    assert store.latest_second(APP_SUM) == SECOND + 300


def test_failed_write_leaves_table_unchanged(store):
    failing_df = (
        create_totals_df(store, STORED_ROWS[0])
        .repartition(2)
        .withColumn("total_bytes", F.raise_error("lost").cast("bigint"))
    )
    with pytest.raises(Exception, match="lost"):
        populated_store(store).replace(APP_SUM, failing_df, [FIRST])
    store.prepare(APP_SUM)
    assert_rows(store.read(APP_SUM), *STORED_ROWS)


def test_append_new_rejects_unknown_column(store):
    with pytest.raises(ValueError, match="has no column"):
        store.append_new(APP_SUM, create_totals_df(store).withColumn("quota", F.lit(1)))


def test_table_is_readable_as_plain_parquet_under_custom_name(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), {"quota_alerts": "alerts"})
    store.prepare(QUOTA_ALERTS)
    assert spark.read.parquet(str(tmp_path / "alerts")).schema == QUOTA_ALERTS.schema
    store.append(
        QUOTA_ALERTS,
        create_df(spark, QUOTA_ALERTS.schema, [("e", 1, utc_datetime(SECOND), 2)]),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "alerts")),
        ("e", 1, utc_datetime(SECOND), 2, 2021021501),
    )


def test_staged_replacement_is_committed_after_restart(spark, tmp_path, monkeypatch):
    store = populated_store(ParquetStore(spark, str(tmp_path)))
    crash_after(monkeypatch, Folder, "read_text")
    with pytest.raises(Interruption):
        store.replace(
            APP_SUM,
            create_totals_df(store, ("new", utc_datetime(FIRST), 5)),
            [FIRST, NEXT_DAY],
        )

    restarted_store = ParquetStore(spark, str(tmp_path))
    restarted_store.prepare(APP_SUM)
    assert_rows(
        restarted_store.read(APP_SUM), ("new", utc_datetime(FIRST), 5), STORED_ROWS[1]
    )


def test_incomplete_snapshot_is_ignored_and_old_versions_are_deleted(
    spark, tmp_path, users
):
    store = ParquetStore(spark, str(tmp_path))
    for quota in range(RETAINED_VERSIONS + 2):
        store.overwrite(USERS, users.withColumn("quota", F.lit(quota)))
    assert len(store.folder(USERS).names()) == RETAINED_VERSIONS
    (store.folder(USERS) / "version=10").make()
    assert_rows(store.read(USERS).select("quota").distinct(), (RETAINED_VERSIONS + 1,))


def test_jdbc_duplicate_task_commit_inserts_rows_once(spark, monkeypatch):
    store = JdbcStore.embedded(spark)
    original_write = store._write
    duplicate_writes = []

    def write_first_load_twice(df, table_name, mode):
        original_write(df, table_name, mode)
        if mode == "append" and not duplicate_writes:
            duplicate_writes.append(table_name)
            original_write(df, table_name, mode)

    monkeypatch.setattr(store, "_write", write_first_load_twice)
    assert_rows(populated_store(store).read(APP_SUM), *STORED_ROWS)
    assert duplicate_writes
    tables_df = spark.read.jdbc(
        store.url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert_rows(tables_df, ("APP_SUM",))


def test_jdbc_url_and_credentials_are_read_from_session_config(spark):
    # These are dummy credentials; Derby stores each user's tables in a schema named after the user.
    jdbc_options = {
        "url": JdbcStore.embedded(spark).url,
        "user": "reporter",
        "password": "not-a-secret",
    }
    session = spark.newSession()
    for name, value in jdbc_options.items():
        session.conf.set(f"spark.cellmeter.jdbc.{name}", value)
    populated_store(JdbcStore.from_settings(session, {"app_sum": "apps"}))
    assert_rows(spark.read.jdbc(jdbc_options["url"], "reporter.apps"), *STORED_ROWS)


def test_jdbc_read_partitions_are_balanced_for_ids_with_common_prefix(spark):
    store = JdbcStore(spark, JdbcStore.embedded(spark).url, {"connections": "3"})
    store.prepare(USERS)
    store.overwrite(
        USERS,
        spark.range(30).select(F.format_string("0000'0000-%04d", "id").alias("id")),
    )
    assert_rows(
        store.read(USERS).groupBy(F.spark_partition_id()).count(),
        (0, 10),
        (1, 10),
        (2, 10),
    )


def test_jdbc_large_load_commits_per_hour_and_can_be_retried(spark, monkeypatch):
    store = populated_store(
        JdbcStore(spark, JdbcStore.embedded(spark).url, {"rowsPerTransaction": "1"})
    )
    new_rows = [("new", utc_datetime(FIRST), 5), ("new", utc_datetime(SECOND), 6)]
    crash_after(monkeypatch, store, "_move")
    with pytest.raises(Interruption):
        store.replace(
            APP_SUM, create_totals_df(store, *new_rows), [FIRST, SECOND, NEXT_DAY]
        )
    assert_rows(store.read(APP_SUM), new_rows[0], *STORED_ROWS[1:])
    store.replace(
        APP_SUM, create_totals_df(store, *new_rows), [FIRST, SECOND, NEXT_DAY]
    )
    assert_rows(store.read(APP_SUM), *new_rows)
