"""Tests that the hourly jobs are idempotent and recover from interruptions."""

from itertools import permutations

import pytest

from cellmeter import schemas
from cellmeter.functions.time import HOUR
from cellmeter.metrics import HOURLY_METRICS, read_metrics
from cellmeter.plans.archiving import expire_partitions
from cellmeter.plans.backfill import backfill
from cellmeter.plans.hourly import read_status, run_status_hour, run_usage_hour
from cellmeter.plans.plain_tables import append_missing_totals
from cellmeter.plans.restatement import merge_messages
from cellmeter.session import settings
from cellmeter.sources.archive import (
    ArchiveWriter,
    read_archive,
    overwrite_hour_partitions,
)
from cellmeter.stores.jdbc import JdbcStore
from cellmeter.stores.parquet import ParquetStore
from cellmeter.stores.tables import APP_1H_SUM
from tests.support import (
    FEB_15,
    Interruption,
    Producer,
    assert_rows,
    utc_datetime,
    crash_after,
    create_df,
    make_message,
    create_usage_df,
    make_usage_row,
)

TWO = FEB_15 + 14 * HOUR
THREE = FEB_15 + 15 * HOUR
RUN_HOUR_ROWS = [
    make_usage_row(TWO),
    make_usage_row(TWO + 3599),
    make_usage_row(TWO, "b", 100, app="mail"),
    make_usage_row(TWO, "stranger"),
]
NEXT_HOUR_ROWS = [
    make_usage_row(THREE, size=1),
    make_usage_row(TWO + 5, size=2, filed_at=THREE),
]
EXPECTED_PUBLISHED_ROWS = [
    ("app_1h_sum", "chat", None, utc_datetime(TWO), 20, None),
    ("app_1h_sum", "mail", None, utc_datetime(TWO), 100, None),
    ("antenna_1h_sum", "n1", None, utc_datetime(TWO), 120, None),
    ("email_1h_sum", "ana@example.org", None, utc_datetime(TWO), 20, None),
    ("email_1h_sum", "ben@example.org", None, utc_datetime(TWO), 100, None),
    ("userQuotes_1h", "ana@example.org", 15, utc_datetime(TWO), 20, "fraude"),
    ("userQuotes_1h", "ben@example.org", 100, utc_datetime(TWO), 100, " no fraude"),
]


@pytest.fixture
def roots(tmp_path):
    return str(tmp_path / "archive"), str(tmp_path / "history")


@pytest.fixture
def run_hour(spark, roots, users, store):
    overwrite_hour_partitions(
        create_usage_df(spark, *RUN_HOUR_ROWS, *NEXT_HOUR_ROWS), roots[0]
    )
    return lambda epoch_seconds: run_usage_hour(
        spark, utc_datetime(epoch_seconds), *roots, users, store
    )


def test_usage_job_is_idempotent_across_retries(
    spark, run_hour, store, roots, monkeypatch
):
    crash_after(monkeypatch, store, "prepare", calls=2)
    with pytest.raises(Interruption):
        run_hour(TWO)
    for _ in range(2):
        run_hour(TWO + 59)
        assert_rows(read_metrics(store, HOURLY_METRICS), *EXPECTED_PUBLISHED_ROWS)
        assert_rows(read_archive(spark, roots[1]), *RUN_HOUR_ROWS)


def test_usage_in_later_partition_is_added_to_its_event_hour(run_hour, store):
    run_hour(TWO)
    run_hour(THREE)
    assert_rows(
        store.read(APP_1H_SUM),
        ("chat", utc_datetime(TWO), 22),
        ("mail", utc_datetime(TWO), 100),
        ("chat", utc_datetime(THREE), 1),
    )


def test_backfilled_hour_is_not_double_counted(
    spark, run_hour, store, roots, users, tmp_path
):
    backfill(read_archive(spark, roots[0]), users, store, str(tmp_path / "progress"))
    run_hour(THREE)
    expected = [
        ("chat", utc_datetime(TWO), 22),
        ("mail", utc_datetime(TWO), 100),
        ("chat", utc_datetime(THREE), 1),
    ]
    assert_rows(store.read(APP_1H_SUM), *expected)


@pytest.mark.parametrize(
    ("order", "in_database"),
    [
        (order, index % 2)
        for index, order in enumerate(permutations(["hours", "backfill", "restate"]))
    ],
)
@pytest.mark.side_by_side
def test_hourly_totals_and_quota_status_are_independent_of_writer_order(
    spark, tmp_path_factory, order, in_database
):
    work_dir = tmp_path_factory.mktemp("orders")
    store = (
        JdbcStore.embedded(spark)
        if in_database
        else ParquetStore(spark, str(work_dir / "tables"))
    )
    archive_path = str(work_dir / "archive")
    producer = Producer(spark, work_dir / "topic")
    users = create_df(spark, schemas.USER, [("a", None, "e", 14)])

    def run_both_hours():
        for hour in (THREE, TWO):
            run_usage_hour(
                spark,
                utc_datetime(hour),
                archive_path,
                str(work_dir / "history"),
                users,
                store,
            )

    writers = {
        "hours": run_both_hours,
        "backfill": lambda: backfill(
            read_archive(spark, archive_path), users, store, str(work_dir / "progress")
        ),
        "restate": lambda: merge_messages(producer.topic.batch(), users, store),
    }
    overwrite_hour_partitions(
        create_usage_df(spark, make_usage_row(TWO, size=1)), archive_path
    )
    producer.send(make_message(TWO + 9, size=8))
    writers[order[0]]()
    late_df = create_usage_df(
        spark,
        make_usage_row(TWO + 3000, size=2),
        make_usage_row(TWO + 5, size=4, filed_at=THREE),
    )
    ArchiveWriter(spark, archive_path).add(late_df, "rest")
    for name in order[1:]:
        writers[name]()
    assert_rows(
        read_metrics(store, HOURLY_METRICS),
        ("app_1h_sum", "chat", None, utc_datetime(TWO), 15, None),
        ("antenna_1h_sum", "n1", None, utc_datetime(TWO), 15, None),
        ("email_1h_sum", "e", None, utc_datetime(TWO), 15, None),
        ("userQuotes_1h", "e", 14, utc_datetime(TWO), 15, "fraude"),
    )


def test_backfill_of_earlier_partitions_preserves_totals_from_later_runs(
    spark, run_hour, store, roots, users, tmp_path
):
    run_hour(THREE)
    backfill(
        read_archive(spark, roots[0]),
        users,
        store,
        str(tmp_path / "progress"),
        folders_before=utc_datetime(THREE),
    )
    assert_rows(
        store.read(APP_1H_SUM),
        ("chat", utc_datetime(TWO), 22),
        ("mail", utc_datetime(TWO), 100),
        ("chat", utc_datetime(THREE), 1),
    )


def test_external_totals_are_preserved_and_incremented_by_late_usage(
    spark, run_hour, store
):
    store.append_new(
        APP_1H_SUM,
        create_df(
            spark,
            APP_1H_SUM.schema,
            [("chat", utc_datetime(TWO), 500), ("maps", utc_datetime(TWO), 7)],
        ),
    )
    run_hour(THREE)
    assert_rows(
        store.read(APP_1H_SUM),
        ("chat", utc_datetime(TWO), 502),
        ("maps", utc_datetime(TWO), 7),
        ("chat", utc_datetime(THREE), 1),
    )


def test_append_missing_totals_skips_existing_keys(spark, users):
    store = JdbcStore.embedded(spark)
    existing_df = spark.createDataFrame(
        [(utc_datetime(TWO), "chat", 500)],
        "date timestamp, app string, total_bytes bigint",
    )
    existing_df.write.jdbc(store.url, "app_1h_sum")
    for _ in range(2):
        append_missing_totals(create_usage_df(spark, *NEXT_HOUR_ROWS), users, store)
    assert_rows(
        spark.read.jdbc(store.url, "app_1h_sum"),
        (utc_datetime(TWO), "chat", 500),
        (utc_datetime(THREE), "chat", 1),
    )


def test_usage_job_and_backfill_read_expired_partitions(spark, roots, users, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "tables"))
    overwrite_hour_partitions(create_usage_df(spark, *RUN_HOUR_ROWS), roots[0])
    expire_partitions(spark, *roots, utc_datetime(THREE))
    run_usage_hour(spark, utc_datetime(TWO), *roots, users, store)
    assert_rows(read_metrics(store, HOURLY_METRICS), *EXPECTED_PUBLISHED_ROWS)
    backfill(read_archive(spark, roots[0]), users, store, str(tmp_path / "progress"))
    assert_rows(read_metrics(store, HOURLY_METRICS), *EXPECTED_PUBLISHED_ROWS)
    assert_rows(read_archive(spark, roots[1]), *RUN_HOUR_ROWS)


def test_bigint_overflow_fails_job_even_with_ansi_mode_disabled(
    spark, roots, users, store
):
    overwrite_hour_partitions(
        create_usage_df(
            spark, make_usage_row(TWO, size=2**63 - 1), make_usage_row(TWO, size=1)
        ),
        roots[0],
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="ARITHMETIC_OVERFLOW"
    ):
        run_usage_hour(spark, utc_datetime(TWO), *roots, users, store)


def test_status_job_counts_known_antennas_once(spark, roots, store):
    statuses = [
        ("n1", 1),
        ("n1", -1),
        ("n1", -1),
        ("n1", 0),
        ("n2", None),
        ("unlisted", -1),
    ]
    reports = [
        (2021, 2, 15, 14, utc_datetime(TWO + 5), antenna, "status", value)
        for antenna, value in statuses
    ]
    next_hour_report = (2021, 2, 15, 15, utc_datetime(THREE), "n2", "status", -1)
    overwrite_hour_partitions(
        create_df(spark, schemas.ANTENNA_REPORT, [*reports, next_hour_report]), roots[0]
    )
    antennas_df = create_df(
        spark, schemas.ANTENNA, [("n1", "m", None), ("n1", "m", None), ("n2", "m", "2")]
    )

    for _ in range(2):
        run_status_hour(spark, utc_datetime(TWO), *roots, antennas_df, store)
    assert_rows(
        read_status(store),
        (
            "antenna_percent_agg",
            "n1",
            None,
            None,
            utc_datetime(TWO),
            25.0,
            25.0,
            50.0,
            None,
        ),
        (
            "antenna_percent_agg",
            "n2",
            None,
            None,
            utc_datetime(TWO),
            0.0,
            0.0,
            100.0,
            None,
        ),
        ("antenna_errors_agg", None, "m", None, utc_datetime(TWO), None, None, None, 1),
    )
    assert_rows(read_archive(spark, roots[1], schemas.ANTENNA_REPORT), *reports)


def test_late_reports_update_percentages_without_double_counting_antennas(
    spark, roots, store
):
    statuses = [
        (14, "n1", 1),
        (14, "n1", -1),
        (15, "n1", -1),
        (15, "n1", 0),
        (15, "n2", -1),
    ]
    reports = [
        (2021, 2, 15, hour, utc_datetime(TWO), antenna, "status", value)
        for hour, antenna, value in statuses
    ]
    overwrite_hour_partitions(
        create_df(spark, schemas.ANTENNA_REPORT, reports), roots[0]
    )
    antennas_df = create_df(
        spark, schemas.ANTENNA, [("n1", "m", "1"), ("n2", "m", "1")]
    )
    for hour in (TWO, THREE, TWO):
        run_status_hour(spark, utc_datetime(hour), *roots, antennas_df, store)
    assert_rows(
        read_status(store),
        (
            "antenna_percent_agg",
            "n1",
            None,
            None,
            utc_datetime(TWO),
            25.0,
            25.0,
            50.0,
            None,
        ),
        (
            "antenna_percent_agg",
            "n2",
            None,
            None,
            utc_datetime(TWO),
            0.0,
            0.0,
            100.0,
            None,
        ),
        ("antenna_errors_agg", None, "m", "1", utc_datetime(TWO), None, None, None, 2),
    )
