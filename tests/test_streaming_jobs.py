"""Restart tests for streaming jobs outside the speed layer, including recovery from a crash after a table write."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cellmeter.functions.time import DAY
from cellmeter.metrics import ANTENNA_1M
from cellmeter.schemas import ANTENNA_REPORT
from cellmeter.sources.archive import read_archive
from cellmeter.sources.topic import stream_files
from cellmeter.stores import tables
from cellmeter.stores.parquet import ParquetStore
from cellmeter.streaming import antennas, quarantine
from cellmeter.streaming.deduplication import start_deduplication
from cellmeter.streaming.runner import StreamGroup
from cellmeter.streaming.sessions import start_sessions
from tests.support import (
    FEB_16,
    add_parquet_file,
    create_arrow_table,
    assert_rows,
    utc_datetime,
    crash_after,
    make_message,
    make_usage_row,
)

START = FEB_16


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that runs a job from its checkpoint until all available input is processed."""

    def run(start_job, *args):
        with StreamGroup(spark, str(tmp_path / "checkpoints")) as streams:
            start_job(streams, *args)
        return streams

    return run


@pytest.fixture
def crash(catch_up, store, monkeypatch):
    """Return a function that runs a job and crashes it after a store write, so the next run replays the micro-batch."""

    def run(method_name, start_job, *args):
        crash_after(monkeypatch, store, method_name)
        with pytest.raises(StreamingQueryException, match="Interruption"):
            catch_up(start_job, *args)

    return run


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that sends (second, antenna, value) status reports and returns the stream of all reports."""

    def send(*statuses):
        rows = [
            (None, None, None, None, utc_datetime(second), antenna, "status", value)
            for second, antenna, value in statuses
        ]
        add_parquet_file(tmp_path / "reports", create_arrow_table(ANTENNA_REPORT, rows))
        return stream_files(spark, str(tmp_path / "reports"), ANTENNA_REPORT)

    return send


@pytest.fixture
def rows_reread(monkeypatch):
    """Return a function that patches a store class to record the row count of each non-empty read of a table."""

    def spy_on_reads(store_cls, target_table):
        original_read, row_counts = store_cls.read, []

        def counting_read(self, table, *args, **kwargs):
            df = original_read(self, table, *args, **kwargs)
            if table == target_table and not df.isEmpty():
                row_counts.append(df.count())
            return df

        monkeypatch.setattr(store_cls, "read", counting_read)
        return row_counts

    return spy_on_reads


def test_session_continues_across_restart_and_inactivity_equal_to_gap(
    producer, store, catch_up, crash
):
    producer.send(make_message(START, "b", None), make_message(START + 700, "a", 1))
    crash("append", start_sessions, producer.topic, store)
    producer.send(
        make_message(START + 1300, "a", 2),
        make_message(START + 1901, "a", 4),
        make_message(START + 1960, "b"),
    )
    catch_up(start_sessions, producer.topic, store)
    closed_sessions = [
        ("b", utc_datetime(START), utc_datetime(START), 1, None),
        ("a", utc_datetime(START + 700), utc_datetime(START + 1300), 2, 3),
    ]
    assert_rows(store.read(tables.DEVICE_SESSIONS), *closed_sessions)


def test_deduplication_removes_duplicates_regardless_of_lateness(
    producer, store, catch_up, crash
):
    original_message = make_message(START)
    null_id_message = make_message(START, None, None)
    producer.send(
        original_message,
        original_message,
        null_id_message,
        make_message(START + 30 * DAY),
    )
    crash("append", start_deduplication, producer.topic, store)
    producer.send(
        dict(reversed(original_message.items()), retry=1),
        null_id_message,
        make_message(START, size=11),
    )
    catch_up(start_deduplication, producer.topic, store)
    deduplicated_df = store.read(tables.CLEAN_USAGE).select("timestamp", "id", "bytes")
    assert_rows(
        deduplicated_df,
        (START, "a", 10),
        (START, None, None),
        (START, "a", 11),
        (START + 30 * DAY, "a", 10),
    )


def test_deduplication_reads_only_stored_rows_matching_batch_timestamps(
    producer, store, catch_up, rows_reread
):
    producer.send(*(make_message(START + second) for second in range(100)))
    catch_up(start_deduplication, producer.topic, store)
    producer.send(make_message(START + 7), make_message(START + 100))
    row_counts = rows_reread(type(store), tables.CLEAN_USAGE)
    catch_up(start_deduplication, producer.topic, store)
    assert row_counts == [1] and store.read(tables.CLEAN_USAGE).count() == 101


def test_every_record_is_either_archived_or_quarantined(
    spark, producer, catch_up, tmp_path
):
    archive_path = str(tmp_path / "archive")
    quarantine_path = str(tmp_path / "rejects")
    run_job = partial(
        catch_up,
        quarantine.start_quarantine,
        producer.topic,
        archive_path,
        quarantine_path,
    )
    producer.send(
        make_message(START, "stranger", -1), make_message(-1, None), received=START
    )
    run_job()
    producer.send(
        make_message(START),
        make_message(START, None, None),
        make_message(START, size=None),
        [1],
        received=START,
    )
    progress = run_job().queries[-1].lastProgress

    assert_rows(
        read_archive(spark, archive_path),
        make_usage_row(START, "stranger", -1),
        make_usage_row(START),
    )
    quarantined_df = quarantine.read_quarantine(spark, quarantine_path)
    reasons = ["unreadable", "bad_timestamp", "no_id", "no_bytes"]
    assert quarantine.count_rejects_per_reason(quarantined_df) == dict.fromkeys(
        reasons, 1
    )
    assert_rows(
        quarantined_df.where("reason = 'unreadable'").select("topic_offset", "value"),
        (5, b"[1]"),
    )
    assert tuple(progress.observedMetrics["rejects"]) == (1, 0, 1, 1)


def test_older_report_does_not_overwrite_newer_state(report, store, catch_up, crash):
    crash(
        "overwrite",
        antennas.start_current_state,
        report((START + 60, "n1", 1), (START, "n2", 1)),
        store,
    )
    catch_up(
        antennas.start_current_state,
        report((START, "n1", None), (START, "n2", 0), (START, None, -1)),
        store,
    )
    expected = [
        ("n1", utc_datetime(START + 60), "enable", utc_datetime(START)),
        ("n2", utc_datetime(START), "disable", None),
    ]
    assert_rows(store.read(tables.ANTENNA_STATE), *expected)


def test_errors_join_usage_regardless_of_arrival_order_or_lateness(
    producer, report, store, catch_up, crash, rows_reread
):
    error_time = START + 1500
    month_later = START + 30 * DAY
    producer.send(
        *(
            make_message(error_time - seconds_before, size=seconds_before)
            for seconds_before in (1201, 1200, 0, -1)
        ),
        make_message(month_later)
    )
    reports_df = report((error_time, "n2", -1), (month_later, "n3", -1))
    catch_up(antennas.start_usage_before_errors, producer.topic, reports_df, store)
    producer.send(make_message(error_time - 7, size=7, antenna="n2"))
    report((error_time, "n1", -1), (error_time, "n1", -1), (error_time + 1, "n2", -2))
    row_counts = rows_reread(ParquetStore, tables.SEEN_USAGE)
    crash(
        "append_new",
        antennas.start_usage_before_errors,
        producer.topic,
        reports_df,
        store,
    )
    assert row_counts == [5]

    report((error_time, "n2", -1))
    [query] = catch_up(
        antennas.start_usage_before_errors, producer.topic, reports_df, store
    ).queries
    assert not query.lastProgress.stateOperators
    joined_df = store.read(tables.USAGE_BEFORE_ERRORS).select("antenna_id", "bytes")
    assert_rows(joined_df, ("n1", 1200), ("n1", 0), ("n2", 7))
