"""Tests for backfilling tables from the archive and merging late-arriving messages."""

import pytest

from cellmeter import schemas
from cellmeter.folders import Workspace
from cellmeter.functions.time import DAY, HOUR
from cellmeter.metrics import ANTENNA_1H, APP_1H, APP_5M, HOURLY_METRICS, read_metrics
from cellmeter.plans.backfill import backfill
from cellmeter.plans.restatement import merge_messages, restated_totals
from cellmeter.queries import load_sql
from cellmeter.sources.archive import read_archive, overwrite_hour_partitions
from cellmeter.sources.dataset import Dataset
from cellmeter.stores.parquet import ParquetStore
from tests.support import (
    FEB_15,
    FEB_16,
    Interruption,
    assert_rows,
    assert_same_rows,
    utc_datetime,
    crash_after,
    make_message,
    run_sql,
    create_usage_df,
    make_usage_row,
)


@pytest.fixture
def rebuild(spark, users, store, tmp_path):
    def run_backfill(metric, *rows, **options):
        backfill(
            create_usage_df(spark, *rows),
            users,
            store,
            str(tmp_path / "progress"),
            metrics=[metric],
            **options
        )
        return store.read(metric.table).select("date", "total_bytes")

    return run_backfill


def test_backfill_interrupted_in_both_phases_does_not_recompute_completed_aggregates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    dataset = Dataset(spark, awkward_dir)
    store = ParquetStore(spark, str(tmp_path / "tables"))
    progress_dir = tmp_path / "run"
    overwrite_hour_partitions(dataset.usage, str(tmp_path / "archive"))

    def run_backfill():
        usage_df = read_archive(spark, str(tmp_path / "archive"))
        backfill(
            usage_df,
            dataset.users,
            store,
            str(progress_dir),
            files_per_step=len(usage_df.inputFiles()) // 3,
        )

    crash_after(monkeypatch, Workspace, "save")
    crash_after(monkeypatch, store, "replace", calls=3)
    for _ in range(2):
        with pytest.raises(Interruption):
            run_backfill()
    attempt_ids = [path.name for path in progress_dir.glob("*/*/sums-*/*")]
    assert len(attempt_ids) > 1 and set(attempt_ids) == {"000001"}

    run_backfill()
    assert_same_rows(
        read_metrics(store, HOURLY_METRICS),
        run_sql(awkward_dir, load_sql("batch_backfill_job")),
    )


def test_resumed_backfill_picks_up_new_archive_data(
    spark, users, store, tmp_path, monkeypatch
):
    def archive_and_backfill(*rows):
        overwrite_hour_partitions(
            create_usage_df(spark, *rows), str(tmp_path / "archive")
        )
        backfill(
            read_archive(spark, str(tmp_path / "archive")),
            users,
            store,
            str(tmp_path / "run"),
            metrics=[APP_1H],
        )

    crash_after(monkeypatch, store, "replace")
    with pytest.raises(Interruption):
        archive_and_backfill(make_usage_row(FEB_15))
    archive_and_backfill(make_usage_row(FEB_15), make_usage_row(FEB_15 + 5))
    assert_rows(store.read(APP_1H.table), ("chat", utc_datetime(FEB_15), 20))


def test_backfill_rerun_overwrites_totals_and_clears_days_without_usage(rebuild):
    rebuild(
        APP_1H,
        make_usage_row(FEB_15),
        make_usage_row(FEB_15 + HOUR),
        make_usage_row(FEB_16),
    )
    assert_rows(
        rebuild(APP_1H, make_usage_row(FEB_15, size=7)), (utc_datetime(FEB_15), 7)
    )


def test_backfill_range_expands_to_whole_hours_and_includes_rows_from_any_partition(
    rebuild,
):
    hours = [FEB_15, FEB_15 + HOUR, FEB_15 + 2 * HOUR]
    rebuild(APP_1H, *(make_usage_row(hour) for hour in hours))
    updated_rows = [
        make_usage_row(hour + 3599, size=7, filed_at=hour + 9 * DAY) for hour in hours
    ]
    totals_df = rebuild(
        APP_1H,
        *updated_rows,
        start=utc_datetime(hours[1] + 60),
        end=utc_datetime(hours[1] + 120)
    )
    assert_rows(
        totals_df,
        (utc_datetime(hours[0]), 10),
        (utc_datetime(hours[1]), 7),
        (utc_datetime(hours[2]), 10),
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"start": utc_datetime(FEB_16), "end": utc_datetime(FEB_15)}, "is empty"),
        ({"metrics": [APP_1H, APP_5M]}, "one window length"),
    ],
)
def test_backfill_rejects_invalid_options(spark, users, tmp_path, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        backfill(
            create_usage_df(spark),
            users,
            ParquetStore(spark, str(tmp_path)),
            str(tmp_path / "progress"),
            **options
        )


def test_records_are_merged_exactly_once_across_failures_and_overlapping_merges(
    spark, rebuild, store, users, producer, monkeypatch
):
    def merge_topic():
        merge_messages(
            spark.read.schema(schemas.TOPIC_RECORD).parquet(producer.topic.path),
            users,
            store,
        )

    rebuild(
        ANTENNA_1H,
        make_usage_row(FEB_15),
        make_usage_row(FEB_15, antenna="n2"),
        make_usage_row(FEB_15 + HOUR),
    )
    producer.send(
        make_message(FEB_15 + 5, size=1),
        make_message(FEB_16, size=2, antenna=None),
        make_message(FEB_15, "stranger"),
    )
    crash_after(monkeypatch, store, "append")
    with pytest.raises(Interruption):
        merge_topic()
    merge_topic()
    producer.send(
        make_message(FEB_15 + 5, size=1), make_message(FEB_16, size=4, antenna=None)
    )
    merge_topic()

    assert_rows(
        restated_totals(store),
        ("n1", utc_datetime(FEB_15), 12, "updated"),
        ("n2", utc_datetime(FEB_15), 10, "kept"),
        ("n1", utc_datetime(FEB_15 + HOUR), 10, "kept"),
        (None, utc_datetime(FEB_16), 6, "inserted"),
    )
