"""Tests for reading hourly partitions and for appending to, copying, expiring and repairing archives."""

import pytest

from cellmeter.folders import Folder
from cellmeter.functions.time import HOUR
from cellmeter.plans.archiving import copy_to_history, expire_partitions, repair_archive
from cellmeter.sources.archive import (
    STREAM_METADATA_DIR,
    ArchiveWriter,
    read_archive,
    read_hour,
    read_unexpired,
    overwrite_hour_partitions,
)
from tests.support import (
    FEB_15,
    Interruption,
    assert_rows,
    utc_datetime,
    crash_after,
    create_usage_df,
    make_usage_row,
)

TWO_PM = FEB_15 + 14 * HOUR
IN_PARTITION_ROWS = [
    make_usage_row(TWO_PM),
    make_usage_row(TWO_PM),
    make_usage_row(TWO_PM + 3599, None),
    make_usage_row(TWO_PM - 5, filed_at=TWO_PM),
]
OTHER_PARTITION_ROWS = [
    make_usage_row(TWO_PM + HOUR),
    make_usage_row(TWO_PM + 5, filed_at=TWO_PM + HOUR),
    (None,) * 9,
]


@pytest.fixture
def archive(spark, tmp_path):
    overwrite_hour_partitions(
        create_usage_df(spark, *IN_PARTITION_ROWS, *OTHER_PARTITION_ROWS).repartition(
            4
        ),
        str(tmp_path / "archive"),
    )
    return str(tmp_path / "archive")


def test_read_hour_selects_by_partition_not_event_time(spark, archive):
    hour_df = read_hour(spark, archive, "2021-02-15T20:15:00+05:30")
    assert_rows(hour_df, *IN_PARTITION_ROWS)
    assert [path.split("/")[-2] for path in hour_df.inputFiles()] == ["hour=14"]


def test_missing_partition_is_empty_and_lists_no_files(spark, archive):
    hour_df = read_hour(spark, archive, utc_datetime(FEB_15))
    assert hour_df.isEmpty() and not hour_df.inputFiles()


def test_batch_append_is_idempotent_after_partial_write(spark, tmp_path, monkeypatch):
    usage_df = create_usage_df(spark, *IN_PARTITION_ROWS, *OTHER_PARTITION_ROWS)
    crash_after(monkeypatch, Folder, "move_to")
    with pytest.raises(Interruption):
        ArchiveWriter(spark, str(tmp_path)).add(usage_df, "first")
    for _ in range(2):
        ArchiveWriter(spark, str(tmp_path)).add(usage_df, "first")
    assert_rows(
        read_archive(spark, str(tmp_path)), *IN_PARTITION_ROWS, *OTHER_PARTITION_ROWS
    )


def test_expiry_avoids_data_loss_and_duplicates_despite_copies_crashes_and_late_rows(
    spark, archive, tmp_path, monkeypatch
):
    history_dir = str(tmp_path / "history")
    late_row = make_usage_row(TWO_PM, "late")
    copy_to_history(spark, archive, history_dir, utc_datetime(TWO_PM))
    crash_after(monkeypatch, Folder, "move_to", calls=2)
    with pytest.raises(Interruption):
        expire_partitions(spark, archive, history_dir, utc_datetime(TWO_PM + HOUR))
    assert_rows(read_hour(spark, archive, utc_datetime(TWO_PM)), *IN_PARTITION_ROWS)

    expire_partitions(spark, archive, history_dir, utc_datetime(TWO_PM + HOUR))
    ArchiveWriter(spark, archive).add(create_usage_df(spark, late_row), "late")
    copy_to_history(spark, archive, history_dir, utc_datetime(TWO_PM))
    assert_rows(
        read_archive(spark, archive),
        *IN_PARTITION_ROWS,
        late_row,
        *OTHER_PARTITION_ROWS
    )

    expire_partitions(spark, archive, history_dir, utc_datetime(TWO_PM + HOUR))
    assert_rows(read_unexpired(spark, archive), *OTHER_PARTITION_ROWS)
    assert_rows(read_archive(spark, history_dir), *IN_PARTITION_ROWS, late_row)
    with pytest.raises(ValueError, match="already expires"):
        expire_partitions(
            spark, archive, str(tmp_path / "elsewhere"), utc_datetime(TWO_PM)
        )


def test_recopying_an_hour_overwrites_only_that_partition(spark, archive, tmp_path):
    history_dir = tmp_path / "history"
    copy_to_history(spark, archive, str(history_dir))
    original_files = set(history_dir.rglob("*.parquet"))
    overwrite_hour_partitions(
        create_usage_df(spark, make_usage_row(TWO_PM, "b")), archive
    )
    copy_to_history(spark, archive, str(history_dir), utc_datetime(TWO_PM))

    assert_rows(
        read_archive(spark, str(history_dir)),
        make_usage_row(TWO_PM, "b"),
        *OTHER_PARTITION_ROWS
    )
    assert len(original_files) == 3
    assert [
        path.parent.name
        for path in original_files - set(history_dir.rglob("*.parquet"))
    ] == ["hour=14"]


@pytest.mark.parametrize("job", [copy_to_history, repair_archive])
@pytest.mark.parametrize("target", ["archive", "archive/history", "."])
def test_rejects_overlapping_archive_paths(spark, tmp_path, job, target):
    with pytest.raises(ValueError, match="inside one another"):
        job(spark, str(tmp_path / "archive"), str(tmp_path / target))


def test_rejects_batch_write_to_streaming_archive(spark, tmp_path):
    (tmp_path / STREAM_METADATA_DIR).mkdir()
    with pytest.raises(ValueError, match="written by a stream"):
        overwrite_hour_partitions(
            create_usage_df(spark, *IN_PARTITION_ROWS), str(tmp_path)
        )
