"""Tests for the speed layer across multiple runs: open windows, late messages, crashes and lost checkpoints."""

import pytest
from cellmeter.functions.time import DAY
from cellmeter.metrics import ANTENNA_1M, APP_5M, EMAIL_1M, SPEED_METRICS, read_metrics
from cellmeter.plans.both_layers import archive_and_publish
from cellmeter.schemas import USER
from cellmeter.stores.parquet import ParquetStore
from cellmeter.stores.tables import APP_1H_SUM
from tests.support import FEB_16, assert_rows, utc_datetime, make_message

START = FEB_16


def get_last_batch_plan(streams):
    return streams.queries[0]._jsq.explainInternal(False)


def test_archive_and_publish_counts_late_messages_and_rewrites_only_affected_hours(
    spark, producer, users, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "tables"))
    next_day_files = set()
    for batch in (
        [make_message(START, size=1), make_message(START + DAY, size=2)],
        [make_message(START + 5, size=4)],
        [],
    ):
        producer.send(*batch)
        archive_and_publish(producer.topic, users, store, str(tmp_path / "storage"))
        next_day_files |= set(
            tmp_path.glob("tables/app_1h_sum/period=2021021700/*.parquet")
        )
    assert len(next_day_files) == 1
    assert_rows(
        store.read(APP_1H_SUM).select("date", "total_bytes"),
        (utc_datetime(START), 5),
        (utc_datetime(START + DAY), 2),
    )
