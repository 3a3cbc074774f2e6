"""Tests for shuffles and per-task memory use in jobs and reports that scan all usage."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cellmeter.functions.time import HOUR
from cellmeter.queries import batch, models, reports
from cellmeter.reports import mobility
from cellmeter.session import SMALL_TASK_BYTES, settings, limit_task_size
from cellmeter.sources.dataset import Dataset
from tests.support import (
    FEB_15,
    NO_BROADCASTS,
    assert_rows,
    utc_datetime,
    get_executed_plan,
    make_usage_row,
    write_dataset,
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path, *args, **kwargs):
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans


def get_costly_operators_from_usage_scan(plan):
    """Return the costly operators downstream of the first usage scan, in execution order."""
    plan_above_scan = plan.partition("stored_usage.parquet")[0]
    return re.findall(
        r"\b(Exchange|HashAggregate|Window|Expand|Generate)\b", plan_above_scan
    )[::-1]


def test_archive_repair_shuffles_once_and_clusters_rows_by_device(
    spark, tmp_path, written_plans
):
    rows = [
        make_usage_row(FEB_15 + second, "abc"[second % 3])
        for second in range(0, 2 * HOUR, 100)
    ]
    repaired_df = batch.archive_repair(
        spark, write_dataset(tmp_path, stored_usage=[*rows, *rows, *[(None,) * 9] * 3])
    )
    assert_rows(
        repaired_df,
        *((*row[:5], 2, *row[5:]) for row in rows),
        (*[None] * 5, 3, *[None] * 4),
    )
    assert [
        get_costly_operators_from_usage_scan(plan) for plan in written_plans.values()
    ] == [["Exchange", "Window"]]
    device_ids = [row.id for row in repaired_df.where("hour = 0").collect()]
    assert device_ids == sorted(device_ids) and len(repaired_df.inputFiles()) == 3


@pytest.mark.parametrize(("threshold", "dropped_early"), [("1", True), ("-1", False)])
def test_known_devices_are_dropped_before_aggregation_when_ids_can_be_broadcast(
    spark, tmp_path, written_plans, threshold, dropped_early
):
    usage_rows = [
        make_usage_row(FEB_15 + n, device, antenna=f"n{n % 2}")
        for device in ("a", "b", None)
        for n in range(3)
    ]
    data_dir = write_dataset(
        tmp_path,
        stored_usage=usage_rows,
        user_metadata=[("a", None, None, 1), (None,) * 4] * 2,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        unknown_df = reports.unknown_device_usage(spark, data_dir)
    assert_rows(
        unknown_df, *((device, 3, 30, 2, FEB_15, FEB_15 + 2) for device in ("b", None))
    )
    [plan] = written_plans.values()
    assert (plan.index("partial_sum") < plan.index("LeftAnti")) == dropped_early


def test_limit_task_size_only_lowers_settings_and_restores_them(spark):
    file_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {file_size_key: "1g", shuffle_size_key: "1k"}):
        with limit_task_size(spark):
            assert (
                spark.conf.get(file_size_key),
                spark.conf.get(shuffle_size_key),
            ) == (str(SMALL_TASK_BYTES), "1024")
        assert (spark.conf.get(file_size_key), spark.conf.get(shuffle_size_key)) == (
            "1g",
            "1k",
        )


def test_rebuild_shuffles_minute_totals_as_one_row_per_key(
    spark, tmp_path, written_plans
):
    bytes_by_minute = {0: 4, 29: None, 30: -3, 59: 0, 60: 9}
    usage_rows = [
        make_usage_row(FEB_15 + 60 * minute + 59, size=size)
        for minute, size in bytes_by_minute.items()
    ]
    usage_rows.append(make_usage_row(FEB_15, size=1, filed_at=FEB_15 + HOUR))
    data_dir = write_dataset(
        tmp_path,
        stored_usage=usage_rows,
        user_metadata=[("a", None, "x", 5), ("a", None, "x", 6)],
    )
    with settings(spark, NO_BROADCASTS):
        totals_df = (
            batch.speed_tables_rebuild(spark, data_dir)
            .where("metric = 'email_sum'")
            .select("date", "total_bytes")
        )
    expected = {0: 10, 29: None, 30: -6, 59: 0, 60: 18}
    assert_rows(
        totals_df,
        *(
            (utc_datetime(FEB_15 + 60 * minute), total)
            for minute, total in expected.items()
        ),
    )
    [plan] = [plan for path, plan in written_plans.items() if "/sums-" in path]
    assert get_costly_operators_from_usage_scan(plan) == [
        "Exchange",
        "Expand",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Generate",
    ]


def test_partition_audit_avoids_hash_aggregating_timestamped_messages(spark, tmp_path):
    null_timestamp_row = (None, *make_usage_row(FEB_15)[1:])
    usage_rows = [
        make_usage_row(FEB_15),
        make_usage_row(FEB_15, None),
        make_usage_row(FEB_15 - 1, filed_at=FEB_15),
        null_timestamp_row,
    ] * 2
    audit_df = reports.archive_partition_audit(
        spark, write_dataset(tmp_path, stored_usage=usage_rows)
    )
    assert_rows(audit_df, (2021, 2, 15, 0, 8, 4, 2, 2))
    assert get_costly_operators_from_usage_scan(get_executed_plan(audit_df))[:2] == [
        "Exchange",
        "Window",
    ]


def test_subtotals_count_devices_without_shuffling_them_per_grouping_set(
    spark, tmp_path
):
    group_keys = [
        (FEB_15 + day * 24 * HOUR, app, antenna)
        for day in (0, 1)
        for app in ("chat", None)
        for antenna in "mn"
    ]
    usage_rows = [
        make_usage_row(second, device, app=app, antenna=antenna)
        for second, app, antenna in group_keys
        for device in "ab"
    ]
    users = [(device, None, None, None) for device in "aab"]
    totals_df = reports.usage_subtotals(
        spark, write_dataset(tmp_path, stored_usage=usage_rows, user_metadata=users)
    )
    expected = [
        (3 * group_count, 2, 30 * group_count)
        for group_count, row_count in {1: 8, 2: 12, 4: 6, 8: 1}.items()
        for _ in range(row_count)
    ]
    assert_rows(totals_df.select("messages", "devices", "total_bytes"), *expected)
    operators = get_costly_operators_from_usage_scan(get_executed_plan(totals_df))
    assert "Expand" not in operators and operators[-4:] == [
        "Generate",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert operators.count("Exchange") == 3


def make_round_trip_rows():
    """Return usage rows, each duplicated, for a device that switches antenna and back across an hour boundary."""
    sightings = [(HOUR - 1, "n1"), (HOUR - 1, "n2"), (HOUR, "n1")]
    return [
        make_usage_row(FEB_15 + second, antenna=antenna)
        for second, antenna in sightings
    ] * 2


def assert_sightings_are_shuffled_once(plans):
    [plan] = [plan for plan in plans if "lag(antenna_id" in plan]
    assert get_costly_operators_from_usage_scan(plan)[:3] == [
        "Generate",
        "Exchange",
        "Window",
    ]


def test_antenna_centrality_shuffles_sightings_once(spark, tmp_path, written_plans):
    usage_df = Dataset(
        spark, write_dataset(tmp_path, stored_usage=make_round_trip_rows())
    ).usage
    assert_rows(
        mobility.device_transitions(usage_df),
        ("a", "n1", "n1"),
        ("a", "n1", "n2"),
        ("a", "n2", "n1"),
    )
    assert dict(mobility.antenna_centrality(usage_df, 1).collect()) == pytest.approx(
        {"n1": 0.5, "n2": 0.5}
    )
    assert_sightings_are_shuffled_once(written_plans.values())


def test_quota_crossing_uses_per_second_totals_and_shuffles_once(spark, tmp_path):
    sizes = [(0, 20), (0, -10), (1, None), (2, 6), (2, 6), (3, -20), (HOUR, 15)]
    usage_rows = [make_usage_row(FEB_15 + second, size=size) for second, size in sizes]
    data_dir = write_dataset(
        tmp_path, stored_usage=usage_rows, user_metadata=[("a", None, None, 15)]
    )
    crossings_df = reports.quota_crossing_time(spark, data_dir)
    assert_rows(
        crossings_df,
        (None, 15, utc_datetime(FEB_15), utc_datetime(FEB_15 + 2), 22, -20),
    )
    assert get_costly_operators_from_usage_scan(get_executed_plan(crossings_df)) == [
        "Exchange",
        "Window",
    ]


def test_antenna_tracking_areas_shuffles_sightings_once(spark, tmp_path, written_plans):
    areas_df = models.antenna_tracking_areas(
        spark, write_dataset(tmp_path, stored_usage=make_round_trip_rows())
    )
    assert_rows(
        areas_df.selectExpr("antenna_id", "inner_handovers + border_handovers"),
        ("n1", 2),
        ("n2", 2),
    )
    assert_sightings_are_shuffled_once(written_plans.values())


def test_antenna_handovers_shuffles_sightings_once(spark, tmp_path):
    handovers_df = reports.antenna_handovers(
        spark, write_dataset(tmp_path, stored_usage=make_round_trip_rows())
    )
    assert_rows(handovers_df, ("n1", "n2", 1, 1), ("n2", "n1", 1, 1))
    assert_sightings_are_shuffled_once([get_executed_plan(handovers_df)])


def test_outage_clusters_shuffles_sightings_once(spark, tmp_path, written_plans):
    errors = [
        (2021, 2, 15, 0, utc_datetime(FEB_15), antenna, "status", -1)
        for antenna in ("n1", "n2", "n3")
    ]
    data_dir = write_dataset(
        tmp_path, stored_usage=make_round_trip_rows(), antenna_reports=errors
    )
    clusters_df = reports.outage_clusters(spark, data_dir).drop("date")
    assert_rows(clusters_df, ("n1", "n1", 2), ("n2", "n1", 2), ("n3", "n3", 1))
    assert_sightings_are_shuffled_once(written_plans.values())
