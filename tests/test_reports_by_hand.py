"""Tests that check reports on small synthetic inputs against hand-computed results."""

import json

from cellmeter import schemas
from cellmeter.functions.time import DAY
from cellmeter.reports import accounts, antennas, audits
from tests.support import (
    FEB_15,
    assert_rows,
    utc_datetime,
    create_df,
    make_message,
    create_usage_df,
    make_usage_row,
)


def test_fraud_cases_cover_all_clone_suspects_with_one_case_per_ring(spark):
    users = [
        ("a", None, "x", 15),
        ("b", None, "x", 15),
        ("b", None, "y", 500),
        ("honest", None, "z", 15),
    ]
    clone_rows = [
        make_usage_row(FEB_15 + 70, device, 1, antenna=f"n{n}")
        for device in ("b", "unknown")
        for n in range(4)
    ]
    usage_df = create_usage_df(
        spark,
        make_usage_row(FEB_15, "a", 20),
        make_usage_row(FEB_15, "honest", 15),
        *clone_rows,
    )
    cases_df = accounts.build_fraud_cases(
        usage_df,
        create_df(spark, schemas.USER, users),
        create_df(spark, schemas.USER_REQUEST, []),
    )
    assert_rows(
        cases_df,
        ("a", 2, 1, 9, 1, utc_datetime(FEB_15 + 60)),
        ("unknown", 1, 0, 0, 1, utc_datetime(FEB_15 + 60)),
    )


def test_repair_times_include_only_resolved_faults(spark):
    statuses = [
        ("n1", 0, -1),
        ("n1", 50, 7),
        ("n1", 100, 1),
        ("n1", 900, -1),
        ("n2", 0, -1),
        ("n2", 300, 0),
    ]
    rows = [
        (None,) * 4 + (utc_datetime(FEB_15 + second), antenna, "status", value)
        for antenna, second, value in statuses
    ]
    antennas_df = create_df(
        spark,
        schemas.ANTENNA,
        [("n1", "m", "1"), ("n2", "m", "1"), ("n2", "m", "1"), ("n3", "o", "1")],
    )
    repairs_df = antennas.repair_times(
        create_df(spark, schemas.ANTENNA_REPORT, rows), antennas_df
    )
    assert_rows(repairs_df, ("m", "1", 3, 1, 200.0, 300))


def test_topic_partition_audit_counts_missing_offsets(spark):
    records = [
        (0, 5, utc_datetime(10), None),
        (0, 6, utc_datetime(30), None),
        (0, 9, utc_datetime(20), None),
        (1, 0, utc_datetime(15), None),
    ]
    audit_df = audits.audit_topic_partitions(
        create_df(spark, schemas.TOPIC_RECORD, records)
    )
    assert_rows(
        audit_df,
        (0, 3, 5, 9, 2, utc_datetime(30), 0.75),
        (1, 1, 0, 0, 0, utc_datetime(15), 0.25),
    )


def test_clock_audit_lists_only_devices_with_incorrect_clocks(spark):
    event_times = [
        ("right", FEB_15),
        ("right", FEB_15 - DAY),
        ("off", FEB_15 + 7),
        ("off", FEB_15 - DAY - 1),
        ("off", -1),
    ]
    payloads = [
        json.dumps(make_message(second, device)).encode()
        for device, second in event_times
    ]
    records_df = create_df(
        spark,
        schemas.TOPIC_RECORD,
        [
            (0, offset, utc_datetime(FEB_15), value)
            for offset, value in enumerate(payloads)
        ],
    )
    assert_rows(audits.audit_device_clocks(records_df), ("off", 3, 1, 1, 1, 7))
