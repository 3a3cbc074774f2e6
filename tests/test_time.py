"""Tests that date and time functions use UTC even though the test session's time zone is not UTC."""

import pytest

from cellmeter.functions.time import (
    HOUR,
    LAST_SECOND_OF_9999,
    delivery_number,
    epoch_seconds,
    ceil_epoch_seconds,
    hour_partition_columns,
    truncate_to_hour,
    parse_instant,
)
from cellmeter.schemas import BIGINT, TIMESTAMP, columns
from tests.support import FEB_15, assert_rows, utc_datetime, create_df


@pytest.mark.parametrize(
    "instant",
    ["2021-02-15T14:15:00Z", "2021-02-15T19:45:00+05:30", "2021-02-15T06:59:59-08:00"],
)
def test_different_offsets_resolve_to_same_utc_hour(instant):
    assert epoch_seconds(instant, HOUR) == FEB_15 + 14 * HOUR


@pytest.mark.parametrize("instant", ["2021-02-15T14:00:00", "2021-02-15"])
def test_parse_instant_rejects_missing_utc_offset(instant):
    with pytest.raises(ValueError, match="no UTC offset"):
        parse_instant(instant)


def test_partition_columns_are_null_outside_years_1970_to_9999(spark):
    null_partition = (None, None, None, None)
    expected_partitions = {
        0: (1970, 1, 1, 0),
        FEB_15 - 1: (2021, 2, 14, 23),
        FEB_15: (2021, 2, 15, 0),
        LAST_SECOND_OF_9999: (9999, 12, 31, 23),
        LAST_SECOND_OF_9999 + 1: null_partition,
        2**63 - 1: null_partition,
        -1: null_partition,
        None: null_partition,
    }
    timestamps_df = create_df(
        spark,
        columns(clock=BIGINT),
        [(timestamp,) for timestamp in expected_partitions],
    )
    assert_rows(
        timestamps_df.withColumns(hour_partition_columns("clock")),
        *(
            (timestamp, *partition)
            for timestamp, partition in expected_partitions.items()
        )
    )


def test_fractional_seconds_round_correctly_before_and_after_epoch(spark):
    timestamps_df = create_df(
        spark,
        columns(at=TIMESTAMP),
        [(utc_datetime(-0.5),), (utc_datetime(3599.999),), (utc_datetime(3600),)],
    )
    rounded_df = timestamps_df.select(truncate_to_hour("at"), ceil_epoch_seconds("at"))
    assert_rows(
        rounded_df,
        (utc_datetime(-HOUR), 0),
        (utc_datetime(0), 3600),
        (utc_datetime(HOUR), 3600),
    )


def test_delivery_number_lower_bound_is_inclusive(spark):
    arrivals_df = create_df(
        spark,
        columns(received_at=TIMESTAMP),
        [(utc_datetime(299.9),), (utc_datetime(300),), (utc_datetime(900),)],
    )
    assert_rows(
        arrivals_df.select(delivery_number(utc_datetime(300), utc_datetime(600))),
        (1,),
        (2,),
        (3,),
    )
