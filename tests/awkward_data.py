"""A small synthetic test dataset consisting mostly of edge cases.

Low-cardinality keys and timestamps make ties, duplicates and boundary values common, and every column has nulls.
"""

import json
import random

from cellmeter.functions.time import HOUR
from tests.support import FEB_15, FEB_16, utc_datetime, write_dataset

IDS = ["a", "a", "a", "b", "c", "d", "e", "f", "A", "a ", "", "unknown", None]
ANTENNAS = ["n1", "n1", "n2", "n3", "n4", "n5", "N1", "", "～", "\U0001f4e1", None]
APPS = [
    "chat",
    "chat",
    "Chat",
    "chat ",
    "",
    "null",
    "café",
    "café",
    "～",
    "\U0001f3b2",
    'q"\n',
    None,
]
EMAILS = ["x@example.org", "x@example.org ", "X@example.org", "y@example.org", "", None]
BYTES = [0, 1, 5, 5, 10, 10, 50, -5, -60, 2**33, None]
QUOTAS = [10, 10, 50, 200, 0, -1, 2**63 - 1, None]
OFFSET_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    61,
    119,
    120,
    299,
    300,
    599,
    600,
    601,
    660,
    1199,
    1200,
    1201,
    3000,
    3599,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    1,
    -1,
    253_402_300_800,
    FEB_15 * 1000,
    2**63 - 1,
    -(2**63),
]
# Deliberately corrupted payloads.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"[1]",
    b'[{"id":"a"}]',
    b'{"id":"a"',
    b'{"id":"a"} x',
    b'{"id":"\xff"}',
]


def write_empty_dataset(output_dir):
    return write_dataset(output_dir)


def write_edge_case_dataset(output_dir, seed=0):
    rng = random.Random(seed)
    known_ids = [device_id for device_id in IDS if device_id not in ("unknown", "f")]
    users = [
        (
            rng.choice(known_ids),
            rng.choice(["Ana", None]),
            rng.choice(EMAILS),
            rng.choice(QUOTAS),
        )
        for _ in range(12)
    ]
    linked_users = [
        (f"chain{i:02}", None, f"{i + offset}@chain.example", 1)
        for i in range(20)
        for offset in (0, 1)
    ]
    antennas = [
        (
            rng.choice([*ANTENNAS, "mute"]),
            rng.choice(["m1", "M1", None]),
            rng.choice(["1", "2", None]),
        )
        for _ in range(14)
    ]
    return write_dataset(
        output_dir,
        stored_usage=_with_duplicates(rng, _random_stored_usage(rng)),
        usage_messages=_random_topic_records(rng),
        user_metadata=_with_duplicates(rng, users + linked_users),
        user_feed=_random_user_feed(rng),
        antenna_reports=_with_duplicates(rng, _random_antenna_reports(rng)),
        antenna_metadata=_with_duplicates(rng, antennas),
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng, day_start, hours):
    return day_start + rng.choice(hours) * HOUR + rng.choice(OFFSET_SECONDS)


def _random_message(rng, event_time):
    timestamp = rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else event_time
    return (
        timestamp,
        rng.choice(IDS),
        rng.choice(ANTENNAS),
        rng.choice(BYTES),
        rng.choice(APPS),
    )


def _random_partition(rng, event_time):
    dt = utc_datetime(event_time + rng.choice([0] * 8 + [HOUR, -HOUR]))
    return tuple(
        None if rng.random() < 0.005 else part
        for part in (dt.year, dt.month, dt.day, dt.hour)
    )


def _random_stored_usage(rng):
    hours = [
        -400,
        -168,
        -52,
        -49,
        -2,
        -1,
        0,
        1,
        2,
        9,
        10,
        11,
        12,
        13,
        14,
        14,
        15,
        23,
        24,
    ]
    event_times = [_random_timestamp(rng, FEB_15, hours) for _ in range(1500)]
    max_timestamp_row = (253_402_300_799, "a", "n1", 5, "chat", 9999, 12, 31, 23)
    return [
        max_timestamp_row,
        *(_random_message(rng, ts) + _random_partition(rng, ts) for ts in event_times),
    ]


def _random_topic_records(rng):
    records = []
    for offset in range(900):
        arrival_time = _random_timestamp(rng, FEB_16, [0, 5, 6, 11, 12, 17, 18])
        event_time = arrival_time - rng.choice(
            [0, 0, 0, -5, 1, 60, 61, 120, 400, 10 * HOUR]
        )
        fields = dict(
            zip(
                ("timestamp", "id", "antenna_id", "bytes", "app"),
                _random_message(rng, event_time),
                strict=True,
            )
        )
        if rng.random() < 0.1:
            fields[rng.choice(["timestamp", "bytes"])] = rng.choice(
                ["5", 1.5, 2**63, True, [1], {"bytes": 1}]
            )
        if rng.random() < 0.03:
            fields["app"] = rng.choice([7, True])
        payload = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        ).encode()
        if rng.random() < 0.1:
            payload = rng.choice(
                MALFORMED_PAYLOADS + [record[3] for record in records[-9:]]
            )
        records.append(
            (
                offset % 3,
                offset // 3,
                utc_datetime(arrival_time + rng.choice([0, 0.999])),
                payload,
            )
        )
    return records


def _random_user_feed(rng):
    return [
        (
            rng.choice(IDS),
            rng.choice(["Ana", "Ana", "Ana", None]),
            rng.choice(EMAILS[-3:]),
            rng.choice([10, 10, 50, None]),
            request_id,
            utc_datetime(
                _random_timestamp(rng, FEB_15, [10, 12, 13, 30])
                + rng.choice([0, 0, 0.25, 0.5])
            ),
        )
        for request_id in rng.sample(range(1000), 120)
    ]


def _random_antenna_reports(rng):
    reports = []
    for _ in range(900):
        event_time = _random_timestamp(
            rng, FEB_15, [0, 1, 10, 13, 14, 14, 15, 24, 29, 30, 35, 36]
        )
        reported_at = (
            None
            if rng.random() < 0.02
            else utc_datetime(event_time + rng.choice([0, 0, 0, 0.25, 0.5]))
        )
        metric = rng.choice(["status"] * 6 + ["temperature", "STATUS", "status ", None])
        value = rng.choice([1, 1, 1, 1, 1, 0, -1, -1, 7, None])
        reports.append(
            (
                *_random_partition(rng, event_time),
                reported_at,
                rng.choice(ANTENNAS),
                metric,
                value,
            )
        )
    return reports + [
        (2021, 2, 14, 23, utc_datetime(FEB_15 - 1), "n1", "temperature", value)
        for value in (2**63 - 1, -(2**63))
    ]
