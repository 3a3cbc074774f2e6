"""Tests that operators that partition a key's history by hour match a plain Python loop over the full history."""

import itertools
import random

import pytest

from cellmeter.folders import Workspace
from cellmeter.functions.time import HOUR
from cellmeter.operators.ranking import with_running_total
from cellmeter.operators.timeline import as_of_join, collapse_runs, with_previous
from cellmeter.schemas import BIGINT, TEXT, TIMESTAMP, columns
from cellmeter.session import settings
from tests.support import assert_rows, utc_datetime, create_df

EVENT_SCHEMA = columns(key=TEXT, timestamp=BIGINT, value=TEXT)


def generate_random_events(seed, values):
    """Return sorted events, unique by key and second, clustered near hour boundaries with empty hours in between."""
    rng = random.Random(seed)
    seconds = [
        hour * HOUR + offset
        for hour in (0, 1, 2, 5, 6, 30)
        for offset in (0, 1, 600, 2999, 3000, 3001, 3599)
    ]
    event_counts = {"busy": 36, "sparse": 7, "lone": 1}
    return sorted(
        (key, second, rng.choice(values))
        for key in event_counts
        for second in rng.sample(seconds, event_counts[key])
    )


@pytest.mark.parametrize("seed", range(3))
def test_collapse_runs_merges_across_hour_boundaries_and_gaps(spark, seed):
    events = [
        (key, utc_datetime(second), value)
        for key, second, value in generate_random_events(
            seed, ["up", "up", "up", "down", None]
        )
    ]
    runs = [
        list(group)
        for _, group in itertools.groupby(events, lambda event: (event[0], event[2]))
    ]
    expected = []
    for run, next_run in itertools.zip_longest(runs, runs[1:]):
        key, started_at, value = run[0]
        ended_at = next_run[0][1] if next_run and next_run[0][0] == key else None
        expected.append((key, started_at, ended_at, value, len(run)))

    events_df = create_df(spark, columns(key=TEXT, time=TIMESTAMP, value=TEXT), events)
    assert_rows(collapse_runs(events_df, "key", "time", ["value"]), *expected)


@pytest.mark.parametrize("within", [1, 600, HOUR])
def test_with_previous_looks_back_across_hour_boundary(spark, within):
    events = generate_random_events(within, ["n1", "n2", "n3"])
    expected = [
        (
            key,
            second,
            value,
            prev_value if prev_key == key and second - prev_second <= within else None,
        )
        for (prev_key, prev_second, prev_value), (
            key,
            second,
            value,
        ) in itertools.pairwise([(None, 0, None), *events])
    ]
    assert_rows(
        with_previous(create_df(spark, EVENT_SCHEMA, events), "key", "value", within),
        *expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_as_of_join_matches_latest_change_at_or_before_timestamp(spark, seed):
    changes = generate_random_events(seed, ["old", "new", None])
    lookups = [
        (key, second) for key, second, _ in generate_random_events(seed + 100, [None])
    ] + [("unchanged", 5)]
    expected = []
    for key, second in lookups:
        prior_changes = [
            change[1:] for change in changes if change[0] == key and change[1] <= second
        ]
        expected.append(
            (key, second, *(prior_changes[-1] if prior_changes else (None, None)))
        )

    lookups_df = create_df(spark, columns(key=TEXT, timestamp=BIGINT), lookups)
    joined_df = as_of_join(
        lookups_df, create_df(spark, EVENT_SCHEMA, changes), "key", ["value"]
    )
    assert_rows(
        joined_df.selectExpr(
            "key", "timestamp", "in_force.timestamp AS since", "in_force.value"
        ),
        *expected
    )


def test_running_total_accumulates_across_range_partitions(spark):
    input_df = spark.range(200).selectExpr("id", "id % 7 - 2 AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_total(
            input_df, "id", "value", Workspace.fresh(spark, "test")
        )
    expected = enumerate(itertools.accumulate(number % 7 - 2 for number in range(200)))
    assert_rows(totals_df.select("id", "running_total"), *expected)
