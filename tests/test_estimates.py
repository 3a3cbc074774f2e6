"""Tests that approximate aggregations match exact results within their stated error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from cellmeter.functions.time import DAY
from cellmeter.operators.status import approx_count_failing_antennas
from cellmeter.plans.audiences import update_audiences
from cellmeter.queries import batch, reports, with_input_definitions
from cellmeter.reports import estimates
from cellmeter.stores.tables import APP_AUDIENCES
from tests.support import FEB_15, assert_same_rows, index_by_key, run_sql

FAILING_ANTENNAS_SQL = """
SELECT model, version, date_trunc('hour', reported_at) AS date, count(DISTINCT id) AS antennas_num
FROM reports JOIN antenna_metadata USING (id)
WHERE metric = 'status' AND value = -1 AND reported_at IS NOT NULL AND {folders}
GROUP BY ALL
"""
RUN_HOUR_PREDICATE = "year = 2021 AND month = 2 AND day = 15 AND hour = 14"
LISTED_STATUS_IN_RUN_HOUR_SQL = f"""
SELECT id, date_trunc('hour', reported_at) AS date, 100 * count(*) FILTER (value = 1) / count(*) AS enable,
       100 * count(*) FILTER (value = 0) / count(*) AS disable,
       100 * count(*) FILTER ((value IN (0, 1)) IS NOT TRUE) / count(*) AS error
FROM reports JOIN antenna_metadata USING (id)
WHERE metric = 'status' AND reported_at IS NOT NULL AND {RUN_HOUR_PREDICATE}
GROUP BY id, date
"""
ANTENNA_DEVICES_SQL = """
SELECT antenna_id, date_trunc('hour', used_at) AS date, count(*) AS messages, count(DISTINCT id) AS devices
FROM timed_usage WHERE id IS NOT NULL AND antenna_id IS NOT NULL GROUP BY ALL
"""
APP_REACH_SQL = """
WITH seen AS (SELECT DISTINCT app, used_at::DATE AS usage_day, id FROM timed_usage WHERE id IS NOT NULL)
SELECT own.app, own.usage_day, count(*) FILTER (seen.usage_day = own.usage_day) AS devices_1d,
       count(DISTINCT id) AS devices_7d
FROM (SELECT DISTINCT app, usage_day FROM seen) own
JOIN seen ON seen.app IS NOT DISTINCT FROM own.app AND own.usage_day - seen.usage_day BETWEEN 0 AND 6
GROUP BY own.app, own.usage_day
"""
HOURLY_TOTALS_SQL = """
SELECT quota, list(total_bytes ORDER BY total_bytes) AS totals
FROM account_hours WHERE total_bytes IS NOT NULL GROUP BY quota
"""
DEVICE_MESSAGES_SQL = """
SELECT app, id, count(*) AS messages, sum(count(*)) OVER (PARTITION BY app)::BIGINT AS app_messages
FROM stored_usage WHERE id IS NOT NULL AND app IS NOT NULL GROUP BY app, id
"""


def run_reference_sql(data_dir, statement):
    return run_sql(data_dir, with_input_definitions(statement))


def assert_close_counts(approx_df, exact_counts, *count_cols):
    """Assert that approximate counts are close to the exact counts and all other columns match.

    The tolerance is 15% or 1, whichever is larger. At most 2% of the counts may exceed it, and
    no error may exceed three times the tolerance.
    """
    key_cols = [
        column for column in exact_counts.column_names if column not in count_cols
    ]
    actual = index_by_key(approx_df.toArrow(), *key_cols)
    expected = index_by_key(exact_counts, *key_cols)
    assert actual.keys() == expected.keys()
    count_pairs = [
        (actual[key][column], expected[key][column])
        for key in expected
        for column in count_cols
    ]
    normalized_errors = [
        abs(estimate - exact) / max(0.15 * exact, 1) for estimate, exact in count_pairs
    ]
    assert all(estimate >= 1 for estimate, _ in count_pairs)
    assert all(error <= 3 for error in normalized_errors)
    assert sum(error > 1 for error in normalized_errors) <= 0.02 * len(
        normalized_errors
    )


@pytest.fixture
def crowd(spark):
    """Return usage for 20,000 new devices on each of eight days, enough to saturate the sketches."""
    return spark.range(160_000, numPartitions=8).select(
        (FEB_15 + F.col("id") % 8 * DAY).alias("timestamp"),
        F.col("id").cast("string"),
        F.lit("n1").alias("antenna_id"),
        F.lit("chat").alias("app"),
    )


@pytest.mark.side_by_side
def test_failing_antennas(spark, data_dir):
    exact_counts = run_reference_sql(
        data_dir, FAILING_ANTENNAS_SQL.format(folders="true")
    )
    assert_close_counts(
        batch.error_antennas_1h(spark, data_dir), exact_counts, "antennas_num"
    )


@pytest.mark.side_by_side
def test_status_job(spark, data_dir):
    result_df = batch.batch_status_job(spark, data_dir)
    exact_counts = run_reference_sql(
        data_dir, FAILING_ANTENNAS_SQL.format(folders=RUN_HOUR_PREDICATE)
    )
    assert_close_counts(
        result_df.where("result = 'antenna_errors_agg'"), exact_counts, "antennas_num"
    )
    percentages = run_reference_sql(data_dir, LISTED_STATUS_IN_RUN_HOUR_SQL)
    assert_same_rows(
        result_df.where("result = 'antenna_percent_agg'").select(
            *percentages.column_names
        ),
        percentages,
    )


@pytest.mark.side_by_side
def test_devices_per_antenna(spark, data_dir):
    assert_close_counts(
        reports.approx_antenna_devices_1h(spark, data_dir),
        run_reference_sql(data_dir, ANTENNA_DEVICES_SQL),
        "devices",
    )


@pytest.mark.side_by_side
def test_app_reach(spark, data_dir):
    reach_df = reports.approx_app_reach_7d(spark, data_dir)
    assert_close_counts(
        reach_df, run_reference_sql(data_dir, APP_REACH_SQL), "devices_1d", "devices_7d"
    )


@pytest.mark.side_by_side
def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    actual = index_by_key(
        reports.approx_usage_quantiles_by_quota(spark, data_dir).toArrow(), "quota"
    )
    expected = index_by_key(run_reference_sql(data_dir, HOURLY_TOTALS_SQL), "quota")
    assert actual.keys() == expected.keys()
    for quota, row in actual.items():
        totals = expected[quota]["totals"]
        assert row["user_hours"] == len(totals)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect.bisect_left(totals, row[column]) + 1,
                bisect.bisect_right(totals, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.002 * len(totals) + 1
                for rank in ranks
            )


@pytest.mark.side_by_side
def test_heavy_hitter_devices(spark, data_dir):
    actual = index_by_key(
        reports.approx_heavy_devices(spark, data_dir).toArrow(),
        "app",
        "id",
        "app_messages",
    )
    expected = index_by_key(
        run_reference_sql(data_dir, DEVICE_MESSAGES_SQL), "app", "id", "app_messages"
    )
    exact_shares = {
        key: row["messages"] / row["app_messages"] for key, row in expected.items()
    }
    assert {key for key, share in exact_shares.items() if share > 0.02} <= actual.keys()
    for key, row in actual.items():
        assert exact_shares[key] >= 0.01
        assert row["messages"] / row["app_messages"] == pytest.approx(
            exact_shares[key], abs=0.01
        )


def test_sketches_stay_accurate_at_high_cardinality(crowd):
    assert [
        row.devices for row in estimates.devices_per_antenna(crowd).collect()
    ] == pytest.approx([20_000] * 8, 0.15)

    errors_df = crowd.selectExpr(
        "id", "timestamp_seconds(0) AS timestamp", "'status' AS metric", "-1 AS value"
    )
    antennas_df = crowd.selectExpr("id", "'m' AS model", "'1' AS version")
    assert approx_count_failing_antennas(
        errors_df, antennas_df
    ).first().antennas_num == pytest.approx(160_000, 0.15)

    bucket = F.col("id").cast("int") % 1000
    skewed_df = crowd.withColumn(
        "id",
        F.when(bucket < 21, "heavy").when(bucket < 30, "light").otherwise(F.col("id")),
    )
    [heavy_hitter] = estimates.heavy_devices(skewed_df).collect()
    assert (heavy_hitter.id, heavy_hitter.messages) == (
        "heavy",
        pytest.approx(3360, abs=1600),
    )


def test_incremental_audience_updates_handle_overlapping_batches(crowd, store):
    update_audiences(crowd.where("int(id) < 100000"), store)
    update_audiences(crowd.where("int(id) >= 60000"), store)
    reach_rows = (
        estimates.weekly_reach(store.read(APP_AUDIENCES)).orderBy("usage_day").collect()
    )
    assert [row.devices_1d for row in reach_rows] == pytest.approx([20_000] * 8, 0.15)
    assert [row.devices_7d for row in reach_rows] == pytest.approx(
        [20_000 * min(day, 7) for day in range(1, 9)], 0.06
    )
    assert store.read(APP_AUDIENCES).agg(F.max(F.length("devices"))).first()[0] < 5_000
