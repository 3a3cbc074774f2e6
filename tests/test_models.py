"""Tests for the ML models: holdout accuracy, temporal data leakage and edge cases."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.functions.time import DAY, HOUR
from cellmeter.models.anomalies import score_hours
from cellmeter.models.antenna_failure import predict_failures
from cellmeter.models.quota_breach import predict_breaches
from cellmeter.models.segments import segment_devices
from cellmeter.models.tracking_areas import plan_areas
from cellmeter.models.traffic_forecast import forecast_traffic
from cellmeter.queries import models, load_sql, with_input_definitions
from cellmeter.sources.dataset import Dataset
from tests.support import (
    FEB_15,
    FEB_16,
    assert_rows,
    assert_same_rows,
    utc_datetime,
    run_sql,
    create_usage_df,
    make_usage_row,
)

BREACHES_SQL = """
SELECT email, quota, date, total_bytes > quota AS breached
FROM account_hours WHERE date::DATE = '2021-02-15' AND breached IS NOT NULL
"""
FAILURES_SQL = """
WITH hours AS (
    SELECT id, date_trunc('hour', reported_at) AS date, count(*) FILTER (value = -1) > 0 AS in_error
    FROM reports WHERE metric = 'status' AND id IS NOT NULL GROUP BY ALL
)
SELECT id, date, EXISTS (
    SELECT 1 FROM hours later
    WHERE later.id = own.id AND later.in_error AND later.date > own.date AND later.date <= own.date + INTERVAL 6 HOUR
) AS failed
FROM hours own WHERE NOT in_error AND date >= '2021-02-16' AND date < '2021-02-16 18:00:00'
"""
LOADS_SQL = """
SELECT antenna_id, date, greatest(coalesce(sum(bytes), 0), 0)::BIGINT AS actual_bytes
FROM (
    SELECT antenna_id, unnest(range(TIMESTAMP '2021-02-08', TIMESTAMP '2021-02-16', INTERVAL 1 HOUR)) AS date
    FROM timed_usage WHERE antenna_id IS NOT NULL AND used_at >= '2021-02-08' AND used_at < '2021-02-15'
    GROUP BY antenna_id
)
LEFT JOIN (SELECT *, date_trunc('hour', used_at) AS date FROM timed_usage) USING (antenna_id, date)
WHERE date >= '{since}'
GROUP BY ALL
"""
APP_COUNTS_SQL = """
SELECT id, app, count(*) AS messages FROM stored_usage SEMI JOIN user_metadata USING (id)
WHERE app IS NOT NULL GROUP BY ALL
"""
DEVICE_HOURS_SQL = """
SELECT id, date_trunc('hour', used_at) AS date, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM timed_usage SEMI JOIN user_metadata USING (id) GROUP BY ALL
"""
ANTENNA_MESSAGES_SQL = "SELECT antenna_id, count(*) AS messages FROM stored_usage WHERE antenna_id IS NOT NULL GROUP BY ALL"


def run_reference_sql(data_dir, statement):
    return run_sql(data_dir, with_input_definitions(statement))


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(predictions_df, label_col):
    pdf = to_pandas(predictions_df)
    num_positives = pdf[label_col].sum()
    rank_sum = pdf.probability.rank()[pdf[label_col]].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(pdf) - num_positives)
    )


def compute_app_profiles(data_dir):
    counts = (
        run_reference_sql(data_dir, APP_COUNTS_SQL)
        .to_pandas()
        .pivot(index="id", columns="app", values="messages")
        .fillna(0)
    )
    return counts.div(counts.sum(axis=1), axis=0), counts.sum(axis=1)


@pytest.mark.parametrize(
    ("query", "outcomes"),
    [
        (models.quota_breach_prediction, BREACHES_SQL),
        (models.antenna_failure_prediction, FAILURES_SQL),
    ],
    ids=["breaches", "failures"],
)
@pytest.mark.side_by_side
def test_every_labeled_row_has_valid_probability(spark, data_dir, query, outcomes):
    result_df = query(spark, data_dir)
    assert_same_rows(
        result_df.drop("probability"), run_reference_sql(data_dir, outcomes)
    )
    assert to_pandas(result_df).probability.between(0, 1).all()


def test_breach_prediction_meets_auc_threshold_without_data_leakage(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    noon = FEB_15 + 12 * HOUR
    perturbed_bytes = F.when(
        F.col("timestamp") >= noon, F.col("bytes") * 1000
    ).otherwise(F.col("bytes"))
    baseline_df, perturbed_df = (
        predict_breaches(usage_df, dataset.users, utc_datetime(FEB_15))
        for usage_df in (
            dataset.usage,
            dataset.usage.withColumn("bytes", perturbed_bytes),
        )
    )
    assert compute_roc_auc(baseline_df, "breached") >= 0.8
    until_noon = F.col("date") <= F.lit(utc_datetime(noon))
    assert_same_rows(
        perturbed_df.where(until_noon).drop("breached"),
        baseline_df.where(until_noon).drop("breached").toArrow(),
    )


def test_failure_prediction_meets_auc_threshold_without_data_leakage(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    noon = F.lit(utc_datetime(FEB_16 + 12 * HOUR))
    baseline_df, truncated_df = (
        predict_failures(reports_df, dataset.antennas, utc_datetime(FEB_16))
        for reports_df in (
            dataset.reports,
            dataset.reports.where(F.col("timestamp") < noon),
        )
    )
    assert compute_roc_auc(baseline_df, "failed") >= 0.65
    assert_same_rows(
        truncated_df.drop("failed"),
        baseline_df.where(F.col("date") < noon).drop("failed").toArrow(),
    )


@pytest.mark.side_by_side
def test_forecast_covers_every_hour_for_antennas_active_in_prior_week(spark, data_dir):
    result_df = models.antenna_traffic_forecast(spark, data_dir)
    assert_same_rows(
        result_df.drop("forecast_bytes"),
        run_reference_sql(data_dir, LOADS_SQL.format(since="2021-02-15")),
    )
    assert to_pandas(result_df).forecast_bytes.between(0, 2.0**64).all()


def test_forecast_beats_previous_day_and_weekly_mean_baselines_on_holdout(
    spark, sample_dir
):
    train_df = Dataset(spark, sample_dir).usage.where(F.col("timestamp") < FEB_15)
    forecast = to_pandas(forecast_traffic(train_df, utc_datetime(FEB_15)))
    loads = run_reference_sql(
        sample_dir, LOADS_SQL.format(since="2021-02-08")
    ).to_pandas()
    predicted = np.log1p(
        forecast.pivot(
            index="antenna_id", columns="date", values="forecast_bytes"
        ).to_numpy()
    )
    log_loads = np.log1p(
        loads.pivot(
            index="antenna_id", columns="date", values="actual_bytes"
        ).to_numpy()
    )
    history = log_loads[:, :-24]
    actual = log_loads[:, -24:]

    def rmse(prediction):
        return np.sqrt(np.mean((prediction - actual) ** 2))

    assert rmse(predicted) < min(
        rmse(history[:, -24:]), rmse(history.mean(axis=1, keepdims=True))
    )


@pytest.mark.side_by_side
def test_segment_distances_are_exact_over_all_apps(spark, data_dir):
    profiles, message_counts = compute_app_profiles(data_dir)
    assignments = (
        to_pandas(models.device_usage_segments(spark, data_dir))
        .set_index("id")
        .sort_index()
    )
    assert list(assignments.messages.items()) == list(message_counts.items())
    assert assignments.segment.between(0, 4).all()
    if len(assignments):
        distances = (
            (profiles - profiles.groupby(assignments.segment).transform("mean")) ** 2
        ).sum(axis=1)
        assert assignments.distance.to_numpy() == pytest.approx(
            distances.to_numpy(), abs=1e-9
        )


def test_segments_converge_and_explain_profile_variance(spark, sample_dir):
    profiles, _ = compute_app_profiles(sample_dir)
    assignments = (
        to_pandas(models.device_usage_segments(spark, sample_dir))
        .set_index("id")
        .sort_index()
    )
    centroids = profiles.groupby(assignments.segment).mean()
    nearest_centroid = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == assignments.segment).mean() >= 0.95
    assert (
        assignments.distance.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_segments_separate_groups_that_differ_only_in_rare_apps(spark):
    rng = random.Random(0)
    events = [
        (str(device), f"app{device % 5 * 60 + rng.randrange(60)}")
        for device in range(400)
        for _ in range(30)
    ]
    usage_df = create_usage_df(
        spark, *(make_usage_row(0, device, app=app) for device, app in events)
    )
    assignments = (
        to_pandas(segment_devices(usage_df, usage_df.select("id")))
        .set_index("id")
        .sort_index()
    )
    profiles = (
        to_pandas(usage_df).groupby(["id", "app"]).size().unstack(fill_value=0) / 30
    )
    centroids = profiles.groupby(assignments.segment).mean()
    nearest_centroid = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        centroids.shape == (5, 300)
        and (nearest_centroid == assignments.segment).mean() >= 0.95
    )


def test_each_profile_gets_own_segment_when_fewer_profiles_than_segments(spark, users):
    assignments = to_pandas(
        segment_devices(
            create_usage_df(
                spark, make_usage_row(0, "a"), make_usage_row(0, "b", app="mail")
            ),
            users,
        )
    )
    assert assignments.segment.nunique() == 2 and list(assignments.distance) == [0, 0]


@pytest.mark.side_by_side
def test_anomaly_scores_cover_every_active_hour_of_known_devices(spark, data_dir):
    result_df = models.usage_anomaly_scores(spark, data_dir)
    assert_same_rows(
        result_df.select("id", "date", "total_bytes"),
        run_reference_sql(data_dir, DEVICE_HOURS_SQL),
    )
    assert to_pandas(result_df).score.between(0, 1e6).all()


def test_detects_volume_app_and_antenna_anomalies(spark, users):
    rng = random.Random(0)
    baselines = {
        "a": {"app": "chat", "antenna": "n1"},
        "b": {"app": "mail", "antenna": "n2"},
    }
    hours = [FEB_15 + index * HOUR for index in range(203)]
    normal_rows = [
        make_usage_row(hour, device, rng.randint(5, 9), **baselines[device])
        for hour in hours[3:]
        for device in baselines
    ]
    anomalous_rows = [
        make_usage_row(hours[0], "b", 100, **baselines["b"]),
        make_usage_row(hours[1], "a", 7, app="mail", antenna="n1"),
        make_usage_row(hours[2], "a", 7, app="chat", antenna="n2"),
        make_usage_row(hours[0], "a", 100, **baselines["a"]),
    ]
    scores_df = score_hours(
        create_usage_df(spark, *normal_rows, *anomalous_rows), users
    ).where("score >= 5")
    assert_rows(
        scores_df.selectExpr(
            "id",
            "date",
            "volume_score > 5",
            "app_score > 5",
            "antenna_score > 5",
            "suspect",
        ),
        ("b", utc_datetime(hours[0]), True, False, False, True),
        ("a", utc_datetime(hours[1]), False, True, False, True),
        ("a", utc_datetime(hours[2]), False, False, True, True),
        ("a", utc_datetime(hours[0]), True, False, False, False),
    )


@pytest.mark.side_by_side
def test_tracking_areas_cover_every_antenna_with_exact_handover_totals(spark, data_dir):
    result_df = models.antenna_tracking_areas(spark, data_dir)
    assert_same_rows(
        result_df.select("antenna_id", "messages"),
        run_reference_sql(data_dir, ANTENNA_MESSAGES_SQL),
    )
    assignments = to_pandas(result_df).set_index("antenna_id")
    edges = run_sql(data_dir, load_sql("antenna_handovers")).to_pandas()
    is_cross_area = edges.from_antenna.map(assignments.area) != edges.to_antenna.map(
        assignments.area
    )
    assert (
        assignments.border_handovers.sum() == 2 * edges.handovers[is_cross_area].sum()
    )
    assert (
        assignments.inner_handovers.sum() == 2 * edges.handovers[~is_cross_area].sum()
    )


def test_tracking_areas_recover_cliques_connected_by_single_edges(spark):
    antenna_ids = [f"n{number:02}" for number in random.Random(0).sample(range(24), 24)]
    cliques = list(itertools.batched(antenna_ids, 6))
    intra_clique_edges = [
        edge for clique in cliques for edge in itertools.permutations(clique, 2)
    ]
    inter_clique_edges = [
        (clique[0], next_clique[1])
        for clique, next_clique in itertools.pairwise([*cliques, cliques[0]])
    ]
    usage_rows = [
        make_usage_row(FEB_15 + index * DAY + offset, antenna=antenna)
        for index, edge in enumerate(intra_clique_edges + inter_clique_edges)
        for offset, antenna in enumerate(edge)
    ]
    assignments = to_pandas(
        plan_areas(create_usage_df(spark, *usage_rows), antennas_per_area=6)
    )
    assert {
        frozenset(area) for _, area in assignments.groupby("area").antenna_id
    } == set(map(frozenset, cliques))
