"""Tests for the physical plan properties that the library relies on to scale to large inputs."""

import re

import pytest

from cellmeter.queries import batch, reports
from cellmeter.queries.catalog import get_all_queries
from cellmeter.session import settings
from tests.support import NO_BROADCASTS, get_executed_plan

REPORT_QUERIES = sorted(
    name
    for name, query in get_all_queries().items()
    if query.__module__ == reports.__name__
)


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", REPORT_QUERIES)
@pytest.mark.side_by_side
def test_report_requires_no_broadcast_cartesian_product_python_udf_or_global_window(
    spark, awkward_dir, name
):
    with settings(spark, NO_BROADCASTS):
        plan = get_executed_plan(get_all_queries()[name](spark, awkward_dir))
    assert not re.search(r"Broadcast|CartesianProduct|Python|Pandas", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* NULLS (FIRST|LAST))", plan
    )


def test_broadcast_join_shuffles_only_partial_aggregates(spark, sample_dir):
    plan = get_executed_plan(batch.app_bytes_1h(spark, sample_dir))
    plan_above_scan = plan.partition("stored_usage.parquet")[0]
    assert re.findall(r"Exchange|partial_sum|BroadcastHashJoin", plan_above_scan) == [
        "Exchange",
        "partial_sum",
        "BroadcastHashJoin",
    ]
    assert get_scanned_columns(plan) == [["timestamp", "id", "bytes", "app"], ["id"]]


def test_usage_is_aggregated_before_first_shuffle_without_broadcast(spark, sample_dir):
    with settings(spark, NO_BROADCASTS):
        plan = get_executed_plan(batch.user_quota_1h(spark, sample_dir))
    operators = re.findall(
        r"Exchange|partial_sum|SortMergeJoin", plan.partition("stored_usage.parquet")[0]
    )
    assert "SortMergeJoin" in operators and operators[-2:] == [
        "Exchange",
        "partial_sum",
    ]


def test_usage_is_scanned_once_without_broadcast(spark, sample_dir):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    with settings(spark, NO_BROADCASTS):
        quota_df = batch.user_quota_1h(spark, sample_dir)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
        assert get_executed_plan(quota_df).count("stored_usage.parquet") == 1


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(hour,20)" in get_executed_plan(
        batch.read_hour_with_offset(spark, sample_dir)
    )
    assert "EqualTo(value,-1)" in get_executed_plan(
        batch.error_antennas_1h(spark, sample_dir)
    )


def test_payload_is_parsed_once_despite_filters(spark, sample_dir):
    assert (
        get_executed_plan(reports.message_lateness_profile(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(reports.top_emails_per_day(spark, sample_dir)),
    )
