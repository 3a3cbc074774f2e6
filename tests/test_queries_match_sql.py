"""Tests that every exact query returns the same rows as its reference SQL."""

import pytest

from cellmeter.queries import load_sql, list_sql_queries
from cellmeter.queries.catalog import get_all_queries
from tests.support import assert_same_rows, run_sql

# One query per code path where the size of the user table determines the join strategy.
SIZE_DEPENDENT_QUERIES = [
    "batch_layer_job",
    "enrich_usage",
    "join_reconciliation_1h",
    "late_usage_restatement",
    "quota_check_as_of",
    "speed_layer_job",
    "stream_hourly_quota_alerts",
    "top_apps_per_antenna",
    "user_quota_1h",
]


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.side_by_side
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        get_all_queries()[name](spark, data_dir), run_sql(data_dir, load_sql(name))
    )
