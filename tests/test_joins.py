"""Tests for join correctness, broadcast size checks and hot-key skew handling."""

import pytest
from pyspark.sql import functions as F

from cellmeter.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    SALT_BUCKETS_PER_TASK,
    fits_broadcast,
    find_hot_keys,
    lookup,
    salted_join,
    null_safe_anti_join,
)
from cellmeter.operators.users import enrich
from cellmeter.schemas import BIGINT, INT, TEXT, columns
from cellmeter.session import settings
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    to_multiset,
    get_executed_plan,
    create_df,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 1,000 distinct ids, where id 0 accounts for a third of the rows."""
    row_index = F.col("number")
    device_id = F.when(row_index % 3 == 0, 0).otherwise(row_index % 1000).cast("string")
    return (
        spark.range(NUM_ROWS, numPartitions=8)
        .toDF("number")
        .withColumn("id", device_id)
    )


@pytest.fixture
def many_users(spark):
    return spark.range(1000).selectExpr(
        "string(id) AS id", "'n' AS name", "'e' AS email", "id AS quota"
    )


def test_string_length_counts_towards_broadcast_limit(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(create_df(spark, columns(id=TEXT), [("short",), (None,)]))
        assert not fits_broadcast(create_df(spark, columns(id=TEXT), [("long" * 250,)]))
        assert not fits_broadcast(spark.range(100))


def test_enrich_without_broadcast_spreads_hot_key_across_partitions(
    spark, skewed, many_users
):
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        partition_sizes = dict(
            enrich(skewed, many_users).groupBy(F.spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 5


def test_only_hot_keys_get_salt_buckets_proportional_to_frequency(spark, skewed):
    total_buckets = SALT_BUCKETS_PER_TASK * spark.sparkContext.defaultParallelism
    assert find_hot_keys(skewed, "id") == {
        "0": pytest.approx(total_buckets / 3, abs=1.5)
    }


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "probed",
    [[], ["a", "a", 'q"\n', "absent", None]],
    ids=["nothing probed", "odd keys"],
)
def test_salted_join_matches_unsalted_join(spark, probed, how):
    left_df = create_df(
        spark,
        columns(id=TEXT, size=INT),
        [("a", 1), ("a", 1), ("a", None), ("b", 2), ('q"\n', 3), (None, 4)],
    )
    right_df = create_df(
        spark,
        columns(id=TEXT, quota=INT),
        [("a", 7), ("a", 7), ("a", 8), ("b", None), (None, 9)],
    )
    sample_df = create_df(spark, columns(id=TEXT), [(key,) for key in probed])
    assert to_multiset(
        salted_join(left_df, right_df, "id", sample_df, how)
    ) == to_multiset(left_df.join(right_df, "id", how))


def test_aqe_skew_join_applies_to_aggregated_lookup_table(spark, skewed, many_users):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, {**NO_BROADCASTS, **skew_join_conf}):
        totals_df = (
            lookup(skewed, many_users.groupBy("id").count(), ["id"])
            .groupBy("id")
            .sum("number", "count")
        )
        assert "skew=true" in get_executed_plan(totals_df)


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = create_df(
        spark,
        columns(email=TEXT, quota=INT),
        [(None, 1), ("", 1), ("a", None), ("a", 1)],
    )
    right_df = create_df(spark, columns(email=TEXT, quota=INT), [(None, 1), ("a", 1)])
    assert_rows(lookup(left_df, right_df, ["email", "quota"]), ("a", 1))
    assert_rows(
        null_safe_anti_join(left_df, right_df, ["email", "quota"]), ("", 1), ("a", None)
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    # Join key types must match because equal values of different types hash differently.
    with pytest.raises(TypeError, match="same type"):
        lookup(
            create_df(spark, columns(key=INT), []),
            create_df(spark, columns(key=BIGINT), []),
            ["key"],
        )
