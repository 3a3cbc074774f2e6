"""Join helpers for large or skewed inputs."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from cellmeter.functions.sums import sum_or_zero
from cellmeter.schemas import INT, TEXT
from cellmeter.session import parallelism

BROADCAST_LIMIT_SETTING = "spark.cellmeter.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Estimated size of a row in a hash table, excluding its string data.
ROW_OVERHEAD_BYTES = 64

# Use several salt buckets per task so that uneven bucket placement has little effect on load balance.
SALT_BUCKETS_PER_TASK = 8
SAMPLE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    The size is estimated from the data, since file sizes are misleading and database sources report none.
    Always returns false if automatic broadcast joins are disabled in the session.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    estimated_bytes = df.agg(
        sum_or_zero(sum(string_sizes, F.lit(ROW_OVERHEAD_BYTES)))
    ).first()[0]
    return estimated_bytes <= int(
        conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def probe(df: DataFrame) -> DataFrame:
    """Sample a batch DataFrame for skew detection. The sample only affects partitioning, never results."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def find_hot_keys(sample_df: DataFrame, key: str) -> dict[str, int]:
    """Return the number of salt buckets for each string key that needs more than one.

    There cannot be more hot keys than salt buckets, so the result scales with cluster size, not data volume.
    """
    key_counts = sample_df.dropna(subset=key).groupBy(key).count()
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    bucket_counts = key_counts.select(
        key, F.ceil(row_fraction * _pieces(sample_df)).alias("pieces")
    )
    return dict(bucket_counts.where(F.col("pieces") > 1).collect())


def with_salt(df: DataFrame, key: str, hot_keys: Mapping[str, int]) -> DataFrame:
    """Add a ``salt`` column that spreads rows with hot or null keys across buckets.

    The salt is a deterministic hash of the row, so a retried task sends every row to the same partition.
    """
    num_buckets = F.when(F.col(key).isNull(), _pieces(df)).otherwise(
        _salt_bucket_count(key, hot_keys)
    )
    return df.withColumn("salt", F.pmod(F.hash(*df.columns), num_buckets))


def replicate_per_salt(
    lookup_df: DataFrame, key: str, hot_keys: Mapping[str, int]
) -> DataFrame:
    """Replicate each row for every ``salt`` that ``with_salt`` can assign to its key, dropping null keys."""
    return lookup_df.dropna(subset=key).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), _salt_bucket_count(key, hot_keys) - 1))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    sample_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys found in the batch DataFrame ``sample_df``."""
    hot_keys = find_hot_keys(sample_df, key)
    return (
        with_salt(df, key, hot_keys)
        .join(replicate_per_salt(lookup_df, key, hot_keys), [key, "salt"], how)
        .drop("salt")
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if both sides come directly from a shuffle and nothing downstream reuses the join's
    partitioning. That does not hold when the lookup table was just aggregated by the join key. Adding a hash of the
    key to the join condition gives the join its own partitioning without changing the result, so skew handling
    always applies.

    With ``match_nulls``, keys are compared using null-safe equality, as in ``groupBy``.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched_keys}"
        )
    key_aliases = {name: f"_their_{name}" for name in on}
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    key_conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if match_nulls
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [hash_condition, *key_conditions],
        how,
    ).drop(*key_aliases.values())


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, using null-safe equality."""
    return lookup(left_df, right_df.select(*keys), keys, "left_anti", match_nulls=True)


def _pieces(df: DataFrame) -> int:
    return SALT_BUCKETS_PER_TASK * parallelism(df.sparkSession)


def _salt_bucket_count(key: str, hot_keys: Mapping[str, int]) -> Column:
    """Return the key's salt bucket count. Map lookups are linear, so a set check skips them for non-hot keys."""
    bucket_counts = F.from_json(F.lit(json.dumps(hot_keys)), MapType(TEXT, INT))
    return F.when(F.col(key).isin(list(hot_keys)), bucket_counts[F.col(key)]).otherwise(
        1
    )
