"""Count duplicate usage messages.

Nearly all messages are unique, so a hash aggregation would hold every row in a hash table both before and after
the shuffle while barely reducing the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_duplicate_counts(messages: DataFrame) -> DataFrame:
    """Add a partial ``copies`` count to the messages, to be summed by ``merge_duplicate_counts``.

    Messages with a null timestamp are pre-aggregated. All malformed payloads decode to the same row and would
    otherwise be shuffled to a single task.
    """
    is_timestamp_null = F.col("timestamp").isNull()
    preaggregated = (
        messages.where(is_timestamp_null)
        .groupBy(*messages.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        messages.where(~is_timestamp_null)
        .withColumn("copies", F.lit(1).cast("bigint"))
        .union(preaggregated)
    )


def merge_duplicate_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` and sum ``copies`` using a sort-based window. Null keys compare as equal."""
    key_window = Window.partitionBy(*keys).orderBy(*keys)
    total_copies = F.sum("copies").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = df.select(
        *keys,
        total_copies.alias("copies"),
        F.row_number().over(key_window).alias("_copy")
    )
    return numbered.where(F.col("_copy") == 1).drop("_copy")
