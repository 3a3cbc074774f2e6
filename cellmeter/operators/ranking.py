"""Rankings and running totals that avoid a single-partition sort."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the row number limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def with_running_total(
    df: DataFrame, order_col: str, value_col: str, workspace: Workspace
) -> DataFrame:
    """Add ``running_total``: the cumulative sum of ``value_col`` ordered by ``order_col``, which must be unique.

    Rows are range-partitioned and summed in parallel, then each partition is offset by the total of those before it.
    """
    partitioned_df = workspace.save(
        df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = itertools.accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.get(F.lit(list(offsets)), "_range") + F.sum(value_col).over(
        partition_window
    )
    return partitioned_df.withColumn("running_total", running_total).drop("_range")
