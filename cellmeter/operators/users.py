"""Operators for joining usage to the user table and upserting provisioning requests.

The table has no primary key. A usage row joins to every user row with the same id, so duplicate user rows
multiply the usage, and usage with an unknown or null id is excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.joins import fits_broadcast, lookup, probe, salted_join
from cellmeter.schemas import USER

USER_DETAILS = ("name", "email", "quota")


def enrich(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join usage to users on id, returning the usage columns followed by name, email and quota."""
    users = users.select(*USER.names)
    if fits_broadcast(users):
        joined = usage.join(F.broadcast(users), "id")
    else:
        joined = salted_join(usage, users, "id", probe(usage))
    return joined.select(*usage.columns, *USER_DETAILS)


def count_user_duplicates(
    users: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Count user rows by non-null id and ``detail_cols``, returning the count as ``copies``.

    Multiplying by ``copies`` gives the same totals as joining every user row, without the join fan-out.
    """
    return (
        users.where(F.col("id").isNotNull())
        .groupBy("id", *detail_cols)
        .agg(F.count("*").alias("copies"))
    )


def join_users(
    usage: DataFrame,
    users: DataFrame,
    detail_cols: Sequence[str] = (),
    *,
    how: str = "inner",
) -> DataFrame:
    """Join a batch of usage to the output of ``count_user_duplicates`` on id."""
    user_counts = count_user_duplicates(users, detail_cols)
    if fits_broadcast(users.select("id", *detail_cols)):
        return usage.join(F.broadcast(user_counts), "id", how)
    return lookup(usage, user_counts, ["id"], how)


def latest_requests(feed: DataFrame, group_cols: Sequence[str] = ("id",)) -> DataFrame:
    """Return the user details from each group's latest request by ``valid_from``, then highest ``request_id``."""
    request = F.struct("valid_from", "request_id", *USER_DETAILS)
    return (
        feed.where(F.col("id").isNotNull())
        .groupBy(*group_cols)
        .agg(F.max(request).alias("latest"))
        .select(*group_cols, *(f"latest.{name}" for name in USER_DETAILS))
    )


def upsert_users(users: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the user table with the feed upserted, recording each row's change type in ``change``.

    Each id in the feed ends up with one row, marked 'updated' or 'inserted'. Other rows are unchanged, marked 'kept'.
    """
    updates = latest_requests(feed)
    unchanged = lookup(
        users.select(*USER.names), updates.select("id"), ["id"], "left_anti"
    )
    change = F.when(F.col("copies").isNull(), "inserted").otherwise("updated")
    upserted = updates.join(count_user_duplicates(users), "id", "left").select(
        *USER.names, change.alias("change")
    )
    return unchanged.withColumn("change", F.lit("kept")).unionByName(upserted)
