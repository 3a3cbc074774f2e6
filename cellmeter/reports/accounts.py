"""User version history, account linking by shared e-mail, and fraud cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.sums import sum_or_zero
from cellmeter.operators.graph import connected_components
from cellmeter.operators.joins import lookup
from cellmeter.operators.timeline import collapse_runs
from cellmeter.operators.users import USER_DETAILS, latest_requests
from cellmeter.reports.mobility import clone_suspects
from cellmeter.reports.quota import breaches


def version_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each id's name, e-mail and quota. The current version has a null ``valid_to``.

    No-op requests do not create a version. Among requests with the same id and ``valid_from``, the last sent is used.
    """
    versions = collapse_runs(
        latest_requests(feed, ["id", "valid_from"]), "id", "valid_from", USER_DETAILS
    )
    return versions.select(
        "id",
        F.col("started_at").alias("valid_from"),
        F.col("ended_at").alias("valid_to"),
        *USER_DETAILS
    )


def linked_ids(users: DataFrame, feed: DataFrame) -> DataFrame:
    """Link ids by shared e-mail and return each with the minimum id and size of its connected component.

    Each id gets an edge only to the minimum id of each of its e-mails. This gives the same components as linking
    all pairs, with at most one edge per row even when a large corporate fleet shares an e-mail.
    """
    id_emails = (
        users.select("id", "email")
        .union(feed.select("id", "email"))
        .where(F.col("id").isNotNull())
    )
    valid_pairs = id_emails.where(F.col("email") != "").distinct()
    shared_emails = (
        valid_pairs.groupBy("email")
        .agg(F.min("id").alias("target"), F.count("*").alias("ids"))
        .where(F.col("ids") > 1)
    )
    edges = lookup(valid_pairs, shared_emails, ["email"]).where(
        F.col("id") != F.col("target")
    )
    components = connected_components(
        edges.withColumnRenamed("id", "source")
    ).withColumnRenamed("node", "id")
    return (
        id_emails.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumns(
            {
                "account_id": F.coalesce("component", "id"),
                "account_size": F.coalesce("size", F.lit(1)),
            }
        )
        .select("id", "account_id", "account_size")
    )


def build_fraud_cases(usage: DataFrame, users: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per group of linked ids with a quota breach or cloned device, so each is investigated once.

    Breaches with a null or empty e-mail are excluded because they combine unrelated users. A cloned device with no
    user record is treated as its own account.
    """
    users_with_email = users.where(F.col("email") != "")
    over_quota = (
        breaches(usage, users_with_email)
        .groupBy("email")
        .agg(
            F.count("*").alias("breaches"),
            F.sum(F.col("total_bytes") - F.col("quota")).alias("excess_bytes"),
            F.max("date").alias("last_hour"),
        )
        .join(users_with_email.groupBy("email").agg(F.min("id").alias("id")), "email")
    )
    fraud_signals = over_quota.unionByName(
        clone_suspects(usage), allowMissingColumns=True
    )
    return (
        lookup(fraud_signals, linked_ids(users, feed), ["id"], "left")
        .withColumn("account_id", F.coalesce("account_id", "id"))
        .fillna({"account_size": 1})
        .groupBy("account_id", "account_size")
        .agg(
            sum_or_zero("breaches").alias("breaches"),
            sum_or_zero("excess_bytes").alias("excess_bytes"),
            F.count("suspect_minutes").alias("cloned_devices"),
            F.greatest(F.max("last_hour"), F.max("last_minute")).alias(
                "last_signal_at"
            ),
        )
    )
