"""Predict which active accounts will exceed their quota in a given hour."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.labels import is_over_quota
from cellmeter.functions.time import DAY, HOUR, Instant, epoch_seconds, hour_of_day
from cellmeter.models.fitting import feature_array, smoothed_mean, with_probability
from cellmeter.operators.totals import windowed_bytes
from cellmeter.reports.quota import ACCOUNT, with_bytes, with_quota


def predict_breaches(usage: DataFrame, users: DataFrame, day: Instant) -> DataFrame:
    """Return the ``breached`` label and predicted ``probability`` for each account's active hours on a UTC day.

    The model is trained on the preceding days. Usage features are computed from the account's earlier hours only.
    """
    day_start = epoch_seconds(day, DAY)
    usage_to_date = with_bytes(usage).where(F.col("timestamp") < day_start + DAY)
    hourly_usage = windowed_bytes(
        usage_to_date, with_quota(users), ACCOUNT, HOUR
    ).withColumns(
        {
            "second": F.unix_seconds("date"),
            "hour": hour_of_day(F.unix_seconds("date")),
            "breached": is_over_quota(),
            "fill": _signed_log1p("total_bytes") - _signed_log1p("quota"),
        }
    )
    examples = Workspace.fresh(usage.sparkSession, "breach-examples").save(
        hourly_usage.repartition(*ACCOUNT).select(
            *ACCOUNT, "date", "second", "breached", _build_features()
        )
    )
    is_history = F.col("second") < day_start
    scored = with_probability(
        examples.where(is_history), examples.where(~is_history), "breached"
    )
    return scored.select(*ACCOUNT, "date", "breached", "probability")


def _signed_log1p(col_name: str) -> Column:
    value = F.col(col_name).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def _build_features() -> Column:
    """Build features from the quota, hour of day and past quota usage (overall, same hour of day, previous hour)."""
    account_window = Window.partitionBy(*ACCOUNT).orderBy("second")
    history_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    same_hour_window = (
        Window.partitionBy(*ACCOUNT, "hour")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    breached = F.col("breached").cast("double")

    history_count = F.count("*").over(history_window)
    breach_rate = smoothed_mean(
        F.sum(breached).over(history_window), history_count, 0.1, 2
    )
    mean_log_usage_ratio = smoothed_mean(
        F.sum("fill").over(history_window), history_count, -2.0, 1
    )
    same_hour_log_usage_ratio = smoothed_mean(
        F.sum("fill").over(same_hour_window),
        F.count("*").over(same_hour_window),
        mean_log_usage_ratio,
        2,
    )
    hour_angle = F.col("hour") * (2 * math.pi / 24)
    return feature_array(
        [
            F.log(breach_rate / (1 - breach_rate)),
            mean_log_usage_ratio,
            same_hour_log_usage_ratio - mean_log_usage_ratio,
            F.max(breached).over(account_window.rangeBetween(-HOUR, -HOUR)),
            _signed_log1p("quota"),
            F.col("quota") <= 0,
            F.sin(hour_angle),
            F.cos(hour_angle),
        ]
    )
