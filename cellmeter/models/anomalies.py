"""Hourly anomaly scoring per device, to detect fraud that stays below the quota."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.sums import sum_if
from cellmeter.functions.time import HOUR
from cellmeter.models.fitting import smoothed_mean
from cellmeter.operators.totals import align_to_windows

CATEGORICAL_SIGNALS = ("app", "antenna")
SIGNALS = ("volume", *CATEGORICAL_SIGNALS)
# Weight of the global prior, expressed in hours of a device's own history.
PRIOR_HOURS = 4


def score_hours(
    usage: DataFrame, users: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return an anomaly ``score`` for each known device and active hour. Typical hours score near 0.

    Each hour has three signals: traffic volume, and the surprisal of its apps and of its antennas given their
    frequency in the device's other hours. Each ``<signal>_score`` is a one-sided z-score against the device's
    other hours, and ``score`` is their root sum of squares. An hour is flagged as ``suspect`` if its score
    reaches ``threshold`` while the device's own usage stays within its smallest quota.
    """
    signals_df = Workspace.fresh(usage.sparkSession, "anomaly-signals").save(
        _compute_signals(usage, users)
    )
    global_stats = signals_df.agg(
        *(F.struct(F.avg(name), F.var_pop(name)).alias(name) for name in SIGNALS)
    ).first()
    z_scores = {
        f"{name}_score": _z_score(name, *global_stats[name]) for name in SIGNALS
    }
    over_quota = (F.col("total_bytes") > F.col("quota")).eqNullSafe(True)
    return (
        signals_df.withColumns(z_scores)
        .withColumns(
            {
                "score": F.sqrt(sum(F.col(name) ** 2 for name in z_scores)),
                "over_quota": over_quota,
            }
        )
        .select(
            "id",
            F.timestamp_seconds("timestamp").alias("date"),
            "total_bytes",
            *z_scores,
            "score",
            "over_quota",
            ((F.col("score") >= threshold) & ~F.col("over_quota")).alias("suspect"),
        )
    )


def _compute_signals(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Compute log bytes and each categorical signal's surprisal (sum of -ln p over its values) per device and hour.

    p is the value's smoothed frequency in the device's other hours: (hours with the value - 0.5) / active hours.
    """
    has_value = {
        name: (F.col("habit") == name) & F.col("value").isNotNull()
        for name in CATEGORICAL_SIGNALS
    }
    quotas = users.groupBy("id").agg(F.min("quota").alias("quota"))

    def compute_surprisal(signal: str) -> Column:
        active_hours = F.count("*").over(Window.partitionBy("id"))
        return F.col(f"{signal}_values") * F.log(active_hours) - F.col(
            f"{signal}_familiarity"
        )

    return (
        align_to_windows(usage, HOUR)
        .withColumnRenamed("antenna_id", "antenna")
        .unpivot(["id", "timestamp", "bytes"], CATEGORICAL_SIGNALS, "habit", "value")
        .groupBy("id", "habit", "value", "timestamp")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn(
            "familiarity",
            F.log(F.count("*").over(Window.partitionBy("id", "habit", "value")) - 0.5),
        )
        .groupBy("id", "timestamp")
        .agg(
            sum_if(F.col("habit") == "app", "bytes").alias("total_bytes"),
            *(
                F.count_if(has_value[name]).alias(f"{name}_values")
                for name in CATEGORICAL_SIGNALS
            ),
            *(
                sum_if(has_value[name], "familiarity").alias(f"{name}_familiarity")
                for name in CATEGORICAL_SIGNALS
            ),
        )
        .join(quotas, "id")
        .select(
            "id",
            "timestamp",
            "total_bytes",
            "quota",
            F.log1p(F.greatest("total_bytes", F.lit(0))).alias("volume"),
            *(compute_surprisal(name).alias(name) for name in CATEGORICAL_SIGNALS),
        )
    )


def _z_score(
    signal: str, global_mean: float | None, global_variance: float | None
) -> Column:
    """Return the per-device leave-one-out z-score, floored at 0. Short histories shrink toward the global prior."""
    if not global_variance:
        return F.lit(0.0)
    device_window = Window.partitionBy("id")
    centered = F.col(signal) - global_mean
    other_hours = F.count("*").over(device_window) - 1
    mean = smoothed_mean(
        F.sum(centered).over(device_window) - centered, other_hours, 0.0, PRIOR_HOURS
    )
    mean_square = smoothed_mean(
        F.sum(centered**2).over(device_window) - centered**2,
        other_hours,
        global_variance,
        PRIOR_HOURS,
    )
    return F.greatest((centered - mean) / F.sqrt(mean_square - mean**2), F.lit(0.0))
