"""Predict which healthy antennas will soon report the error code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.labels import is_error_code, is_status
from cellmeter.functions.time import DAY, HOUR, Instant, epoch_seconds, round_down
from cellmeter.models.fitting import feature_array, smoothed_mean, with_probability
from cellmeter.operators.joins import lookup
from cellmeter.operators.status import deduplicate_antennas

TEMPERATURE_METRIC = "temperature"
# Prior fraction of hours in error, assumed for equipment with no history.
PRIOR_ERROR_RATE = 0.03
# Degrees above an antenna's mean temperature at which the hinge features activate, and at which the excess is capped.
HEAT_KNEE, HEAT_CEILING = 5.0, 15.0


def predict_failures(
    reports: DataFrame, antennas: DataFrame, day: Instant, horizon_hours: int = 6
) -> DataFrame:
    """Return each antenna's error-free hours in a UTC day, with a ``failed`` label for the following horizon
    and the predicted failure ``probability``. Hours whose horizon extends past the day are excluded.

    The model is trained on hours whose horizon ended before the day. An hour's features use no later reports.
    """
    day_start = epoch_seconds(day, DAY)
    horizon = horizon_hours * HOUR
    workspace = Workspace.fresh(reports.sparkSession, "failure-examples")
    hourly_df = workspace.save(
        _aggregate_antenna_hours(reports).where(F.col("second") < day_start + DAY)
    )
    fleet_rates = _fleet_error_rates(
        hourly_df.where(F.col("second") < day_start), antennas
    )

    horizon_window = (
        Window.partitionBy("id").orderBy("second").rangeBetween(HOUR, horizon)
    )
    examples = workspace.save(
        hourly_df.join(fleet_rates, "id", "left")
        .select(
            "*",
            F.max("in_error").over(horizon_window).eqNullSafe(True).alias("failed"),
            _build_features(),
        )
        .where(F.col("has_status") & ~F.col("in_error"))
        .select("id", "second", "failed", "features")
    )
    train_df = examples.where(F.col("second") + horizon < day_start)
    inference_df = examples.where(
        (F.col("second") >= day_start) & (F.col("second") + horizon < day_start + DAY)
    )
    scored_df = with_probability(train_df, inference_df, "failed")
    return scored_df.select(
        "id", F.timestamp_seconds("second").alias("date"), "failed", "probability"
    )


def _aggregate_antenna_hours(reports: DataFrame) -> DataFrame:
    temperature = F.when(
        F.col("metric") == TEMPERATURE_METRIC, F.col("value").cast("double")
    )
    return (
        reports.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("id", round_down(F.unix_seconds("timestamp"), HOUR).alias("second"))
        .agg(
            (F.count_if(is_status()) > 0).alias("has_status"),
            (F.count_if(is_error_code()) > 0).alias("in_error"),
            F.max(temperature).alias("temperature"),
        )
    )


def _fleet_error_rates(hourly_df: DataFrame, antennas: DataFrame) -> DataFrame:
    """For each antenna, compute the smoothed hourly error rate of other antennas with the same model and version.

    Excluding the antenna itself (leave-one-out) prevents its own outcomes from leaking into its training features.
    """
    antenna_counts = hourly_df.groupBy("id").agg(
        F.count("*").alias("hours"), F.count_if("in_error").alias("errors")
    )
    antenna_stats = lookup(
        deduplicate_antennas(antennas), antenna_counts, ["id"], "left"
    ).fillna(0, ["hours", "errors"])
    fleet_stats = antenna_stats.groupBy("model", "version").agg(
        F.sum("hours").alias("fleet_hours"), F.sum("errors").alias("fleet_errors")
    )
    error_rate = smoothed_mean(
        F.col("fleet_errors") - F.col("errors"),
        F.col("fleet_hours") - F.col("hours"),
        PRIOR_ERROR_RATE,
        100,
    )
    joined_df = lookup(
        antenna_stats, fleet_stats, ["model", "version"], match_nulls=True
    )
    return joined_df.groupBy("id").agg(F.avg(error_rate).alias("fleet_rate"))


def _build_features() -> Column:
    """Build features from excess temperature, recent errors, and long-run antenna and fleet error rates."""
    antenna_window = Window.partitionBy("id").orderBy("second")
    cumulative_window = antenna_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_excess_temperature(start_hour: int, end_hour: int) -> Column:
        lookback_window = antenna_window.rangeBetween(
            start_hour * HOUR, end_hour * HOUR
        )
        excess = F.last("temperature", ignorenulls=True).over(lookback_window) - F.avg(
            "temperature"
        ).over(cumulative_window)
        return F.least(
            F.greatest(F.zeroifnull(excess), F.lit(-HEAT_CEILING)), F.lit(HEAT_CEILING)
        )

    fleet_rate = F.coalesce("fleet_rate", F.lit(PRIOR_ERROR_RATE))
    antenna_rate = smoothed_mean(
        F.count_if("in_error").over(cumulative_window),
        F.count("*").over(cumulative_window),
        fleet_rate,
        48,
    )
    return feature_array(
        [
            compute_excess_temperature(-1, 0),
            F.greatest(compute_excess_temperature(-1, 0) - HEAT_KNEE, F.lit(0.0)),
            F.greatest(compute_excess_temperature(-3, -1) - HEAT_KNEE, F.lit(0.0)),
            F.max("in_error").over(antenna_window.rangeBetween(-3 * HOUR, 0)),
            F.log(antenna_rate),
            F.log(fleet_rate),
        ]
    )
