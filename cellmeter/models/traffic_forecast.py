"""Forecast each antenna's hourly bytes for a day from the preceding days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.functions.time import DAY, HOUR, Instant, epoch_seconds
from cellmeter.models.fitting import feature_array, with_prediction

# ln(1 + bytes) for the largest signed 64-bit total.
MAX_LOG_BYTES = 43.7


def forecast_traffic(
    usage: DataFrame, day: Instant, history_days: int = 7
) -> DataFrame:
    """Return hourly ``forecast_bytes`` and ``actual_bytes`` on a UTC day for each antenna in the history.

    Loads are modelled as ``level`` = ln(1 + bytes), since a single download can far exceed a week of normal traffic.
    A single antenna's history is too noisy on its own, so a regression combines its means for the same hour,
    adjacent hours and all hours with the network's daily seasonality. The model is trained by predicting each
    day of the history from the other days.
    """
    if history_days < 2:
        raise ValueError("a forecast needs at least two days of history")
    history_start = epoch_seconds(day, DAY) - history_days * DAY
    workspace = Workspace.fresh(usage.sparkSession, "forecast-examples")
    grid = workspace.save(
        _with_leave_one_out_means(
            _hourly_grid(usage, history_start, history_days), history_days
        )
    )

    is_history = F.col("day") < history_days
    hourly_means = dict(
        grid.where(is_history).groupBy("hour").agg(F.avg("level")).collect()
    )
    network_mean = F.get(
        F.lit([hourly_means.get(hour, 0.0) for hour in range(24)]), "hour"
    )
    antenna_features = [
        F.col(name) for name in ("same_hour", "nearby_hours", "all_hours")
    ]
    examples = grid.select(
        "*",
        feature_array(
            [*antenna_features, network_mean, network_mean * F.col("all_hours")]
        ),
    )

    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_BYTES)
    )
    return with_prediction(
        examples.where(is_history), examples.where(~is_history), "level"
    ).select(
        "antenna_id",
        F.timestamp_seconds(F.col("slot") * HOUR + history_start).alias("date"),
        F.col("load").alias("actual_bytes"),
        F.expm1(clipped_prediction).alias("forecast_bytes"),
    )


def _hourly_grid(usage: DataFrame, history_start: int, history_days: int) -> DataFrame:
    """Build a zero-filled hourly grid over the history and the forecast day for antennas seen in the history."""
    num_slots = (history_days + 1) * 24
    return (
        usage.where(
            F.col("antenna_id").isNotNull()
            & F.col("timestamp").between(
                history_start, history_start + num_slots * HOUR - 1
            )
        )
        .groupBy(
            "antenna_id",
            F.floor((F.col("timestamp") - history_start) / HOUR).alias("slot"),
        )
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("antenna_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "bytes"))).alias(
                "loads"
            ),
            F.min("slot").alias("first"),
        )
        .where(F.col("first") < history_days * 24)
        .select(
            "antenna_id",
            F.posexplode(_dense_load_array(num_slots)).alias("slot", "load"),
        )
        .withColumns(
            {
                "day": F.floor(F.col("slot") / 24),
                "hour": F.col("slot") % 24,
                "slot": F.col("slot").cast("bigint"),
                "level": F.log1p("load"),
            }
        )
    )


def _dense_load_array(num_slots: int) -> Column:
    slot_indices = F.sequence(F.lit(0), F.lit(num_slots - 1).cast("bigint"))
    return F.transform(
        slot_indices, lambda slot: F.greatest(F.col("loads")[slot], F.lit(0))
    )


def _with_leave_one_out_means(grid: DataFrame, history_days: int) -> DataFrame:
    """Add the antenna's mean log loads over the history, excluding the current row's day."""
    history_level = F.when(F.col("day") < history_days, F.col("level")).otherwise(0.0)
    num_other_days = history_days - (F.col("day") < history_days).cast("int")
    same_hour_mean = (
        F.sum(history_level).over(Window.partitionBy("antenna_id", "hour"))
        - history_level
    ) / num_other_days
    day_window = Window.partitionBy("antenna_id", "day").orderBy("hour")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return grid.withColumn("same_hour", same_hour_mean).withColumns(
        {
            "nearby_hours": F.avg("same_hour").over(day_window.rowsBetween(-1, 1)),
            "all_hours": F.avg("same_hour").over(full_day_window),
        }
    )
