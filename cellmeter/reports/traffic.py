"""Dashboard and capacity reports on traffic from known users.

Window functions here run over per-period aggregates, so partition size scales with the time range, not data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.sums import sum_or_zero
from cellmeter.functions.time import DAY, HOUR, MINUTE, utc_day
from cellmeter.operators.joins import lookup
from cellmeter.operators.ranking import top_n_per_group
from cellmeter.operators.totals import (
    align_to_windows,
    device_totals_with_users,
    windowed_bytes,
)


def app_evolution(
    usage: DataFrame, users: DataFrame, interval: int = 5 * MINUTE
) -> DataFrame:
    """Return bytes per app and interval, with the change from the prior interval, rolling hourly sum and share."""
    totals = windowed_bytes(usage, users, ["app"], interval).withColumn(
        "total_bytes", F.zeroifnull("total_bytes")
    )
    interval_totals = totals.groupBy("date").agg(F.sum("total_bytes").alias("all_apps"))
    app_window = Window.partitionBy("app").orderBy(F.unix_seconds("date"))
    previous_bytes = F.zeroifnull(
        F.sum("total_bytes").over(app_window.rangeBetween(-interval, -interval))
    )
    return lookup(totals, interval_totals, ["date"]).select(
        "app",
        "date",
        "total_bytes",
        (F.col("total_bytes") - previous_bytes).alias("change_bytes"),
        F.sum("total_bytes")
        .over(app_window.rangeBetween(interval - HOUR, 0))
        .alias("hour_bytes"),
        F.try_divide("total_bytes", "all_apps").alias("share"),
    )


def subtotals(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate messages, devices and bytes over the cube of day, app and antenna.

    The ``by_`` flags indicate which dimensions a row is grouped by, distinguishing subtotals from actual null keys.
    """
    daily_usage = align_to_windows(usage, DAY)
    per_antenna, overall = (
        _subtotals_by_day_and_app(daily_usage, users, cols)
        for cols in (["antenna_id"], [])
    )
    return (
        per_antenna.withColumn("by_antenna", F.lit(True))
        .unionByName(
            overall.withColumn("by_antenna", F.lit(False)), allowMissingColumns=True
        )
        .select(
            "by_day",
            "by_app",
            "by_antenna",
            "usage_day",
            "app",
            "antenna_id",
            "messages",
            "devices",
            "total_bytes",
        )
    )


def _subtotals_by_day_and_app(
    daily_usage: DataFrame, users: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compute subtotals for every grouping set of day and app, always grouping by ``group_cols`` as well.

    Distinct devices are counted by flagging one row per device in each subtotal, which avoids shuffling each ID once
    per grouping set. Flagging needs one row per device, day and app in each group, regardless of volume or mobility.
    """

    def is_first_row(*dimensions: str) -> Column:
        order_cols = [name for name in ("timestamp", "app") if name not in dimensions]
        return (
            F.row_number().over(
                Window.partitionBy("id", *group_cols, *dimensions).orderBy(*order_cols)
            )
            == 1
        )

    def build_grouping_set(by_day: bool, by_app: bool, is_counted: Column) -> Column:
        return F.struct(
            F.lit(by_day).alias("by_day"),
            F.lit(by_app).alias("by_app"),
            F.when(F.lit(by_day), utc_day("timestamp")).alias("usage_day"),
            F.when(F.lit(by_app), F.col("app")).alias("app"),
            is_counted.alias("counts"),
        )

    grouping_sets = F.array(
        build_grouping_set(False, False, F.col("first")),
        build_grouping_set(True, False, F.col("first_of_day")),
        build_grouping_set(False, True, F.col("first_of_app")),
        build_grouping_set(True, True, F.lit(True)),
    )
    return (
        device_totals_with_users(daily_usage, users, ["timestamp", "app", *group_cols])
        .withColumn("first", is_first_row())
        .withColumn("first_of_day", is_first_row("timestamp"))
        .withColumn("first_of_app", is_first_row("app"))
        .select(F.inline(grouping_sets), *group_cols, "messages", "bytes")
        .groupBy("by_day", "by_app", "usage_day", "app", *group_cols)
        .agg(
            F.sum("messages").alias("messages"),
            F.count_if("counts").alias("devices"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def top_emails(usage: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` emails by bytes and their share of its total, including users without an email."""
    totals = windowed_bytes(usage, users, ["email"], DAY).withColumn(
        "total_bytes", F.zeroifnull("total_bytes")
    )
    daily_totals = totals.groupBy("date").agg(F.sum("total_bytes").alias("day_bytes"))
    # Rank the null email last and drop it afterwards, so that both uses of the totals share one shuffle.
    order_cols = [F.col("email").isNull(), F.desc("total_bytes"), F.col("email")]
    return (
        top_n_per_group(totals, "date", order_cols, n)
        .where(F.col("email").isNotNull())
        .join(daily_totals, "date")
        .select(
            utc_day(F.unix_seconds("date")).alias("usage_day"),
            "place",
            "email",
            "total_bytes",
            F.try_divide("total_bytes", "day_bytes").alias("share"),
        )
    )


def top_apps(usage: DataFrame, users: DataFrame, n: int = 3) -> DataFrame:
    """Return each antenna's top ``n`` apps by bytes with device counts, including usage without a valid timestamp."""
    totals = (
        device_totals_with_users(
            usage.dropna(subset=["antenna_id", "app"]), users, ["antenna_id", "app"]
        )
        .groupBy("antenna_id", "app")
        .agg(sum_or_zero("bytes").alias("total_bytes"), F.count("*").alias("devices"))
    )
    ranked_apps = top_n_per_group(
        totals, "antenna_id", [F.desc("total_bytes"), F.col("app")], n
    )
    return ranked_apps.select("antenna_id", "place", "app", "total_bytes", "devices")


def busy_hours(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Return each antenna's daily peak hour by bytes along with its daily total. Ties go to the earliest hour."""
    peak_hour = F.max(
        F.struct("total_bytes", (-F.col("timestamp")).alias("earliness"), "devices")
    )
    return (
        device_totals_with_users(
            align_to_windows(usage.dropna(subset="antenna_id"), HOUR),
            users,
            ["antenna_id", "timestamp"],
        )
        .groupBy("antenna_id", "timestamp")
        .agg(sum_or_zero("bytes").alias("total_bytes"), F.count("*").alias("devices"))
        .groupBy("antenna_id", utc_day("timestamp").alias("usage_day"))
        .agg(
            F.timestamp_seconds(-peak_hour["earliness"]).alias("busy_hour"),
            peak_hour["total_bytes"].alias("busy_bytes"),
            peak_hour["devices"].alias("busy_devices"),
            F.sum("total_bytes").alias("day_bytes"),
            F.count("*").alias("active_hours"),
        )
    )


def traffic_spikes(
    usage: DataFrame, users: DataFrame, factor: int = 5, min_baseline_hours: int = 6
) -> DataFrame:
    """Return hours when an antenna's bytes exceed ``factor`` times its active-hour mean over the prior 24 hours."""
    prior_day = (
        Window.partitionBy("antenna_id")
        .orderBy(F.unix_seconds("date"))
        .rangeBetween(-DAY, -HOUR)
    )
    decimal_bytes = F.col("total_bytes").cast("decimal(19, 0)")
    hours = F.col("baseline_hours")
    baseline_sum = F.col("baseline_sum")
    return (
        windowed_bytes(usage.dropna(subset="antenna_id"), users, ["antenna_id"], HOUR)
        .withColumn("total_bytes", F.zeroifnull("total_bytes"))
        .withColumns(
            {
                "baseline_hours": F.count("*").over(prior_day),
                "baseline_sum": F.sum(decimal_bytes).over(prior_day),
            }
        )
        .where(
            (hours >= min_baseline_hours)
            & (baseline_sum > 0)
            & (decimal_bytes * hours > baseline_sum * factor)
        )
        .withColumn("baseline_bytes", baseline_sum.cast("double") / hours)
        .drop("baseline_sum")
    )
