"""The dashboard's 24-hour activity charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.times import MINUTE_MS, explode_hours, utc_date, utc_hour
from cartpulse.operators.intervals import sliding_count_distinct
from cartpulse.operators.versions import deduplicate_by_seq
from cartpulse.sources.records import Records

_HOUR_KEY = ["log_date", "hour"]


def aggregate_hourly_activity(launches: DataFrame) -> DataFrame:
    """Count launches, active devices and devices' first launches of the day per active hour."""
    device_hours = (
        deduplicate_by_seq(launches, "mid", "ts")
        .groupBy(utc_date("ts").alias("log_date"), utc_hour("ts").alias("hour"), "mid")
        .count()
    )
    is_first = F.col("hour") == F.min("hour").over(
        Window.partitionBy("log_date", "mid")
    )
    return (
        device_hours.withColumn("is_first", is_first)
        .groupBy(*_HOUR_KEY)
        .agg(
            F.sum("count").alias("launches"),
            F.count("*").alias("active_devices"),
            F.count_if("is_first").alias("first_launches"),
        )
    )


def fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Expand each day to all 24 hours, filling missing counts with 0."""
    counts = F.struct(*hourly_counts.drop(*_HOUR_KEY).columns)
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", counts)))
    hour_grid = (
        hourly_counts.groupBy("log_date")
        .agg(by_hour.alias("by_hour"))
        .withColumn("hour", explode_hours())
    )
    filled = hour_grid.withColumn("counts", F.try_element_at("by_hour", "hour"))
    return filled.select(*_HOUR_KEY, "counts.*").fillna(0)


def with_day_over_day_comparison(hourly_activity: DataFrame) -> DataFrame:
    """Add the running DAU count and compare it with the same hour of the previous day."""
    running_window = Window.partitionBy("log_date").orderBy("hour")
    previous_day_window = (
        Window.partitionBy("hour").orderBy(F.unix_date("log_date")).rangeBetween(-1, -1)
    )
    today = F.col("running_dau")
    yesterday = F.col("running_dau_yesterday")
    return (
        hourly_activity.withColumn(
            "running_dau", F.sum("first_launches").over(running_window)
        )
        .withColumn(
            "running_dau_yesterday",
            F.coalesce(F.max(today).over(previous_day_window), F.lit(0)),
        )
        .withColumn("change_pct", F.try_divide(100.0 * (today - yesterday), yesterday))
    )


def hourly_activity_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's hourly launches and active devices with a day-over-day comparison."""
    return with_day_over_day_comparison(
        fill_missing_hours(
            aggregate_hourly_activity(Records(spark, data_dir).launches())
        )
    )


def compute_peak_concurrency(events: DataFrame, idle_minutes: int) -> DataFrame:
    """Return each hour's peak number of online devices and the first minute it was reached.

    A device counts as online for `idle_minutes`, starting with the minute of a launch or action.
    """
    intervals = sliding_count_distinct(
        events, [], "mid", bucket_index("ts", MINUTE_MS), idle_minutes
    )
    exploded_minute = F.explode(F.sequence("run_start", F.col("run_end") - 1))
    minutes = intervals.withColumn("minute", exploded_minute).withColumn(
        "ts", F.col("minute") * MINUTE_MS
    )
    return minutes.groupBy(
        utc_date("ts").alias("log_date"), utc_hour("ts").alias("hour")
    ).agg(
        F.max("level").alias("peak_devices"),
        F.min_by("ts", F.struct(-F.col("level"), "ts")).alias("peak_ts"),
    )


def peak_online_devices(
    spark: SparkSession, data_dir: str, idle_minutes: int = 5
) -> DataFrame:
    """Report peak concurrent devices per hour, for capacity planning ahead of promotions."""
    records = Records(spark, data_dir)
    launches, actions = (
        log.select("mid", "ts") for log in (records.launches(), records.actions())
    )
    return compute_peak_concurrency(launches.union(actions), idle_minutes)
