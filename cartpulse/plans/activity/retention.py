"""Device retention metrics.

Launches are first deduplicated to one row per device and day. This bounds each device's window
partition by the number of days, regardless of how often it launches the app.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cartpulse.functions.text import fill_unknown
from cartpulse.operators.versions import earliest
from cartpulse.plans.activity.daily_actives import get_device_days, first_launches
from cartpulse.sources.records import Records

# Trailing window length in days for each active-device metric.
TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def _device_date_window() -> WindowSpec:
    return Window.partitionBy("mid").orderBy("log_date")


def compute_rolling_actives(device_days: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing WAU and MAU, and stickiness for each day with activity.

    A device is counted via its most recent active day, so each active day covers the span until
    the device's next one. Only a histogram of these spans needs to be exploded into days.
    """
    max_span = max(TRAILING_DAYS.values())
    days_to_next = F.datediff(
        F.lead("log_date").over(_device_date_window()), "log_date"
    )
    spans = device_days.withColumn("span", F.least(days_to_next, F.lit(max_span)))
    exploded = (
        spans.groupBy("log_date", "span")
        .count()
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
    )
    counts = exploded.groupBy(F.date_add("log_date", "days_ago").alias("log_date")).agg(
        *[
            F.sum(F.when(F.col("days_ago") < window_days, F.col("count"))).alias(metric)
            for metric, window_days in TRAILING_DAYS.items()
        ]
    )
    return counts.filter(F.col("dau") > 0).withColumn(
        "stickiness", F.col("dau") / F.col("mau")
    )


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, trailing-week and trailing-month active devices, with stickiness (DAU/MAU)."""
    return compute_rolling_actives(get_device_days(Records(spark, data_dir).launches()))


def compute_retention_cohorts(device_days: DataFrame) -> DataFrame:
    """Compute daily retention for each first-launch cohort through the last date in the data."""
    cohorts = device_days.withColumn(
        "cohort_date", F.min("log_date").over(Window.partitionBy("mid"))
    )
    offset = F.datediff("log_date", "cohort_date").alias("day_offset")
    retained_counts = cohorts.groupBy("cohort_date", offset).count()
    last_day = retained_counts.agg(
        F.max(F.date_add("cohort_date", "day_offset"))
    ).scalar()
    counts_by_offset = F.map_from_entries(
        F.collect_list(F.struct("day_offset", "count"))
    )
    curves = retained_counts.groupBy("cohort_date").agg(
        counts_by_offset.alias("by_offset")
    )
    dense_curves = curves.withColumn(
        "age", F.datediff(last_day, "cohort_date")
    ).withColumn("day_offset", F.explode(F.sequence(F.lit(0), "age")))
    return dense_curves.select(
        "cohort_date",
        "day_offset",
        F.col("by_offset")[0].alias("cohort_size"),
        F.coalesce(F.try_element_at("by_offset", "day_offset"), F.lit(0)).alias(
            "retained"
        ),
    ).withColumn("retention", F.col("retained") / F.col("cohort_size"))


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's new devices launch the app again on each later day."""
    return compute_retention_cohorts(
        get_device_days(Records(spark, data_dir).launches())
    )


def compute_activity_streaks(device_days: DataFrame) -> DataFrame:
    """Summarize each device's daily streaks and gaps, using the earliest longest streak on ties."""
    gap = F.datediff("log_date", F.lag("log_date").over(_device_date_window())) - 1
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    streak_id = F.unix_date("log_date") - F.row_number().over(_device_date_window())
    streaks = (
        device_days.withColumns({"gap": gap, "run": streak_id})
        .groupBy("mid", "run")
        .agg(
            F.min("log_date").alias("start"),
            F.max("log_date").alias("end"),
            F.count("*").cast("int").alias("length"),
            F.max("gap").alias("gap"),
        )
    )
    return streaks.groupBy("mid").agg(
        F.min("start").alias("first_date"),
        F.max("end").alias("last_date"),
        F.sum("length").cast("int").alias("active_days"),
        F.count("*").cast("int").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("streak_start"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
    )


def device_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's active days, longest streak and longest inactivity gap."""
    return compute_activity_streaks(
        get_device_days(Records(spark, data_dir).launches())
    )


def summarize_acquisition(actives: DataFrame) -> DataFrame:
    """Count new devices and next-day returns by first-launch date, channel, area and OS."""
    is_retained = F.lead("log_date").over(_device_date_window()) == F.date_add(
        "log_date", 1
    )
    new_devices = earliest(
        actives.withColumn("returns", is_retained), ["mid"], ["log_date"]
    )
    dimensions = [fill_unknown(column).alias(column) for column in ("ch", "area", "os")]
    return new_devices.groupBy(F.col("log_date").alias("first_date"), *dimensions).agg(
        F.count("*").alias("new_devices"),
        F.count_if("returns").alias("returned_next_day"),
    )


def new_devices_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's new devices by channel, area and OS."""
    return summarize_acquisition(first_launches(Records(spark, data_dir).launches()))
