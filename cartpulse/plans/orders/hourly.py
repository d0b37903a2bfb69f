"""Hourly order totals, anomaly detection and the week-ahead forecast.

All steps after the first aggregation operate on one row per date and hour.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from cartpulse.functions.times import explode_hours
from cartpulse.plans import DEFAULT_CUTOFF
from cartpulse.sources.files import overwrite_partitioned_table
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Warehouse

HOUR_KEY = ["create_date", "create_hour"]

BASELINE_DAYS = 7
FORECAST_DAYS = 7


def hourly_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and amounts, across all statuses, for each hour with an order."""
    return orders.groupBy(*HOUR_KEY).agg(
        F.count("*").alias("orders"),
        money_sum("total_amount").alias("amount"),
        F.count_if(F.col("total_amount").isNull()).alias("unpriced_orders"),
    )


def _median_of_baseline(values: Column) -> Column:
    return F.sort_array(values)[BASELINE_DAYS // 2].cast(MONEY_TOTAL_TYPE)


def detect_hourly_anomalies(totals: DataFrame, tolerance: int = 5) -> DataFrame:
    """Classify each hour's amount against the same hour of the previous seven days.

    `baseline` is their median and `spread` their median absolute deviation (MAD), so both are
    robust to a single outlier day. An hour is "high" or "low" if the MAD is nonzero and its
    amount is more than `tolerance` MADs from the baseline.
    """
    zero = F.lit(0).cast(MONEY_TOTAL_TYPE)
    by_hour = F.map_from_entries(F.collect_list(F.struct("create_hour", "amount")))
    hour_grid = (
        totals.groupBy("create_date")
        .agg(by_hour.alias("by_hour"))
        .withColumn("create_hour", explode_hours())
        .withColumn(
            "amount", F.coalesce(F.try_element_at("by_hour", "create_hour"), zero)
        )
    )
    hour_window = Window.partitionBy("create_hour").orderBy(F.unix_date("create_date"))
    past_amounts = F.collect_list("amount").over(
        hour_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    padded = F.concat(past_amounts, F.array_repeat(zero, BASELINE_DAYS))
    with_history = hour_grid.select(
        *HOUR_KEY,
        "amount",
        F.slice(padded, 1, BASELINE_DAYS).alias("past"),
        F.datediff("create_date", F.min("create_date").over(hour_window)).alias(
            "history_days"
        ),
    )
    abs_deviations = F.transform(
        "past", lambda amount: F.abs(amount - F.col("baseline"))
    )
    deviation = F.col("amount") - F.col("baseline")
    is_normal = (F.col("spread") == 0) | (
        F.abs(deviation) <= F.col("spread") * tolerance
    )
    return (
        with_history.filter(F.col("history_days") >= BASELINE_DAYS)
        .withColumn("baseline", _median_of_baseline(F.col("past")))
        .withColumn("spread", _median_of_baseline(abs_deviations))
        .withColumn(
            "verdict",
            F.when(is_normal, "normal").when(deviation > 0, "high").otherwise("low"),
        )
        .drop("past", "history_days")
    )


def hourly_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours whose order amount is anomalous compared with the previous seven days."""
    return detect_hourly_anomalies(hourly_totals(Records(spark, data_dir).orders()))


def forecast_week(totals: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return forecast and actual order counts for each hour of the week starting at `cutoff`.

    The forecast is the weekday's median daily order count times the hour's share of orders, both
    computed from all days before the cutoff. Medians keep a one-off promotion from skewing it.
    """
    history = totals.filter(F.col("create_date") < cutoff)
    weekday = F.weekday("create_date").alias("weekday")
    daily_totals = history.groupBy("create_date").agg(F.sum("orders").alias("orders"))
    weekday_medians = daily_totals.groupBy(weekday).agg(
        F.median("orders").alias("level")
    )
    overall_median, total_orders = daily_totals.agg(
        F.median("orders"), F.sum("orders")
    ).first()
    hourly_shares = history.groupBy("create_hour").agg(
        (F.sum("orders") / total_orders).alias("share")
    )

    forecast_dates = totals.sparkSession.range(FORECAST_DAYS, numPartitions=1).select(
        F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias("create_date")
    )
    hour_grid = (
        forecast_dates.select(
            "create_date", weekday, explode_hours().alias("create_hour")
        )
        .join(weekday_medians, "weekday", "left")
        .join(hourly_shares, "create_hour", "left")
        .join(totals, HOUR_KEY, "left")
        .fillna({"level": overall_median or 0.0, "share": 0.0, "orders": 0})
    )
    return hour_grid.select(
        *HOUR_KEY,
        F.col("orders").alias("actual_orders"),
        (F.col("level") * F.col("share")).alias("forecast_orders"),
    )


def hourly_order_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast hourly orders for the week starting at `cutoff`, and store them for the chart."""
    totals = materialize(hourly_totals(Records(spark, data_dir).orders()))
    path = Warehouse(spark, output).path("order_forecast")
    return overwrite_partitioned_table(
        forecast_week(totals, cutoff), path, "create_date"
    )
