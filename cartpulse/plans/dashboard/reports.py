"""Headline totals and hourly comparisons, built from the stored daily-active and order tables."""

import datetime
from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from cartpulse.plans.activity.daily_actives import (
    DAILY_ACTIVES,
    FIRST_ACTIVE_DAYS,
    rebuild_daily_actives,
)
from cartpulse.plans.orders.store import ORDERS, prepare_orders_for_storage
from cartpulse.session import run_concurrently
from cartpulse.sources.files import create_single_row_df, replace_partitions
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Table, Warehouse

# The headline metrics in display order.
LABELS = {
    "dau": "Daily active devices",
    "new_mid": "New devices",
    "order_amount": "Order amount",
}


class Metric(NamedTuple):
    """A metric aggregated from a stored table by day or by hour."""

    table: Table
    hour: str
    total: Callable[[], Column]


METRICS = {
    "dau": Metric(
        DAILY_ACTIVES, "log_hour", lambda: F.count("*").cast(MONEY_TOTAL_TYPE)
    ),
    "order_amount": Metric(ORDERS, "create_hour", lambda: money_sum("total_amount")),
}

Days = Collection[datetime.date] | None


def store_report_tables(records: Records, warehouse: Warehouse) -> None:
    """Rebuild the daily-active and order tables, by UTC day, from the full history."""
    run_concurrently(
        partial(rebuild_daily_actives, records.launches(), warehouse, "UTC"),
        partial(
            warehouse.open(ORDERS).rebuild, prepare_orders_for_storage(records.orders())
        ),
    )


def read_hourly_series(
    warehouse: Warehouse, metric_ids: Collection[str], days: Days = None
) -> DataFrame:
    """Return the `value` of the given metrics for each day and hour with data.

    A device is counted in the hour of its first launch, so hourly values sum to the daily total.
    """

    def read_metric(metric_id: str) -> DataFrame:
        metric = METRICS[metric_id]
        by_hour = (
            warehouse.open(metric.table)
            .read(days)
            .groupBy(
                F.lit(metric_id).alias("metric_id"),
                F.col(metric.table.partition_by[0]).alias("report_date"),
                F.col(metric.hour).alias("hour"),
            )
        )
        return by_hour.agg(metric.total().alias("value"))

    return reduce(DataFrame.unionByName, map(read_metric, metric_ids))


def _read_new_device_metric(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return a "new_mid" row with a `value` of 1 for each device's first-ever active day."""
    first_days = (
        warehouse.open(FIRST_ACTIVE_DAYS)
        .read(days)
        .selectExpr("log_date AS report_date")
    )
    return first_days.withColumns({"metric_id": F.lit("new_mid"), "value": F.lit(1)})


def read_daily_totals(
    warehouse: Warehouse, day: datetime.date | None = None
) -> DataFrame:
    """Return the three headline metrics for `day`, or for every day with a launch or an order."""
    days = [day] if day else None
    hourly_series = read_hourly_series(warehouse, METRICS, days)
    metric_rows = hourly_series.drop("hour").unionByName(
        _read_new_device_metric(warehouse, days)
    )
    if day:
        # Add a placeholder row so a day with no data still reports zero for each metric.
        placeholder = create_single_row_df(warehouse.spark, report_date=day)
        metric_rows = metric_rows.unionByName(placeholder, allowMissingColumns=True)
    metrics = [
        F.struct(
            F.lit(metric_id).alias("metric_id"),
            F.lit(label).alias("label"),
            money_sum(F.when(F.col("metric_id") == metric_id, F.col("value"))).alias(
                "value"
            ),
        )
        for metric_id, label in LABELS.items()
    ]
    by_day = metric_rows.groupBy("report_date").agg(F.array(*metrics).alias("metrics"))
    return by_day.select("report_date", F.inline("metrics"))


def totals_to_json(totals: DataFrame) -> DataFrame:
    """Serialize each day's totals as a JSON `report`: a list of `{id, name, value}`."""
    entry = F.struct(
        F.col("metric_id").alias("id"), F.col("label").alias("name"), "value"
    )
    display_order = F.array_position(F.lit(list(LABELS)), F.col("metric_id"))
    entries = F.sort_array(
        F.collect_list(F.struct(display_order, entry.alias("entry")))
    )["entry"]
    return totals.groupBy("report_date").agg(F.to_json(entries).alias("report"))


def with_previous_day_values(hourly_series: DataFrame) -> DataFrame:
    """Pair each hour's value (`today`) with the previous day's (`yesterday`), null if missing."""
    shifted = hourly_series.withColumn(
        "days_later", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    report_date = F.date_add("report_date", "days_later").alias("report_date")
    comparison = shifted.groupBy("metric_id", report_date, "hour").agg(
        F.max(F.when(F.col("days_later") == 0, F.col("value"))).alias("today"),
        F.max(F.when(F.col("days_later") == 1, F.col("value"))).alias("yesterday"),
    )
    today_hour_count = F.count("today").over(
        Window.partitionBy("metric_id", "report_date")
    )
    return (
        comparison.withColumn("own_hours", today_hour_count)
        .filter("own_hours > 0")
        .drop("own_hours")
    )


def hourly_comparison_to_json(comparison: DataFrame) -> DataFrame:
    """Build a JSON `report` per metric and day, with hour-to-value maps `today` and `yesterday`."""

    def build_hour_map(col_name: str) -> Column:
        entries = F.collect_list(
            F.when(F.col(col_name).isNotNull(), F.struct("hour", col_name))
        )
        return F.map_from_entries(F.sort_array(entries)).alias(col_name)

    report = F.to_json(F.struct(build_hour_map("today"), build_hour_map("yesterday")))
    return comparison.groupBy("metric_id", "report_date").agg(report.alias("report"))


def realtime_total_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report daily active devices, new devices and order amount, and write them as JSON."""
    warehouse = Warehouse(spark, output)
    store_report_tables(Records(spark, data_dir), warehouse)
    totals = materialize(read_daily_totals(warehouse))
    path = warehouse.path("reports/totals")
    replace_partitions(totals_to_json(totals), path, "report_date", file_format="text")
    return totals


def realtime_hours_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each day's hourly series with the previous day's, and write the result as JSON."""
    warehouse = Warehouse(spark, output)
    store_report_tables(Records(spark, data_dir), warehouse)
    comparison = materialize(
        with_previous_day_values(read_hourly_series(warehouse, METRICS))
    )
    path = warehouse.path("reports/hours")
    replace_partitions(
        hourly_comparison_to_json(comparison),
        path,
        "metric_id",
        "report_date",
        file_format="text",
    )
    return comparison


def _day_or_today(day: datetime.date | None, zone: str) -> datetime.date:
    return day or datetime.datetime.now(ZoneInfo(zone)).date()


def totals_of_day(
    spark: SparkSession,
    warehouse: str,
    day: datetime.date | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Return a warehouse's headline totals as JSON for `day` (default: today in `zone`)."""
    return totals_to_json(
        read_daily_totals(Warehouse(spark, warehouse), _day_or_today(day, zone))
    )


def hours_of_day(
    spark: SparkSession,
    warehouse: str,
    metric_id: str,
    day: datetime.date | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Return one metric's hourly comparison as JSON for `day` (default: today in `zone`)."""
    if metric_id not in METRICS:
        raise ValueError(
            f"unknown metric {metric_id!r}; choose one of {', '.join(METRICS)}"
        )
    day = _day_or_today(day, zone)
    days = [day - datetime.timedelta(days=1), day]
    hourly_series = read_hourly_series(Warehouse(spark, warehouse), [metric_id], days)
    is_today = F.col("report_date") == day
    comparison = hourly_series.select(
        "hour",
        F.when(is_today, F.col("value")).alias("today"),
        F.when(~is_today, F.col("value")).alias("yesterday"),
    )
    # Add a placeholder row so a day with no data still reports two empty maps.
    padded = comparison.unionByName(
        create_single_row_df(spark), allowMissingColumns=True
    )
    return hourly_comparison_to_json(
        padded.withColumns({"metric_id": F.lit(metric_id), "report_date": F.lit(day)})
    )
