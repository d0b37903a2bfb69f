"""End-to-end log and order pipelines, from raw feeds through topics to warehouse tables.

Every job in a pipeline has its own checkpoint, so it can also be stopped and resumed
independently through its own `start_...` function.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.numbers import money_sum
from cartpulse.functions.times import utc_date
from cartpulse.plans.abuse.alerts import ALERTS
from cartpulse.plans.activity.daily_actives import DAILY_ACTIVES
from cartpulse.plans.ingest.changes import SHOP_DATABASE
from cartpulse.plans.ingest.logs import QUARANTINE_TOPIC
from cartpulse.plans.orders.store import ORDERS
from cartpulse.plans.sales.detail import SALES
from cartpulse.schemas import ACTION_TOPIC, LAUNCH_TOPIC
from cartpulse.sources.records import table_path
from cartpulse.sources.topics import read_messages
from cartpulse.sources.warehouse import Warehouse
from cartpulse.streaming.alerts import start_coupon_alerts
from cartpulse.streaming.deployment import Deployment, start_stages
from cartpulse.streaming.devices import start_daily_actives
from cartpulse.streaming.ingest import (
    CHANGE_TOPIC_FOLDER,
    LOG_TOPIC_FOLDER,
    start_collector,
    start_router,
)
from cartpulse.streaming.orders import start_orders
from cartpulse.streaming.sales import start_sales


def _join_daily_metrics(date_column: str, *metric_dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, date_column, "full"), metric_dfs
    ).fillna(0)


def start_log_pipeline(deployment: Deployment) -> list[StreamingQuery]:
    """Run the collector, the daily-active job and the alert job on a landing folder of requests."""
    collector_queries = start_collector(deployment)
    consumer_deployment = replace(
        deployment, source=deployment.warehouse.path(LOG_TOPIC_FOLDER)
    )
    jobs = [
        partial(start_job, consumer_deployment)
        for start_job in (start_daily_actives, start_coupon_alerts)
    ]
    return collector_queries + start_stages(deployment, jobs)


def build_log_pipeline_report(warehouse: Warehouse) -> DataFrame:
    """Return daily counts of requests by outcome, active devices and alerts from the warehouse."""
    messages = read_messages(warehouse.spark, warehouse.path(LOG_TOPIC_FOLDER))
    topic = F.col("topic")
    requests = messages.groupBy(
        utc_date(F.unix_millis("sent_at")).alias("log_date")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(topic == QUARANTINE_TOPIC).alias("rejected"),
        F.count_if(topic == LAUNCH_TOPIC).alias("launches"),
        F.count_if(topic == ACTION_TOPIC).alias("actions"),
    )
    actives = warehouse.open(DAILY_ACTIVES).read().groupBy("log_date")
    alerts = (
        warehouse.open(ALERTS).read().groupBy(F.col("alert_date").alias("log_date"))
    )
    return _join_daily_metrics(
        "log_date",
        requests,
        actives.agg(F.count("*").alias("dau")),
        alerts.agg(F.count("*").alias("alerts")),
    )


def logs_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the log pipeline on the stored log requests and return the daily report."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "log_requests"), output
    )
    start_log_pipeline(deployment)
    return build_log_pipeline_report(deployment.warehouse)


def start_order_pipeline(
    deployment: Deployment, database: str = SHOP_DATABASE
) -> list[StreamingQuery]:
    """Run the router and the order, user and sales jobs on a landing folder of CDC entries."""
    consumer_deployment = replace(
        deployment, source=deployment.warehouse.path(CHANGE_TOPIC_FOLDER)
    )
    return start_stages(
        deployment,
        [partial(start_router, deployment, database)],
        [
            partial(start_orders, consumer_deployment),
            partial(start_sales, consumer_deployment),
        ],
    )


def build_order_pipeline_report(warehouse: Warehouse) -> DataFrame:
    """Return daily order counts and amounts, and sales counts by buyer demographic."""
    orders = warehouse.open(ORDERS).read().groupBy(F.col("create_date").alias("dt"))
    sales = warehouse.open(SALES).read().groupBy("dt")
    return _join_daily_metrics(
        "dt",
        orders.agg(
            F.count("*").alias("orders"),
            money_sum("total_amount").alias("order_amount"),
        ),
        sales.agg(
            F.count("*").alias("sale_rows"),
            F.count_if(F.col("user_gender") == "M").alias("male_rows"),
            F.count_if(F.col("user_gender") == "F").alias("female_rows"),
            F.count_if(F.col("user_age").isNull()).alias("unknown_age_rows"),
        ),
    )


def changes_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the order pipeline on the stored CDC log and return the daily report."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "change_entries"), output
    )
    start_order_pipeline(deployment)
    return build_order_pipeline_report(deployment.warehouse)
