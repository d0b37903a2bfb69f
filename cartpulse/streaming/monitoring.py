"""Throughput and consumer lag metrics for the four main streaming jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.schemas import ACTION_TOPIC, LAUNCH_TOPIC, MESSAGE_SCHEMA, ORDER_TOPIC
from cartpulse.sources.records import table_path
from cartpulse.sources.warehouse import Warehouse
from cartpulse.streaming.alerts import start_coupon_alerts
from cartpulse.streaming.consumer import get_progress_table
from cartpulse.streaming.deployment import BATCH_SECONDS, Deployment, start_stages
from cartpulse.streaming.devices import start_daily_actives
from cartpulse.streaming.orders import start_orders
from cartpulse.streaming.sales import SALE_TOPICS, start_sales

JOB_TOPICS = {
    "daily_actives": (LAUNCH_TOPIC,),
    "coupon_alerts": (ACTION_TOPIC,),
    "orders": (ORDER_TOPIC,),
    "sales": SALE_TOPICS,
}


def start_topic_jobs(deployment: Deployment) -> list[StreamingQuery]:
    """Run the daily-active, alert, order and sales jobs on a source that holds all five topics."""
    jobs = start_daily_actives, start_coupon_alerts, start_orders, start_sales
    return start_stages(
        deployment, [partial(start_job, deployment) for start_job in jobs]
    )


def job_progress(
    spark: SparkSession,
    topics: str,
    warehouse_path: str,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Return per-batch metrics for the four jobs. Can be called while they are running.

    `rows_filtered` counts valid rows that were dropped: launches of a device already seen,
    superseded orders, and actions that cannot affect an alert. `backlog_rows` counts rows that were
    in the topic folder but still unread when the batch ended. It is derived from file modification
    times, so the jobs themselves never have to count a topic's messages.
    """
    warehouse = Warehouse(spark, warehouse_path)
    batch_metrics = reduce(
        DataFrame.unionByName,
        [warehouse.open(get_progress_table(job)).read() for job in JOB_TOPICS],
    )
    counts = [
        F.count_if(F.col("topic").isin(*job_topics)).alias(job)
        for job, job_topics in JOB_TOPICS.items()
    ]
    arrival_ms = F.unix_millis("_metadata.file_modification_time").alias("at")
    arrivals = (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(topics)
        .groupBy(arrival_ms)
        .agg(*counts)
    )
    timeline = arrivals.unpivot("at", list(JOB_TOPICS), "job", "change").unionByName(
        batch_metrics.withColumns(
            {
                "at": F.col("started_ms") + F.col("duration_ms"),
                "change": -F.col("rows_read"),
            }
        ),
        allowMissingColumns=True,
    )
    backlog = F.sum("change").over(Window.partitionBy("job").orderBy("at"))
    return (
        timeline.withColumn("backlog_rows", backlog)
        .filter("batch_id IS NOT NULL")
        .select(
            "job",
            "batch_id",
            F.timestamp_millis("started_ms").alias("started_at"),
            "rows_read",
            "rows_rejected",
            "rows_filtered",
            "rows_stored",
            "duration_ms",
            F.try_divide(F.col("rows_read") * 1000, "duration_ms").alias(
                "rows_per_second"
            ),
            "backlog_rows",
            (F.col("duration_ms") <= batch_seconds * 1000).alias("within_interval"),
        )
    )


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Replay the stored topics through the four jobs and return per-batch metrics."""
    topics = table_path(data_dir, "topic_messages")
    deployment = Deployment.draining(spark, topics, output, batches)
    start_topic_jobs(deployment)
    return job_progress(spark, topics, deployment.output)
