"""Ingestion jobs that publish to the topics: the log collector and the CDC router."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.plans.ingest.archive import to_archive_lines
from cartpulse.plans.ingest.changes import (
    ALL_TABLES,
    SHOP_DATABASE,
    describe_changes,
    route_changes,
)
from cartpulse.plans.ingest.logs import LOG_TOPICS, describe_logs, route_requests
from cartpulse.schemas import POSITION, POSITION_COLUMNS
from cartpulse.sources.files import make_folder
from cartpulse.sources.records import table_path
from cartpulse.sources.topics import (
    KAFKA_PREFIX,
    publish_batch,
    build_topic_writer,
    read_messages,
    subscribe,
)
from cartpulse.streaming.deployment import Deployment, start_stages
from cartpulse.streaming.job import Job

# Paths relative to the output root. Each topic folder has a single producer.
LOG_TOPIC_FOLDER = "topics/logs"
CHANGE_TOPIC_FOLDER = "topics/changes"
ARCHIVE_FOLDER = "log_archive"


def start_collector(
    deployment: Deployment, topics: str | None = None
) -> list[StreamingQuery]:
    """Timestamp the requests in a landing folder, publish them by topic and archive them by day.

    Bodies that are not JSON objects go to the quarantine topic. The archive is written by a second
    query that subscribes to the topics, so each body is parsed once.
    """
    topics = topics or deployment.warehouse.path(LOG_TOPIC_FOLDER)

    def start_publisher() -> StreamingQuery:
        job = Job(deployment, "log_collector")
        return job.start(
            build_topic_writer(route_requests(job.landed("log_requests")), topics)
        )

    def start_archiver() -> StreamingQuery:
        lines = to_archive_lines(subscribe(deployment.spark, topics, LOG_TOPICS))
        writer = lines.writeStream.format("text").partitionBy("log_date")
        archive_path = deployment.warehouse.path(ARCHIVE_FOLDER)
        return Job(deployment, "log_archiver").start(
            writer.option("path", archive_path)
        )

    return start_stages(deployment, [start_publisher], [start_archiver])


def log_collector_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the collector on the stored log requests and return the published logs."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "log_requests"), output
    )
    start_collector(deployment)
    topics = deployment.warehouse.path(LOG_TOPIC_FOLDER)
    return describe_logs(read_messages(spark, topics, LOG_TOPICS))


def start_router(
    deployment: Deployment,
    database: str = SHOP_DATABASE,
    topics: str | None = None,
    tables: str = ALL_TABLES,
) -> StreamingQuery:
    """Publish new orders, new order lines and account changes from a database's CDC log.

    Messages are deduplicated by log position, however late they are redelivered. `tables` filters
    the subscription with a regular expression over "database.table".
    """
    topics = topics or deployment.warehouse.path(CHANGE_TOPIC_FOLDER)
    job = Job(deployment, "change_router")
    position_journal = job.journal(
        "positions", f"{POSITION_COLUMNS}, ts BIGINT, batch_id BIGINT", "seq"
    )

    def publish_changes(batch: DataFrame, batch_id: int) -> None:
        messages = batch.withColumn("ts", F.unix_millis("sent_at"))
        with position_journal.first_deliveries(
            messages, POSITION, batch_id
        ) as deduplicated:
            publish_batch(deduplicated, topics, f"{job.unique_name}/{batch_id}")

    if not topics.startswith(KAFKA_PREFIX):
        # Create the folder up front, since consumers may subscribe before the first batch.
        make_folder(deployment.spark, topics)
    return job.start_batches(
        route_changes(job.landed("change_entries"), database, tables), publish_changes
    )


def change_router_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the router on the stored CDC log and return the published messages."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "change_entries"), output
    )
    start_router(deployment).awaitTermination()
    return describe_changes(
        read_messages(spark, deployment.warehouse.path(CHANGE_TOPIC_FOLDER))
    )
