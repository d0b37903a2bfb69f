"""Daily archiving of timestamped logs, and archive replay to recover lost topics."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions import evaluate_once
from cartpulse.functions.json_objects import parse_object_fields
from cartpulse.functions.text import count_distinct_non_empty
from cartpulse.functions.times import epoch_ms, utc_date, in_date_range
from cartpulse.plans.ingest.logs import LOG_TOPICS, log_topic
from cartpulse.schemas import MESSAGE_SCHEMA
from cartpulse.sources import files

ARCHIVE_SCHEMA = "value STRING, log_date DATE"


def to_archive_lines(messages: DataFrame) -> DataFrame:
    """Convert the collector's accepted messages to archive lines with their partition date."""
    return messages.filter(F.col("topic").isin(*LOG_TOPICS)).select(
        F.col("payload").alias("value"),
        utc_date(F.unix_millis("sent_at")).alias("log_date"),
    )


def route_archive(lines: DataFrame) -> DataFrame:
    """Convert archive lines back to messages, preserving their archived timestamps.

    The archive does not store request ids, so lines get new positions. Each position includes
    the date, so separate replays of different days do not collide.
    """
    parsed = lines.withColumn(
        "log", evaluate_once(parse_object_fields("value", ["type", "ts"]))
    )
    return parsed.select(
        F.monotonically_increasing_id().alias("seq"),
        F.unix_date("log_date").alias("row_index"),
        F.timestamp_millis(epoch_ms("log.ts")).alias("sent_at"),
        F.col("value").alias("payload"),
        log_topic(F.col("log.type")).alias("topic"),
        "log_date",
    )


def replay_archive(
    spark: SparkSession,
    archive: str,
    topics: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Publish the archived logs in a date range (default: all days) to a new topic directory.

    Replaying a day again overwrites its messages. Returns the message count, device count and
    time span per day and topic, read back from the directory for that date range.
    """
    in_range = in_date_range("log_date", first_day, last_day)
    raw_lines = spark.read.schema("value STRING").text(archive)
    lines = files.conform_to_schema(raw_lines, ARCHIVE_SCHEMA).filter(in_range)
    date_range = first_day, last_day
    files.replace_partitions(
        route_archive(lines), topics, "topic", "log_date", days=date_range
    )

    published = files.read_folder(
        spark, topics, f"{MESSAGE_SCHEMA}, log_date DATE"
    ).filter(in_range)
    logs = published.withColumn(
        "log", evaluate_once(parse_object_fields("payload", ["mid"]))
    )
    return logs.groupBy("log_date", "topic").agg(
        F.count("*").alias("messages"),
        count_distinct_non_empty("log.mid").alias("devices"),
        F.unix_millis(F.min("sent_at")).alias("first_ts"),
        F.unix_millis(F.max("sent_at")).alias("last_ts"),
    )
