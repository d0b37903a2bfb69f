"""Readers and writers for the topics that carry JSON messages between jobs.

A location is either a folder with one subfolder per topic, or `kafka://host:port` if the cluster
has Spark's Kafka connector. Each consumer tracks its own offsets, so each receives every message.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartpulse import schemas
from cartpulse.sources import files

KAFKA_PREFIX = "kafka://"

_BATCH_RECORDS_PER_CORE = 500_000

_ENVELOPE_COLUMNS = (*schemas.POSITION, "sent_at", "payload", "topic")


def of_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter messages to `topics`, if given. `row_index` defaults to 0 when a producer omits it."""
    filled_df = messages.fillna(0, "row_index")
    return (
        filled_df if topics is None else filled_df.filter(F.col("topic").isin(*topics))
    )


def read_messages(
    spark: SparkSession, folder: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read the messages published to a topic folder so far."""
    return of_topics(spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(folder), topics)


def subscribe(
    spark: SparkSession,
    location: str,
    topics: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from `topics`, starting at the earliest retained message."""
    if not location.startswith(KAFKA_PREFIX):
        messages = files.stream_folder(
            spark, location, schemas.MESSAGE_SCHEMA, files_per_batch
        )
        return of_topics(messages, topics)
    reader = spark.readStream.format("kafka").options(
        subscribe=",".join(topics),
        startingOffsets="earliest",
        includeHeaders=True,
        maxOffsetsPerTrigger=spark.sparkContext.defaultParallelism
        * _BATCH_RECORDS_PER_CORE,
    )
    servers = location.removeprefix(KAFKA_PREFIX)
    return from_kafka_records(reader.option("kafka.bootstrap.servers", servers).load())


def build_topic_writer(messages: DataFrame, location: str) -> DataStreamWriter:
    """Build a stream writer for topic messages: exactly-once to folders, at-least-once to Kafka."""
    if not location.startswith(KAFKA_PREFIX):
        output_df = messages.select(*_ENVELOPE_COLUMNS)
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", location)
        )
    writer = to_kafka_records(messages).writeStream.format("kafka")
    return writer.option("kafka.bootstrap.servers", location.removeprefix(KAFKA_PREFIX))


def publish_batch(messages: DataFrame, location: str, batch_name: str) -> None:
    """Publish a possibly replayed batch: exactly-once to folders, at-least-once to Kafka.

    For folders, the whole batch is first staged in an outbox under `batch_name`. Its files are then
    moved to their topics one by one, so a replay moves only the remaining files.
    """
    spark = messages.sparkSession
    if location.startswith(KAFKA_PREFIX):
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option(
            "kafka.bootstrap.servers", location.removeprefix(KAFKA_PREFIX)
        ).save()
        return
    outbox = f"{location.rstrip('/')}.outbox/{batch_name}"
    if not files.exists(spark, f"{outbox}/*/_COMPLETE"):
        attempt_dir = f"{outbox}/{time.time_ns()}"
        messages.select(*_ENVELOPE_COLUMNS).write.partitionBy("topic").parquet(
            attempt_dir
        )
        files.touch(spark, f"{attempt_dir}/_COMPLETE")
    committed_dir = files.glob(spark, f"{outbox}/*/_COMPLETE")[0].rpartition("/")[0]
    files.move_into(
        spark, files.glob(spark, f"{committed_dir}/topic=*/part-*"), location, levels=2
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, storing the position and send time in headers."""
    envelope = {
        "seq": F.col("seq"),
        "row_index": F.col("row_index"),
        "sent_us": F.unix_micros("sent_at"),
    }
    headers = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in envelope.items()
    ]
    return messages.select(
        "topic", F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages; missing headers default to offset, partition, timestamp."""

    def get_header(name: str):
        matching_headers = F.filter("headers", lambda entry: entry["key"] == name)
        return F.get(matching_headers, 0)["value"].cast("string").try_cast("bigint")

    return records_df.select(
        F.coalesce(get_header("seq"), "offset").alias("seq"),
        F.coalesce(get_header("row_index").cast("int"), "partition").alias("row_index"),
        F.coalesce(F.timestamp_micros(get_header("sent_us")), "timestamp").alias(
            "sent_at"
        ),
        F.col("value").cast("string").alias("payload"),
        "topic",
    )
