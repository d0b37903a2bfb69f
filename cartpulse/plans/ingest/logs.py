"""Log collector rules: set the server timestamp on each app log and route it to a topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions import evaluate_once
from cartpulse.functions.cells import get_cell_value, deduplicate_cells
from cartpulse.functions.json_objects import parse_object_cells, set_number_field
from cartpulse.functions.times import utc_date
from cartpulse.schemas import ACTION_TOPIC, LAUNCH_TOPIC

LOG_TOPICS = (LAUNCH_TOPIC, ACTION_TOPIC)

# Dead-letter topic for request bodies that are not JSON objects, which are stored unmodified.
QUARANTINE_TOPIC = "quarantine"


def log_topic(log_type: Column) -> Column:
    """Return the launch topic for startup logs, and the action topic for any other or null type."""
    return F.when(log_type == "startup", LAUNCH_TOPIC).otherwise(ACTION_TOPIC)


def route_requests(requests: DataFrame) -> DataFrame:
    """Build one message per request. Client clocks are untrusted, so set `ts` to receipt time."""
    parsed = requests.withColumn(
        "cells", evaluate_once(parse_object_cells("log_string"))
    )
    is_object = F.col("cells").isNotNull()
    timestamped_payload = set_number_field(
        "log_string", F.col("cells.col_name"), "ts", F.unix_millis("received_at")
    )
    topic = log_topic(get_cell_value("cells", "type"))
    return parsed.select(
        F.col("request_id").alias("seq"),
        F.lit(0).alias("row_index"),
        F.col("received_at").alias("sent_at"),
        F.when(is_object, timestamped_payload)
        .otherwise(F.col("log_string"))
        .alias("payload"),
        F.when(is_object, topic).otherwise(QUARANTINE_TOPIC).alias("topic"),
    )


def describe_logs(messages: DataFrame) -> DataFrame:
    """Return published logs with their request id, date, device id and non-null field count."""
    parsed = messages.withColumn("cells", evaluate_once(parse_object_cells("payload")))
    ts = F.unix_millis("sent_at")
    return parsed.select(
        F.col("seq").alias("request_id"),
        "topic",
        utc_date(ts).alias("log_date"),
        ts.alias("ts"),
        get_cell_value("cells", "mid").alias("mid"),
        F.size(F.array_compact(deduplicate_cells("cells")["col_value"])).alias(
            "field_count"
        ),
        F.col("payload").alias("message"),
    )
