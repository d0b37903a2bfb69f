"""Parse topic messages into typed records and quarantine the invalid ones."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse import schemas
from cartpulse.functions import evaluate_once
from cartpulse.functions.json_objects import parse_object_fields
from cartpulse.functions.numbers import money
from cartpulse.functions.text import UNKNOWN, null_if_empty
from cartpulse.functions.times import epoch_ms, real_date, real_time_ms
from cartpulse.schemas import POSITION
from cartpulse.session import run_concurrently
from cartpulse.sources.records import (
    line_versions,
    order_versions,
    table_path,
    user_versions,
)
from cartpulse.sources.scratch import materialize
from cartpulse.sources.topics import read_messages
from cartpulse.sources.warehouse import Table, Warehouse

# The only validation failure that does not reject a message: the value is stored as null.
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class TopicSpec:
    """A topic's JSON fields, ordered validation checks and type conversion for accepted records.

    A check is `(reason, field, parse)` and fails if `parse` returns null for the field.
    """

    fields: tuple[str, ...]
    checks: tuple[tuple[str, str, Callable[[Column], Column]], ...]
    typed: Callable[[DataFrame], DataFrame]


def _build_log_spec(fields: Sequence[str]) -> TopicSpec:
    def to_typed_records(logs: DataFrame) -> DataFrame:
        return logs.withColumn("ts", epoch_ms("ts")).withColumnRenamed(
            "type", "log_type"
        )

    payload_fields = ["type" if field == "log_type" else field for field in fields]
    checks = ("missing_key", "mid", null_if_empty), ("bad_time", "ts", epoch_ms)
    return TopicSpec((*payload_fields, "ts"), checks, to_typed_records)


_ID_REQUIRED_CHECK = ("missing_key", "id", null_if_empty)

TOPIC_SPECS = {
    schemas.LAUNCH_TOPIC: _build_log_spec(schemas.LAUNCH_FIELDS),
    schemas.ACTION_TOPIC: _build_log_spec(schemas.ACTION_FIELDS),
    schemas.ORDER_TOPIC: TopicSpec(
        schemas.ORDER_FIELDS,
        (
            _ID_REQUIRED_CHECK,
            ("bad_time", "create_time", real_time_ms),
            (BAD_VALUE, "total_amount", money),
        ),
        order_versions,
    ),
    schemas.LINE_TOPIC: TopicSpec(
        schemas.LINE_FIELDS,
        (_ID_REQUIRED_CHECK, (BAD_VALUE, "order_price", money)),
        line_versions,
    ),
    schemas.USER_TOPIC: TopicSpec(
        schemas.USER_FIELDS,
        (_ID_REQUIRED_CHECK, (BAD_VALUE, "birthday", real_date)),
        user_versions,
    ),
}

_QUARANTINE = Table(
    "quarantine",
    f"{schemas.MESSAGE_SCHEMA}, reason STRING, rejected BOOLEAN, known_topic STRING",
    keys=("known_topic", "topic", *POSITION),
    version=("sent_at",),
    partition_by=("known_topic", "reason"),
)


def get_quarantine_table(job: str) -> Table:
    """Return the table for a job's invalid messages, partitioned by topic and reason."""
    return replace(_QUARANTINE, name=f"quarantine/{job}")


def validate_messages(
    messages: DataFrame, topics: Sequence[str] = tuple(TOPIC_SPECS)
) -> DataFrame:
    """Add each message's parsed `record`, its first failure `reason` and a `rejected` flag.

    Each payload is parsed once, using the combined fields of all the given topics.
    """
    fields = dict.fromkeys(
        field for topic in topics for field in TOPIC_SPECS[topic].fields
    )
    record = F.col("record")
    reason = F.when(~F.col("topic").isin(*topics), "unknown_topic")
    reason = reason.when(record.isNull(), "not_json_object")
    for topic in topics:
        for reason_code, field, parse in TOPIC_SPECS[topic].checks:
            reason = reason.when(
                (F.col("topic") == topic) & parse(record[field]).isNull(), reason_code
            )
    return (
        messages.withColumn(
            "record", evaluate_once(parse_object_fields("payload", fields))
        )
        .withColumn("reason", reason)
        .withColumn("rejected", F.coalesce(F.col("reason") != BAD_VALUE, F.lit(False)))
    )


def get_accepted_records(checked: DataFrame, topic: str) -> DataFrame:
    """Return one topic's accepted messages as typed records, with their position and send time."""
    spec = TOPIC_SPECS[topic]
    accepted = checked.filter((F.col("topic") == topic) & ~F.col("rejected"))
    fields = [f"record.{field}" for field in spec.fields]
    return spec.typed(accepted.select(*POSITION, "sent_at", *fields))


def quarantine_messages(warehouse: Warehouse, job: str, faulty: DataFrame) -> None:
    """Upsert invalid messages into quarantine unmodified. Unknown topics share one partition."""
    topic = F.when(F.col("topic").isin(*TOPIC_SPECS), F.col("topic")).otherwise(UNKNOWN)
    warehouse.open(get_quarantine_table(job)).upsert(
        faulty.withColumn("known_topic", topic)
    )


def _upsert_typed_records(warehouse: Warehouse, checked: DataFrame, topic: str) -> None:
    records = get_accepted_records(checked, topic)
    typed_table = Table(
        f"typed/{topic}", records.schema.toDDL(), POSITION, version=("sent_at",)
    )
    warehouse.open(typed_table).upsert(records)


def topic_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all topics, write one typed table per topic and return the quarantined messages."""
    warehouse = Warehouse(spark, output)
    messages = read_messages(spark, table_path(data_dir, "topic_messages")).distinct()
    checked = materialize(validate_messages(messages))
    invalid_messages = checked.filter(F.col("reason").isNotNull())
    run_concurrently(
        partial(quarantine_messages, warehouse, "validation", invalid_messages),
        *[
            partial(_upsert_typed_records, warehouse, checked, topic)
            for topic in TOPIC_SPECS
        ],
    )
    quarantine = warehouse.open(get_quarantine_table("validation"))
    return quarantine.read().select("seq", "topic", "reason", "rejected", "payload")
