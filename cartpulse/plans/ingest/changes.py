"""Change data capture (CDC): extract changed rows from the change log and route them to topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions import evaluate_once
from cartpulse.functions.cells import deduplicate_cells
from cartpulse.functions.json_objects import parse_object_cells
from cartpulse.schemas import LINE_TOPIC, ORDER_TOPIC, POSITION, USER_TOPIC

SHOP_DATABASE = "shop"
ALL_TABLES = ".*"

ROW_OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# The changes consumed by downstream jobs, as (table, operations, topic).
ROUTES = (
    ("order_info", ("INSERT",), ORDER_TOPIC),
    ("order_detail", ("INSERT",), LINE_TOPIC),
    ("user_info", ("INSERT", "UPDATE"), USER_TOPIC),
)


def is_row_change(database: str) -> Column:
    """Match entries that change rows in `database`, excluding transaction markers and heartbeats."""
    return (F.col("entry_type") == "ROWDATA") & (F.col("db_name") == database)


def extract_changed_rows(
    entries: DataFrame, database: str = SHOP_DATABASE
) -> DataFrame:
    """Explode a database's entries into changed rows with their position and before/after images.

    Redelivered entries are not deduplicated here.
    """
    row_entries = entries.filter(is_row_change(database))
    entry_cols = "seq", "ts", "table_name", "op"
    exploded = row_entries.select(
        *entry_cols, F.posexplode("row_data").alias("row_index", "images")
    )
    return exploded.select(*entry_cols, "row_index", "images.*")


def latest_row_image() -> Column:
    """Return the after image for an insert or update, and the before image for a delete."""
    return F.when(F.col("op") == "DELETE", F.col("before_cols")).otherwise(
        F.col("after_cols")
    )


def _change_topic() -> Column:
    return F.coalesce(
        *[
            F.when(
                (F.col("table_name") == table) & F.col("op").isin(*operations), topic
            )
            for table, operations, topic in ROUTES
        ]
    )


def route_changes(
    entries: DataFrame, database: str = SHOP_DATABASE, tables: str = ALL_TABLES
) -> DataFrame:
    """Build one message per routed change, with the row's new values as a JSON object of strings.

    `tables` is a regular expression that must fully match "database.table".
    """
    subscribed = entries.filter(
        F.concat_ws(".", "db_name", "table_name").rlike(rf"^(?:{tables})\z")
    )
    rows = extract_changed_rows(subscribed, database).withColumn(
        "topic", _change_topic()
    )
    has_values = F.exists("after_cols", lambda cell: cell["col_name"].isNotNull())
    return rows.filter(F.col("topic").isNotNull() & has_values).select(
        *POSITION,
        F.timestamp_millis("ts").alias("sent_at"),
        F.to_json(F.map_from_entries(deduplicate_cells("after_cols"))).alias("payload"),
        "topic",
    )


def describe_changes(messages: DataFrame) -> DataFrame:
    """Return published changes with the column names and values parsed from their payloads."""
    return messages.withColumn(
        "cells", evaluate_once(parse_object_cells("payload"))
    ).select(
        *POSITION,
        "topic",
        F.unix_millis("sent_at").alias("ts"),
        F.col("cells.col_name").alias("col_names"),
        F.col("cells.col_value").alias("col_values"),
        F.col("payload").alias("message"),
    )
