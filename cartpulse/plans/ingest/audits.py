"""Feed audits: late-arriving data, schema drift and column-level changes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions import evaluate_once
from cartpulse.functions.cells import get_cell_value, deduplicate_cells
from cartpulse.functions.json_objects import (
    STRING_TAG,
    parse_tagged_cells,
    get_json_type,
    strip_tag,
)
from cartpulse.functions.text import is_missing
from cartpulse.functions.times import SECOND_MS, utc_date
from cartpulse.operators.ordered import max_before, with_scans
from cartpulse.plans.ingest.changes import extract_changed_rows
from cartpulse.plans.ingest.logs import log_topic
from cartpulse.schemas import RECORD_TABLES
from cartpulse.sources.records import Records

# These thresholds match the batch interval, the alert window and the sale job's tolerance.
DELAY_LIMITS_SECONDS = (5, 300, 3600)

# Each feed is scanned in buckets of 2**18 consecutive sequence numbers.
_SEQ_BUCKET_BITS = 18


def audit_lateness(feeds: DataFrame) -> DataFrame:
    """Summarize redeliveries, delays and out-of-order messages per `feed` and day.

    Input rows must also have `seq`, `ts` and `arrived_at`. A message is out of order if one with
    a lower `seq` in the same feed has a later `ts`.
    """
    delay = (F.unix_millis("arrived_at") - F.col("ts")).alias("delay")
    messages = feeds.groupBy("feed", "seq", "ts", delay).agg(
        F.count("*").alias("copies")
    )
    seq_bucket = F.shiftright("seq", _SEQ_BUCKET_BITS)
    with_running_max = with_scans(
        messages, ["feed"], ["seq"], seq_bucket, newest_before=max_before("ts")
    )
    lag_ms = F.greatest(F.col("newest_before") - F.col("ts"), F.lit(0))
    return with_running_max.groupBy("feed", utc_date("ts").alias("feed_date")).agg(
        F.count("*").alias("messages"),
        F.sum(F.col("copies") - 1).alias("redeliveries"),
        *[
            F.count_if(F.col("delay") > limit * SECOND_MS).alias(f"over_{limit}s")
            for limit in DELAY_LIMITS_SECONDS
        ],
        F.max("delay").alias("max_delay_ms"),
        F.count_if(lag_ms > 0).alias("out_of_order"),
        F.max(lag_ms).alias("max_behind_ms"),
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile redeliveries, delays and ordering in all five feeds to tune allowed lateness."""
    records = Records(spark, data_dir)
    feeds = [
        records.table(name).select(F.lit(name).alias("feed"), "seq", "ts", "arrived_at")
        for name in RECORD_TABLES
    ]
    return audit_lateness(reduce(DataFrame.unionByName, feeds))


def profile_json_fields(requests: DataFrame) -> DataFrame:
    """Return the frequency and date range of each top-level field, by topic and JSON type."""
    parsed = requests.withColumn(
        "cells", evaluate_once(parse_tagged_cells("log_string"))
    )
    # Append a null sentinel cell to count the objects themselves in the same pass.
    cells = F.array_append(deduplicate_cells("cells"), F.lit(None))
    fields = parsed.filter(F.col("cells").isNotNull()).select(
        log_topic(strip_tag(get_cell_value("cells", f"{STRING_TAG}type"))).alias(
            "topic"
        ),
        utc_date(F.unix_millis("received_at")).alias("log_date"),
        cells.alias("cells"),
    )
    field_stats = (
        fields.select("topic", "log_date", F.inline("cells"))
        .groupBy("topic", "col_name", get_json_type("col_value").alias("json_type"))
        .agg(
            F.count("*").alias("requests"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
    )
    object_count = F.max("requests").over(Window.partitionBy("topic"))
    with_share = field_stats.withColumn("share", F.col("requests") / object_count)
    return with_share.filter(F.col("col_name").isNotNull()).select(
        "topic",
        strip_tag("col_name").alias("field_name"),
        "json_type",
        "requests",
        "first_date",
        "last_date",
        "share",
    )


def log_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types clients send, with first-seen dates, to detect schema drift."""
    return profile_json_fields(Records(spark, data_dir).table("log_requests"))


def count_column_changes(entries: DataFrame) -> DataFrame:
    """Count the updates that include, change, populate or clear each column, per table and day."""
    updates = entries.filter((F.col("op") == "UPDATE") & ~is_missing("table_name"))
    rows = extract_changed_rows(updates.dropDuplicates(["seq"]))
    value_pairs = F.map_zip_with(
        F.map_from_entries(deduplicate_cells("before_cols")),
        F.map_from_entries(deduplicate_cells("after_cols")),
        lambda _, before, after: F.struct(before.alias("before"), after.alias("after")),
    )
    cells = rows.select(
        "table_name",
        utc_date("ts").alias("change_date"),
        F.explode(value_pairs).alias("col_name", "values"),
    )
    before = F.col("values.before")
    after = F.col("values.after")
    return cells.groupBy("table_name", "change_date", "col_name").agg(
        F.count("*").alias("updates"),
        F.count_if(~before.eqNullSafe(after)).alias("changed"),
        F.count_if(is_missing(before) & ~is_missing(after)).alias("filled"),
        F.count_if(~is_missing(before) & is_missing(after)).alias("cleared"),
    )


def change_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns database updates change, to show what the insert-only topics miss."""
    return count_column_changes(Records(spark, data_dir).table("change_entries"))
