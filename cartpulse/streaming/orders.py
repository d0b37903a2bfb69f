"""Streaming jobs for the orders table and its hourly totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE
from cartpulse.operators.joins import matching
from cartpulse.plans.ingest.messages import get_accepted_records
from cartpulse.plans.orders.hourly import HOUR_KEY, hourly_totals
from cartpulse.plans.orders.store import (
    ORDER_COLUMNS,
    ORDERS,
    prepare_orders_for_storage,
)
from cartpulse.schemas import ORDER_TOPIC
from cartpulse.sources.files import partition_values
from cartpulse.sources.records import order_versions, table_path
from cartpulse.sources.scratch import materialize_with_metric
from cartpulse.sources.warehouse import REVISION_COLUMNS, Table
from cartpulse.streaming.consumer import BatchResult, start_consumer
from cartpulse.streaming.deployment import Deployment
from cartpulse.streaming.job import Job

# Each order's current contribution to the hourly totals.
ORDER_LEDGER = Table(
    "order_ledger",
    f"id STRING, create_hour STRING, total_amount {MONEY_TYPE}, {REVISION_COLUMNS}, create_date DATE",
    keys=(*HOUR_KEY, "id"),
    partition_by=("create_date",),
)

HOURLY_TOTALS = Table(
    "hourly_totals",
    f"create_date DATE, create_hour STRING, orders BIGINT, amount {MONEY_TOTAL_TYPE}, "
    f"unpriced_orders BIGINT, {REVISION_COLUMNS}",
    keys=tuple(HOUR_KEY),
)


def start_orders(deployment: Deployment) -> StreamingQuery:
    """Start the job that upserts each order's latest version, with dates added and phone masked."""
    job = Job(deployment, "orders")
    orders_table = deployment.warehouse.open(ORDERS)

    def process_batch(validated: DataFrame, batch_id: int) -> BatchResult:
        rows_stored = orders_table.upsert(
            prepare_orders_for_storage(
                get_accepted_records(validated, ORDER_TOPIC), batch_id
            )
        )
        return BatchResult(rows_stored, passed=rows_stored)

    return start_consumer(job, [ORDER_TOPIC], process_batch)


def order_amount_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored order topic into the orders table and return that table."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "topic_messages"), output
    )
    start_orders(deployment).awaitTermination()
    return deployment.warehouse.open(ORDERS).read().select(*ORDER_COLUMNS)


def _select_order_amounts(order_info: DataFrame) -> DataFrame:
    return order_versions(order_info).select("id", "seq", *HOUR_KEY, "total_amount")


def build_hourly_changelog(versions: DataFrame) -> DataFrame:
    """Return each order's latest version keyed by hour, plus tombstones for its previous hours."""
    hour = F.struct(*HOUR_KEY)
    latest = F.max_by(F.struct(hour.alias("hour"), "total_amount"), "seq")
    orders = versions.groupBy("id").agg(
        latest.alias("newest"), F.collect_set(hour).alias("hours")
    )
    is_stale_hour = F.col("hour") != F.col("newest.hour")
    return orders.withColumn("hour", F.explode("hours")).select(
        "id", "hour.*", "newest.total_amount", is_stale_hour.alias("deleted")
    )


def start_hourly_amounts(deployment: Deployment) -> StreamingQuery:
    """Start the job that incrementally updates hourly order counts and amounts.

    Streaming state holds each order's latest version, so a correction retracts the old amount from
    its previous hour however late it arrives. Only the hours affected by a batch are recomputed,
    and only changed totals are written.
    """
    job = Job(deployment, "hourly_amounts")
    ledger_table, totals_table = map(
        deployment.warehouse.open, (ORDER_LEDGER, HOURLY_TOTALS)
    )

    def update_totals(changes: DataFrame, batch_id: int) -> None:
        affected_keys = F.array(*map(partition_values, HOUR_KEY))
        entries, (days, hours) = materialize_with_metric(changes, affected_keys)
        ledger_table.upsert(entries.withColumn("revision", F.lit(batch_id)))

        def filter_affected_hours(df: DataFrame) -> DataFrame:
            candidates = df.filter(F.col("create_hour").isin(hours))
            return matching(candidates, entries.select(HOUR_KEY))

        totals_table.sync(
            hourly_totals(ledger_table.read(days, filter_affected_hours)),
            scope=filter_affected_hours,
        )

    changelog = build_hourly_changelog(job.feed("order_info", _select_order_amounts))
    return job.start_batches(changelog, update_totals)


def hourly_amount_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the stored orders into the hourly totals table and return that table."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_hourly_amounts(deployment).awaitTermination()
    return deployment.warehouse.open(HOURLY_TOTALS).read().drop("revision")
