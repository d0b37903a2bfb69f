"""Detect orders not paid by their deadline. Revenue reports still include these orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.cells import get_cell_value
from cartpulse.functions.numbers import MONEY_TYPE, bucket_index, money
from cartpulse.functions.text import null_if_empty
from cartpulse.functions.times import DAY_MS, real_time_ms
from cartpulse.operators.joins import matching
from cartpulse.plans.ingest.changes import SHOP_DATABASE, is_row_change
from cartpulse.sources.files import create_single_row_df
from cartpulse.sources.scratch import materialize_with_metric
from cartpulse.sources.warehouse import REVISION_COLUMNS, KeyedTable, Table
from cartpulse.streaming.deployment import Deployment
from cartpulse.streaming.job import Job

OVERDUE_COLUMNS = ("order_id", "user_id", "total_amount", "deadline_ts", "paid_ts")
_PAYMENT_SCHEMA = (
    f"order_id STRING, user_id STRING, total_amount {MONEY_TYPE}, deadline_ts BIGINT, paid_ts BIGINT, "
    f"{REVISION_COLUMNS}"
)

OVERDUE_ORDERS = Table("overdue_orders", _PAYMENT_SCHEMA, keys=("order_id",))

# Orders with no on-time payment yet, partitioned by deadline day (days since the epoch).
PAYMENT_DEADLINES = Table(
    "payment_deadlines",
    f"{_PAYMENT_SCHEMA}, deadline_day BIGINT",
    keys=("deadline_day", "order_id"),
    partition_by=("deadline_day",),
)

# High-water mark of the CDC log's commit time at the end of each batch.
PAYMENT_CLOCK = Table(
    "payment_clock",
    "ts BIGINT, batch_id BIGINT",
    keys=("batch_id",),
    version=("ts",),
    partition_by=("batch_id",),
)


def get_payment_states(entries: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Return each order's payment deadline and first payment time.

    The deadline comes from the order's first insert, if that insert is awaiting payment.
    `deadline_days` lists the deadline days across all of its inserts. Non-order entries are grouped
    into one row with a null order ID, so the maximum `seen_ts` is the log's latest commit time.
    """
    is_order_change = is_row_change(database) & (F.col("table_name") == "order_info")
    after_images = F.when(is_order_change, F.col("row_data.after_cols"))
    rows = entries.select(
        "seq", "ts", "op", F.posexplode_outer(after_images).alias("row_index", "image")
    )

    def get_field(name: str) -> Column:
        return get_cell_value("image", name)

    is_insert = F.col("op") == "INSERT"
    awaits_payment = is_insert & (get_field("order_status") == "created")
    deadline = F.when(awaits_payment, real_time_ms(get_field("expire_time")))
    insert_record = F.struct(
        "seq",
        "row_index",
        get_field("user_id").alias("user_id"),
        money(get_field("total_amount")).alias("total_amount"),
        deadline.alias("deadline_ts"),
    )
    is_payment = (F.col("op") == "UPDATE") & (get_field("order_status") == "paid")
    orders = rows.groupBy(null_if_empty(get_field("id")).alias("order_id")).agg(
        F.min(F.when(is_insert, insert_record)).alias("insert"),
        F.min(F.when(is_payment, F.col("ts"))).alias("paid_ts"),
        F.collect_set(bucket_index(deadline, DAY_MS)).alias("deadline_days"),
        F.max("ts").alias("seen_ts"),
    )
    return orders.select("*", "insert.*").select(
        *OVERDUE_COLUMNS, "deadline_days", "seen_ts"
    )


def _not_paid_in_time() -> Column:
    deadline_ts = F.col("deadline_ts")
    paid_ts = F.col("paid_ts")
    return deadline_ts.isNotNull() & (paid_ts.isNull() | (paid_ts > deadline_ts))


def _build_deadline_changelog(orders: DataFrame, since_ms: int) -> DataFrame:
    """Return orders not paid in time keyed by deadline day, plus tombstones for all other entries.

    Days before `since_ms` are omitted, since those partitions are never read again.
    """
    day = F.col("deadline_day")
    exploded = orders.withColumn("deadline_day", F.explode("deadline_days"))
    is_pending = _not_paid_in_time() & (day == bucket_index("deadline_ts", DAY_MS))
    return exploded.filter(day >= since_ms // DAY_MS).withColumn("deleted", ~is_pending)


def _filter_due_orders(
    deadlines_table: KeyedTable, since_ms: int, now_ms: int
) -> DataFrame:
    """Return the pending orders whose deadline is in `[since_ms, now_ms)`."""
    day_range = range(since_ms // DAY_MS, now_ms // DAY_MS + 1)
    days = [day for day in deadlines_table.partitions() if int(day) in day_range]
    return deadlines_table.read(days).filter(
        F.col("deadline_ts").between(since_ms, now_ms - 1)
    )


def start_unpaid_orders(
    deployment: Deployment, database: str = SHOP_DATABASE
) -> StreamingQuery:
    """Start the job that maintains the table of orders not paid by their deadline.

    Deadlines are evaluated in event time, using the CDC log's commit timestamps. Each batch
    re-evaluates changed orders and pending orders whose deadline has just passed. A late-arriving
    payment that was made on time removes its order from the table.
    """
    job = Job(deployment, "unpaid_orders")
    overdue_table, deadlines_table, clock_table = map(
        deployment.warehouse.open, (OVERDUE_ORDERS, PAYMENT_DEADLINES, PAYMENT_CLOCK)
    )

    def update_overdue_orders(batch: DataFrame, batch_id: int) -> None:
        states, batch_max_ms = materialize_with_metric(batch, F.max("seen_ts"))
        previous_clock = clock_table.versions([batch_id - 1])
        since_ms = previous_clock.agg(
            F.coalesce(F.max("ts"), F.lit(batch_max_ms))
        ).first()[0]
        if since_ms is None:
            return
        now_ms = since_ms if batch_max_ms is None else max(since_ms, batch_max_ms)
        revision = F.lit(batch_id)

        changed_orders = states.filter(
            F.col("order_id").isNotNull() & (F.size("deadline_days") > 0)
        )
        deadlines_table.upsert(
            _build_deadline_changelog(changed_orders, since_ms).withColumn(
                "revision", revision
            )
        )
        due_orders = _filter_due_orders(deadlines_table, since_ms, now_ms)
        candidates = changed_orders.unionByName(due_orders, allowMissingColumns=True)
        is_overdue = _not_paid_in_time() & (F.col("deadline_ts") < now_ms)
        not_overdue = candidates.filter(~is_overdue)
        existing_ids = overdue_table.holding(not_overdue.select("order_id")).select(
            "order_id"
        )
        changes = candidates.filter(is_overdue).union(
            matching(not_overdue, existing_ids)
        )
        overdue_table.upsert(
            changes.withColumns({"deleted": ~is_overdue, "revision": revision})
        )
        clock_table.upsert(
            create_single_row_df(deployment.spark, batch_id=batch_id, ts=now_ms)
        )

    states = get_payment_states(job.feed("change_entries"), database)
    return job.start_batches(states, update_overdue_orders)


def unpaid_order_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Process the stored CDC log and return the orders that were not paid by their deadline."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_unpaid_orders(deployment).awaitTermination()
    return deployment.warehouse.open(OVERDUE_ORDERS).read().select(*OVERDUE_COLUMNS)
