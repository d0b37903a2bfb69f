"""Streaming jobs that join orders, order lines and user accounts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.numbers import MONEY_TYPE, bucket_index
from cartpulse.operators.intervals import union_intervals, with_covered
from cartpulse.operators.joins import lookup_join, matching
from cartpulse.plans.ingest.messages import get_accepted_records
from cartpulse.plans.sales.detail import (
    JOIN_TOLERANCE_MS,
    SALE_COLUMNS,
    SALES,
    join_lines_to_orders,
    with_buyers,
)
from cartpulse.plans.sales.users import USERS
from cartpulse.schemas import (
    LINE_TOPIC,
    ORDER_TOPIC,
    POSITION,
    POSITION_COLUMNS,
    USER_FIELDS,
    USER_TOPIC,
)
from cartpulse.session import meanwhile
from cartpulse.sources.files import partition_values
from cartpulse.sources.records import line_versions, order_versions, table_path
from cartpulse.sources.scratch import cached, materialize
from cartpulse.sources.warehouse import KeyedTable, Table, Warehouse
from cartpulse.streaming.consumer import BatchResult, start_consumer
from cartpulse.streaming.deployment import Deployment, start_stages
from cartpulse.streaming.job import Job

SALE_TOPICS = (ORDER_TOPIC, LINE_TOPIC, USER_TOPIC)

_JOIN_SIDE_SCHEMA = "side STRING, id STRING, order_id STRING, ts BIGINT"
_SALE_INPUT_SCHEMA = (
    f"{_JOIN_SIDE_SCHEMA}, {POSITION_COLUMNS}, sent_at TIMESTAMP, order_status STRING, create_time STRING, "
    f"user_id STRING, create_date DATE, sku_id STRING, sku_name STRING, order_price {MONEY_TYPE}"
)

# Once any version of a record matches, its tombstone permanently supersedes all other versions.
UNPAIRED_RECORDS = Table(
    "unpaired_records",
    f"{_JOIN_SIDE_SCHEMA}, seq BIGINT, deleted BOOLEAN",
    keys=("side", "id"),
    version=("deleted", "seq"),
)

# Keys of records that have matched in any version, so later versions are not reported as unmatched.
_PAIRED_RECORDS = Table(
    "paired_records", "id STRING, side STRING", keys=("id", "side"), version=()
)


def start_users(deployment: Deployment) -> StreamingQuery:
    """Start the job that upserts the latest version of each account into the user table."""
    job = Job(deployment, "users")
    users = deployment.warehouse.open(USERS)

    def process_batch(validated_batch: DataFrame, _: int) -> BatchResult:
        upserted_count = users.upsert(
            users.winners(get_accepted_records(validated_batch, USER_TOPIC))
        )
        return BatchResult(upserted_count, passed=upserted_count)

    return start_consumer(job, [USER_TOPIC], process_batch)


def user_dimension_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the user job over the stored user topic and return the user table."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "topic_messages"), output
    )
    start_users(deployment).awaitTermination()
    users = deployment.warehouse.open(USERS).read()
    return users.select(*USER_FIELDS, F.col("sent_at").alias("updated_at"))


def _union_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union orders and lines, giving each row its join `side` and the join key `order_id`."""
    tagged_orders = orders.withColumns(
        {"side": F.lit("order"), "order_id": F.col("id")}
    )
    return tagged_orders.unionByName(
        lines.withColumn("side", F.lit("line")), allowMissingColumns=True
    )


def _get_join_candidates(new_records: DataFrame, history: DataFrame) -> DataFrame:
    """Filter the journal to a batch's orders and lines and all rows that could join to them."""
    time_bucket = bucket_index("ts", JOIN_TOLERANCE_MS)
    candidate_buckets = F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias(
        "stretch"
    )
    return matching(
        history, new_records.select("order_id", candidate_buckets), stretch=time_bucket
    )


def _get_sales_for_accounts(sales: KeyedTable, accounts: DataFrame) -> DataFrame:
    """Return the accounts' stored sales, reading only buyer ids from partitions with no match."""
    buyer_ids = accounts.select(F.col("id").alias("user_id"))
    partition_dates = sales.holding(buyer_ids).agg(partition_values("dt")).first()[0]
    return matching(sales.versions(partition_dates), buyer_ids)


def start_pairing(deployment: Deployment) -> StreamingQuery:
    """Start the job that joins orders to lines, enriches them with the buyer and upserts the sales.

    Both sides are buffered in a journal, so they join regardless of arrival order or lateness.
    The job also consumes account updates. It applies them first in each micro-batch, stores those
    not yet in the user table, and updates the accounts' existing sales. The result is therefore
    independent of batch boundaries, restarts and the user job's progress. Only changed sales are
    written.
    """
    job = Job(deployment, "sales")
    sales, users = map(deployment.warehouse.open, (SALES, USERS))
    pending_users = Warehouse(deployment.spark, job.state).open(USERS)
    journal = job.journal("sale_parts", _SALE_INPUT_SCHEMA, key="order_id")

    def upsert_sales(joined: DataFrame, accounts: DataFrame) -> int:
        affected_sales = materialize(
            joined.union(
                _get_sales_for_accounts(sales, accounts).select(joined.columns)
            )
        )
        user_ids = accounts.select("id").union(affected_sales.select("user_id"))
        existing_accounts = materialize(
            users.holding(user_ids).union(pending_users.holding(user_ids))
        )
        accounts = accounts.select(existing_accounts.columns)
        new_versions = accounts.join(existing_accounts, ["id", *POSITION], "left_anti")
        with meanwhile(
            lambda: new_versions.isEmpty() or pending_users.upsert(new_versions)
        ):
            return sales.upsert(
                with_buyers(
                    affected_sales, users.winners(existing_accounts.union(accounts))
                )
            )

    def process_batch(validated_batch: DataFrame, _: int) -> BatchResult:
        orders, lines, accounts = (
            get_accepted_records(validated_batch, topic) for topic in SALE_TOPICS
        )
        new_records = _union_orders_and_lines(orders, lines).withColumn(
            "ts", F.unix_millis("sent_at")
        )
        is_order = F.col("side") == "order"
        with journal.recording(new_records, JOIN_TOLERANCE_MS) as history:
            candidates = materialize(_get_join_candidates(new_records, history))
            return BatchResult(
                upsert_sales(
                    join_lines_to_orders(
                        candidates.filter(is_order), candidates.filter(~is_order)
                    ),
                    accounts,
                )
            )

    return start_consumer(job, SALE_TOPICS, process_batch)


def start_sales(deployment: Deployment) -> list[StreamingQuery]:
    """Start the jobs that maintain the user and sales tables. They run independently."""
    start_user_job = partial(start_users, deployment)
    start_join_job = partial(start_pairing, deployment)
    return start_stages(deployment, [start_user_job, start_join_job])


def sale_detail_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sales jobs over the stored order, line and user topics and return the sales table."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "topic_messages"), output
    )
    start_sales(deployment)
    return deployment.warehouse.open(SALES).read().select(*SALE_COLUMNS)


def _select_order_timestamps(order_info: DataFrame) -> DataFrame:
    return order_versions(order_info).select("id", "ts", "seq")


def _select_line_timestamps(order_detail: DataFrame) -> DataFrame:
    return line_versions(order_detail).select("id", "order_id", "ts", "seq")


def filter_paired_rows(df: DataFrame, keep: Column | bool = False) -> DataFrame:
    """Return the orders and lines that match a row on the other side within the join tolerance.

    Unmatched rows are also retained where `keep` is true. The `paired` column flags matched rows.
    """
    keys = ["order_id", "side"]
    interval_ms = 2 * JOIN_TOLERANCE_MS + 1
    other_side = F.when(F.col("side") == "order", "line").otherwise("order")
    swapped_sides = df.withColumn("side", other_side)
    match_intervals = union_intervals(
        swapped_sides, keys, F.col("ts") - JOIN_TOLERANCE_MS, interval_ms
    )
    flagged = with_covered(df, F.col("ts"), match_intervals, keys, interval_ms)
    return flagged.filter(F.col("covered") | keep).withColumnRenamed(
        "covered", "paired"
    )


def _build_unpaired_changelog(
    new_records: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return an upsert per new unmatched record and a key-only tombstone per matched record."""
    records = new_records.withColumn("is_new", F.lit(True)).unionByName(
        candidates.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    is_paired = F.col("paired")
    value_columns = [
        F.when(~is_paired, F.col(name)).alias(name)
        for name in ("order_id", "ts", "seq")
    ]
    flagged = filter_paired_rows(records, keep=F.col("is_new"))
    return flagged.select(
        *UNPAIRED_RECORDS.keys, *value_columns, is_paired.alias("deleted")
    )


def start_join_timeouts(deployment: Deployment) -> StreamingQuery:
    """Start the job that tracks orders and lines with no match within the one-hour join tolerance.

    A record is inserted on arrival and deleted once any of its versions matches. Records that match
    in their own micro-batch are never written, so only initially unmatched records add read cost.
    """
    job = Job(deployment, "join_timeouts")
    unpaired_table = deployment.warehouse.open(UNPAIRED_RECORDS)
    paired_table = Warehouse(deployment.spark, job.state).open(_PAIRED_RECORDS)
    journal = job.journal(
        "pairing_times", f"{_JOIN_SIDE_SCHEMA}, seq BIGINT", key="order_id"
    )

    def apply_changelog(changelog: DataFrame) -> None:
        paired_keys = changelog.filter("deleted").select(*UNPAIRED_RECORDS.keys)
        # Materialize separately so Spark can avoid shuffling `paired_table` when this side is small.
        unpaired = materialize(changelog.filter(~F.col("deleted")))
        previously_paired = paired_table.holding(unpaired.select("id")).distinct()
        upserts = lookup_join(
            unpaired, previously_paired, UNPAIRED_RECORDS.keys, "left_anti"
        )
        deletes = unpaired_table.read(scope=partial(matching, keys=paired_keys))
        with meanwhile(partial(paired_table.upsert, paired_keys)):
            unpaired_table.upsert(
                upserts.unionByName(deletes.withColumn("deleted", F.lit(True)))
            )

    def process_batch(batch: DataFrame, _: int) -> None:
        with (
            cached(batch),
            journal.recording(batch, JOIN_TOLERANCE_MS, earlier_only=True) as history,
        ):
            candidates = materialize(_get_join_candidates(batch, history).drop("seq"))
            apply_changelog(
                materialize(
                    unpaired_table.winners(_build_unpaired_changelog(batch, candidates))
                )
            )

    orders = job.feed("order_info", _select_order_timestamps)
    lines = job.feed("order_detail", _select_line_timestamps)
    return job.start_batches(_union_orders_and_lines(orders, lines), process_batch)


def join_timeout_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Run the join timeout job over the stored orders and lines and return the unmatched ones."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_join_timeouts(deployment).awaitTermination()
    expired_ts = (F.col("ts") + JOIN_TOLERANCE_MS).alias("expired_ts")
    return (
        deployment.warehouse.open(UNPAIRED_RECORDS)
        .read()
        .select("side", "id", "order_id", "ts", expired_ts)
    )
