"""User dimension: current records, SCD Type 2 history and point-in-time lookups for orders."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import non_empty
from cartpulse.functions.times import age_on
from cartpulse.operators.joins import lookup_join, matching
from cartpulse.operators.ordered import (
    as_of_join,
    min_after,
    with_scans,
    sum_before,
    time_slice_id,
    with_previous,
)
from cartpulse.operators.versions import latest
from cartpulse.plans.sales.detail import SALES, backfill_buyers
from cartpulse.schemas import (
    POSITION,
    POSITION_COLUMNS,
    USER_FIELDS,
    string_columns_ddl,
)
from cartpulse.sources.records import Records, user_versions
from cartpulse.sources.replay import split_into_loads
from cartpulse.sources.scratch import materialize, temporary_tables
from cartpulse.sources.warehouse import REVISION_COLUMNS, Table, Warehouse

TRACKED_COLUMNS = ("login_name", "user_level", "birthday", "gender")
HISTORY_COLUMNS = (
    "id",
    "version",
    *TRACKED_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
)

USERS = Table(
    "users",
    "id STRING, login_name STRING, user_level STRING, birthday DATE, gender STRING, "
    f"sent_at TIMESTAMP, {POSITION_COLUMNS}",
    keys=("id",),
    version=("sent_at", *POSITION),
)

# Unchanged versions are retained: a late-arriving earlier version can make them start a new period.
USER_VERSIONS = Table(
    "user_versions",
    f"{string_columns_ddl(USER_FIELDS)}, ts BIGINT, seq BIGINT",
    keys=("id", "ts"),
    version=("seq",),
)

USER_HISTORY = Table(
    "user_history",
    f"id STRING, version INT, {string_columns_ddl(TRACKED_COLUMNS)}, valid_from BIGINT, valid_to BIGINT, "
    f"is_current BOOLEAN, {REVISION_COLUMNS}",
    keys=("id", "version"),
)


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 periods per user. A user's versions must have distinct `ts`."""
    tracked = versions.select(
        "id", "ts", "seq", F.struct(*TRACKED_COLUMNS).alias("values")
    )
    lagged = with_previous(tracked, "id", "values")
    changes = lagged.filter(~F.col("values").eqNullSafe(F.col("previous.values")))
    periods = with_scans(
        materialize(changes.select("id", "ts", "values")),
        ["id"],
        ["ts"],
        time_slice_id("ts"),
        earlier=sum_before(F.lit(1)),
        valid_to=min_after("ts"),
    )
    return periods.select(
        "id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "values.*",
        F.col("ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_history(warehouse: Warehouse, batch: DataFrame) -> int:
    """Merge a batch of user records into the history and return the number of changed periods.

    Periods for users in the batch are recomputed from all their versions, so the merge is
    idempotent and handles late-arriving versions.
    """
    versions_table = warehouse.open(USER_VERSIONS)
    valid_records = batch.filter(non_empty("id"))
    versions_table.upsert(valid_records)

    def filter_to_batch_users(df: DataFrame) -> DataFrame:
        return matching(df, valid_records.select("id"))

    with temporary_tables():
        periods = build_validity_periods(
            versions_table.read(scope=filter_to_batch_users)
        )
        return warehouse.open(USER_HISTORY).sync(periods, scope=filter_to_batch_users)


def user_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally merge user versions into the SCD Type 2 history table."""
    warehouse = Warehouse(spark, output)
    for batch in split_into_loads(Records(spark, data_dir).table("user_info"), loads):
        merge_history(warehouse, batch)
    return warehouse.open(USER_HISTORY).read().select(*HISTORY_COLUMNS)


def with_buyers_at_order_time(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrich each order with its buyer's attributes as of order time and their current level."""
    history = versions.select(
        F.col("id").alias("user_id"), "ts", "seq", "user_level", "gender", "birthday"
    )
    order_events = orders.select(
        F.col("id").alias("order_id"), "user_id", "created_ms", "create_date"
    )
    enriched_orders = as_of_join(
        order_events, history, "user_id", at="created_ms", name="buyer"
    )
    current_levels = latest(history, ["user_id"], ["ts", "seq"]).select(
        "user_id", F.col("user_level").alias("current_level")
    )
    return lookup_join(enriched_orders, current_levels, ["user_id"]).select(
        "order_id",
        "user_id",
        F.col("buyer.ts").alias("version_ts"),
        "buyer.user_level",
        F.col("buyer.gender").alias("user_gender"),
        age_on("buyer.birthday", "create_date").alias("user_age"),
        "current_level",
    )


def order_buyer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's buyer level, gender and age as of order time, plus the current level."""
    records = Records(spark, data_dir)
    return with_buyers_at_order_time(
        records.orders(), user_versions(records.feed("user_info"))
    )


def repair_sale_buyers(
    spark: SparkSession, warehouse: str, day: datetime.date | None = None
) -> DataFrame:
    """Backfill buyer attributes on sales from the user table, for one day or all by default."""
    store = Warehouse(spark, warehouse)
    return backfill_buyers(
        store.open(SALES), store.open(USERS).read(), [day] if day else None
    )
