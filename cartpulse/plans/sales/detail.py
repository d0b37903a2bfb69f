"""The sales table: one denormalized row per order line, with order and buyer attributes."""

import datetime
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import MONEY_TYPE
from cartpulse.functions.text import is_missing, mask_phone_prefix
from cartpulse.functions.times import HOUR_MS, age_on, real_time_ms
from cartpulse.operators.intervals import max_within_tolerance
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.versions import latest
from cartpulse.plans.ingest.rejects import quarantine_records
from cartpulse.session import run_concurrently
from cartpulse.sources.records import Records, line_versions, order_versions
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import KeyedTable, Table, Warehouse

# Maximum difference in send time for a line to match its order.
JOIN_TOLERANCE_MS = HOUR_MS

BUYER_COLUMNS = ("user_gender", "user_age", "user_level")
SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    *BUYER_COLUMNS,
    "sku_price",
    "sku_name",
    "dt",
)

_SALE_VERSION_COLUMNS = ("line_seq", "line_index", "order_seq", "order_index")

# `buyer_updated_at` is the buyer record's timestamp, and is null while the buyer is unknown.
SALES = Table(
    "sales",
    "order_detail_id STRING, order_id STRING, order_status STRING, create_time STRING, "
    "user_id STRING, sku_id STRING, user_gender STRING, user_age INT, user_level STRING, "
    f"sku_price {MONEY_TYPE}, sku_name STRING, line_seq BIGINT, line_index INT, order_seq BIGINT, "
    "order_index INT, buyer_updated_at TIMESTAMP, buyer_seq BIGINT, buyer_index INT, dt DATE",
    keys=("order_detail_id",),
    version=(*_SALE_VERSION_COLUMNS, "buyer_updated_at", "buyer_seq", "buyer_index"),
    partition_by=("dt",),
)


def join_lines_to_orders(
    orders: DataFrame, lines: DataFrame, tolerance_ms: int = JOIN_TOLERANCE_MS
) -> DataFrame:
    """Join each line to its order if they were sent within `tolerance_ms` of each other.

    Both inputs may contain multiple versions. The latest line version with a match is kept, joined
    to the latest order version within tolerance. The result has no quantities or buyer attributes.
    """
    sent_us = F.unix_micros("sent_at").alias("sent_us")
    order = F.struct(
        F.col("seq").alias("order_seq"),
        F.col("row_index").alias("order_index"),
        "order_status",
        "create_time",
        "user_id",
        F.col("create_date").alias("dt"),
    )
    order_rows = orders.select(
        F.col("id").alias("order_id"), sent_us, order.alias("order")
    )
    line_rows = lines.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        sent_us,
        F.col("seq").alias("line_seq"),
        F.col("row_index").alias("line_index"),
        "sku_id",
        "sku_name",
        F.col("order_price").alias("sku_price"),
    )
    matched = max_within_tolerance(
        line_rows, order_rows, "order_id", "sent_us", "order", tolerance_ms * 1000
    )
    flattened = matched.select("*", "order.*").drop("order", "sent_us")
    return latest(flattened, SALES.keys, _SALE_VERSION_COLUMNS)


def with_buyers(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich sales with current buyer attributes, or nulls if the buyer is unknown.

    Age is computed as of the sale date, so reruns give the same result.
    """
    buyers = users.select(
        F.col("id").alias("user_id"),
        F.struct(
            "gender", "birthday", "user_level", "sent_at", "seq", "row_index"
        ).alias("buyer"),
    )
    buyer_attributes = {
        "user_gender": F.col("buyer.gender"),
        "user_age": age_on("buyer.birthday", "dt"),
        "user_level": F.col("buyer.user_level"),
        "buyer_updated_at": F.col("buyer.sent_at"),
        "buyer_seq": F.col("buyer.seq"),
        "buyer_index": F.col("buyer.row_index"),
    }
    return (
        lookup_join(sales, buyers, ["user_id"])
        .withColumns(buyer_attributes)
        .drop("buyer")
    )


def build_sales_without_buyers(records: Records) -> DataFrame:
    """Build sales from the full history, without buyer attributes."""
    orders = order_versions(records.feed("order_info"))
    return join_lines_to_orders(orders, line_versions(records.feed("order_detail")))


def build_all_sales(records: Records) -> DataFrame:
    """Build sales from the full history, including buyer attributes."""
    return with_buyers(build_sales_without_buyers(records), records.users())


def rebuild_sales(records: Records, warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the sales table from the full history, quarantining invalid records."""
    missing_key = F.when(is_missing("id"), "missing_key")
    orders = records.feed("order_info").withColumns(
        {
            "reason": missing_key.when(
                real_time_ms("create_time").isNull(), "bad_time"
            ),
            "consignee_tel": mask_phone_prefix("consignee_tel"),
        }
    )
    validated = {
        "order_info": orders,
        "order_detail": records.feed("order_detail").withColumn("reason", missing_key),
        "user_info": records.feed("user_info").withColumn("reason", missing_key),
    }
    rejected = {
        feed: df.filter(F.col("reason").isNotNull()) for feed, df in validated.items()
    }
    return run_concurrently(
        partial(warehouse.open(SALES).rebuild, build_all_sales(records)),
        partial(quarantine_records, warehouse, "sale_detail_backfill", rejected),
    )


def sale_detail_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the sales table from the full history of orders, lines and users."""
    return rebuild_sales(Records(spark, data_dir), Warehouse(spark, output)).select(
        *SALE_COLUMNS
    )


def backfill_buyers(
    sales: KeyedTable, users: DataFrame, days: Collection[datetime.date] | None = None
) -> DataFrame:
    """Backfill buyer attributes in stored sales from late-arriving user records.

    Returns the sales that were missing a buyer, with a `repaired` flag. Only repaired rows are
    upserted, so a rerun writes nothing.
    """
    missing_buyer = sales.read(days).filter(F.col("buyer_updated_at").isNull())
    is_repaired = F.col("buyer_updated_at").isNotNull()
    enriched = materialize(
        with_buyers(missing_buyer, users).withColumn("repaired", is_repaired)
    )
    sales.upsert(enriched.filter("repaired"))
    return enriched.select(
        "order_detail_id", "dt", "user_id", "repaired", *BUYER_COLUMNS
    )
