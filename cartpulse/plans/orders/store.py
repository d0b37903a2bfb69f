"""Definition, compaction and export of the orders table used by the revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import MONEY_TYPE, money_sum
from cartpulse.functions.text import mask_phone_prefix, mask_phone_suffix
from cartpulse.schemas import (
    ORDER_FIELDS,
    POSITION,
    POSITION_COLUMNS,
    string_columns_ddl,
)
from cartpulse.sources.compaction import compact
from cartpulse.sources.files import replace_partitions
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Table, Warehouse

ORDER_COLUMNS = (*ORDER_FIELDS, "create_date", "create_hour")

ORDERS = Table(
    "orders",
    f"{string_columns_ddl(field for field in ORDER_FIELDS if field != 'total_amount')}, "
    f"total_amount {MONEY_TYPE}, create_hour STRING, {POSITION_COLUMNS}, load_id BIGINT, "
    "create_date DATE",
    keys=("id",),
    version=POSITION,
    partition_by=("create_date",),
)


def prepare_orders_for_storage(orders: DataFrame, load_id: int = 0) -> DataFrame:
    """Mask phone numbers and add `load_id` before writing to the orders table.

    The recipient name and address are stored unmasked.
    """
    return orders.withColumns(
        {"consignee_tel": mask_phone_prefix("consignee_tel"), "load_id": F.lit(load_id)}
    )


def compact_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact the orders table and report daily row counts before and after.

    Only the latest version of each order is kept, even if older ones are in other date partitions.
    """
    orders = Warehouse(spark, warehouse).open(ORDERS)
    before = orders.versions().select(
        "create_date", "load_id", F.lit(False).alias("kept")
    )
    compact(orders)
    after = orders.versions().select(
        "create_date", "total_amount", F.lit(True).alias("kept")
    )
    combined = before.unionByName(after, allowMissingColumns=True)
    return combined.groupBy("create_date").agg(
        F.count_distinct("load_id").alias("loads"),
        F.count_if(~F.col("kept")).alias("rows_before"),
        F.count_if("kept").alias("rows_after"),
        money_sum("total_amount").alias("amount_after"),
    )


def to_export_records(orders: DataFrame) -> DataFrame:
    """Serialize each order to a JSON `record` column, masking the phone number suffix."""
    masked = orders.withColumn("consignee_tel", mask_phone_suffix("consignee_tel"))
    record = F.to_json(F.struct(*ORDER_COLUMNS)).alias("record")
    return masked.select(
        "id", "consignee_tel", "create_date", "create_hour", "total_amount", record
    )


def order_masked_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all orders as JSON Lines files partitioned by day, with masked phone numbers."""
    export_records = materialize(to_export_records(Records(spark, data_dir).orders()))
    path = Warehouse(spark, output).path("order_export")
    json_lines = export_records.select("record", "create_date")
    replace_partitions(json_lines, path, "create_date", file_format="text")
    return export_records
