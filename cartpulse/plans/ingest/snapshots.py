"""Current snapshots of the database's tables, merged from its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.cells import get_cell_value, deduplicate_cells
from cartpulse.functions.text import is_missing, non_empty
from cartpulse.plans.ingest.changes import (
    ROW_OPERATIONS,
    SHOP_DATABASE,
    extract_changed_rows,
    latest_row_image,
)
from cartpulse.plans.ingest.rejects import quarantine_records
from cartpulse.schemas import POSITION, POSITION_COLUMNS
from cartpulse.sources.records import Records
from cartpulse.sources.replay import split_into_loads
from cartpulse.sources.scratch import cached
from cartpulse.sources.warehouse import Table, Warehouse

REPLICATED_TABLES = ("order_info", "order_detail", "user_info")

SNAPSHOTS = Table(
    "snapshots",
    f"row_id STRING, {POSITION_COLUMNS}, op STRING, col_names ARRAY<STRING>, "
    "col_values ARRAY<STRING>, deleted BOOLEAN, table_name STRING",
    keys=("table_name", "row_id"),
    version=POSITION,
    partition_by=("table_name",),
)


def extract_snapshot_changes(
    entries: DataFrame, database: str = SHOP_DATABASE
) -> DataFrame:
    """Extract the replicated tables' inserts, updates and deletes, with row ids and values."""
    changes = extract_changed_rows(entries, database).filter(
        F.col("table_name").isin(*REPLICATED_TABLES) & F.col("op").isin(*ROW_OPERATIONS)
    )
    row_images = changes.withColumn("image", latest_row_image()).withColumn(
        "cells", deduplicate_cells("image")
    )
    return row_images.select(
        "table_name",
        get_cell_value("cells", "id").alias("row_id"),
        *POSITION,
        "op",
        F.col("cells.col_name").alias("col_names"),
        F.col("cells.col_value").alias("col_values"),
        (F.col("op") == "DELETE").alias("deleted"),
    )


def merge_changes(
    warehouse: Warehouse, entries: DataFrame, database: str = SHOP_DATABASE
) -> None:
    """Upsert one incremental load of the change log into the snapshots.

    Each row keeps the change with the highest position, and deletes are stored as tombstones.
    Loads may therefore be out of order, duplicated or partial: an older change never overwrites
    a newer one or restores a deleted row.
    """
    snapshots = warehouse.open(SNAPSHOTS)
    with cached(extract_snapshot_changes(entries, database)) as changes:
        missing_id_rows = changes.filter(is_missing("row_id")).withColumn(
            "reason", F.lit("missing_key")
        )
        quarantine_records(warehouse, "snapshots", {"change_entries": missing_id_rows})
        snapshots.upsert(snapshots.winners(changes.filter(non_empty("row_id"))))


def change_snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally merge the change log into snapshots of the order, line and user tables."""
    warehouse = Warehouse(spark, output)
    for entries in split_into_loads(
        Records(spark, data_dir).table("change_entries"), loads
    ):
        merge_changes(warehouse, entries)
    snapshots = (
        warehouse.open(SNAPSHOTS)
        .read()
        .withColumnsRenamed({"seq": "last_seq", "op": "last_op"})
    )
    return snapshots.select(
        "table_name", "row_id", "last_seq", "last_op", "col_names", "col_values"
    )
