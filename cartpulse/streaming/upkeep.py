"""Compaction for streaming output tables, which accumulate small files with each micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from cartpulse.plans.abuse.alerts import ALERTS
from cartpulse.plans.activity.daily_actives import DAILY_ACTIVES, FIRST_ACTIVE_DAYS
from cartpulse.plans.ingest.snapshots import SNAPSHOTS
from cartpulse.plans.orders.store import ORDERS
from cartpulse.plans.sales.detail import SALES
from cartpulse.plans.sales.users import USER_HISTORY, USERS
from cartpulse.sources.compaction import compact
from cartpulse.sources.files import create_single_row_df
from cartpulse.sources.warehouse import Warehouse
from cartpulse.streaming.alerts import HOPPING_ALERTS
from cartpulse.streaming.devices import DEVICES, SESSIONS
from cartpulse.streaming.orders import HOURLY_TOTALS, ORDER_LEDGER
from cartpulse.streaming.payments import OVERDUE_ORDERS
from cartpulse.streaming.products import HOT_ITEMS, ITEM_REACH
from cartpulse.streaming.sales import UNPAIRED_RECORDS

GROWING_TABLES = (
    ALERTS,
    DAILY_ACTIVES,
    DEVICES,
    FIRST_ACTIVE_DAYS,
    HOPPING_ALERTS,
    HOT_ITEMS,
    HOURLY_TOTALS,
    ITEM_REACH,
    ORDER_LEDGER,
    ORDERS,
    OVERDUE_ORDERS,
    SALES,
    SESSIONS,
    SNAPSHOTS,
    UNPAIRED_RECORDS,
    USER_HISTORY,
    USERS,
)


def compact_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Compact a warehouse table and return its file counts before and after.

    Stop the table's job first, then run it once in drain mode so that no partially completed
    micro-batch is left to replay.
    """
    tables_by_name = {table.name: table for table in GROWING_TABLES}
    if name not in tables_by_name:
        raise ValueError(
            f"unknown table {name!r}; choose one of {', '.join(sorted(tables_by_name))}"
        )
    target_table = Warehouse(spark, warehouse).open(tables_by_name[name])
    files_before = len(target_table.versions().inputFiles())
    compact(target_table)
    files_after = len(target_table.versions().inputFiles())
    return create_single_row_df(
        spark,
        path=target_table.path,
        files_before=files_before,
        files_after=files_after,
    )
