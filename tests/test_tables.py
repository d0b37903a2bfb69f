"""Tests for batch jobs that maintain tables: backfills, merges, compaction and export."""

import datetime
import json
import random

from cartpulse.plans.activity.daily_actives import (
    DAILY_ACTIVES,
    SEEN_DEVICES,
    daily_active_backfill,
    deduplicate_hourly_loads,
)
from cartpulse.plans.ingest.rejects import get_rejects_table
from cartpulse.plans.orders.store import (
    ORDERS,
    compact_orders,
    prepare_orders_for_storage,
)
from cartpulse.plans.sales.users import HISTORY_COLUMNS, USER_HISTORY, merge_history
from cartpulse.sources.records import Records, order_versions
from cartpulse.sources.warehouse import Warehouse
from tests.support import DAY, timestamp_at, order, record, collect_rows

NEXT_DAY = DAY + datetime.timedelta(days=1)


def test_backfill_of_one_local_day_leaves_other_days_unchanged(spark, shop, output):
    last_second = 16 * 3600 - 1
    next_day_start = 16 * 3600
    shop.land(
        "startup_log",
        [record(last_second, mid="a"), record(next_day_start, mid="a"), record(0)],
    )
    daily_active_backfill(spark, shop.path, output)
    shop.land(
        "startup_log", [record(last_second, mid="b"), record(next_day_start, mid="b")]
    )
    backfilled_df = daily_active_backfill(
        spark, shop.path, output, first_day=NEXT_DAY, last_day=NEXT_DAY
    )
    assert collect_rows(backfilled_df, "log_date", "mid") == [
        (NEXT_DAY, "a"),
        (NEXT_DAY, "b"),
    ]
    actives_df = Warehouse(spark, output).open(DAILY_ACTIVES).read()
    expected = [(DAY, "a", "23"), (NEXT_DAY, "a", "00"), (NEXT_DAY, "b", "00")]
    assert collect_rows(actives_df, "log_date", "mid", "log_hour") == expected
    assert (
        Warehouse(spark, output)
        .open(get_rejects_table("daily_active_backfill"))
        .read()
        .count()
        == 1
    )


def test_incremental_load_is_deduplicated_against_stored_devices(spark, shop, output):
    late_arrival = {"arrived_at": timestamp_at(90_000)}
    launches = [
        record(0, mid="a"),
        *[record(5, mid=mid, **late_arrival) for mid in "abb"],
    ]
    shop.land("startup_log", launches)
    seen_devices = Warehouse(spark, output).open(SEEN_DEVICES)
    launches_df = Records(spark, shop.path).launches()
    deduplicate_hourly_loads(
        launches_df.filter(launches_df.seq == launches[0]["seq"]), seen_devices
    )
    report_df = deduplicate_hourly_loads(
        launches_df.filter(launches_df.seq > launches[0]["seq"]), seen_devices
    )
    assert collect_rows(report_df.drop("load_hour")) == [(3, 2, 1, 1)]


def test_late_versions_split_and_merge_validity_intervals(spark, shop, output):
    levels = [(0, "1"), (20_000, "1"), (10_000, "2"), (10_000, "1")]
    versions = [record(seconds, id="u", user_level=level) for seconds, level in levels]
    shop.land("user_info", versions)
    warehouse = Warehouse(spark, output)
    users_df = Records(spark, shop.path).table("user_info")

    def merge_versions(*indices):
        return merge_history(
            warehouse,
            users_df.filter(users_df.seq.isin([versions[i]["seq"] for i in indices])),
        )

    history = warehouse.open(USER_HISTORY)
    assert [merge_versions(0, 1), merge_versions(2), merge_versions(2)] == [1, 3, 0]
    assert collect_rows(history.read(), "version", "user_level") == [
        (1, "1"),
        (2, "2"),
        (3, "1"),
    ]
    merge_versions(3)
    shop.assert_defined(history.read().select(*HISTORY_COLUMNS), "user_history_merge")


def test_compaction_reports_partition_emptied_by_order_date_change(spark, shop, output):
    versions = [
        order(0, "o", total_amount="1"),
        *(order(86_400, "o", total_amount=amount) for amount in "32"),
    ]
    shop.land("order_info", versions)
    versions_df = order_versions(Records(spark, shop.path).feed("order_info"))
    for load_id, version in enumerate(versions):
        load_df = prepare_orders_for_storage(
            versions_df.filter(versions_df.seq == version["seq"]), load_id
        )
        Warehouse(spark, output).open(ORDERS).upsert(load_df)
    assert collect_rows(compact_orders(spark, output)) == [
        (DAY, 1, 1, 0, 0),
        (NEXT_DAY, 2, 2, 1, 2),
    ]
