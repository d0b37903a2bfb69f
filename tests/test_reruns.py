"""Test that a rerun into the same output matches a fresh run, even if partitions become empty."""

import datetime

import pytest

from cartpulse.plans.activity.daily_actives import (
    DAILY_ACTIVES,
    FIRST_ACTIVE_DAYS,
    daily_active_backfill,
)
from cartpulse.sources.warehouse import Warehouse
from cartpulse.streaming.devices import daily_active_stream
from tests.support import DAY, Shop, record, collect_rows

NEXT_DAY = DAY + datetime.timedelta(days=1)


def test_backfill_clears_only_partitions_in_its_date_range(
    spark, shop, output, tmp_path
):
    shop.land("startup_log", [record(0, mid="m"), record(86_400, mid="m")])
    daily_active_backfill(spark, shop.path, output, "UTC")
    empty_shop = Shop.empty(tmp_path / "emptied")
    assert daily_active_backfill(
        spark, empty_shop.path, output, "UTC", DAY, DAY
    ).isEmpty()
    for table in DAILY_ACTIVES, FIRST_ACTIVE_DAYS:
        assert collect_rows(
            Warehouse(spark, output).open(table).read(), "log_date"
        ) == [(NEXT_DAY,)]


def test_daily_actives_reject_time_zone_mismatch(spark, shop, output):
    daily_active_backfill(spark, shop.path, output)
    with pytest.raises(ValueError, match="in Asia/Shanghai, not in UTC"):
        daily_active_stream(spark, shop.path, output)
