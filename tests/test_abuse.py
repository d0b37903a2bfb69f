"""Tests for the coupon abuse rule, alert backfills and device window profiling."""

import random

import pytest

from cartpulse.plans.abuse import alerts, cases, tuning
from cartpulse.sources.records import Records
from cartpulse.sources.warehouse import Warehouse
from tests.support import (
    Shop,
    make_coupon_claim,
    measure_max_stage_tasks,
    epoch_ms_at,
    record,
    collect_rows,
)


def make_three_claims(mid, times=(10, 20, 30), accounts="abc"):
    return [
        make_coupon_claim(seconds, uid, mid, itemid="i")
        for seconds, uid in zip(times, accounts)
    ]


def test_alert_requires_three_claiming_accounts_and_no_item_view(spark, shop):
    actions = [
        *make_three_claims("guilty") * 2,
        record(20, mid="guilty", uid="d", evid="addCart", itemid="other"),
        record(21, mid="guilty"),
        *make_three_claims("viewer"),
        record(25, mid="viewer", evid="clickItem"),
        *make_three_claims("two accounts", accounts=["a", "b", "b"]),
        *make_three_claims("guest", accounts=["a", "b", ""]),
        *make_three_claims("slow", times=(0, 150, 300)),
        *make_three_claims(""),
    ]
    shop.land("event_log", actions)
    alerts_df = alerts.coupon_alerts(Records(spark, shop.path).actions())
    window_ends = [60, 120, 180, 240, 300, 310]
    assert collect_rows(alerts_df, "mid", "ts") == [
        ("guilty", epoch_ms_at(end) - 1) for end in window_ends
    ]
    assert collect_rows(alerts_df, "alert_id", "uids", "item_ids", "events")[0] == (
        f"guilty{epoch_ms_at(0) // 60_000}",
        ("a", "b", "c"),
        ("i",),
        ("coupon", "addCart", "coupon", "coupon"),
    )


def test_alert_rule_thresholds_are_configurable(spark, shop):
    shop.land("event_log", make_three_claims("m", times=(0, 50, 400)))
    rule = alerts.AlertRule(window_minutes=1, min_accounts=2)
    alerts_df = alerts.coupon_alerts(Records(spark, shop.path).actions(), rule)
    assert collect_rows(alerts_df, "ts", "uids") == [(epoch_ms_at(60) - 1, ("a", "b"))]


def test_backfill_rerun_writes_no_new_files(spark, shop, output):
    shop.land("event_log", make_three_claims("m"))
    files_by_run = []
    for _ in range(2):
        assert alerts.coupon_alert_backfill(spark, shop.path, output).count() == 6
        files_by_run.append(
            Warehouse(spark, output).open(alerts.ALERTS).versions().inputFiles()
        )
    assert files_by_run[0] == files_by_run[1]


def test_backfill_preserves_alerts_outside_its_time_range(
    spark, shop, output, tmp_path
):
    earlier_shop = Shop.empty(tmp_path / "earlier")
    earlier_shop.land(
        "event_log", make_three_claims("old", times=(-3590, -3580, -3570))
    )
    alerts.coupon_alert_backfill(spark, earlier_shop.path, output)
    shop.land("event_log", make_three_claims("new"))
    alerts_df = alerts.coupon_alert_backfill(spark, shop.path, output)
    assert collect_rows(alerts_df.groupBy("mid").count()) == [("new", 6), ("old", 6)]


def test_profiling_parallelism_scales_with_input_without_changing_results(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(tuning, "ACTIONS_PER_TASK", 10, raising=False)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    shop.land(
        "event_log",
        [make_coupon_claim(n // 2 * 100, "abc"[n % 3]) for n in range(5 * num_tasks)]
        * 2,
    )
    summary = tuning.device_window_summary(spark, shop.path)
    assert measure_max_stage_tasks(summary) == num_tasks
    shop.assert_defined(summary, "device_window_summary")
