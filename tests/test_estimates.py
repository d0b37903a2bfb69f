"""Tests that estimates are within their documented error bounds of the exact results."""

import datetime
from itertools import combinations

import pytest

from cartpulse.plans.activity import sketches
from cartpulse.streaming.products import item_reach_estimate_stream
from tests.support import collect_rows


def test_sketch_rollup_approximates_distinct_device_counts(spark, large_sample):
    sql = """
        SELECT grain, date_trunc(grain, log_date)::DATE, count(*), count(DISTINCT mid)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM launches)
        GROUP BY ALL ORDER BY ALL"""
    exact = large_sample.query(sql, "launches").fetchall()
    estimates = collect_rows(
        sketches.active_devices_sketch_rollup(spark, large_sample.path)
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_previous_day_device_filter_has_no_false_negatives(spark, large_sample, output):
    device_days = set(
        large_sample.query("SELECT log_date, mid FROM launches", "launches").fetchall()
    )
    returning = {
        (day, mid)
        for day, mid in device_days
        if (day - datetime.timedelta(1), mid) in device_days
    }
    results = collect_rows(
        sketches.seen_device_filter(spark, large_sample.path, output)
    )
    assert [row[:2] for row in results] == sorted(device_days)
    positives = {row[:2] for row in results if row[2]}
    assert returning <= positives
    assert len(positives - returning) <= 0.005 * len(device_days - returning)
    assert (
        "string"
        not in dict(spark.read.parquet(f"{output}/device_filters").dtypes).values()
    )


def test_channel_overlaps_are_exact_within_sketch_capacity(spark, large_sample):
    sql = "SELECT ch, list(uid) FROM startup_log WHERE ch <> '' AND uid <> '' GROUP BY 1 ORDER BY 1"
    audiences = [(ch, set(uids)) for ch, uids in large_sample.query(sql).fetchall()]
    exact = [
        (a, b, len(x | y), len(x & y)) for (a, x), (b, y) in combinations(audiences, 2)
    ]
    assert (
        collect_rows(sketches.audience_overlap_estimate(spark, large_sample.path))
        == exact
    )


def test_channel_overlaps_are_within_tolerance_above_sketch_capacity(spark):
    def make_audience(channel, start, end):
        return spark.range(start, end).selectExpr(
            f"'{channel}' AS ch", "string(id) AS uid"
        )

    launches = make_audience("a", 0, 700_000).union(
        make_audience("b", 300_000, 1_000_000)
    )
    overlap = sketches.estimate_channel_overlaps(launches).first()
    assert overlap[2:] == pytest.approx((1_000_000, 400_000), abs=10_000)


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, large_sample):
    estimates = sketches.heavy_keys_estimate(spark, large_sample.path).collect()
    for key_type in sketches.HEAVY_KEY_TYPES:
        sql = f"SELECT {key_type}, count(*) FROM event_log WHERE {key_type} <> '' GROUP BY 1"
        exact = dict(large_sample.query(sql).fetchall())
        total = sum(exact.values())
        rows_by_key = {
            row.key_value: row for row in estimates if row.key_type == key_type
        }
        assert {key for key, count in exact.items() if count >= 0.005 * total} <= set(
            rows_by_key
        )
        for key, row in rows_by_key.items():
            assert row.total_rows == total and exact[key] >= 0.004 * total
            assert abs(row.rows_estimate - exact[key]) <= 0.001 * total


def test_item_reach_merges_sketches_across_batches(spark, sample):
    sql = """
        SELECT epoch_ms(ts)::DATE, itemid, max(ts), count(DISTINCT mid)
        FROM actions WHERE evid = 'clickItem' AND itemid <> '' GROUP BY ALL ORDER BY ALL"""
    exact = sample.query(sql, "actions").fetchall()
    estimates = collect_rows(item_reach_estimate_stream(spark, sample.path))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], abs=1
    )
