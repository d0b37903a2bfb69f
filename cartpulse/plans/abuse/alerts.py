"""Coupon alerts: several accounts claim coupons on one device with no item views.

Windows slide by five seconds, or one *tick*, and are identified by their last tick. Rather than
exploding each action into its sixty windows, the rule is evaluated on runs of consecutive windows
with the same state. Actions are collected only for the windows that trigger alerts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.text import non_empty, null_if_empty
from cartpulse.functions.times import MINUTE_MS, SECOND_MS, utc_date
from cartpulse.operators.intervals import (
    Length,
    union_intervals,
    sliding_count_distinct,
)
from cartpulse.operators.joins import lookup_join
from cartpulse.schemas import COUPON, POSITION, VIEW
from cartpulse.sources.records import Records
from cartpulse.sources.warehouse import REVISION_COLUMNS, Table, Warehouse

TICK_MS = 5 * SECOND_MS
TICKS_PER_MINUTE = MINUTE_MS // TICK_MS

ALERT_COLUMNS = ("alert_id", "mid", "uids", "item_ids", "events", "ts")

# `alert_id` concatenates device and minute, so the key includes the device to prevent collisions.
ALERTS = Table(
    "coupon_alerts",
    "alert_id STRING, mid STRING, uids ARRAY<STRING>, item_ids ARRAY<STRING>, "
    f"events ARRAY<STRING>, ts BIGINT, minute BIGINT, {REVISION_COLUMNS}, alert_date DATE",
    keys=("alert_date", "alert_id", "mid", "minute"),
    partition_by=("alert_date",),
)


@dataclass(frozen=True)
class AlertRule:
    """The window length and minimum number of distinct claiming accounts for an alert."""

    window_minutes: int = 5
    min_accounts: int = 3

    @property
    def window_ms(self) -> int:
        """Window length in milliseconds."""
        return self.window_minutes * MINUTE_MS

    @property
    def window_ticks(self) -> int:
        """Window length in ticks, which is also the number of windows containing each action."""
        return self.window_minutes * TICKS_PER_MINUTE


DEFAULT_RULE = AlertRule()


def action_tick() -> Column:
    """Return an action's tick, which identifies the first window containing it."""
    return bucket_index("ts", TICK_MS)


def claims(actions: DataFrame) -> DataFrame:
    """Filter to coupon claims with non-empty device and account ids."""
    return actions.filter((F.col("evid") == COUPON) & non_empty("mid", "uid"))


def find_candidate_blocks(actions: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the (device, block) pairs with enough claiming accounts across all their windows.

    Every alert falls within a candidate block, and additional actions never remove a candidate.
    """
    intervals = union_intervals(
        claims(actions), ["mid", "uid"], action_tick(), rule.window_ticks
    )
    account_counts = intervals.groupBy("mid", "block").count()
    return account_counts.filter(F.col("count") >= rule.min_accounts).drop("count")


def count_claiming_accounts(
    actions: DataFrame, keys: Sequence[str], window_ticks: Length
) -> DataFrame:
    """Return runs of windows with the same count of distinct claiming accounts, `level`."""
    return sliding_count_distinct(
        claims(actions), keys, "uid", action_tick(), window_ticks
    )


def with_unviewed_windows(
    runs: DataFrame, actions: DataFrame, keys: Sequence[str], window_ticks: Length
) -> DataFrame:
    """Add each run's range of windows with no item views, `[unviewed_start, unviewed_end)`."""
    viewed = union_intervals(
        actions.filter(F.col("evid") == VIEW), keys, action_tick(), window_ticks
    )
    start = F.greatest("run_start", "closes")
    bounds = {
        "unviewed_start": start,
        "unviewed_end": F.greatest(start, F.least("run_end", "opens")),
    }
    return (
        runs.join(viewed, [*keys, "block"], "left")
        .withColumns(bounds)
        .drop("opens", "closes")
    )


def split_unviewed_by_minute(runs: DataFrame) -> DataFrame:
    """Split each unviewed range by `minute`, adding its count of `windows` and `last_window`."""
    start = F.col("unviewed_start")
    end = F.col("unviewed_end")
    minutes = F.sequence(
        bucket_index(start, TICKS_PER_MINUTE), bucket_index(end - 1, TICKS_PER_MINUTE)
    )
    minute_start = F.col("minute") * TICKS_PER_MINUTE
    segment_end = F.least(end, minute_start + TICKS_PER_MINUTE)
    segments = runs.filter(end > start).withColumn("minute", F.explode(minutes))
    return segments.withColumns(
        {
            "windows": segment_end - F.greatest(start, minute_start),
            "last_window": segment_end - 1,
        }
    )


def find_alert_windows(actions: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return the last qualifying window per device and `minute`; `ts` is its last millisecond."""
    runs = count_claiming_accounts(actions, ["mid"], rule.window_ticks)
    candidates = runs.filter(F.col("level") >= rule.min_accounts)
    segments = split_unviewed_by_minute(
        with_unviewed_windows(candidates, actions, ["mid"], rule.window_ticks)
    )
    last_ms = (F.max("last_window") + 1) * TICK_MS - 1
    return segments.groupBy("mid", "minute").agg(last_ms.alias("ts"))


def join_window_actions(
    windows: DataFrame, actions: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Join each alert window to the actions it contains, renaming their `ts` to `action_ts`.

    The join key is device and time bucket, and a device has at most one alert per minute, so each
    action matches only a few windows.
    """
    first_ms = F.col("ts") - rule.window_ms + 1
    buckets = F.sequence(
        bucket_index(first_ms, rule.window_ms), bucket_index("ts", rule.window_ms)
    )
    bucketed_actions = actions.withColumn("cell", bucket_index("ts", rule.window_ms))
    joined = lookup_join(
        bucketed_actions.withColumnRenamed("ts", "action_ts"),
        windows.withColumn("cell", F.explode(buckets)),
        ["mid", "cell"],
        "inner",
    )
    return joined.filter(F.col("action_ts").between(first_ms, F.col("ts"))).drop("cell")


def coupon_alerts(actions: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Build alerts with their evidence: claiming accounts, claimed items and all event types."""
    # Alert windows contain no views, so filter views out before the join.
    non_views = actions.filter(F.col("evid") != VIEW)
    evidence = non_views.select(*POSITION, "mid", "ts", "uid", "itemid", "evid")
    deduped = join_window_actions(
        find_alert_windows(actions, rule), evidence, rule
    ).distinct()

    def collect_claim_values(column: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("evid") == COUPON, null_if_empty(column)))
        )

    alerts = deduped.groupBy("mid", "minute", "ts").agg(
        collect_claim_values("uid").alias("uids"),
        collect_claim_values("itemid").alias("item_ids"),
        F.sort_array(F.collect_list(F.struct("action_ts", "evid")))["evid"].alias(
            "events"
        ),
    )
    return alerts.withColumns(
        {
            "alert_id": F.concat("mid", F.col("minute").cast("string")),
            "alert_date": utc_date("ts"),
        }
    )


def coupon_alert_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute all coupon alerts from the action history and upsert those that changed.

    Within the history's time range, stored alerts that are no longer produced are retracted.
    Alerts outside that range are left unchanged.
    """
    actions = Records(spark, data_dir).actions()
    first_minute, last_minute = actions.agg(
        bucket_index(F.min("ts"), MINUTE_MS),
        bucket_index(F.max("ts") + DEFAULT_RULE.window_ms, MINUTE_MS),
    ).first()
    in_range = F.col("minute").between(first_minute, last_minute)
    alerts_table = Warehouse(spark, output).open(ALERTS)
    alerts_table.sync(
        coupon_alerts(actions), scope=lambda stored: stored.filter(in_range)
    )
    return alerts_table.read().select(*ALERT_COLUMNS)
