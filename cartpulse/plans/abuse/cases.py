"""Leads for the fraud team: alert episodes, orders to hold, and linked accounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index, money_sum
from cartpulse.functions.text import mask_phone_prefix, non_empty
from cartpulse.functions.times import DAY_MS
from cartpulse.operators.intervals import (
    union_intervals,
    split_at_block_boundary,
    to_count_deltas,
)
from cartpulse.operators.joins import lookup_join, matching
from cartpulse.plans.abuse.alerts import (
    DEFAULT_RULE,
    join_window_actions,
    find_alert_windows,
    claims,
)
from cartpulse.schemas import COUPON
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize

PHONE_DIGITS = 11

# Orders from alerted accounts are held from the start of the alert window until a day after it.
HOLD_BEFORE_MS = DEFAULT_RULE.window_ms
HOLD_AFTER_MS = DAY_MS


def build_alert_episodes(actions: DataFrame) -> DataFrame:
    """Group a device's consecutive alert minutes into numbered episodes with accounts and items."""
    # Partitioning by device is safe here: each has at most one narrow row per minute.
    window = Window.partitionBy("mid").orderBy("minute")
    is_consecutive = F.lag("minute").over(window).eqNullSafe(F.col("minute") - 1)
    flagged = find_alert_windows(actions).withColumn("starts", ~is_consecutive)
    alerts = materialize(
        flagged.withColumn("episode", F.count_if("starts").over(window).cast("int"))
    )
    episodes = alerts.groupBy("mid", "episode").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("alerts"),
    )

    def collect_values(kind: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("kind") == kind, F.col("value")))
        )

    coupons = actions.filter(F.col("evid") == COUPON).select(
        "mid", "ts", "uid", "itemid"
    )
    unpivoted = join_window_actions(alerts, coupons).unpivot(
        ["mid", "episode"], ["uid", "itemid"], "kind", "value"
    )
    evidence = (
        unpivoted.filter(non_empty("value"))
        .groupBy("mid", "episode")
        .agg(
            collect_values("uid").alias("uids"),
            collect_values("itemid").alias("item_ids"),
        )
    )
    return episodes.join(evidence, ["mid", "episode"])


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's per-minute coupon alerts into cases to investigate."""
    return build_alert_episodes(Records(spark, data_dir).actions())


def _count_active_holds(probes: DataFrame, holds: DataFrame) -> DataFrame:
    """Return an account's active hold count, device count and first alert time at each `at`.

    Holds and probes are unioned into one timeline per block instead of range-joined. Probe times
    are whole seconds and holds start on ticks, which bounds the number of rows per block.
    """
    start = F.col("ts") - HOLD_BEFORE_MS
    length = HOLD_BEFORE_MS + HOLD_AFTER_MS + 1
    block_keys = ["user_id", "block"]
    alert_deltas = to_count_deltas(
        split_at_block_boundary(holds, start, length), length
    ).select(
        *block_keys,
        "at",
        F.col("step").alias("alerts"),
        F.when(F.col("step") < 0, F.col("ts")).alias("ending"),
        F.when(F.col("opens").isNotNull(), F.col("ts")).alias("starting"),
    )
    device_deltas = to_count_deltas(
        union_intervals(holds, ["user_id", "mid"], start, length), length
    ).select(*block_keys, "at", F.col("step").alias("devices"))
    timeline = (
        probes.withColumn("block", bucket_index("at", length))
        .unionByName(alert_deltas, allowMissingColumns=True)
        .unionByName(device_deltas, allowMissingColumns=True)
        .groupBy(*block_keys, "at")
        .agg(
            *[F.sum(name).alias(name) for name in ("alerts", "devices")],
            *[F.min(name).alias(name) for name in ("ending", "starting")],
        )
    )
    cumulative = Window.partitionBy(*block_keys).orderBy("at")
    following = (
        Window.partitionBy(*block_keys)
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The oldest active hold is the next to end or, if none ends in this block, the first to start.
    first_alert_ts = F.coalesce(
        F.min("ending").over(following), F.min("starting").over(cumulative)
    )
    running_counts = timeline.select(
        "user_id",
        "at",
        F.sum("alerts").over(cumulative).alias("alerts"),
        F.sum("devices").over(cumulative).alias("devices"),
        first_alert_ts.alias("first_alert_ts"),
    )
    return running_counts.filter(F.col("alerts") > 0)


def find_held_orders(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Return orders placed during the hold period of an alert involving their buyer."""
    alert_claims = join_window_actions(
        find_alert_windows(actions), claims(actions).select("mid", "ts", "uid")
    )
    holds = materialize(
        alert_claims.select(F.col("uid").alias("user_id"), "mid", "ts").distinct()
    )
    order_events = orders.select(
        F.col("id").alias("order_id"),
        "user_id",
        "total_amount",
        F.col("created_ms").alias("at"),
    )
    candidates = materialize(matching(order_events, holds.select("user_id")))
    held = lookup_join(
        candidates,
        _count_active_holds(candidates.select("user_id", "at"), holds),
        ["user_id", "at"],
        "inner",
    )
    return held.select(
        "order_id", "user_id", "total_amount", "alerts", "devices", "first_alert_ts"
    )


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders to hold because they were placed during or after the buyer's coupon alert."""
    records = Records(spark, data_dir)
    return find_held_orders(records.orders(), records.actions())


def find_shared_phones(orders: DataFrame, min_accounts: int) -> DataFrame:
    """Return delivery phone numbers shared by at least `min_accounts` accounts.

    Numbers are normalized to digits, masked in the output and identified by their minimum order id.
    """
    normalized = orders.withColumn(
        "phone", F.regexp_replace("consignee_tel", "[^0-9]", "")
    )
    valid_orders = normalized.filter(
        (F.length("phone") == PHONE_DIGITS) & non_empty("user_id")
    )
    phone_stats = valid_orders.groupBy("phone").agg(
        F.min("id").alias("first_order_id"),
        mask_phone_prefix("phone").alias("masked_tel"),
        F.count_distinct("user_id").alias("accounts"),
        F.count("*").alias("orders"),
        money_sum("total_amount").alias("amount"),
    )
    return phone_stats.filter(F.col("accounts") >= min_accounts).drop("phone")


def shared_phone_accounts(
    spark: SparkSession, data_dir: str, min_accounts: int = 3
) -> DataFrame:
    """Find delivery phone numbers that several accounts share, without revealing the numbers."""
    return find_shared_phones(Records(spark, data_dir).orders(), min_accounts)
