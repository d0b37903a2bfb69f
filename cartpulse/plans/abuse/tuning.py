"""Alert rule tuning: profile near misses per device and back-test alternative rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.times import SECOND_MS
from cartpulse.operators.intervals import sliding_count
from cartpulse.operators.joins import matching
from cartpulse.operators.sizing import estimate_task_count
from cartpulse.operators.versions import deduplicate_by_seq
from cartpulse.plans.abuse.alerts import (
    DEFAULT_RULE,
    TICK_MS,
    AlertRule,
    count_claiming_accounts,
    claims,
    action_tick,
    split_unviewed_by_minute,
    with_unviewed_windows,
)
from cartpulse.sources.records import Records

# Each action produces up to three count deltas for its task to sort.
ACTIONS_PER_TASK = 500_000


def build_window_profiles(
    actions: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return each device's total, suspect and cleared windows, and its peak actions and accounts.

    A window is suspect if it has at least `rule.min_accounts` claiming accounts, and cleared if it
    also contains an item view.
    """
    run_length = F.col("run_end") - F.col("run_start")
    num_tasks = estimate_task_count(actions, ACTIONS_PER_TASK)
    deduplicated = deduplicate_by_seq(
        actions.repartition(num_tasks, "seq"), "mid", "ts"
    )
    action_runs = sliding_count(
        deduplicated, ["mid"], action_tick(), rule.window_ticks, num_tasks
    )
    action_stats = action_runs.groupBy("mid").agg(
        F.sum(run_length).alias("windows"), F.max("level").alias("max_actions")
    )

    def sum_suspect_windows(window_count: Column) -> Column:
        return F.sum(F.when(F.col("level") >= rule.min_accounts, window_count))

    runs = count_claiming_accounts(actions, ["mid"], rule.window_ticks)
    unviewed_length = F.col("unviewed_end") - F.col("unviewed_start")
    claim_stats = (
        with_unviewed_windows(runs, actions, ["mid"], rule.window_ticks)
        .groupBy("mid")
        .agg(
            F.max("level").alias("max_accounts"),
            sum_suspect_windows(run_length).alias("suspect_windows"),
            sum_suspect_windows(run_length - unviewed_length).alias("cleared_windows"),
        )
    )
    return action_stats.join(claim_stats, "mid", "left").fillna(0)


def device_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every device's sliding windows, showing near misses and suppressed alerts."""
    return build_window_profiles(Records(spark, data_dir).actions())


def sweep_rules(
    actions: DataFrame,
    window_seconds: Sequence[int] = (60, 300, 900),
    min_accounts: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Count qualifying windows, alerts and devices per window length and account threshold."""
    length_col = F.explode(F.lit(list(window_seconds)))
    threshold_col = F.explode(F.lit(list(min_accounts)))
    ticks = (F.col("window_seconds") * SECOND_MS / TICK_MS).cast("bigint")
    keys = ["window_seconds", "mid"]

    # Most devices have a single account, so filter them out before exploding rows.
    account_counts = (
        claims(actions).groupBy("mid").agg(F.count_distinct("uid").alias("accounts"))
    )
    candidate_devices = account_counts.filter(
        F.col("accounts") >= min(min_accounts)
    ).select("mid")
    exploded = matching(actions, candidate_devices).withColumn(
        "window_seconds", length_col
    )

    runs = count_claiming_accounts(exploded, keys, ticks).filter(
        F.col("level") >= min(min_accounts)
    )
    minutes = split_unviewed_by_minute(
        with_unviewed_windows(runs, exploded, keys, ticks)
    )
    rule_metrics = (
        minutes.withColumn("min_accounts", threshold_col)
        .filter(F.col("level") >= F.col("min_accounts"))
        .groupBy("window_seconds", "min_accounts")
        .agg(
            F.sum("windows").alias("windows"),
            F.count_distinct("mid", "minute").alias("alerts"),
            F.count_distinct("mid").alias("devices"),
        )
    )
    window_lengths = actions.sparkSession.range(1).select(
        length_col.alias("window_seconds")
    )
    rule_grid = window_lengths.withColumn("min_accounts", threshold_col)
    return rule_grid.join(rule_metrics, rule_grid.columns, "left").fillna(0)


def alert_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test the coupon rule with other window lengths and account thresholds."""
    return sweep_rules(Records(spark, data_dir).actions())
