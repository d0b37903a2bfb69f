"""Streaming jobs that detect coupon abuse by device and by account."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.times import HOUR_MS, utc_date
from cartpulse.operators.joins import matching
from cartpulse.plans.abuse.alerts import (
    ALERT_COLUMNS,
    ALERTS,
    DEFAULT_RULE,
    AlertRule,
    claims,
    coupon_alerts,
    find_candidate_blocks,
)
from cartpulse.plans.ingest.messages import get_accepted_records
from cartpulse.schemas import ACTION_TOPIC, POSITION_COLUMNS
from cartpulse.sources.files import conform_to_schema, partition_values
from cartpulse.sources.journal import SLOT_MS
from cartpulse.sources.records import table_path
from cartpulse.sources.scratch import cached, materialize_with_metric
from cartpulse.sources.warehouse import REVISION_COLUMNS, Table
from cartpulse.streaming.consumer import BatchResult, start_consumer
from cartpulse.streaming.deployment import Deployment
from cartpulse.streaming.job import Job

_ACTION_SCHEMA = (
    f"{POSITION_COLUMNS}, mid STRING, uid STRING, evid STRING, itemid STRING, ts BIGINT"
)

HOPPING_COLUMNS = ("uid", "hour_start", "mids", "claims", "alert_ts")

HOPPING_ALERTS = Table(
    "hopping_alerts",
    "uid STRING, hour_start TIMESTAMP, mids ARRAY<STRING>, claims BIGINT, alert_ts BIGINT, "
    f"{REVISION_COLUMNS}, alert_date DATE",
    keys=("alert_date", "uid", "hour_start"),
    partition_by=("alert_date",),
)


def _union_with_history(actions: DataFrame, history_df: DataFrame) -> DataFrame:
    """Union a batch's actions with journal history, flagging the batch's rows with `is_new`."""
    new_df = conform_to_schema(actions, _ACTION_SCHEMA).withColumn(
        "is_new", F.lit(True)
    )
    return new_df.unionByName(history_df.withColumn("is_new", F.lit(False)))


def start_coupon_alerts(
    deployment: Deployment,
    window_minutes: int = DEFAULT_RULE.window_minutes,
    min_accounts: int = DEFAULT_RULE.min_accounts,
) -> StreamingQuery:
    """Start alerting on devices where several accounts claim coupons without viewing an item.

    Event time is bucketed into blocks of one window length. An action affects only its device's
    windows that end in the same block or the next. Of those blocks, only the few with enough
    claiming accounts are re-evaluated from the journal. Alerts are emitted immediately rather than
    when their window closes, so none is pending when the input ends. A late action that falls
    within the window updates or retracts the alert.
    """
    job = Job(deployment, "coupon_alerts")
    rule = AlertRule(window_minutes, min_accounts)
    alerts_table = deployment.warehouse.open(ALERTS)
    journal = job.journal("actions", _ACTION_SCHEMA)
    block = bucket_index("ts", rule.window_ms)
    # Pad each slot enough to cover the blocks it overlaps plus one adjacent block on each side.
    reach_ms = 2 * rule.window_ms - math.gcd(rule.window_ms, SLOT_MS)

    def update_alerts(actions: DataFrame, history_df: DataFrame) -> BatchResult:
        device_actions_df = _union_with_history(
            actions, matching(history_df, actions.select("mid"))
        )
        affected_blocks_df = actions.select(
            "mid", F.explode(F.array(block, block + 1)).alias("block")
        )
        candidates_df, days = materialize_with_metric(
            matching(
                find_candidate_blocks(device_actions_df, rule), affected_blocks_df
            ),
            partition_values(utc_date(F.col("block") * rule.window_ms)),
        )
        if not days:
            return BatchResult(passed=0)
        input_blocks_df = candidates_df.withColumn(
            "block", F.explode(F.array("block", F.col("block") - 1))
        )
        # All candidate devices come from this batch, so history need not be filtered by device again.
        rule_input_df, passed_count = materialize_with_metric(
            matching(
                _union_with_history(actions, history_df), input_blocks_df, block=block
            ),
            F.count_if("is_new"),
        )
        alerts_df = coupon_alerts(rule_input_df, rule)
        candidate_filter = partial(
            matching,
            keys=candidates_df,
            block=bucket_index("minute", rule.window_minutes),
        )
        return BatchResult(
            alerts_table.sync(candidate_filter(alerts_df), days, candidate_filter),
            passed_count,
        )

    def process_batch(validated_df: DataFrame, _: int) -> BatchResult:
        actions = get_accepted_records(validated_df, ACTION_TOPIC)
        with journal.recording(actions, reach_ms, earlier_only=True) as history_df:
            return update_alerts(actions, history_df)

    return start_consumer(job, [ACTION_TOPIC], process_batch)


def coupon_alert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the coupon alert job over the stored action topic and return the resulting alerts."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "topic_messages"), output
    )
    start_coupon_alerts(deployment).awaitTermination()
    return deployment.warehouse.open(ALERTS).read().select(*ALERT_COLUMNS)


def _extract_claims(actions: DataFrame) -> DataFrame:
    return claims(actions).select("seq", "uid", "mid", "ts")


def _hour_start() -> Column:
    return F.timestamp_millis(bucket_index("ts", HOUR_MS) * HOUR_MS)


def find_hopping_accounts(claims_df: DataFrame, min_devices: int) -> DataFrame:
    """Return each account and clock hour with claims on at least `min_devices` devices.

    `alert_ts` is the time of the claim that first brought the device count to `min_devices`.
    """
    per_device_df = claims_df.groupBy(
        "uid", _hour_start().alias("hour_start"), "mid"
    ).agg(F.count_distinct("seq").alias("claims"), F.min("ts").alias("first_ts"))
    devices = F.collect_list(F.struct("mid", "first_ts"))
    hourly_df = per_device_df.groupBy("uid", "hour_start").agg(
        F.sort_array(devices["mid"]).alias("mids"),
        F.sum("claims").alias("claims"),
        F.get(F.sort_array(devices["first_ts"]), min_devices - 1).alias("alert_ts"),
    )
    return hourly_df.filter(F.col("alert_ts").isNotNull()).withColumn(
        "alert_date", utc_date("alert_ts")
    )


def start_account_hopping(
    deployment: Deployment, min_devices: int = 3
) -> StreamingQuery:
    """Start alerting on accounts that claim coupons on several devices within a clock hour."""
    job = Job(deployment, "account_hopping")
    alerts_table = deployment.warehouse.open(HOPPING_ALERTS)
    journal = job.journal("claims", "seq BIGINT, uid STRING, mid STRING, ts BIGINT")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df), journal.recording(
            batch_df, reach_ms=HOUR_MS
        ) as history_df:
            days = batch_df.agg(partition_values(utc_date("ts"))).first()[0]
            affected_keys_df = batch_df.select("uid", _hour_start().alias("hour_start"))
            alerts_df = find_hopping_accounts(
                matching(history_df, affected_keys_df, hour_start=_hour_start()),
                min_devices,
            )
            alerts_table.sync(
                alerts_df, days, lambda df: matching(df, affected_keys_df)
            )

    claims_df = job.feed("event_log", _extract_claims)
    return job.start_batches(claims_df, process_batch)


def account_hopping_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Run the account-hopping job over the stored actions and return the resulting alerts."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_account_hopping(deployment).awaitTermination()
    return deployment.warehouse.open(HOPPING_ALERTS).read().select(*HOPPING_COLUMNS)
