"""Sessionize each device's launches and actions with a 30-minute inactivity timeout.

Events in the same 30-minute bucket always belong to the same session, so sessionization runs on
one row per device and bucket, which avoids skew from continuously active devices. Counts are
additive, so existing sessions can be updated incrementally without rereading their events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.text import non_empty
from cartpulse.functions.times import MINUTE_MS
from cartpulse.operators.intervals import merge_spans
from cartpulse.operators.joins import lookup_join
from cartpulse.schemas import COUPON

SESSION_GAP_MS = 30 * MINUTE_MS

COUNT_COLUMNS = ("launches", "actions", "coupons")
SESSION_COLUMNS = ("mid", "start_ts", "end_ts", *COUNT_COLUMNS, "accounts")


def session_bucket(ts_col: str) -> Column:
    """Return the 30-minute bucket index of a timestamp in epoch milliseconds."""
    return bucket_index(ts_col, SESSION_GAP_MS)


def _to_session_events(log: DataFrame, is_launch: bool, is_claim: Column) -> DataFrame:
    flags = F.lit(is_launch).alias("is_launch"), is_claim.alias("is_claim")
    return log.filter(non_empty("mid")).select("seq", "mid", "uid", "ts", *flags)


def launch_touches(launches: DataFrame) -> DataFrame:
    """Convert launches that have a device ID to the common session event schema."""
    return _to_session_events(launches, True, F.lit(False))


def action_touches(actions: DataFrame) -> DataFrame:
    """Convert actions that have a device ID to the common session event schema."""
    return _to_session_events(actions, False, F.col("evid") == COUPON)


def aggregate_account_buckets(events: DataFrame) -> DataFrame:
    """Aggregate event time bounds and counts per device, bucket (`cell`) and account."""
    return events.groupBy("mid", session_bucket("ts").alias("cell"), "uid").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count_if("is_launch").alias("launches"),
        F.count_if(~F.col("is_launch")).alias("actions"),
        F.count_if("is_claim").alias("coupons"),
    )


def _session_aggregates() -> list[Column]:
    bounds = F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    return [*bounds, *[F.sum(name).alias(name) for name in COUNT_COLUMNS]]


def assign_session_fragments(
    new_buckets: DataFrame, existing_sessions: DataFrame
) -> DataFrame:
    """Return the fragments of the sessions that new buckets create, extend or merge.

    A fragment is a new bucket or, where `cell` is null, an existing session. `visit_start` is the
    start of the session it is assigned to.
    """
    buckets = new_buckets.groupBy("mid", "cell").agg(*_session_aggregates())
    existing = existing_sessions.select("mid", "start_ts", "end_ts", *COUNT_COLUMNS)
    fragments = merge_spans(
        buckets.unionByName(existing, allowMissingColumns=True), "mid", SESSION_GAP_MS
    )
    window = Window.partitionBy("mid", "span_group")
    assigned = fragments.withColumns(
        {
            "visit_start": F.min("start_ts").over(window),
            "new_cells": F.count("cell").over(window),
        }
    )
    return assigned.filter(F.col("new_cells") > 0).drop("span_group", "new_cells")


def visit_accounts(
    fragments: DataFrame, new_buckets: DataFrame, existing_accounts: DataFrame
) -> DataFrame:
    """Return each new or updated session's accounts as `mid`, `uid` and session start `ts`.

    `existing_accounts` has these columns for existing sessions; `is_known` flags rows already in it.
    """
    is_new = F.col("cell").isNotNull().alias("is_new")
    incoming_accounts = new_buckets.filter(non_empty("uid"))
    all_accounts = incoming_accounts.unionByName(
        existing_accounts, allowMissingColumns=True
    )
    # Key new fragments by bucket and existing ones by start time, so one join handles both.
    accounts = lookup_join(
        all_accounts.select(
            "mid", is_new, F.coalesce("cell", "ts").alias("part"), "uid"
        ),
        fragments.select(
            "mid", is_new, F.coalesce("cell", "start_ts").alias("part"), "visit_start"
        ),
        ["mid", "is_new", "part"],
        "inner",
    )
    is_unchanged = ~F.col("is_new") & (F.col("part") == F.col("visit_start"))
    deduplicated = accounts.groupBy("mid", "uid", "visit_start").agg(
        F.bool_or(is_unchanged).alias("is_known")
    )
    return deduplicated.withColumnRenamed("visit_start", "ts")


def merge_session_fragments(fragments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merge fragments and accounts into sessions, and emit tombstones for replaced sessions.

    Tombstones are flagged as `replaced` and have their original bounds and null counts.
    """
    is_replaced = F.col("replaced")
    exploded = fragments.withColumn(
        "replaced", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    account_rows = accounts.withColumns(
        {"visit_start": F.col("ts"), "replaced": F.lit(False), "accounts": F.lit(1)}
    )
    combined = exploded.filter(~is_replaced | F.col("cell").isNull()).unionByName(
        account_rows, allowMissingColumns=True
    )
    session_start = F.when(is_replaced, F.col("start_ts")).otherwise(
        F.col("visit_start")
    )
    sessions = combined.groupBy("mid", session_start, "replaced").agg(
        *_session_aggregates(), F.count("accounts").alias("accounts")
    )
    counts = {
        name: F.when(~is_replaced, F.col(name)) for name in (*COUNT_COLUMNS, "accounts")
    }
    return sessions.withColumns(counts).select(*SESSION_COLUMNS, "replaced")
