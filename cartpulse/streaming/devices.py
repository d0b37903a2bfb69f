"""Streaming jobs for daily active devices, the device registry and sessionization."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.text import non_empty
from cartpulse.functions.times import DAY_MS, utc_date
from cartpulse.operators.joins import matching
from cartpulse.operators.versions import earliest
from cartpulse.plans.activity import sessions
from cartpulse.plans.activity.daily_actives import (
    DAILY_ACTIVE_COLUMNS,
    DAILY_ACTIVES,
    FIRST_ACTIVE_DAYS,
    first_launches,
    ensure_consistent_timezone,
    filter_unseen,
)
from cartpulse.plans.ingest.messages import get_accepted_records
from cartpulse.schemas import LAUNCH_TOPIC
from cartpulse.session import run_concurrently
from cartpulse.sources.files import partition_values
from cartpulse.sources.journal import overlaps, slots_to_time_ranges, time_slot
from cartpulse.sources.records import table_path
from cartpulse.sources.scratch import materialize_with_metric
from cartpulse.sources.warehouse import REVISION_COLUMNS, KeyedTable, Scope, Table
from cartpulse.streaming.consumer import BatchResult, start_consumer
from cartpulse.streaming.deployment import Deployment
from cartpulse.streaming.job import Job

_EVENT_KEY = ["is_launch", "seq"]
_DELIVERY_SCHEMA = "is_launch BOOLEAN, seq BIGINT, ts BIGINT, batch_id BIGINT"

DEVICES = Table(
    "devices",
    "mid STRING, first_ts BIGINT, first_date DATE, first_uid STRING, first_ch STRING, "
    "last_ts BIGINT, last_vs STRING, revision BIGINT",
    keys=("mid",),
)

# Partition by end date so a batch can prune sessions that ended before its time range.
SESSIONS = Table(
    "sessions",
    "mid STRING, start_ts BIGINT, end_ts BIGINT, launches BIGINT, actions BIGINT, coupons BIGINT, "
    f"accounts BIGINT, {REVISION_COLUMNS}, end_date DATE",
    keys=("end_date", "mid", "start_ts"),
    partition_by=("end_date",),
)


def start_daily_actives(deployment: Deployment, zone: str = "UTC") -> StreamingQuery:
    """Start the job that upserts each device's first launch per day into the daily-active table.

    The table also serves as deduplication state. A batch looks up only the dates it contains, and
    writes a launch only if the device is new that day or the launch precedes the stored one.
    """
    job = Job(deployment, "daily_actives")
    ensure_consistent_timezone(deployment.warehouse, zone)
    actives_table, first_days_table = map(
        deployment.warehouse.open, (DAILY_ACTIVES, FIRST_ACTIVE_DAYS)
    )

    def process_batch(validated: DataFrame, _: int) -> BatchResult:
        launches = get_accepted_records(validated, LAUNCH_TOPIC)
        earliest_launches, days = materialize_with_metric(
            first_launches(launches, zone), partition_values("log_date")
        )
        existing = actives_table.holding(earliest_launches.select("mid"), days)
        rows_stored = run_concurrently(
            partial(
                actives_table.upsert,
                filter_unseen(earliest_launches, existing, DAILY_ACTIVES),
            ),
            partial(first_days_table.upsert, earliest_launches),
        )
        return BatchResult(rows_stored, passed=rows_stored)

    return start_consumer(job, [LAUNCH_TOPIC], process_batch)


def daily_active_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored launch topic into the daily-active table and return that table."""
    deployment = Deployment.draining(
        spark, table_path(data_dir, "topic_messages"), output
    )
    start_daily_actives(deployment).awaitTermination()
    return deployment.warehouse.open(DAILY_ACTIVES).read().select(*DAILY_ACTIVE_COLUMNS)


def get_first_and_last_launches(launches: DataFrame) -> DataFrame:
    """Return each device's first and last launch. Tolerates duplicates and late-arriving rows."""
    first = F.min(F.struct("ts", "seq", "uid", "ch"))
    last = F.max(F.struct("ts", "seq", "vs"))
    return (
        launches.filter(non_empty("mid"))
        .groupBy("mid")
        .agg(
            first["ts"].alias("first_ts"),
            utc_date(first["ts"]).alias("first_date"),
            first["uid"].alias("first_uid"),
            first["ch"].alias("first_ch"),
            last["ts"].alias("last_ts"),
            last["vs"].alias("last_vs"),
        )
    )


def start_device_registry(deployment: Deployment) -> StreamingQuery:
    """Start the job that registers every device ever seen. State is one small row per device."""
    job = Job(deployment, "device_registry")
    registry_table = deployment.warehouse.open(DEVICES)

    def upsert_devices(changed_devices: DataFrame, batch_id: int) -> None:
        registry_table.upsert(changed_devices.withColumn("revision", F.lit(batch_id)))

    devices = get_first_and_last_launches(job.feed("startup_log"))
    return job.start_batches(devices, upsert_devices)


def new_device_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the stored launches into the device registry and return the registry."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_device_registry(deployment).awaitTermination()
    return deployment.warehouse.open(DEVICES).read().drop("revision")


def _read_overlapping_sessions(
    sessions_table: KeyedTable, time_ranges: Sequence[tuple[int, int]], scope: Scope
) -> DataFrame:
    """Read a superset of the stored sessions that overlap the given time ranges.

    Parquet statistics skip the days between ranges, unless their sessions extend back into one.
    Range starts are floored to midnight so the filter treats all versions of a session alike.
    """
    aligned_ranges = [(start - start % DAY_MS, end) for start, end in time_ranges]
    first_day = datetime.date(1970, 1, 1) + datetime.timedelta(
        milliseconds=aligned_ranges[0][0]
    )
    days = [day for day in sessions_table.partitions() if day >= str(first_day)]
    in_range = overlaps("start_ts", "end_ts", aligned_ranges)
    return sessions_table.read(days, lambda df: scope(df.filter(in_range)))


def _build_session_changes(fragments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the merged sessions, plus a tombstone for each existing session whose key changed."""
    changes = sessions.merge_session_fragments(fragments, accounts).withColumnRenamed(
        "replaced", "deleted"
    )
    return earliest(
        changes.withColumn("end_date", utc_date("end_ts")), SESSIONS.keys, ["deleted"]
    )


def start_sessions(deployment: Deployment) -> StreamingQuery:
    """Start the job that maintains each device's sessions, including open ones.

    Each batch merges new events into the stored sessions they extend or overlap, so a late event
    can merge two sessions. One journal deduplicates events and another tracks each session's
    accounts. A batch builds only on what earlier batches wrote, so replaying it is idempotent.
    """
    job = Job(deployment, "sessions")
    sessions_table = deployment.warehouse.open(SESSIONS)
    delivery_journal = job.journal("touches", _DELIVERY_SCHEMA)
    account_journal = job.journal("visit_accounts", "mid STRING, uid STRING, ts BIGINT")

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        with delivery_journal.first_deliveries(
            batch, _EVENT_KEY, batch_id
        ) as deduplicated:
            buckets, slots = materialize_with_metric(
                sessions.aggregate_account_buckets(deduplicated),
                F.collect_set(time_slot("start_ts")),
            )
        if not slots:
            return
        # A bucket spans up to one session gap and can merge with sessions one more gap away.
        time_ranges = slots_to_time_ranges(slots, 2 * sessions.SESSION_GAP_MS)

        def filter_prior_device_sessions(df: DataFrame) -> DataFrame:
            return matching(
                df.filter(F.col("revision") < batch_id), buckets.select("mid")
            )

        existing = _read_overlapping_sessions(
            sessions_table, time_ranges, filter_prior_device_sessions
        )
        fragments, existing_start_slots = materialize_with_metric(
            sessions.assign_session_fragments(buckets, existing),
            F.collect_set(F.when(F.col("cell").isNull(), time_slot("start_ts"))),
        )
        is_new = ~F.col("is_known")
        accounts, new_start_slots = materialize_with_metric(
            sessions.visit_accounts(
                fragments, buckets, account_journal.read(existing_start_slots)
            ),
            F.collect_set(F.when(is_new, time_slot("ts"))),
        )
        changes = _build_session_changes(fragments, accounts).withColumn(
            "revision", F.lit(batch_id)
        )
        run_concurrently(
            partial(account_journal.append, accounts.filter(is_new), new_start_slots),
            partial(sessions_table.upsert, changes),
        )

    launches = job.feed("startup_log", sessions.launch_touches)
    actions = job.feed("event_log", sessions.action_touches)
    return job.start_batches(launches.union(actions), upsert_sessions)


def device_session_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the stored launches and actions into the sessions table and return that table."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_sessions(deployment).awaitTermination()
    return deployment.warehouse.open(SESSIONS).read().select(*sessions.SESSION_COLUMNS)
