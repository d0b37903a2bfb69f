"""Build the daily-active table, which stores each device's first launch of every day."""

import datetime
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.text import is_missing, non_empty
from cartpulse.functions.times import (
    DAY_MS,
    HOUR_MS,
    midnight_ms,
    utc_date,
    utc_hour,
    to_local_ms,
    in_date_range,
)
from cartpulse.operators.versions import earliest, deduplicate_by_seq
from cartpulse.plans.ingest.rejects import quarantine_records
from cartpulse.schemas import (
    LAUNCH_FIELDS,
    POSITION,
    POSITION_COLUMNS,
    string_columns_ddl,
)
from cartpulse.session import run_concurrently
from cartpulse.sources.files import (
    ALL_DAYS,
    DayRange,
    glob,
    create_single_row_df,
    partition_values,
    touch,
)
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize_with_metric
from cartpulse.sources.warehouse import KeyedTable, Table, Warehouse

SHOP_ZONE = "Asia/Shanghai"

DAILY_ACTIVE_COLUMNS = ("log_date", *LAUNCH_FIELDS, "log_hour", "ts")

DAILY_ACTIVES = Table(
    "daily_actives",
    f"{string_columns_ddl(LAUNCH_FIELDS)}, log_hour STRING, ts BIGINT, {POSITION_COLUMNS}, log_date DATE",
    keys=("log_date", "mid"),
    version=("ts", *POSITION),
    partition_by=("log_date",),
    keep=earliest,
)

# One row per device, partitioned by the date of its first launch.
FIRST_ACTIVE_DAYS = Table(
    "first_days",
    "mid STRING, ts BIGINT, log_date DATE",
    keys=("mid",),
    version=("ts",),
    partition_by=("log_date",),
    keep=earliest,
)

SEEN_DEVICES = Table(
    "seen_devices",
    "mid STRING, load_ms BIGINT, log_date DATE",
    keys=("log_date", "mid"),
    version=("load_ms",),
    partition_by=("log_date",),
    keep=earliest,
)


def get_device_days(launches: DataFrame) -> DataFrame:
    """Return the distinct pairs of `mid` and UTC `log_date` that have a launch."""
    return launches.select("mid", utc_date("ts").alias("log_date")).distinct()


def first_launches(launches: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return each device's earliest launch per day in `zone`, regardless of account."""
    local_ms = to_local_ms("ts", zone)
    dated_launches = launches.withColumn("log_date", utc_date(local_ms))
    earliest_launches = earliest(
        dated_launches, DAILY_ACTIVES.keys, DAILY_ACTIVES.version
    )
    return earliest_launches.withColumn("log_hour", utc_hour(local_ms))


def filter_unseen(candidates: DataFrame, seen: DataFrame, table: Table) -> DataFrame:
    """Return candidates whose key is absent from `seen` or present only with a later version."""
    stored = seen.select(*table.keys, F.struct(*table.version).alias("seen_at")).alias(
        "stored"
    )
    key_conditions = [
        F.col(f"new.{key}") == F.col(f"stored.{key}") for key in table.keys
    ]
    already_seen = F.col("seen_at") <= F.struct(*table.version)
    return candidates.alias("new").join(
        stored, [*key_conditions, already_seen], "left_anti"
    )


def ensure_consistent_timezone(warehouse: Warehouse, zone: str) -> None:
    """Record the daily-active table's time zone on first use, and raise on a later mismatch."""
    prefix = warehouse.path(f"{DAILY_ACTIVES.name}.zone=")
    stored_zones = [
        unquote(marker.rpartition("=")[2])
        for marker in glob(warehouse.spark, f"{prefix}*")
    ]
    if not stored_zones:
        # Force evaluation so Spark rejects an invalid time zone before the marker is written.
        create_single_row_df(warehouse.spark, local=to_local_ms(F.lit(0), zone)).first()
        touch(warehouse.spark, prefix + quote(zone, safe=""))
    elif stored_zones != [zone]:
        raise ValueError(
            f"{warehouse.root} counts active days in {stored_zones[0]}, not in {zone}"
        )


def rebuild_daily_actives(
    launches: DataFrame, warehouse: Warehouse, zone: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Overwrite a date range of the daily-active table and recompute all first active days."""
    actives_table, first_days_table = map(
        warehouse.open, (DAILY_ACTIVES, FIRST_ACTIVE_DAYS)
    )
    ensure_consistent_timezone(warehouse, zone)
    rebuilt = actives_table.rebuild(first_launches(launches, zone), days)
    first_days_table.rebuild(first_days_table.winners(actives_table.versions()))
    return rebuilt


def daily_active_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zone: str = SHOP_ZONE,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Rebuild the daily-active table for a range of local dates (all dates by default).

    Returns the rebuilt partitions and leaves the others unchanged. Launches without a device ID
    are quarantined.
    """
    warehouse = Warehouse(spark, output)
    log = Records(spark, data_dir).feed("startup_log")
    # UTC offsets are under a day, so padded bounds on raw `ts` allow safe Parquet filter pushdown.
    if first_day:
        log = log.filter(F.col("ts") >= midnight_ms(first_day) - DAY_MS)
    if last_day:
        log = log.filter(F.col("ts") < midnight_ms(last_day) + 2 * DAY_MS)
    log = log.filter(
        in_date_range(utc_date(to_local_ms("ts", zone)), first_day, last_day)
    )

    invalid_launches = log.filter(is_missing("mid")).withColumn(
        "reason", F.lit("missing_key")
    )
    rejected = {"startup_log": invalid_launches}
    launches = log.filter(non_empty("mid"))
    rebuilt = run_concurrently(
        partial(
            rebuild_daily_actives, launches, warehouse, zone, (first_day, last_day)
        ),
        partial(quarantine_records, warehouse, "daily_active_backfill", rejected),
    )
    return rebuilt.select(*DAILY_ACTIVE_COLUMNS)


def deduplicate_hourly_loads(launches: DataFrame, seen_table: KeyedTable) -> DataFrame:
    """Upsert hourly loads into the seen-devices table and return deduplication counts per load.

    A launch is kept if no earlier load contains the same device and date. This depends only on
    the first load of each key, so any number of loads can be processed in one pass.
    """
    join_keys = list(SEEN_DEVICES.keys)
    load_ms = (bucket_index(F.unix_millis("arrived_at"), HOUR_MS) * HOUR_MS).alias(
        "load_ms"
    )
    grouped = deduplicate_by_seq(launches, "mid", "ts", "arrived_at").groupBy(
        utc_date("ts").alias("log_date"), "mid", load_ms
    )
    load_counts, days = materialize_with_metric(
        grouped.count(), partition_values("log_date")
    )
    seen_table.upsert(
        filter_unseen(
            seen_table.winners(load_counts), seen_table.versions(days), SEEN_DEVICES
        )
    )

    first_loads = seen_table.read(days).withColumnRenamed("load_ms", "first_load_ms")
    is_new = F.col("load_ms") == F.col("first_load_ms")
    by_load = load_counts.join(first_loads, join_keys).groupBy(
        F.timestamp_millis("load_ms").alias("load_hour")
    )
    return by_load.agg(
        F.sum("count").alias("rows_before"),
        F.sum(F.when(is_new, F.col("count")).otherwise(0)).alias("rows_after"),
        F.count_if(is_new).alias("rows_stored"),
        F.count_if(is_new & (F.col("log_date") < utc_date("load_ms"))).alias(
            "late_stored"
        ),
    )


def unseen_device_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each hourly load of launches against the devices already counted that day."""
    seen_table = Warehouse(spark, output).open(SEEN_DEVICES)
    return deduplicate_hourly_loads(Records(spark, data_dir).launches(), seen_table)
