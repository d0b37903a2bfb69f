"""Approximate metrics from mergeable sketches, for when exact sets are too large to store."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import non_empty
from cartpulse.functions.times import utc_date
from cartpulse.operators.bloom import build_bloom_filters, might_contain
from cartpulse.operators.ordered import with_global_row_number
from cartpulse.operators.summaries import salted_aggregate
from cartpulse.operators.versions import deduplicate_by_seq
from cartpulse.plans.activity.daily_actives import get_device_days
from cartpulse.sources.files import overwrite_partitioned_table
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Warehouse

# HyperLogLog with 2**14 registers: 16 KB at most, standard error 0.8%.
HLL_PRECISION = 14

# Theta sketches with 2**17 hashes: 1 MB at most, standard error 0.3% of the union size.
THETA_PRECISION = 17

HEAVY_KEY_TYPES = ("mid", "uid", "itemid")

# This many counters bounds the count error at 0.04% of all rows.
HEAVY_KEY_COUNTERS = 10_000


def build_daily_sketches(launches: DataFrame) -> DataFrame:
    """Return each day's exact launch count and a HyperLogLog sketch of its devices."""
    by_day = deduplicate_by_seq(launches, "mid", "ts").groupBy(
        utc_date("ts").alias("log_date")
    )
    return by_day.agg(
        F.count("*").alias("launches"),
        F.hll_sketch_agg("mid", HLL_PRECISION).alias("devices"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up launch counts and device estimates by day, week (starting Monday) and month."""
    periods = F.create_map(
        F.lit("day"),
        F.col("log_date"),
        F.lit("week"),
        F.trunc("log_date", "week"),
        F.lit("month"),
        F.trunc("log_date", "month"),
    )
    exploded = sketches.select("*", F.explode(periods).alias("grain", "period_start"))
    return exploded.groupBy("grain", "period_start").agg(
        F.sum("launches").alias("launches"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_estimate"),
    )


def active_devices_sketch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one sketch per day and merge them to estimate active devices over longer periods."""
    sketches = build_daily_sketches(Records(spark, data_dir).launches())
    path = Warehouse(spark, output).path("device_sketches")
    return roll_up_sketches(overwrite_partitioned_table(sketches, path, "log_date"))


def probe_previous_day_filter(device_days: DataFrame, filters: DataFrame) -> DataFrame:
    """Check each device and day against the previous day's Bloom filter (no false negatives)."""
    shifted_filters = filters.withColumn("log_date", F.date_add("log_date", 1))
    probed = might_contain(device_days, shifted_filters, "log_date", "mid")
    return probed.select(
        "log_date", "mid", F.col("might_contain").alias("maybe_seen_yesterday")
    )


def seen_device_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a Bloom filter of each day's devices and use it to flag likely returning devices."""
    device_days = materialize(get_device_days(Records(spark, data_dir).launches()))
    path = Warehouse(spark, output).path("device_filters")
    filters = overwrite_partitioned_table(
        build_bloom_filters(device_days, "log_date", "mid"), path, "log_date"
    )
    return probe_previous_day_filter(device_days, filters)


def estimate_channel_overlaps(launches: DataFrame) -> DataFrame:
    """Estimate the account union and intersection sizes for every pair of channels.

    Launches are aggregated to one sketch per channel first, so only the output pairs are generated.
    """
    by_channel = launches.filter(non_empty("ch", "uid")).groupBy("ch")
    sketches = by_channel.agg(
        F.theta_sketch_agg("uid", THETA_PRECISION).alias("audience")
    )
    channels = with_global_row_number(sketches, "ch")
    left_index = F.explode(F.sequence(F.lit(1), F.col("other") - 1)).alias("position")
    right_indices = channels.select(F.col("position").alias("other")).filter(
        F.col("other") > 1
    )
    # Repartition the index pairs before the joins attach two sketches of up to 1 MB each.
    num_partitions = launches.sparkSession.sparkContext.defaultParallelism
    pairs = right_indices.select("other", left_index).repartition(num_partitions)
    other_channels = channels.toDF("other_ch", "other_audience", "other")
    union_sketch = F.theta_union("audience", "other_audience", THETA_PRECISION)
    intersection_sketch = F.theta_intersection("audience", "other_audience")
    return (
        pairs.join(channels, "position")
        .join(other_channels, "other")
        .select(
            "ch",
            "other_ch",
            F.theta_sketch_estimate(union_sketch).alias("union_estimate"),
            F.theta_sketch_estimate(intersection_sketch).alias("shared_estimate"),
        )
    )


def audience_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts each pair of channels shares."""
    return estimate_channel_overlaps(Records(spark, data_dir).table("startup_log"))


def find_heavy_keys(actions: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: values estimated to make up at least `min_share` of their key type's rows.

    Duplicate deliveries are counted because they also add load. Only fixed-size sketches are shuffled.
    """
    max_heavy_keys = math.floor(1 / min_share) + 1
    num_counters = F.lit(max(HEAVY_KEY_COUNTERS, 40 * max_heavy_keys))
    sketches_by_type = salted_aggregate(
        actions.unpivot([], HEAVY_KEY_TYPES, "key_type", "key_value").filter(
            non_empty("key_value")
        ),
        ["key_type"],
        F.call_function("approx_top_k_accumulate", "key_value", num_counters),
        lambda sketches: F.call_function(
            "approx_top_k_combine", sketches, num_counters
        ),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "summary", F.lit(2 * max_heavy_keys)
    )
    estimates = sketches_by_type.select(
        "key_type",
        F.col("rows").alias("total_rows"),
        F.inline(top_k).alias("key_value", "estimate"),
    )
    heavy_keys = estimates.filter(F.col("estimate") >= F.col("total_rows") * min_share)
    return heavy_keys.selectExpr(
        "key_type", "key_value", "total_rows", "estimate AS rows_estimate"
    )


def heavy_keys_estimate(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find the heavy-hitter devices, accounts and products in the action stream.

    The default finds every key with at least 0.5% of the rows and none with less than 0.4%.
    """
    return find_heavy_keys(Records(spark, data_dir).table("event_log"), min_share)
