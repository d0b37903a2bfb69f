"""App usage breakdowns by audience, app version and page."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.text import count_distinct_non_empty, non_empty, fill_unknown
from cartpulse.functions.times import utc_date
from cartpulse.operators.ordered import as_of_join, with_previous
from cartpulse.operators.versions import deduplicate_by_seq
from cartpulse.schemas import COUPON
from cartpulse.sources.records import Records

CUBE_DIMENSIONS = ("area", "os", "ch", "vs")


def build_launch_cube(launches: DataFrame) -> DataFrame:
    """Count daily launches and exact distinct devices and accounts for every dimension subset.

    Dimensions outside the grouping set are null. Most devices and accounts have one combination of
    dimension values per day, so their counts are additive and are pre-aggregated before expanding
    to the 16 grouping sets. Only the few with multiple combinations are expanded by ID.
    """
    cleaned = deduplicate_by_seq(
        launches, "ts", "mid", "uid", *CUBE_DIMENSIONS
    ).withColumns(
        {
            "log_date": utc_date("ts"),
            **{name: fill_unknown(name) for name in CUBE_DIMENSIONS},
        }
    )
    entities = cleaned.unpivot(
        ["log_date", *CUBE_DIMENSIONS], ["mid", "uid"], "kind", "id"
    )
    base_keys = ["log_date", "kind", "id"]
    entity_counts = (
        entities.filter(non_empty("id")).groupBy(*base_keys, *CUBE_DIMENSIONS).count()
    )
    has_multiple_combinations = F.count("*").over(Window.partitionBy(*base_keys)) > 1
    preaggregated = (
        entity_counts.withColumn("id", F.when(has_multiple_combinations, F.col("id")))
        .groupBy(*base_keys, *CUBE_DIMENSIONS)
        .agg(F.sum("count").alias("launches"), F.count("*").alias("members"))
    )
    grouping_sets = [
        [*base_keys, *subset]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    cube = preaggregated.groupingSets(grouping_sets, *base_keys, *CUBE_DIMENSIONS).agg(
        F.sum("launches").alias("launches"), F.sum("members").alias("members")
    )
    distinct_count = F.when(F.col("id").isNull(), F.col("members")).otherwise(1)
    is_device = F.col("kind") == "mid"
    return cube.groupBy("log_date", *CUBE_DIMENSIONS).agg(
        F.sum(F.when(is_device, F.col("launches"))).alias("launches"),
        F.sum(F.when(is_device, distinct_count)).alias("devices"),
        F.sum(F.when(is_device, 0).otherwise(distinct_count)).alias("accounts"),
    )


def active_devices_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's launches, devices and accounts by area, OS, channel and version."""
    return build_launch_cube(Records(spark, data_dir).launches())


def count_version_changes(launches: DataFrame) -> DataFrame:
    """Count daily launches whose app version differs from the device's last known version."""
    versioned = deduplicate_by_seq(launches.filter(non_empty("vs")), "mid", "ts", "vs")
    changes = with_previous(versioned, "mid", "vs").filter(
        F.col("vs") != F.col("previous.vs")
    )
    return changes.groupBy(
        utc_date("ts").alias("log_date"),
        F.col("previous.vs").alias("from_vs"),
        F.col("vs").alias("to_vs"),
    ).agg(F.count("*").alias("changes"), F.count_distinct("mid").alias("devices"))


def app_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rollouts by counting the devices that switch app versions each day."""
    return count_version_changes(Records(spark, data_dir).launches())


def with_latest_launch(actions: DataFrame, launches: DataFrame) -> DataFrame:
    """As-of join actions to their device's latest launch channel and version (no lookback limit)."""
    unique_actions = deduplicate_by_seq(actions, "mid", "ts")
    launch_attributes = launches.select("mid", "ts", "seq", "ch", "vs")
    return as_of_join(
        unique_actions, launch_attributes, "mid", at="ts", name="launch"
    ).select(
        "seq",
        "mid",
        "ts",
        F.col("launch.seq").alias("launch_seq"),
        "launch.ch",
        "launch.vs",
        (F.col("ts") - F.col("launch.ts")).alias("since_launch_ms"),
    )


def action_launch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich actions with the channel and app version, which are only recorded on launches."""
    records = Records(spark, data_dir)
    return with_latest_launch(records.table("event_log"), records.launches())


def count_page_transitions(actions: DataFrame) -> DataFrame:
    """Count page-to-page transitions, with each destination's share and rank per source page."""
    transitions = deduplicate_by_seq(
        actions.filter(non_empty("pgid", "npgid")), "pgid", "npgid", "mid", "evid"
    )
    transition_counts = transitions.groupBy("pgid", "npgid").agg(
        F.count("*").alias("moves"),
        count_distinct_non_empty("mid").alias("devices"),
        F.count_if(F.col("evid") == COUPON).alias("coupon_moves"),
    )
    # Each window partition has at most one row per app page, regardless of traffic volume.
    page_window = Window.partitionBy("pgid")
    return transition_counts.withColumns(
        {
            "share": F.col("moves") / F.sum("moves").over(page_window),
            "position": F.row_number().over(
                page_window.orderBy(F.desc("moves"), "npgid")
            ),
        }
    )


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how users navigate between pages."""
    return count_page_transitions(Records(spark, data_dir).table("event_log"))
