"""Streaming product view metrics: top viewed products and daily reach per product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.text import non_empty
from cartpulse.functions.times import HOUR_MS, MINUTE_MS, utc_date
from cartpulse.operators.joins import matching
from cartpulse.operators.ordered import top_k
from cartpulse.operators.sizing import estimate_task_count
from cartpulse.plans.activity.sketches import HLL_PRECISION
from cartpulse.schemas import VIEW
from cartpulse.sources.files import partition_values
from cartpulse.sources.scratch import materialize, materialize_with_metric
from cartpulse.sources.warehouse import REVISION_COLUMNS, Table
from cartpulse.streaming.deployment import Deployment
from cartpulse.streaming.job import Job

HOT_WINDOW_DURATION_MS = HOUR_MS
HOT_WINDOW_SLIDE_MS = 5 * MINUTE_MS

# Each task holds up to twelve partial sums per pane, one for each overlapping window.
PANES_PER_TASK = 50_000

HOT_ITEMS = Table(
    "hot_items",
    f"window_end TIMESTAMP, position INT, itemid STRING, views BIGINT, {REVISION_COLUMNS}, "
    "end_date DATE",
    keys=("end_date", "window_end", "position"),
    partition_by=("end_date",),
)

ITEM_REACH = Table(
    "item_reach",
    "itemid STRING, last_ts BIGINT, devices_estimate BIGINT, devices BINARY, revision BIGINT, "
    "log_date DATE",
    keys=("log_date", "itemid"),
    partition_by=("log_date",),
)


def _select_views(actions: DataFrame) -> DataFrame:
    views = actions.filter((F.col("evid") == VIEW) & non_empty("itemid"))
    return views.select("seq", "ts", "itemid", "mid")


def _explode_window_ends() -> Column:
    """Explode the pane starting at `ts` into the end time of each window that contains it."""
    ts = F.col("ts")
    window_ends = F.sequence(
        ts + HOT_WINDOW_SLIDE_MS,
        ts + HOT_WINDOW_DURATION_MS,
        F.lit(HOT_WINDOW_SLIDE_MS),
    )
    return F.explode(F.transform(window_ends, lambda end: F.timestamp_millis(end)))


def rank_hot_items(panes: DataFrame, windows: DataFrame, count: int) -> DataFrame:
    """Return the top `count` products in each given window, from journaled per-pane view counts."""
    # Partition by product so the twelve exploded rows per pane aggregate without another shuffle.
    deduped_panes = panes.repartition(
        estimate_task_count(panes, PANES_PER_TASK), "itemid"
    ).distinct()
    windowed_panes = matching(
        deduped_panes.withColumn("window_end", _explode_window_ends()), windows
    )
    view_counts = windowed_panes.groupBy("window_end", "itemid").agg(
        F.sum("views").alias("views")
    )
    return top_k(view_counts, ["window_end"], [F.desc("views"), "itemid"], count)


def start_hot_items(deployment: Deployment, count: int = 10) -> StreamingQuery:
    """Start the job that ranks products by views over a one-hour window sliding every five minutes.

    Views are pre-aggregated into five-minute panes. Only the pane counts are journaled and exploded
    into their twelve overlapping windows. Each micro-batch re-ranks only the affected windows.
    """
    job = Job(deployment, "hot_items")
    hot_items_table = deployment.warehouse.open(HOT_ITEMS)
    pane_journal = job.journal(
        "view_panes", "ts BIGINT, itemid STRING, views BIGINT, batch_id BIGINT"
    )
    dedup_journal = job.journal(
        "view_positions", "seq BIGINT, ts BIGINT, batch_id BIGINT", key="seq"
    )
    end_date = utc_date(F.unix_millis("window_end"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pane_start = (
            bucket_index("ts", HOT_WINDOW_SLIDE_MS) * HOT_WINDOW_SLIDE_MS
        ).alias("ts")
        with dedup_journal.first_deliveries(batch, ["seq"], batch_id) as new_views:
            view_counts = new_views.groupBy(pane_start, "itemid").agg(
                F.count("*").alias("views")
            )
            panes = materialize(view_counts.withColumn("batch_id", F.lit(batch_id)))
        with pane_journal.recording(panes, HOT_WINDOW_DURATION_MS) as history:
            affected_windows = (
                panes.select("ts")
                .distinct()
                .select(_explode_window_ends().alias("window_end"))
            )
            windows, partition_dates = materialize_with_metric(
                affected_windows.distinct(), partition_values(end_date)
            )
            ranked = rank_hot_items(history, windows, count).withColumn(
                "end_date", end_date
            )
            hot_items_table.sync(
                ranked, partition_dates, lambda stored: matching(stored, windows)
            )

    views = job.feed("event_log", _select_views).drop("mid")
    return job.start_batches(views, process_batch)


def hot_items_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Run the hot items job over the stored actions and return the rankings for all windows."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_hot_items(deployment).awaitTermination()
    rankings = deployment.warehouse.open(HOT_ITEMS).read()
    return rankings.select("window_end", "position", "itemid", "views")


def start_item_reach(deployment: Deployment) -> StreamingQuery:
    """Start the job that estimates how many distinct devices view each product per day.

    Each row stores a bounded-size HyperLogLog sketch that is merged with each micro-batch's sketch.
    The merge is idempotent, so redeliveries and replays need no deduplication state.
    """
    job = Job(deployment, "item_reach")
    reach_table = deployment.warehouse.open(ITEM_REACH)
    keys = list(ITEM_REACH.keys)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sketches = batch.groupBy(utc_date("ts").alias("log_date"), "itemid").agg(
            F.max("ts").alias("last_ts"),
            F.hll_sketch_agg("mid", HLL_PRECISION).alias("devices"),
        )
        updates, partition_dates = materialize_with_metric(
            sketches, partition_values("log_date")
        )
        existing = reach_table.read(
            partition_dates, lambda stored: matching(stored, updates.select(*keys))
        )
        merged = (
            existing.select(*updates.columns)
            .union(updates)
            .groupBy(*keys)
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.hll_union_agg("devices").alias("devices"),
            )
        )
        estimate = F.hll_sketch_estimate("devices")
        reach_table.upsert(
            merged.withColumns(
                {"devices_estimate": estimate, "revision": F.lit(batch_id)}
            )
        )

    views = job.feed("event_log", _select_views).filter(non_empty("mid")).drop("seq")
    return job.start_batches(views, process_batch)


def item_reach_estimate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Run the item reach job over the stored actions and return daily estimates per product."""
    deployment = Deployment.draining(spark, data_dir, output, batches)
    start_item_reach(deployment).awaitTermination()
    estimates = deployment.warehouse.open(ITEM_REACH).read()
    return estimates.select("log_date", "itemid", "last_ts", "devices_estimate")
