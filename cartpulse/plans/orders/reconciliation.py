"""Reconcile order revenue with the sales table: unmatched records and mismatched totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import MONEY_TOTAL_TYPE, money_sum, percent
from cartpulse.functions.times import SECOND_MS
from cartpulse.operators.joins import lookup_join
from cartpulse.plans.sales.detail import JOIN_TOLERANCE_MS
from cartpulse.sources.records import Records, line_amount

CANDIDATE_TOLERANCES_SECONDS = (5, 60, 600, 3600, 6 * 3600, 24 * 3600)


def classify_order_line_matches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the sales job's match status for each line and each order without lines.

    The full outer join is built from two joins because Spark cannot split skewed keys in one.
    """
    order_times = orders.select(
        F.col("id").alias("order_id"), F.col("ts").alias("order_ts")
    )
    gap = F.col("ts") - F.col("order_ts")
    status = (
        F.when(gap.isNull(), "line_only")
        .when(F.abs(gap) <= JOIN_TOLERANCE_MS, "matched")
        .otherwise("expired")
    )
    line_statuses = lookup_join(lines, order_times, ["order_id"]).select(
        "order_id",
        F.col("id").alias("order_detail_id"),
        status.alias("match_status"),
        gap.alias("gap_ms"),
    )
    unmatched_orders = order_times.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    order_statuses = unmatched_orders.select(
        "order_id", F.lit("order_only").alias("match_status")
    )
    return line_statuses.unionByName(order_statuses, allowMissingColumns=True)


def order_line_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to lines, flagging records that are unmatched or outside the join tolerance."""
    records = Records(spark, data_dir)
    return classify_order_line_matches(records.orders(), records.lines())


def sweep_tolerances(
    statuses: DataFrame, tolerances_seconds: Sequence[int]
) -> DataFrame:
    """Count the lines each tolerance would match or drop, ignoring lines without an order."""
    exploded = statuses.withColumn(
        "tolerance_seconds", F.explode(F.lit(list(tolerances_seconds)))
    )
    within_tolerance = (
        F.abs("gap_ms") <= F.col("tolerance_seconds").cast("bigint") * SECOND_MS
    )
    matched_count = F.count_if(within_tolerance)
    return exploded.groupBy("tolerance_seconds").agg(
        matched_count.alias("paired_lines"),
        F.count_if(~within_tolerance).alias("lost_lines"),
        percent(matched_count, F.count("gap_ms")).alias("paired_pct"),
    )


def pairing_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sales job's one-hour join tolerance against shorter and longer ones."""
    return sweep_tolerances(
        order_line_match_status(spark, data_dir), CANDIDATE_TOLERANCES_SECONDS
    )


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order total to the sum of its valid lines and report the first failed check."""
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count(line_amount()).alias("good_lines"),
        money_sum(line_amount()).alias("lines_amount"),
    )
    order_totals = orders.select(F.col("id").alias("order_id"), "total_amount")
    joined = order_totals.join(line_totals, "order_id", "left").fillna(
        0, ["line_count", "lines_amount"]
    )
    difference = (F.col("total_amount") - F.col("lines_amount")).cast(MONEY_TOTAL_TYPE)
    status = (
        F.when(F.col("total_amount").isNull(), "bad_total")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("good_lines") < F.col("line_count"), "bad_line")
        .when(difference != 0, "mismatch")
        .otherwise("ok")
    )
    return joined.withColumns({"difference": difference, "verdict": status}).drop(
        "good_lines"
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order's total against the sum of its lines."""
    records = Records(spark, data_dir)
    return reconcile_totals(records.orders(), records.lines())
