"""Order lifecycle: status transitions, outcomes and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.cells import get_cell_value
from cartpulse.functions.numbers import bucket_index, money_sum
from cartpulse.functions.text import count_distinct_non_empty, non_empty, fill_unknown
from cartpulse.functions.times import MINUTE_MS, real_time_ms, utc_date
from cartpulse.operators.graphs import find_tree_roots
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.ordered import with_scans, sum_before
from cartpulse.operators.versions import latest
from cartpulse.plans.ingest.changes import (
    ROW_OPERATIONS,
    extract_changed_rows,
    latest_row_image,
)
from cartpulse.schemas import POSITION
from cartpulse.sources.records import Records, order_versions
from cartpulse.sources.scratch import materialize

_TRANSITION_KEY = ["change_date", "from_status", "to_status"]


def extract_status_changes(entries: DataFrame) -> DataFrame:
    """Extract the updates that change an order's status, with the order's age at that time."""
    updates = entries.filter(
        (F.col("table_name") == "order_info") & (F.col("op") == "UPDATE")
    )
    changes = extract_changed_rows(updates).select(
        *POSITION,
        utc_date("ts").alias("change_date"),
        get_cell_value("before_cols", "order_status").alias("from_status"),
        get_cell_value("after_cols", "order_status").alias("to_status"),
        get_cell_value("after_cols", "id").alias("order_id"),
        (F.col("ts") - real_time_ms(get_cell_value("after_cols", "create_time"))).alias(
            "age_ms"
        ),
    )
    is_transition = non_empty("from_status", "to_status") & (
        F.col("from_status") != F.col("to_status")
    )
    return changes.filter(is_transition).distinct()


def summarize_transitions(changes: DataFrame) -> DataFrame:
    """Compute counts, exact lower median age and maximum age per day and status transition.

    The median is derived from cumulative counts by age, so no task holds an entire group.
    """
    totals = changes.groupBy(*_TRANSITION_KEY).agg(
        F.count("*").alias("transitions"),
        count_distinct_non_empty("order_id").alias("orders"),
        F.count("age_ms").alias("known_ages"),
    )
    age_counts = changes.groupBy(*_TRANSITION_KEY, "age_ms").agg(
        F.count("age_ms").alias("count")
    )
    age_bucket = bucket_index("age_ms", MINUTE_MS)
    ranked = with_scans(
        age_counts, _TRANSITION_KEY, ["age_ms"], age_bucket, younger=sum_before("count")
    )
    in_lower_half = 2 * F.col("younger") < F.col("known_ages")
    by_transition = lookup_join(ranked, totals, _TRANSITION_KEY).groupBy(
        *_TRANSITION_KEY, "transitions", "orders"
    )
    return by_transition.agg(
        F.max(F.when(in_lower_half, F.col("age_ms"))).alias("median_age_ms"),
        F.max("age_ms").alias("max_age_ms"),
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions and how long after order creation they occur."""
    entries = Records(spark, data_dir).table("change_entries")
    return summarize_transitions(materialize(extract_status_changes(entries)))


def summarize_order_outcomes(entries: DataFrame) -> DataFrame:
    """Aggregate the orders and amounts included in the revenue reports by day and outcome.

    Day and amount come from an order's latest valid insert, as in the order table. Its
    `outcome` is the status after its last change of any kind, or "deleted".
    """
    is_delete = F.col("op") == "DELETE"
    changes = extract_changed_rows(entries.filter(F.col("table_name") == "order_info"))
    fields = "id", "order_status", "create_time", "total_amount"
    rows = changes.filter(F.col("op").isin(*ROW_OPERATIONS)).select(
        *POSITION,
        "op",
        *[get_cell_value(latest_row_image(), field).alias(field) for field in fields],
    )
    latest_inserts = latest(
        order_versions(rows.filter(F.col("op") == "INSERT")), ["id"], POSITION
    )
    outcome = F.when(is_delete, "deleted").otherwise(fill_unknown("order_status"))
    outcomes = latest(rows, ["id"], POSITION).select("id", outcome.alias("outcome"))
    by_outcome = latest_inserts.join(outcomes, "id").groupBy("create_date", "outcome")
    return by_outcome.agg(
        F.count("*").alias("orders"), money_sum("total_amount").alias("amount")
    )


def revenue_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each day's booked revenue was later paid, delivered or cancelled."""
    return summarize_order_outcomes(Records(spark, data_dir).table("change_entries"))


def resolve_order_hierarchy(orders: DataFrame) -> DataFrame:
    """Return each order's root order and depth, with the order count and amount of its tree.

    An order whose parent is unknown is a root. Orders in or descended from a cycle have no root.
    """
    nodes = materialize(
        orders.select(
            F.col("id").alias("node"),
            F.col("parent_order_id").alias("parent"),
            "total_amount",
        )
    )
    known_ids = nodes.select(F.col("node").alias("parent"))
    children = materialize(
        lookup_join(
            nodes.filter(non_empty("parent")), known_ids, ["parent"], "left_semi"
        )
    )
    roots = nodes.join(children, "node", "left_anti").withColumns(
        {"root": F.col("node"), "depth": F.lit(0)}
    )
    hierarchy = roots.unionByName(
        children.join(find_tree_roots(children), "node", "left")
    )
    tree_totals = hierarchy.groupBy("root").agg(
        F.count("*").alias("family_orders"),
        money_sum("total_amount").alias("family_amount"),
    )
    return lookup_join(hierarchy, tree_totals, ["root"]).select(
        F.col("node").alias("order_id"),
        F.col("root").alias("root_id"),
        "depth",
        "family_orders",
        "family_amount",
    )


def order_split_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve split and reissued orders to their root order, and compute totals per root."""
    return resolve_order_hierarchy(Records(spark, data_dir).orders())
