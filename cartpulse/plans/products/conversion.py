"""Product conversion metrics: purchase funnels, coupon conversion and repurchase rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import non_empty
from cartpulse.functions.times import DAY_MS, utc_date
from cartpulse.operators.intervals import union_intervals, with_covered
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.versions import deduplicate_by_seq
from cartpulse.schemas import CART, COUPON, VIEW
from cartpulse.sources.records import Records

_USER_ITEM_KEY = ["uid", "itemid"]


def extract_purchases(ordered_lines: DataFrame) -> DataFrame:
    """Select the user, product and time of each purchase, using the action log's key names."""
    return ordered_lines.filter(non_empty("user_id", "sku_id")).select(
        F.col("user_id").alias("uid"),
        F.col("sku_id").alias("itemid"),
        "created_ms",
        "create_date",
    )


def _filter_by_event_type(actions: DataFrame, event_type: str) -> DataFrame:
    return actions.filter((F.col("evid") == event_type) & non_empty(*_USER_ITEM_KEY))


def compute_funnel(actions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count the users who view each product, then add it to the cart, then order it."""
    views = (
        _filter_by_event_type(actions, VIEW)
        .groupBy(*_USER_ITEM_KEY)
        .agg(F.min("ts").alias("viewed_ms"))
    )
    carts_after_view = lookup_join(
        _filter_by_event_type(actions, CART), views, _USER_ITEM_KEY, "inner"
    ).filter(F.col("ts") >= F.col("viewed_ms"))
    carts = carts_after_view.groupBy(*_USER_ITEM_KEY).agg(
        F.min("ts").alias("carted_ms")
    )
    orders = purchases.groupBy(*_USER_ITEM_KEY).agg(
        F.max("created_ms").alias("last_ordered_ms")
    )
    funnel = views.join(carts, _USER_ITEM_KEY, "left").join(
        orders, _USER_ITEM_KEY, "left"
    )
    return funnel.groupBy("itemid").agg(
        F.count("viewed_ms").alias("clicked"),
        F.count("carted_ms").alias("carted"),
        F.count_if(F.col("last_ordered_ms") >= F.col("carted_ms")).alias("ordered"),
    )


def click_cart_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of the view, cart and order funnel, per product."""
    records = Records(spark, data_dir)
    return compute_funnel(
        records.table("event_log"), extract_purchases(records.ordered_lines())
    )


def compute_claim_conversions(
    actions: DataFrame, purchases: DataFrame, within_ms: int = DAY_MS
) -> DataFrame:
    """Count coupon claims and conversions per day and product.

    A claim converts if the same user orders the product within `within_ms`.
    """
    claims = deduplicate_by_seq(
        _filter_by_event_type(actions, COUPON), *_USER_ITEM_KEY, "ts"
    )
    length_ms = within_ms + 1
    conversion_windows = union_intervals(
        purchases, _USER_ITEM_KEY, F.col("created_ms") - within_ms, length_ms
    )
    flagged = with_covered(
        claims, F.col("ts"), conversion_windows, _USER_ITEM_KEY, length_ms
    )
    return flagged.groupBy(utc_date("ts").alias("claim_date"), "itemid").agg(
        F.count("*").alias("claims"),
        F.count_distinct("uid").alias("accounts"),
        F.count_if("covered").alias("converted"),
    )


def coupon_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coupon claims that lead to an order of the same product within a day."""
    records = Records(spark, data_dir)
    return compute_claim_conversions(
        records.table("event_log"), extract_purchases(records.ordered_lines())
    )


def compute_repurchase_rates(purchases: DataFrame) -> DataFrame:
    """Compute each product's repurchase rate and mean interval, ignoring same-day repeats."""
    # A buyer's gaps sum to the span from first to last purchase, so no sort is needed.
    buyer_stats = purchases.groupBy(*_USER_ITEM_KEY).agg(
        (F.count_distinct("create_date") - 1).alias("gaps"),
        F.datediff(F.max("create_date"), F.min("create_date")).alias("span_days"),
    )
    buyers = F.count("*")
    repeat_buyers = F.count_if(F.col("gaps") > 0)
    return buyer_stats.groupBy(F.col("itemid").alias("sku_id")).agg(
        buyers.alias("buyers"),
        repeat_buyers.alias("repeat_buyers"),
        (repeat_buyers / buyers).alias("repeat_rate"),
        F.try_divide(F.sum("span_days"), F.sum("gaps")).alias("mean_gap_days"),
    )


def sku_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's share of repeat buyers and mean days between purchases."""
    return compute_repurchase_rates(
        extract_purchases(Records(spark, data_dir).ordered_lines())
    )
