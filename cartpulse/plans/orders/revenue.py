"""Revenue reports by province, channel and order value."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import MONEY_TYPE, money_sum, percent
from cartpulse.functions.text import count_distinct_non_empty, non_empty, fill_unknown
from cartpulse.functions.times import DAY_MS
from cartpulse.operators.ordered import as_of_join
from cartpulse.operators.summaries import salted_aggregate
from cartpulse.sources.records import Records

PERCENTILES = (50, 90, 99)

# KLL sketches of this size keep the normalized rank error within 1/5000 at 99% confidence.
PERCENTILE_SKETCH_SIZE = 2**14


def _order_aggregates() -> list[Column]:
    return [
        F.count("*").alias("orders"),
        count_distinct_non_empty("user_id").alias("buyers"),
        money_sum("total_amount").alias("amount"),
    ]


def aggregate_by_province(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, revenue and share of daily orders by day and province."""
    by_province = orders.groupBy(
        "create_date", fill_unknown("province_id").alias("province_id")
    )
    daily_orders = F.sum("orders").over(Window.partitionBy("create_date"))
    return by_province.agg(*_order_aggregates()).withColumn(
        "orders_pct", percent("orders", daily_orders)
    )


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order totals per province for the dashboard map."""
    return aggregate_by_province(Records(spark, data_dir).orders())


def aggregate_by_channel(
    orders: DataFrame, launches: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Aggregate orders by day and the channel of the buyer's latest launch at order time.

    Orders with no launch in the lookback window get the channel "none".
    """
    user_launches = launches.filter(non_empty("uid")).select(
        F.col("uid").alias("user_id"), "ts", "seq", "ch"
    )
    order_amounts = orders.select(
        "user_id", "created_ms", "create_date", "total_amount"
    )
    attributed = as_of_join(
        order_amounts, user_launches, "user_id", at="created_ms", name="launch"
    )
    is_recent = F.col("created_ms") - F.col("launch.ts") <= lookback_ms
    channel = F.when(is_recent, fill_unknown("launch.ch")).otherwise("none")
    return attributed.groupBy("create_date", channel.alias("ch")).agg(
        *_order_aggregates()
    )


def channel_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to channels using last-touch attribution with a one-day lookback."""
    records = Records(spark, data_dir)
    return aggregate_by_channel(records.orders(), records.launches())


def estimate_amount_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate percentiles of non-null order amounts, per day and overall (`period` = "all")."""
    periods = F.explode(F.array(F.col("create_date").cast("string"), F.lit("all")))
    priced_orders = orders.filter(F.col("total_amount").isNotNull()).withColumn(
        "period", periods
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    period_sketches = salted_aggregate(
        priced_orders,
        ["period"],
        F.kll_sketch_agg_bigint(
            (F.col("total_amount") * 100).cast("long"), PERCENTILE_SKETCH_SIZE
        ),
        lambda sketches: F.kll_merge_agg_bigint(sketches, PERCENTILE_SKETCH_SIZE),
    )
    quantiles_cents = F.kll_sketch_get_quantile_bigint("summary", F.lit(probabilities))
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles_cents)
    exploded = period_sketches.select(
        "*", F.explode(by_percentile).alias("percentile", "cents")
    )
    amount = F.expr("cents * 0.01").cast(MONEY_TYPE).alias("amount")
    return exploded.select(
        "period", "percentile", F.col("rows").alias("orders"), amount
    )


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value."""
    return estimate_amount_percentiles(Records(spark, data_dir).orders())
