"""Sales summaries by buyer, product, province and demographics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import money_sum, percent
from cartpulse.functions.text import (
    UNKNOWN,
    count_distinct_non_empty,
    non_empty,
    fill_unknown,
)
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.ordered import top_k
from cartpulse.plans.sales.detail import build_all_sales
from cartpulse.sources.files import overwrite_partitioned_table
from cartpulse.sources.records import Records, line_amount
from cartpulse.sources.warehouse import Warehouse


def age_band(age: str) -> Column:
    """Bucket an age column into the three reporting bands, or "unknown" if null."""
    years = F.col(age)
    return (
        F.when(years < 20, "under_20")
        .when(years < 30, "20_to_29")
        .when(years >= 30, "30_plus")
        .otherwise(UNKNOWN)
    )


def _get_priced_lines(ordered_lines: DataFrame) -> DataFrame:
    """Add `amount` and the order date `dt`, dropping lines without a SKU or an amount."""
    lines = ordered_lines.withColumns(
        {"amount": line_amount(), "dt": F.col("create_date")}
    )
    return lines.filter(non_empty("sku_id") & F.col("amount").isNotNull())


def daily_purchases(ordered_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate purchases by day, buyer and SKU, with the latest SKU name and buyer attributes."""
    group_keys = ["dt", "user_id", "sku_id"]
    purchases = (
        _get_priced_lines(ordered_lines)
        .filter(non_empty("user_id"))
        .groupBy(*group_keys)
        .agg(
            F.max_by("sku_name", "seq").alias("sku_name"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("sku_num").alias("units"),
            money_sum("amount").alias("order_amount"),
        )
    )
    buyers = users.select(
        F.col("id").alias("user_id"), F.col("gender").alias("user_gender"), "user_level"
    )
    return lookup_join(purchases, buyers, ["user_id"]).select(
        *group_keys,
        "sku_name",
        "user_gender",
        "user_level",
        "order_count",
        "units",
        "order_amount"
    )


def buyer_sku_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily purchase summary table per buyer and SKU."""
    records = Records(spark, data_dir)
    purchases = daily_purchases(records.ordered_lines(), records.users())
    return overwrite_partitioned_table(
        purchases, Warehouse(spark, output).path("daily_purchases"), "dt"
    )


def rank_best_sellers(ordered_lines: DataFrame, count: int) -> DataFrame:
    """Return the top `count` products per day and province, ranked by units, then amount."""
    province = fill_unknown("province_id").alias("province_id")
    sku_totals = (
        _get_priced_lines(ordered_lines)
        .groupBy("dt", province, "sku_id")
        .agg(F.sum("sku_num").alias("units"), money_sum("amount").alias("amount"))
    )
    top_skus = top_k(
        sku_totals,
        ["dt", "province_id"],
        [F.desc("units"), F.desc("amount"), "sku_id"],
        count,
    )
    return top_skus.select("dt", "province_id", "position", "sku_id", "units", "amount")


def province_top_skus(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """List the best-selling products per province and day for the dashboard map."""
    return rank_best_sellers(Records(spark, data_dir).ordered_lines(), count)


def summarize_demographics(sales: DataFrame) -> DataFrame:
    """Roll up sales and buyer counts by product, gender and age band.

    Rolled-up keys are null in subtotal rows. `share_pct` is a row's share of its product's sales.
    """
    gender = F.when(
        F.col("user_gender").isin("M", "F"), F.col("user_gender")
    ).otherwise(UNKNOWN)
    labelled = sales.select(
        fill_unknown("sku_id").alias("sku_id"),
        gender.alias("gender"),
        age_band("user_age").alias("age_band"),
        "user_id",
    )
    rollup = labelled.rollup("sku_id", "gender", "age_band").agg(
        F.count("*").alias("sale_rows"),
        count_distinct_non_empty("user_id").alias("buyers"),
    )
    product_total = F.max("sale_rows").over(Window.partitionBy("sku_id"))
    return rollup.withColumn("share_pct", percent("sale_rows", product_total))


def sales_demographics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's sales by buyer gender and age band."""
    return summarize_demographics(build_all_sales(Records(spark, data_dir)))
