"""Readers for the shop's historical tables, and the cleaning rules shared by all analyses.

The feeds contain duplicate rows, resent ids and malformed values. These functions validate and
filter a feed's records, whether read from its table or parsed from topic messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse import schemas
from cartpulse.functions.numbers import integer, money
from cartpulse.functions.text import non_empty
from cartpulse.functions.times import real_date, real_time_ms, utc_date, utc_hour
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.versions import latest


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def order_versions(order_info: DataFrame) -> DataFrame:
    """Return order records with an id and a valid creation time, parsing the time and amount."""
    parsed_df = order_info.withColumn("created_ms", real_time_ms("create_time"))
    return parsed_df.filter(
        non_empty("id") & F.col("created_ms").isNotNull()
    ).withColumns(
        {
            "total_amount": money("total_amount"),
            "create_date": utc_date("created_ms"),
            "create_hour": utc_hour("created_ms"),
        }
    )


def line_versions(order_detail: DataFrame) -> DataFrame:
    """Return order line records with an id, parsing the price and quantity."""
    parsed_cols = {"order_price": money("order_price"), "sku_num": integer("sku_num")}
    return order_detail.filter(non_empty("id")).withColumns(parsed_cols)


def line_amount() -> Column:
    """Return a parsed line's price times quantity; null without a price and a positive quantity."""
    return F.when(F.col("sku_num") > 0, F.col("order_price") * F.col("sku_num"))


def user_versions(user_info: DataFrame) -> DataFrame:
    """Return account records with an id, parsing the birthday."""
    return user_info.filter(non_empty("id")).withColumn(
        "birthday", real_date("birthday")
    )


@dataclass(frozen=True)
class Records:
    """Reader for the source tables in a data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        reader = self.spark.read.schema(schemas.TABLES[name])
        return reader.parquet(table_path(self.data_dir, name))

    def feed(self, name: str) -> DataFrame:
        """Read a record table and add the position and send time of a topic message envelope."""
        envelope = {"row_index": F.lit(0), "sent_at": F.timestamp_millis("ts")}
        return self.table(name).withColumns(envelope)

    def launches(self) -> DataFrame:
        """Return app launches that have a device id, including redeliveries."""
        return self.feed("startup_log").filter(non_empty("mid"))

    def actions(self) -> DataFrame:
        """Return in-app actions that have a device id, including redeliveries."""
        return self.feed("event_log").filter(non_empty("mid"))

    def orders(self) -> DataFrame:
        """Return the latest valid version of each order."""
        return latest(order_versions(self.feed("order_info")), ["id"], ["seq"])

    def lines(self) -> DataFrame:
        """Return the latest version of each order line."""
        return latest(line_versions(self.feed("order_detail")), ["id"], ["seq"])

    def users(self) -> DataFrame:
        """Return the latest version of each account."""
        return latest(user_versions(self.feed("user_info")), ["id"], ["ts", "seq"])

    def ordered_lines(self) -> DataFrame:
        """Inner join order lines to their orders, adding the buyer, province and creation time."""
        orders_df = self.orders().select(
            F.col("id").alias("order_id"),
            "user_id",
            "province_id",
            "created_ms",
            "create_date",
        )
        return lookup_join(self.lines(), orders_df, ["order_id"], "inner")
