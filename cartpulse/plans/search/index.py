"""Daily inverted index over the product titles of sales.

A few titles account for most sales, so the index has two levels: tokens map to titles and titles
to sales. Each title is tokenized, matched and scored once per day, regardless of its sales volume.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import count_distinct_non_empty, tokenize_for_search
from cartpulse.operators.arrays import explode_counts
from cartpulse.operators.joins import lookup_join
from cartpulse.plans.sales.detail import SALE_COLUMNS, build_all_sales
from cartpulse.sources.files import (
    glob,
    create_single_row_df,
    overwrite_partitioned_table,
)
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize
from cartpulse.sources.warehouse import Warehouse

_TITLE_SALES = "sale_index/title_sales"
_TOKEN_TITLES = "sale_index/token_titles"
_TOKEN_STATISTICS = "sale_index/token_statistics"

# Tokenizes the named text column into a new `tokens` array column.
Tokenizer = Callable[[DataFrame, str], DataFrame]


def by_character(rows: DataFrame, text: str) -> DataFrame:
    """Split text into single Han characters and whole non-Han words (the default tokenizer)."""
    return rows.withColumn("tokens", tokenize_for_search(text))


def title_id() -> Column:
    """Hash a potentially long product title into a compact join key."""
    return F.unhex(F.md5("sku_name"))


def build_title_postings(
    sales: DataFrame, tokenize: Tokenizer = by_character
) -> DataFrame:
    """Build postings with one row per day, title and token.

    Each row has the term `frequency`, the title's `length` in tokens and its `sale_rows`.
    `is_first` flags one row per title so that aggregations can avoid double counting.
    """
    titles = sales.groupBy("dt", "sku_name").agg(F.count("*").alias("sale_rows"))
    tokenized = tokenize(titles, "sku_name").select(
        "dt",
        title_id().alias("title_id"),
        "sale_rows",
        F.size("tokens").alias("length"),
        "tokens",
    )
    return explode_counts(tokenized, "tokens", "token")


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Compute `sale_rows`, `occurrences`, `idf` and the daily `mean_length` per day and token."""
    term_stats = postings.groupBy("dt", "token").agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.sum(F.col("sale_rows") * F.col("frequency")).alias("occurrences"),
    )
    daily_stats = (
        postings.filter("is_first")
        .groupBy("dt")
        .agg(
            F.sum("sale_rows").alias("day_rows"),
            (F.sum(F.col("sale_rows") * F.col("length")) / F.sum("sale_rows")).alias(
                "mean_length"
            ),
        )
    )
    doc_freq = F.col("sale_rows")
    idf = F.log(1 + (F.col("day_rows") - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        lookup_join(term_stats, daily_stats, ["dt"], "inner")
        .withColumn("idf", idf)
        .drop("day_rows")
    )


@dataclass(frozen=True)
class SaleIndex:
    """Inverted index holding sales with their `title_id`, title postings and term statistics."""

    sales: DataFrame
    postings: DataFrame
    statistics: DataFrame

    @classmethod
    def of(cls, sales: DataFrame, tokenize: Tokenizer = by_character) -> "SaleIndex":
        """Build a temporary index over materialized sales for use within one job."""
        postings = materialize(build_title_postings(sales, tokenize))
        return cls(
            sales.withColumn("title_id", title_id()),
            postings,
            compute_term_statistics(postings),
        )

    @classmethod
    def store(cls, sales: DataFrame, warehouse: Warehouse) -> "SaleIndex":
        """Overwrite the persisted index, adding distinct SKU counts (`skus`) to its statistics."""
        keyed_sales = sales.select(*SALE_COLUMNS, title_id().alias("title_id"))
        stored_sales = overwrite_partitioned_table(
            keyed_sales, warehouse.path(_TITLE_SALES), "dt", ["title_id"]
        )
        postings = overwrite_partitioned_table(
            build_title_postings(stored_sales),
            warehouse.path(_TOKEN_TITLES),
            "dt",
            ["token"],
        )
        products = stored_sales.select("dt", "title_id", "sku_id").distinct()
        product_tokens = lookup_join(products, postings, ["dt", "title_id"], "inner")
        sku_counts = product_tokens.groupBy("dt", "token").agg(
            count_distinct_non_empty("sku_id").alias("skus")
        )
        statistics = compute_term_statistics(postings).join(sku_counts, ["dt", "token"])
        path = warehouse.path(_TOKEN_STATISTICS)
        return cls(
            stored_sales,
            postings,
            overwrite_partitioned_table(statistics, path, "dt", ["token"]),
        )

    @classmethod
    def load(
        cls, warehouse: Warehouse, day: datetime.date, keyword: str
    ) -> "SaleIndex":
        """Load the persisted index for one search, pushing down the day and token predicates."""
        spark = warehouse.spark
        tokens = create_single_row_df(
            spark, tokens=tokenize_for_search(F.lit(keyword))
        ).first()["tokens"]

        def read_partition(name: str) -> DataFrame:
            path = warehouse.path(name)
            # If the day has no partition, infer the schema from the other partitions.
            paths = glob(spark, f"{path}/dt={day}") or [path]
            return (
                spark.read.option("basePath", path)
                .parquet(*paths)
                .filter(F.col("dt") == day)
            )

        token_filter = F.col("token").isin(tokens)
        token_tables = (
            read_partition(name).filter(token_filter)
            for name in (_TOKEN_TITLES, _TOKEN_STATISTICS)
        )
        return cls(read_partition(_TITLE_SALES), *token_tables)


def sale_term_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily inverted index of product titles and return its term statistics."""
    index = SaleIndex.store(
        build_all_sales(Records(spark, data_dir)), Warehouse(spark, output)
    )
    return index.statistics.select(
        "dt", "token", "sale_rows", "occurrences", "skus", "idf"
    )
