"""Diagnostics for zero-result searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import tokenize_for_search
from cartpulse.operators.joins import lookup_join
from cartpulse.plans.sales.detail import build_sales_without_buyers
from cartpulse.plans.search.index import SaleIndex
from cartpulse.plans.search.ranking import (
    find_matching_titles,
    filter_to_requested_days,
)
from cartpulse.sources.records import Records


def explain_misses(index: SaleIndex, requests: DataFrame) -> DataFrame:
    """Return zero-result requests with a `reason` and the tokens missing from that day's index.

    The reason is the first that applies: "no_tokens", "no_sales" (nothing searchable that day),
    "unknown_tokens" or "never_together" (all tokens occur, but no single title has them all).
    """
    matched_ids = find_matching_titles(index, requests).select("search_id").distinct()
    unmatched_requests = requests.join(matched_ids, "search_id", "left_anti")
    tokens = unmatched_requests.withColumn("dt", F.col("sale_date")).withColumn(
        "token", F.explode_outer(F.array_distinct(tokenize_for_search("keyword")))
    )
    for flag, join_keys in ("has_sales", ["dt"]), ("is_known", ["dt", "token"]):
        indexed_keys = (
            index.postings.select(*join_keys).distinct().withColumn(flag, F.lit(True))
        )
        tokens = lookup_join(tokens, indexed_keys, join_keys)

    unknown_tokens = F.sort_array(
        F.collect_list(F.when(F.col("is_known").isNull(), F.col("token")))
    )
    reason = (
        F.when(F.count("token") == 0, "no_tokens")
        .when(F.count("has_sales") == 0, "no_sales")
        .when(F.size(unknown_tokens) > 0, "unknown_tokens")
        .otherwise("never_together")
    )
    by_request = tokens.groupBy("search_id", "sale_date", "keyword")
    return by_request.agg(
        reason.alias("reason"), unknown_tokens.alias("unknown_tokens")
    )


def search_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose every zero-result sale search to help improve titles and synonyms."""
    records = Records(spark, data_dir)
    requests = records.table("search_requests")
    sales = filter_to_requested_days(build_sales_without_buyers(records), requests)
    return explain_misses(SaleIndex.of(sales), requests)
