"""Matching, BM25 scoring and pagination for batches of search requests.

A request has a `search_id`, `sale_date`, `keyword`, 1-based `start_page` and `page_size`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.operators.joins import lookup_join, matching
from cartpulse.operators.ordered import first_k_per_key, get_group_limit_threshold
from cartpulse.plans.sales.detail import SALE_COLUMNS, build_all_sales
from cartpulse.plans.search.index import SaleIndex, Tokenizer, by_character
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize, materialize_with_metric

# BM25 (Robertson and Zaragoza, 2009): term frequency saturation (K1) and length normalization (B).
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6

TITLE_KEY = ["dt", "title_id"]


def has_valid_pagination() -> Column:
    """Check that a request's page number and page size are both at least 1."""
    return (F.col("start_page") >= 1) & (F.col("page_size") >= 1)


def find_matching_titles(
    index: SaleIndex, requests: DataFrame, tokenize: Tokenizer = by_character
) -> DataFrame:
    """For each request, return the day's titles containing every query token, with a BM25 `score`.

    Token order is ignored. A keyword without tokens matches nothing.
    """
    tokens = F.array_distinct("tokens")
    query_terms = tokenize(requests, "keyword").select(
        "search_id",
        F.col("sale_date").alias("dt"),
        F.size(tokens).alias("wanted"),
        F.explode(tokens).alias("token"),
    )
    weights = index.statistics.select("dt", "token", "idf", "mean_length")
    weighted_terms = lookup_join(query_terms, weights, ["dt", "token"], "inner")
    term_freq = F.col("frequency")
    length_penalty = K1 * (1 - B + B * F.col("length") / F.col("mean_length"))
    term_score = F.col("idf") * (K1 + 1) * term_freq / (term_freq + length_penalty)
    candidates = (
        lookup_join(index.postings, weighted_terms, ["dt", "token"], "inner")
        .groupBy("search_id", *TITLE_KEY, "sale_rows", "wanted")
        .agg(
            F.count("*").alias("found"),
            F.round(F.sum(term_score), SCORE_DECIMALS).alias("score"),
        )
    )
    return candidates.filter(F.col("found") == F.col("wanted")).drop("found", "wanted")


def _filter_titles_to_page(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter matching titles to those whose score group overlaps the requested page.

    `ahead` counts the hits with a higher score. Among the hits tied at this score, the page
    covers positions `skip` + 1 through `depth`.
    """
    score_groups = titles.groupBy("search_id", "score").agg(
        F.sum("sale_rows").alias("tied")
    )
    # The window processes one row per distinct score rather than one per hit.
    cumulative_hits = F.sum("tied").over(
        Window.partitionBy("search_id").orderBy(F.desc("score"))
    )
    score_offsets = score_groups.withColumn("ahead", cumulative_hits - F.col("tied"))
    page_end = F.col("start_page").cast("bigint") * F.col("page_size") - F.col("ahead")
    ranges = score_offsets.join(
        requests.filter(has_valid_pagination()), "search_id"
    ).select(
        "search_id",
        "score",
        "ahead",
        F.greatest(page_end - F.col("page_size"), F.lit(0)).alias("skip"),
        F.least(page_end, "tied").alias("depth"),
    )
    page_ranges = ranges.filter(F.col("depth") > F.col("skip"))
    return lookup_join(titles, page_ranges, ["search_id", "score"], "inner")


def _top_n_per_key(sales: DataFrame, keys: list[str], max_depth: int) -> DataFrame:
    """Return the first `depth` sales per key, sorted by order line ID, with their `position`.

    Only keys whose `depth` exceeds the window group limit threshold need a full sort.
    """
    order_by = ["order_detail_id"]
    threshold = get_group_limit_threshold(sales)
    depth = F.col("depth")
    ranked = first_k_per_key(
        sales.filter(depth <= threshold), keys, order_by, min(max_depth, threshold)
    )
    if max_depth > threshold:
        ranked = ranked.union(
            first_k_per_key(sales.filter(depth > threshold), keys, order_by, max_depth)
        )
    return ranked.filter(F.col("position") <= depth)


def paginate_hits(
    index: SaleIndex, titles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each request's page of sales, with `position` by descending score, then line ID.

    To avoid materializing every hit, per-score counts locate the page, and only the top sales of
    the titles that overlap it are ranked.
    """
    page_titles, max_depth = materialize_with_metric(
        _filter_titles_to_page(titles, requests), F.max("depth")
    )
    depths = page_titles.groupBy(*TITLE_KEY).agg(F.max("depth").alias("depth"))
    top_sales = _top_n_per_key(
        lookup_join(index.sales, depths, TITLE_KEY, "inner"), TITLE_KEY, max_depth or 1
    )
    hits = lookup_join(
        top_sales.drop("position", "depth"), page_titles, TITLE_KEY, "inner"
    )
    ranked = _top_n_per_key(hits, ["search_id", "score"], max_depth or 1)
    rank_in_group = F.col("position")
    return ranked.filter(rank_in_group > F.col("skip")).select(
        "search_id",
        (F.col("ahead") + rank_in_group).alias("position"),
        "score",
        *SALE_COLUMNS
    )


def filter_to_requested_days(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter sales to the dates referenced by the search requests."""
    return matching(sales, requests.select(F.col("sale_date").alias("dt")))


def build_searchable_sales(records: Records) -> DataFrame:
    """Build sales for the requested dates and materialize them for reuse within a job."""
    sales = build_all_sales(records).select(*SALE_COLUMNS)
    return materialize(
        filter_to_requested_days(sales, records.table("search_requests"))
    )


def search_ranked_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of every sale search, best matches first."""
    records = Records(spark, data_dir)
    index = SaleIndex.of(build_searchable_sales(records))
    requests = records.table("search_requests")
    return paginate_hits(
        index, materialize(find_matching_titles(index, requests)), requests
    )
