"""Sale search responses: hit counts, buyer demographics and paginated results."""

import datetime
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.numbers import percent
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.ordered import top_k
from cartpulse.plans.sales.detail import SALE_COLUMNS, SALES, rebuild_sales
from cartpulse.plans.sales.summaries import age_band
from cartpulse.plans.search.index import SaleIndex, Tokenizer, by_character
from cartpulse.plans.search.ranking import (
    TITLE_KEY,
    has_valid_pagination,
    find_matching_titles,
    filter_to_requested_days,
    paginate_hits,
    build_searchable_sales,
)
from cartpulse.schemas import TABLES
from cartpulse.session import run_concurrently
from cartpulse.sources.files import create_single_row_df, replace_partitions
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import cached, materialize, temporary_tables
from cartpulse.sources.warehouse import Table, Warehouse

# Maximum number of top values returned per facet.
FACET_SIZES = {"gender": 2, "age": 100}

# The response's two pie charts. Each slice is (column, label, attribute, attribute value).
PIE_CHARTS = {
    "Share by gender": (
        ("male_pct", "Male", "user_gender", "M"),
        ("female_pct", "Female", "user_gender", "F"),
    ),
    "Share by age": (
        ("under_20_pct", "Under 20", "age_band", "under_20"),
        ("from_20_pct", "20 to 29", "age_band", "20_to_29"),
        ("from_30_pct", "30 and over", "age_band", "30_plus"),
    ),
}
_PIE_SLICES = [pie_slice for slices in PIE_CHARTS.values() for pie_slice in slices]

RESPONSE_COLUMNS = (
    "search_id",
    "total",
    *[column for column, *_ in _PIE_SLICES],
    "page_ids",
)

INVALID_REQUESTS = Table(
    "quarantine/search_requests",
    TABLES["search_requests"],
    ("search_id",),
    version=("sale_date",),
)


def count_hits_by_demographic(index: SaleIndex, titles: DataFrame) -> DataFrame:
    """Count `hits` per search, buyer gender and age. Hits are order lines, not distinct buyers."""
    demographic_cols = ["user_gender", "user_age"]
    sale_counts = index.sales.groupBy(*TITLE_KEY, *demographic_cols).count()
    grouped = lookup_join(sale_counts, titles, TITLE_KEY, "inner").groupBy(
        "search_id", *demographic_cols
    )
    return grouped.agg(F.sum("count").alias("hits"))


def compute_facets(hits: DataFrame) -> DataFrame:
    """Return the most frequent non-null genders and ages among each search's hits."""
    terms = F.create_map(
        F.lit("gender"), "user_gender", F.lit("age"), F.col("user_age").cast("string")
    )
    exploded = hits.select("search_id", "hits", F.explode(terms).alias("facet", "term"))
    by_term = exploded.filter(F.col("term").isNotNull()).groupBy(
        "search_id", "facet", "term"
    )
    term_counts = by_term.agg(F.sum("hits").alias("hits"))
    is_age = F.col("facet") == "age"
    order_by = [F.desc("hits"), F.when(is_age, F.col("term").try_cast("int")), "term"]
    ranked = top_k(
        term_counts, ["search_id", "facet"], order_by, max(FACET_SIZES.values())
    )
    facet_size = F.when(is_age, FACET_SIZES["age"]).otherwise(FACET_SIZES["gender"])
    top_terms = ranked.filter(F.col("position") <= facet_size)
    return top_terms.select("search_id", "facet", "position", "term", "hits")


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent buyer genders and ages among the hits of every sale search."""
    records = Records(spark, data_dir)
    index = SaleIndex.of(build_searchable_sales(records))
    titles = find_matching_titles(index, records.table("search_requests"))
    return compute_facets(count_hits_by_demographic(index, titles))


def execute_searches(
    index: SaleIndex, requests: DataFrame, tokenize: Tokenizer = by_character
) -> DataFrame:
    """Return each valid request with its `total`, percentages and page (`detail`, `page_ids`).

    Percentages are relative to all hits, so a pie chart sums to less than 100 when some buyers
    fall in none of its slices.
    """
    requests = requests.filter(has_valid_pagination())
    titles = materialize(find_matching_titles(index, requests, tokenize))

    def hit_percentage(attribute: str, value: str) -> Column:
        return percent(
            F.sum(F.when(F.col(attribute) == value, F.col("hits"))), F.sum("hits")
        )

    hits = count_hits_by_demographic(index, titles).withColumn(
        "age_band", age_band("user_age")
    )
    stats = hits.groupBy("search_id").agg(
        F.sum("hits").alias("total"),
        *[
            hit_percentage(attribute, value).alias(column)
            for column, _, attribute, value in _PIE_SLICES
        ],
    )
    # Each collected list is bounded by the page size.
    rows = F.sort_array(
        F.collect_list(F.struct("position", F.struct(*SALE_COLUMNS).alias("sale")))
    )
    page_hits = requests.join(
        paginate_hits(index, titles, requests), "search_id", "left"
    )
    pages = page_hits.groupBy(*requests.columns).agg(
        F.filter(rows, lambda row: row["position"].isNotNull())["sale"].alias("detail")
    )
    responses = pages.join(stats, "search_id", "left").fillna(0, stats.columns)
    return responses.withColumn("page_ids", F.col("detail.order_detail_id"))


def response_json() -> Column:
    """Serialize a response to the dashboard's JSON: `{total, stat: [{title, options}], detail}`."""

    def build_pie_chart(title: str) -> Column:
        options = [
            F.struct(F.lit(label).alias("name"), F.col(column).alias("value"))
            for column, label, *_ in PIE_CHARTS[title]
        ]
        return F.struct(F.lit(title).alias("title"), F.array(*options).alias("options"))

    response = F.struct(
        "search_id",
        "total",
        F.array(*map(build_pie_chart, PIE_CHARTS)).alias("stat"),
        "detail",
    )
    return F.to_json(response, {"ignoreNullFields": "false"})


def sale_search_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the sales table, run all search requests on it and write the responses as JSON."""
    records = Records(spark, data_dir)
    warehouse = Warehouse(spark, output)
    requests = records.table("search_requests")
    sales = run_concurrently(
        partial(rebuild_sales, records, warehouse),
        partial(
            warehouse.open(INVALID_REQUESTS).upsert,
            requests.filter(~has_valid_pagination()),
        ),
    )
    index = SaleIndex.of(filter_to_requested_days(sales, requests))
    responses = materialize(execute_searches(index, requests))
    documents = responses.select(response_json().alias("answer"), "sale_date")
    replace_partitions(
        documents, warehouse.path("reports/search"), "sale_date", file_format="text"
    )
    return responses.select(*RESPONSE_COLUMNS)


def search_sales(
    spark: SparkSession,
    warehouse: str,
    day: datetime.date,
    keyword: str,
    page: int = 1,
    size: int = 10,
    missing_age: int | None = None,
    from_index: bool = False,
) -> DataFrame:
    """Search one day of a warehouse's sales and return the response as a single JSON row.

    Buyers with a null age are excluded from the age bands unless `missing_age` provides a fill
    value. Searches the live sales table by default; `from_index` uses the persisted index instead,
    which is faster for closed days.
    """
    if page < 1 or size < 1:
        raise ValueError(f"page and size start at 1, not {page} and {size}")
    request = create_single_row_df(
        spark,
        search_id=0,
        sale_date=day,
        keyword=keyword,
        start_page=page,
        page_size=size,
    )
    store = Warehouse(spark, warehouse)
    with temporary_tables(), ExitStack() as stack:
        if from_index:
            index = SaleIndex.load(store, day, keyword)
        else:
            index = SaleIndex.of(
                stack.enter_context(cached(store.open(SALES).read([day])))
            )
        if missing_age is not None:
            index = replace(index, sales=index.sales.fillna(missing_age, "user_age"))
        [response] = execute_searches(index, request).select(response_json()).first()
    return create_single_row_df(spark, answer=response)
