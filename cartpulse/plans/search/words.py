"""Chinese word segmentation: dictionary extraction from product titles and word-level search.

Character-level search matches a phone case (手机壳) for "phone" (手机), and even titles where
the two characters are not adjacent. With a dictionary, titles and keywords are segmented into words.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.text import HAN_CHARACTER_PATTERN, NON_HAN_WORD_PATTERN
from cartpulse.operators.arrays import explode_counts
from cartpulse.operators.joins import lookup_join, matching
from cartpulse.plans.search.answers import RESPONSE_COLUMNS, execute_searches
from cartpulse.plans.search.index import SaleIndex, Tokenizer
from cartpulse.plans.search.ranking import build_searchable_sales
from cartpulse.sources.files import exists
from cartpulse.sources.records import Records, table_path
from cartpulse.sources.scratch import materialize_with_metric
from cartpulse.sources.warehouse import Warehouse

MIN_OCCURRENCES = 3


def _distinct_titles(order_lines: DataFrame) -> DataFrame:
    return (
        order_lines.filter(F.col("sku_name").isNotNull()).select("sku_name").distinct()
    )


def _extract_han_runs(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{HAN_CHARACTER_PATTERN}+"), 0)


def find_character_bigrams(order_lines: DataFrame) -> DataFrame:
    """Find frequent Han character bigrams across distinct titles.

    `lift` is the ratio of a bigram's observed frequency to the frequency expected by chance.
    """
    bigrams = F.regexp_extract_all(
        "sku_name", F.lit(f"(?=({HAN_CHARACTER_PATTERN}{{2}}))"), 1
    )
    title_bigrams = explode_counts(
        _distinct_titles(order_lines).select(bigrams.alias("pairs")), "pairs", "word"
    )
    bigram_counts = title_bigrams.groupBy("word").agg(
        F.sum("frequency").alias("occurrences"), F.count("*").alias("titles")
    )
    bigram_counts, total = materialize_with_metric(bigram_counts, F.sum("occurrences"))

    def marginal_count(position: int) -> Column:
        # Each window partition has at most one row per Han character.
        return F.sum("occurrences").over(
            Window.partitionBy(F.substring("word", position, 1))
        )

    lift = (
        F.col("occurrences") * float(total or 0) / marginal_count(1) / marginal_count(2)
    )
    return bigram_counts.withColumn("lift", lift).filter(
        F.col("occurrences") >= MIN_OCCURRENCES
    )


def search_dictionary_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find two-character words in product titles, and write them as a dictionary, one per line."""
    candidates = find_character_bigrams(Records(spark, data_dir).lines())
    words = candidates.select("word").orderBy("word")
    words.write.text(Warehouse(spark, output).new_version("dictionary_candidates"))
    return candidates


def learn_words(order_lines: DataFrame) -> DataFrame:
    """Build a `word` dictionary of frequent standalone Han runs, excluding two-word compounds."""
    han_runs = _distinct_titles(order_lines).select(
        F.explode(F.array_distinct(_extract_han_runs("sku_name"))).alias("word")
    )
    run_counts = han_runs.filter(F.length("word") > 1).groupBy("word").count()
    candidates = run_counts.filter(F.col("count") >= MIN_OCCURRENCES).select("word")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    )
    parts = candidates.select(F.col("word").alias("part"))
    prefix_matches = matching(splits, parts, part=F.left("word", "cut"))
    compounds = matching(prefix_matches, parts, part=F.substr("word", F.col("cut") + 1))
    return candidates.join(compounds, "word", "left_anti")


def _tokenize_longest_match(
    rows: DataFrame, text: str, words: DataFrame, longest: int
) -> DataFrame:
    """Add `tokens` using forward maximum matching, falling back to single characters.

    The dictionary is joined rather than broadcast, so it can be any size. Each text is segmented
    by a regex of the dictionary words it contains, with longer matches tried first.
    """
    keyed = rows.withColumn("text_id", F.unhex(F.md5(text)))
    longest_ngrams = F.regexp_extract_all(
        text, F.lit(f"(?=({HAN_CHARACTER_PATTERN}{{2,{longest}}}))"), 1
    )
    ngrams = (
        keyed.select("text_id", text)
        .distinct()
        .select("text_id", F.explode(longest_ngrams).alias("tail"))
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.length("tail"))))
        .select("text_id", F.left("tail", "size").alias("word"))
    )
    # A descending sort puts each word before its prefixes, so the longest match takes precedence.
    longest_first = F.sort_array(F.collect_set("word"), asc=False)
    matched_words = (
        matching(ngrams, words).groupBy("text_id").agg(longest_first.alias("found"))
    )
    pattern = F.concat_ws(
        "|", "found", F.lit(HAN_CHARACTER_PATTERN), F.lit(NON_HAN_WORD_PATTERN)
    )
    tokens = F.regexp_extract_all(F.lower(text), pattern, 0)
    return lookup_join(keyed, matched_words, ["text_id"]).select(
        *rows.columns, tokens.alias("tokens")
    )


def build_word_tokenizer(dictionary: DataFrame) -> Tokenizer:
    """Build a tokenizer from the dictionary's multi-character, all-Han `word` entries."""
    entries = dictionary.select(F.trim("word").alias("word"))
    valid_entries = entries.filter(
        F.col("word").rlike(rf"\A{HAN_CHARACTER_PATTERN}{{2,}}\z")
    ).distinct()
    words, max_length = materialize_with_metric(valid_entries, F.max(F.length("word")))
    return partial(_tokenize_longest_match, words=words, longest=max_length or 2)


def sale_search_word_segmented(
    spark: SparkSession, data_dir: str, custom_words: str | None = None
) -> DataFrame:
    """Run every sale search with word segmentation, including each keyword's tokens as `words`.

    The dictionary is learned from the titles, then extended with the `search_words` table (if it
    exists in the data directory) and the optional `custom_words` text file.
    """
    records = Records(spark, data_dir)
    sales = build_searchable_sales(records)
    requests = records.table("search_requests")
    dictionary = learn_words(records.lines())
    if exists(spark, table_path(data_dir, "search_words")):
        dictionary = dictionary.union(records.table("search_words").select("word"))
    if custom_words:
        dictionary = dictionary.union(spark.read.text(custom_words))
    tokenize = build_word_tokenizer(dictionary)
    keywords = tokenize(requests, "keyword").select(
        "search_id", "keyword", F.col("tokens").alias("words")
    )
    responses = execute_searches(SaleIndex.of(sales, tokenize), requests, tokenize)
    return keywords.join(responses.select(*RESPONSE_COLUMNS), "search_id")
