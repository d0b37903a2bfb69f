"""Find devices that claim coupons with similar sets of accounts.

This is an exact set-similarity join using prefix filtering (Bayardo, Ma and Srikant, 2007; Xiao et
al., 2008). Two similar devices must share one of their *rarest* accounts, so only those generate
candidate pairs. High-frequency accounts fall outside these prefixes and generate no candidates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.operators.joins import lookup_join
from cartpulse.plans.abuse.rings import claim_links
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize

# Floating-point tolerance so that candidate filters never drop a pair exactly at the threshold.
_EPSILON = 1e-9


def _rank_accounts_by_rarity(links: DataFrame, min_accounts: int) -> DataFrame:
    """Return links of multi-device accounts, with the device's set `size` and overlap bound `room`.

    `room` counts the device's accounts that are at least as frequent as this one. It is an upper
    bound on the overlap of two devices whose rarest common account is this one.
    """
    set_sizes = (
        links.groupBy("mid")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_accounts)
    )
    sized_links = materialize(lookup_join(links, set_sizes, ["mid"], "inner"))
    frequencies = (
        sized_links.groupBy("uid")
        .agg(F.count("*").alias("spread"))
        .filter(F.col("spread") > 1)
    )
    shared_links = lookup_join(sized_links, frequencies, ["uid"], "inner")
    # Aggregate first so the window processes one row per distinct frequency, not per account.
    max_overlap = F.sum("count").over(
        Window.partitionBy("mid").orderBy(F.desc("spread"))
    )
    bounds = (
        shared_links.groupBy("mid", "spread")
        .count()
        .select("mid", "spread", max_overlap.alias("room"))
    )
    return lookup_join(shared_links, bounds, ["mid", "spread"]).drop("spread")


def _generate_candidate_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs by prefix filtering; `mid` is the device with fewer accounts."""
    min_similarity = threshold - _EPSILON
    overlap_ratio = min_similarity / (1 + min_similarity)
    smaller = ranked.filter(F.col("room") >= 2 * overlap_ratio * F.col("size"))
    larger = ranked.filter(
        F.col("room") >= min_similarity * F.col("size")
    ).withColumnsRenamed(
        {"mid": "other_mid", "size": "other_size", "room": "other_room"}
    )
    is_ordered = F.struct("size", "mid") < F.struct("other_size", "other_mid")
    can_match = F.least("room", "other_room") >= overlap_ratio * (
        F.col("size") + F.col("other_size")
    )
    pairs = lookup_join(smaller, larger, ["uid"], "inner").filter(
        is_ordered & can_match
    )
    return pairs.select("mid", "size", "other_mid", "other_size").distinct()


def find_similar_devices(
    links: DataFrame, threshold: float = 0.5, min_accounts: int = 3
) -> DataFrame:
    """Find device pairs with at least `min_accounts` each and Jaccard similarity >= `threshold`."""
    ranked = materialize(_rank_accounts_by_rarity(links, min_accounts))
    accounts = ranked.select("mid", "uid")
    candidates = lookup_join(
        _generate_candidate_pairs(ranked, threshold), accounts, ["mid"], "inner"
    )
    shared_accounts = lookup_join(
        candidates,
        accounts.withColumnRenamed("mid", "other_mid"),
        ["other_mid", "uid"],
        "left_semi",
    )
    overlap = F.col("count")
    pairs = (
        shared_accounts.groupBy("mid", "size", "other_mid", "other_size")
        .count()
        .select(
            F.least("mid", "other_mid").alias("mid"),
            F.greatest("mid", "other_mid").alias("other_mid"),
            overlap.alias("shared_accounts"),
            (overlap / (F.col("size") + F.col("other_size") - overlap)).alias(
                "jaccard"
            ),
        )
    )
    return pairs.filter(F.col("jaccard") >= threshold)


def similar_coupon_devices(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of devices that claim coupons with similar sets of accounts."""
    return find_similar_devices(
        claim_links(Records(spark, data_dir).actions()), threshold
    )
