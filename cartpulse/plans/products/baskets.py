"""Market basket analysis: association rules and frequent itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import non_empty
from cartpulse.operators.graphs import symmetrize_edges
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.ordered import top_k
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize, materialize_with_metric

MIN_BASKETS = 3

# Up to this size, a basket's pair count is only a small multiple of its item count.
LARGE_BASKET_THRESHOLD = 16

# Pair generation splits large baskets into tiles of about this many items, one task per tile.
_TILE_SIZE = 256


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct, non-empty (`order_id`, `sku_id`) pairs."""
    return (
        lines.filter(non_empty("order_id", "sku_id"))
        .select("order_id", "sku_id")
        .distinct()
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("order_id").distinct().count()


def _find_frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    supports = items.groupBy("sku_id").agg(F.count("*").alias("support"))
    return supports.filter(F.col("support") >= min_baskets)


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    num_tiles = F.ceil(F.col("size") / _TILE_SIZE)
    src_items = items.select(
        "order_id",
        F.col("sku_id").alias("src"),
        F.pmod(F.xxhash64("sku_id"), num_tiles).alias("tile"),
    )
    dst_items = items.select(
        "order_id",
        F.col("sku_id").alias("dst"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
    )
    pairs = src_items.join(dst_items, ["order_id", "tile"]).filter(
        F.col("src") < F.col("dst")
    )
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return exact counts for item pairs (`src` < `dst`) found in at least `min_baskets` baskets.

    A very large basket would generate a quadratic number of pairs, nearly all infrequent. To avoid
    this, candidate generation excludes each item from up to `min_baskets - 1` of its largest
    baskets. A frequent pair still co-occurs in its smallest shared basket, so the excluded baskets
    only need to be checked for the candidate pairs.
    """
    sizes = (
        items.groupBy("order_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    sized_items = materialize(lookup_join(items, sizes, ["order_id"], "inner"))
    large_basket_items = sized_items.filter(F.col("size") > LARGE_BASKET_THRESHOLD)
    excluded = top_k(
        large_basket_items, ["sku_id"], [F.desc("size"), "order_id"], min_baskets - 1
    )
    candidates = materialize(
        _count_cooccurrences(
            sized_items.join(excluded, ["order_id", "sku_id"], "left_anti")
        )
    )

    excluded_src = excluded.select(F.col("sku_id").alias("src"), "order_id")
    pairs_to_check = lookup_join(
        symmetrize_edges(candidates), excluded_src, ["src"], "inner"
    )
    dst_items = large_basket_items.select(F.col("sku_id").alias("dst"), "order_id")
    uncounted = lookup_join(
        pairs_to_check, dst_items, ["dst", "order_id"], "left_semi"
    ).select(
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        "order_id",
    )
    partial_counts = candidates.unionByName(
        uncounted.distinct().select("src", "dst", F.lit(1).alias("baskets"))
    )
    totals = partial_counts.groupBy("src", "dst").agg(F.sum("baskets").alias("baskets"))
    return totals.filter(F.col("baskets") >= min_baskets)


def mine_association_rules(
    items: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute confidence and lift for each frequent pair, in both directions."""
    supports = materialize(_find_frequent_items(items, min_baskets))
    pairs = find_frequent_pairs(
        lookup_join(items, supports, ["sku_id"], "left_semi"), min_baskets
    )
    rules = symmetrize_edges(pairs).toDF("sku_id", "other_sku_id", "baskets")
    consequent_supports = supports.toDF("other_sku_id", "other_support")
    confidence = F.col("baskets") / F.col("support")
    lift = confidence / (F.col("other_support") / max(_count_baskets(items), 1))
    return lookup_join(
        lookup_join(rules, supports, ["sku_id"]), consequent_supports, ["other_sku_id"]
    ).select(*rules.columns, confidence.alias("confidence"), lift.alias("lift"))


def sku_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which products are bought together, with confidence and lift, for cross-selling."""
    return mine_association_rules(
        materialize(get_basket_items(Records(spark, data_dir).lines()))
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int = MIN_BASKETS, one_in: int = 1000
) -> DataFrame:
    """Return itemsets found in at least `min_baskets` baskets and with support >= `1 / one_in`.

    Infrequent items are pruned before baskets are collected into arrays. At most `one_in` times the
    mean basket size items can be frequent, which bounds array length regardless of order size.
    """
    min_count = max(min_baskets, math.ceil(_count_baskets(items) / one_in))
    frequent_items = lookup_join(
        items, _find_frequent_items(items, min_count), ["sku_id"], "left_semi"
    )
    baskets, basket_count = materialize_with_metric(
        frequent_items.groupBy("order_id").agg(F.collect_list("sku_id").alias("items")),
        F.count("*"),
    )
    fp_growth = FPGrowth(
        # Subtract 0.5 so that FPGrowth rounds the threshold up to exactly `min_count`.
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("sku_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
    )


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are often ordered together, as candidates for bundles."""
    return find_frequent_itemsets(
        materialize(get_basket_items(Records(spark, data_dir).lines()))
    )
