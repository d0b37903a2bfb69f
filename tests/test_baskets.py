"""Tests for market basket analysis, including very large baskets."""

import random
from collections import Counter
from itertools import combinations

from cartpulse.plans.products import baskets
from tests.support import assert_rows_equal, create_df, collect_rows

ITEM_SCHEMA = "order_id STRING, sku_id STRING"


def create_items_df(spark, orders):
    rows = [
        (str(order_id), sku) for order_id, skus in enumerate(orders) for sku in skus
    ]
    return create_df(spark, rows, ITEM_SCHEMA)


def test_pair_counts_are_exact_for_small_and_large_baskets(spark):
    rng = random.Random(5)
    catalogue = [f"p{number}" for number in range(400)]
    sizes = [400, 380, 380, 350, 40, 17, 16] + [3] * 50
    orders = [sorted(rng.sample(catalogue, size)) for size in sizes]
    counts = Counter(pair for skus in orders for pair in combinations(skus, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert_rows_equal(
        collect_rows(baskets.find_frequent_pairs(create_items_df(spark, orders), 3)),
        expected,
    )


def test_full_catalogue_baskets_do_not_cause_pair_explosion(spark):
    # Enumerating every pair in the two full-catalogue baskets would produce nearly a billion rows.
    catalogue = [f"p{number:05}" for number in range(30_000)]
    two_item_orders = list(zip(catalogue[::2], catalogue[1::2]))
    pairs = baskets.find_frequent_pairs(
        create_items_df(spark, [catalogue, catalogue, *two_item_orders]), 3
    )
    assert collect_rows(pairs) == [(*pair, 3) for pair in two_item_orders]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(6)
    orders = [sorted(set(rng.choices("aaabbcdefghij", k=5))) for _ in range(141)]
    itemsets = (
        c for skus in orders for size in range(1, 6) for c in combinations(skus, size)
    )
    expected = [
        (skus, len(skus), count)
        for skus, count in Counter(itemsets).items()
        if count >= 8
    ]
    assert_rows_equal(
        collect_rows(
            baskets.find_frequent_itemsets(create_items_df(spark, orders), one_in=20)
        ),
        expected,
    )


def test_size_two_itemsets_match_association_rule_pairs(spark, sample):
    itemsets = baskets.frequent_sku_sets(spark, sample.path).filter("set_size = 2")
    sql = "SELECT [sku_id, other_sku_id], baskets FROM sku_association_rules"
    expected = sample.query(
        f"{sql} WHERE sku_id < other_sku_id", "sku_association_rules"
    )
    assert_rows_equal(collect_rows(itemsets, "sku_ids", "baskets"), expected.fetchall())
