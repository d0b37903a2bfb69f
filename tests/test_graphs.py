"""Test graph jobs against simple single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from cartpulse.operators import graphs
from cartpulse.plans.abuse import rings
from cartpulse.plans.abuse.similarity import (
    _generate_candidate_pairs,
    _rank_accounts_by_rarity,
    find_similar_devices,
)
from cartpulse.plans.products.browsing import item_browse_rank
from tests.support import (
    assert_rows_equal,
    make_coupon_claim,
    create_df,
    record,
    collect_rows,
)

EDGE_SCHEMA = "mid STRING, uid STRING"


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for mid, uid in edges:
        neighbours["device", mid].add(("account", uid))
        neighbours["account", uid].add(("device", mid))
    return neighbours


def test_long_path_is_one_connected_component(spark):
    nodes = [str(number) for number in random.Random(1).sample(range(10_000), 600)]
    edges = [*pairwise(nodes[:500]), *pairwise(nodes[500:])]
    labels = dict(
        collect_rows(
            graphs.connected_components(
                create_df(spark, edges, "src STRING, dst STRING")
            )
        )
    )
    assert sorted(Counter(labels.values()).values()) == [100, 500]
    assert len({labels[node] for node in nodes[:500]}) == 1


def test_device_and_account_with_same_id_are_distinct_nodes(spark, shop):
    shop.land(
        "event_log",
        [
            make_coupon_claim(0, "x", mid="a:1"),
            make_coupon_claim(1, "y", mid="x"),
            make_coupon_claim(2, "", mid="z"),
        ],
    )
    shop.assert_defined(rings.coupon_rings(spark, shop.path), "coupon_rings")


def test_k_cores_match_iterative_peeling(spark, sample):
    neighbours = build_adjacency(
        sample.query("FROM claim_links", "claim_links").fetchall()
    )
    cores, remaining, k = {}, set(neighbours), 2
    while remaining:
        while low_degree := {
            node for node in remaining if len(neighbours[node] & remaining) < k
        }:
            remaining -= low_degree
        cores.update(dict.fromkeys(remaining, k))
        k += 1
    expected = [(*node, len(neighbours[node]), core) for node, core in cores.items()]
    assert max(cores.values()) > 2
    assert_rows_equal(
        collect_rows(rings.coupon_ring_cores(spark, sample.path)), expected
    )


def test_risk_propagates_by_shortest_path_and_breaks_ties_by_smallest_source(
    spark, sample
):
    logins_sql = "SELECT mid, uid FROM (FROM launches UNION ALL BY NAME FROM actions) WHERE uid <> ''"
    neighbours = build_adjacency(
        sample.query(logins_sql, "launches", "actions").fetchall()
    )
    alerted = sample.query("SELECT mid FROM coupon_alerts", "coupon_alerts").fetchall()
    queue = sorted((0, mid, ("device", mid)) for (mid,) in set(alerted))
    visited = {}
    for hops, source, node in queue:
        if node not in visited:
            visited[node] = hops, source
            queue += [(hops + 1, source, neighbour) for neighbour in neighbours[node]]
    expected = [(*node, *path) for node, path in visited.items()]
    assert_rows_equal(
        collect_rows(rings.alert_risk_spread(spark, sample.path)), expected
    )


def test_risk_propagation_and_k_cores_on_long_chain(spark):
    chain = [
        (f"d{step + offset}", f"u{step}") for step in range(14) for offset in (0, 1)
    ]
    edges_df = create_df(spark, [*chain, ("d0", "loop"), ("d1", "loop")], EDGE_SCHEMA)
    risk_df = rings.propagate_risk(edges_df, create_df(spark, [("d14",)], "mid STRING"))
    assert [hops for (hops,) in collect_rows(risk_df, "hops")] == [*range(28), 27, 28]
    expected_cores = [("d0", 2), ("d1", 2), ("loop", 2), ("u0", 2)]
    assert (
        collect_rows(rings.find_ring_cores(edges_df), "node_id", "core")
        == expected_cores
    )


def test_browse_rank_matches_twenty_pagerank_iterations(spark, sample):
    sql = (
        "SELECT mid, ts, itemid FROM actions WHERE evid = 'clickItem' AND itemid <> ''"
    )
    views = sample.query(f"{sql} ORDER BY mid, ts, seq", "actions").fetchall()
    transitions = [
        (prev[2], curr[2])
        for prev, curr in pairwise(views)
        if prev[0] == curr[0] and prev[2] != curr[2] and curr[1] - prev[1] <= 1_800_000
    ]
    out_weights = Counter(edge[0] for edge in transitions)
    in_weights = Counter(edge[1] for edge in transitions)
    items = {view[2] for view in views}
    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(20):
        dangling_mass = sum(
            score for item, score in scores.items() if not out_weights[item]
        )
        next_scores = dict.fromkeys(items, (0.15 + 0.85 * dangling_mass) / len(items))
        for source, target in transitions:
            next_scores[target] += 0.85 * scores[source] / out_weights[source]
        scores = next_scores
    ranked = item_browse_rank(spark, sample.path).collect()
    assert {row.itemid: row.score for row in ranked} == pytest.approx(scores, rel=1e-10)
    assert {row.itemid: row.in_weight for row in ranked} == {
        item: in_weights[item] for item in items
    }


def test_communities_separate_groups_linked_by_placeholder_or_incidental_login(
    spark, shop
):
    edges = [
        (f"{group}-d{i}", f"{group}-u{j}")
        for group, i, j in product("xyz", range(4), range(5))
    ]
    edges += [("x-d0", "y-u0"), ("placeholder", "x-u1"), ("placeholder", "z-u1")]
    edges += [("placeholder", f"stranger{number}") for number in range(60)]
    shop.land("event_log", [make_coupon_claim(0, uid, mid) for mid, uid in edges])
    shop.land("startup_log", [record(0, mid="x-d0", uid="x-u0")])
    members = rings.coupon_ring_communities(spark, shop.path).collect()
    assert len({member.ring_id for member in members}) == 1
    communities = defaultdict(list)
    for member in members:
        communities[member.community_id].append(member.node_id[0])
    assert sorted(map("".join, communities.values()))[-3:] == [
        "x" * 9,
        "y" * 9,
        "z" * 9,
    ]
    assert len(communities) == 3 + 61


def test_dense_group_is_one_community_regardless_of_account_count(spark, shop):
    account_counts = {"x": 51, "y": 500}
    edges = [
        (f"{g}-d{i}", f"{g}-u{j}")
        for g in account_counts
        for i in range(4)
        for j in range(account_counts[g])
    ]
    edges += [("placeholder", uid) for uid in ("x-u0", "y-u0", *map(str, range(700)))]
    shop.land("event_log", [make_coupon_claim(0, uid, mid) for mid, uid in edges])
    members_df = rings.coupon_ring_communities(spark, shop.path)
    sizes = set(collect_rows(members_df, "community_devices", "community_accounts"))
    assert sizes == {(4, 51), (4, 500), (1, 0), (0, 1)}


def test_similar_devices_match_brute_force_jaccard(spark):
    rng = random.Random(2)
    accounts_by_device = {
        f"d{device}": {
            f"u{int(rng.expovariate(0.3))}" for _ in range(rng.randrange(1, 14))
        }
        for device in range(80)
    }
    edges = [(mid, uid) for mid, uids in accounts_by_device.items() for uid in uids]
    expected = []
    for (mid, accounts), (other_mid, other_accounts) in combinations(
        sorted(accounts_by_device.items()), 2
    ):
        intersection_size = len(accounts & other_accounts)
        union_size = len(accounts | other_accounts)
        if (
            min(len(accounts), len(other_accounts)) >= 3
            and 2 * intersection_size >= union_size
        ):
            expected.append(
                (mid, other_mid, intersection_size, intersection_size / union_size)
            )
    assert len(expected) > 50
    assert_rows_equal(
        collect_rows(find_similar_devices(create_df(spark, edges, EDGE_SCHEMA))),
        expected,
    )


def test_accounts_shared_by_all_devices_generate_no_candidate_pairs(spark):
    edges = [
        (f"d{n}", uid)
        for n in range(300)
        for uid in ("hot", "hotter", f"a{n}", f"b{n}")
    ]
    assert _generate_candidate_pairs(
        _rank_accounts_by_rarity(create_df(spark, edges, EDGE_SCHEMA), 3), 0.5
    ).isEmpty()
