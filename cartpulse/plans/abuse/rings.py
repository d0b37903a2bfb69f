"""Fraud ring detection on the bipartite graph of devices and accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.text import non_empty
from cartpulse.operators.graphs import (
    connected_components,
    core_numbers,
    find_nearest_sources,
    propagate_labels,
)
from cartpulse.operators.joins import lookup_join
from cartpulse.plans.abuse.alerts import find_alert_windows, claims
from cartpulse.sources.records import Records
from cartpulse.sources.scratch import materialize

# Weight that a device or account gives to staying in its own community. For comparison, one login
# on a single-account device has an edge weight of 0.69.
INDEPENDENCE = 0.02

# Integer sums do not depend on addition order, which keeps ties deterministic.
_WEIGHT_SCALE = 1_000_000


def _node_key(node_type: str, id_col: str) -> Column:
    """Build a node key, prefixed by type so that device and account ids cannot collide."""
    return F.concat(F.lit(f"{node_type}:"), id_col)


def _node_columns() -> list[Column]:
    parts = F.split("node", ":", 2)
    return [parts[0].alias("node_type"), parts[1].alias("node_id")]


def _build_edges(links: DataFrame, *columns: Column | str) -> DataFrame:
    endpoints = _node_key("device", "mid").alias("src"), _node_key(
        "account", "uid"
    ).alias("dst")
    return links.select(*endpoints, *columns)


def _with_group_sizes(members: DataFrame, group_col: str, prefix: str) -> DataFrame:
    is_device = F.col("node_type") == "device"
    sizes = members.groupBy(group_col).agg(
        F.count_if(is_device).alias(f"{prefix}_devices"),
        F.count_if(~is_device).alias(f"{prefix}_accounts"),
    )
    return lookup_join(members, sizes, [group_col]).select(
        *members.columns, *sizes.columns[1:]
    )


def claim_links(actions: DataFrame) -> DataFrame:
    """Return the distinct (device, account) pairs with a coupon claim."""
    return claims(actions).select("mid", "uid").distinct()


def extract_logins(records: Records) -> DataFrame:
    """Return `seq`, `mid` and `uid` for launches and actions with both a device and an account."""
    logs = [
        log.select("seq", "mid", "uid")
        for log in (records.launches(), records.actions())
    ]
    return logs[0].union(logs[1]).filter(non_empty("uid"))


def find_rings(links: DataFrame) -> DataFrame:
    """Label each device and account with `ring_id`, its connected component's minimum device id.

    Accounts matter only for connecting devices, so each is replaced by edges from its devices to
    the one with the minimum id. This prunes the many single-device accounts up front.
    """
    links = materialize(links)
    anchors = links.groupBy("uid").agg(F.min("mid").alias("anchor"))
    edges = lookup_join(links, anchors, ["uid"], "inner").filter(
        F.col("mid") != F.col("anchor")
    )
    labels = materialize(
        connected_components(
            edges.select(F.col("mid").alias("src"), F.col("anchor").alias("dst"))
        )
    )
    ring_ids = labels.groupBy("label").agg(F.min("node").alias("ring_id"))
    device_rings = lookup_join(labels, ring_ids, ["label"]).select(
        F.col("node").alias("anchor"), "ring_id"
    )

    devices = links.select(
        F.lit("device").alias("node_type"),
        F.col("mid").alias("node_id"),
        F.col("mid").alias("anchor"),
    )
    nodes = devices.distinct().union(anchors.select(F.lit("account"), "uid", "anchor"))
    return lookup_join(nodes, device_rings, ["anchor"]).select(
        "node_type", "node_id", F.coalesce("ring_id", "anchor").alias("ring_id")
    )


def coupon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices and accounts into rings linked by coupon claims, over any number of hops."""
    members = find_rings(claim_links(Records(spark, data_dir).actions()))
    return _with_group_sizes(materialize(members), "ring_id", "ring")


def find_ring_cores(links: DataFrame) -> DataFrame:
    """Return the devices and accounts with a k-core number of at least 2."""
    cores = core_numbers(_build_edges(links), min_core=2)
    return cores.select(*_node_columns(), "degree", F.col("core").cast("int"))


def coupon_ring_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense cores of coupon rings, where many devices reuse the same accounts."""
    return find_ring_cores(claim_links(Records(spark, data_dir).actions()))


def propagate_risk(links: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each node reachable from an alerted device, with its nearest source and hop count."""
    sources = alerts.select(_node_key("device", "mid").alias("node"))
    reachable = find_nearest_sources(_build_edges(links).distinct(), sources)
    return reachable.select(
        *_node_columns(), "hops", F.split("source", ":", 2)[1].alias("source_mid")
    )


def alert_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many shared-login hops separate devices and accounts from a coupon alert."""
    records = Records(spark, data_dir)
    return propagate_risk(
        extract_logins(records), find_alert_windows(records.actions())
    )


def _with_cohesion(links: DataFrame) -> DataFrame:
    """Add `cohesion`: the fraction of a device's accounts that share this link's alternate device.

    An account's alternate device is its other device with the fewest accounts, and the account
    itself always counts. Cohesion is high in a fraud ring of any size, and near zero for a
    placeholder device id reported by unrelated phones.
    """
    degrees = links.groupBy("mid").agg(F.count("*").alias("accounts"))
    links = materialize(lookup_join(links, degrees, ["mid"]))
    device = F.struct("accounts", "mid")
    lowest_degree = links.groupBy("uid").agg(F.min(device).alias("least"))
    remaining = lookup_join(links, lowest_degree, ["uid"]).filter(
        device != F.col("least")
    )
    lowest_two = remaining.groupBy("uid", "least").agg(F.min(device).alias("second"))
    alternate = F.when(device == F.col("least"), F.col("second.mid")).otherwise(
        F.col("least.mid")
    )
    paired = lookup_join(links, lowest_two, ["uid"]).select(
        *links.columns, alternate.alias("other")
    )
    pair_counts = paired.groupBy("mid", "other").agg(F.count("*").alias("together"))
    joined = lookup_join(paired, pair_counts, ["mid", "other"])
    return joined.withColumn(
        "cohesion", F.coalesce("together", F.lit(1)) / F.col("accounts")
    )


def detect_ring_communities(
    links: DataFrame, logins: DataFrame, independence: float
) -> DataFrame:
    """Split rings into communities by label propagation, each identified by its minimum node key.

    Edge weight grows with login count and cohesion, so an account that logged in once on a busy
    device stays grouped with its own phone. Every ring member is assigned a community; a node
    whose edge weights are below `independence` forms a singleton.
    """
    links = materialize(links)
    login_counts = logins.groupBy("mid", "uid").agg(
        F.count_distinct("seq").alias("uses")
    )
    weight = F.ceil(F.log1p("uses") * F.col("cohesion") * _WEIGHT_SCALE).alias("weight")
    edges = _build_edges(
        _with_cohesion(links).join(login_counts, ["mid", "uid"]), weight
    )
    labels = materialize(propagate_labels(edges, round(independence * _WEIGHT_SCALE)))
    community_ids = labels.groupBy("label").agg(F.min("node").alias("community_id"))
    assignments = lookup_join(labels, community_ids, ["label"]).select(
        *_node_columns(), "community_id"
    )
    members = (
        find_rings(links)
        .join(assignments, ["node_type", "node_id"], "left")
        .withColumn(
            "community_id",
            F.coalesce("community_id", F.concat_ws(":", "node_type", "node_id")),
        )
    )
    return _with_group_sizes(materialize(members), "community_id", "community")


def coupon_ring_communities(
    spark: SparkSession, data_dir: str, independence: float = INDEPENDENCE
) -> DataFrame:
    """Split rings connected only by placeholder devices or incidental logins into communities."""
    records = Records(spark, data_dir)
    return detect_ring_communities(
        claim_links(records.actions()), extract_logins(records), independence
    )
