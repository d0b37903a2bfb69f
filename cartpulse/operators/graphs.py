"""Graph algorithms implemented as iterative joins and aggregations.

Edges are DataFrames with the columns `src` and `dst`. No step collects a node's neighbours into one
row or task, so high-degree nodes are safe. Iterations are materialized to shared storage, which
truncates query plans and limits recomputation after an executor failure to one step.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.operators.joins import lookup_join, matching
from cartpulse.sources.files import create_single_row_df
from cartpulse.sources.scratch import materialize, materialize_with_metric

# Number of cheap steps to run between materializations.
_STEPS_PER_ITERATION = 4

# A deep breadth-first search compacts its older layers to keep the final query plan small.
_MAX_OPEN_LAYERS = 24

# Rewrite edges once about this fraction is obsolete, which limits total writes to a few full copies.
_SPENT_SHARE = 0.25


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(directions), *edges.drop("src", "dst").columns)


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def _send_messages(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Send each node's columns along its outgoing edges; `node` becomes the receiver."""
    messages = lookup_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"], "inner"
    )
    return messages.withColumnRenamed("dst", "node")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, if it has one."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    relabelled = lookup_join(df, mapping, [column]).withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(*df.columns)


def _random_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("rank"), F.col(node_col).alias("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every `node` of an undirected graph a `label` that identifies its component.

    Each iteration contracts every node into the node with the lowest random priority within two hops
    (Łącki, Mirrokni and Włodarczyk, 2018). The graph shrinks by a constant factor each time, so
    even a long path needs only a logarithmic number of iterations.
    """
    edges = materialize(edges.select("src", "dst"))
    label_maps = []
    for iteration in count():
        adjacency = symmetrize_edges(edges)
        min_priority = F.min(
            F.least(
                _random_priority("src", iteration), _random_priority("dst", iteration)
            )
        )
        one_hop_min = adjacency.groupBy(F.col("src").alias("node")).agg(
            min_priority.alias("least")
        )
        labels = (
            _send_messages(adjacency, one_hop_min)
            .groupBy("node")
            .agg(F.min("least")["label"].alias("label"))
        )
        label_maps.append(materialize(labels))
        contracted = _relabel(
            _relabel(edges, "src", label_maps[-1]), "dst", label_maps[-1]
        )
        remaining = contracted.filter(F.col("src") != F.col("dst")).select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        edges, edge_count = materialize_with_metric(remaining.distinct(), F.count("*"))
        if not edge_count:
            return reduce(
                lambda acc, label_map: _relabel(label_map, "label", acc),
                reversed(label_maps),
            )


def _h_index(messages: DataFrame) -> DataFrame:
    """Compute, per node, the largest h such that at least h neighbours sent a `core` >= h."""
    histogram = messages.groupBy("node", "core").count()
    # The window processes one row per distinct estimate, not one per neighbour.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("core"))
    )
    candidates = histogram.select(
        "node", F.least("core", cumulative_count).alias("core")
    )
    return candidates.groupBy("node").agg(F.max("core").alias("core"))


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = matching(edges, nodes.select(F.col("node").alias(endpoint)))
    return edges


def core_numbers(edges: DataFrame, min_core: int) -> DataFrame:
    """Compute the `degree` and `core` number of each `node` in the k-core, for k = `min_core`.

    Estimates start at the degree and decrease to the h-index of the neighbours' estimates
    (Montresor, De Pellegrini and Miorandi, 2013). Only neighbours of changed nodes are recomputed,
    and nodes below `min_core` are pruned with their edges. Edges must be deduplicated.
    """
    adjacency = symmetrize_edges(materialize(edges))
    in_core = F.col("core") >= min_core
    degrees = adjacency.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("degree")
    )
    nodes = degrees.withColumns(
        {"core": F.col("degree"), "changed": F.lit(True)}
    ).filter(in_core)
    metrics = F.array(F.count_if("changed"), F.count("*"))
    count_at_last_prune = math.inf
    for iteration in count():
        nodes, (changed_count, node_count) = materialize_with_metric(nodes, metrics)
        if not changed_count:
            return nodes.drop("changed")
        if node_count < (1 - _SPENT_SHARE) * count_at_last_prune:
            adjacency = materialize(_induced_subgraph(adjacency, nodes))
            count_at_last_prune = node_count
        active = nodes.filter(in_core)
        receivers = (
            _send_messages(adjacency, nodes.filter("changed")) if iteration else active
        )
        affected = receivers.select("node").distinct()
        estimates = _h_index(
            _send_messages(matching(adjacency, affected.toDF("dst")), active)
        ).toDF("node", "fresh")
        joined = active.join(
            affected.join(estimates, "node", "left").fillna(0), "node", "left"
        )
        new_core = F.least("core", "fresh")
        nodes = joined.withColumns(
            {"core": new_core, "changed": new_core < F.col("core")}
        ).drop("fresh")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search on an undirected graph.

    Returns each reachable `node`, its distance in `hops` and the smallest `source` at that
    distance. Edges into visited nodes are pruned periodically.
    """
    adjacency, edge_count = materialize_with_metric(
        symmetrize_edges(edges), F.count("*")
    )
    seeds = sources.select("node", F.col("node").alias("source")).distinct()
    layers = [materialize(seeds.withColumn("hops", F.lit(0)))]
    obsolete_count = 0
    for hops in count(1):
        reached = (
            _send_messages(adjacency, layers[-1])
            .groupBy("node")
            .agg(F.min("source").alias("source"), F.count("*").alias("edges"))
        )
        # An undirected edge leads back at most one layer, so checking the last two is enough.
        recently_visited = reduce(DataFrame.unionByName, layers[-2:])
        frontier = reached.join(recently_visited, "node", "left_anti").withColumn(
            "hops", F.lit(hops)
        )
        layer, traversed_count = materialize_with_metric(frontier, F.sum("edges"))
        if not traversed_count:
            return reduce(DataFrame.unionByName, layers)
        layers.append(layer.drop("edges"))
        if len(layers) > _MAX_OPEN_LAYERS:
            layers[:-2] = [materialize(reduce(DataFrame.unionByName, layers[:-2]))]
        obsolete_count += 2 * traversed_count
        if obsolete_count > _SPENT_SHARE * edge_count:
            visited = reduce(DataFrame.unionByName, layers).select(
                F.col("node").alias("dst")
            )
            remaining = lookup_join(adjacency, visited, ["dst"], "left_anti")
            (adjacency, edge_count), obsolete_count = (
                materialize_with_metric(remaining, F.count("*")),
                0,
            )


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Find each `node`'s `root` and `depth` by following `parent` to a node with no row of its own.

    Nodes in or below a cycle are omitted. Pointer jumping resolves a chain of n nodes in log n
    iterations. If an iteration resolves no new node, the remaining nodes have no root.
    """
    pending = parents.select(
        "node", F.col("parent").alias("root"), F.lit(1).alias("depth")
    )
    state = materialize(pending.withColumn("settled", F.lit(False)))
    previous_resolved_count = 0
    while True:
        ancestors = state.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("ahead"),
        )
        updated = lookup_join(
            state.filter(~F.col("settled")), ancestors, ["root"]
        ).select(
            "node",
            F.coalesce("ahead.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("ahead.depth", F.lit(0))).alias("depth"),
            F.coalesce("ahead.settled", F.lit(True)).alias("settled"),
        )
        state, resolved_count = materialize_with_metric(
            state.filter("settled").unionByName(updated), F.count_if("settled")
        )
        if resolved_count == previous_resolved_count:
            return state.filter("settled").drop("settled")
        previous_resolved_count = resolved_count


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each `node`'s PageRank `score` over a fixed number of iterations from a uniform start.

    Edges have a `weight`; dangling nodes distribute their score over all nodes. Node names must
    not be empty. Every score is the node's own inflow plus a base score shared by all nodes. The
    base is propagated as a virtual node, so an iteration is one join and one aggregation, with no
    global total to collect in between.
    """
    base_node = F.lit("")
    nodes, node_count = materialize_with_metric(nodes.select("node"), F.count("*"))
    uniform = 1 / max(node_count, 1)

    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    normalized_edges = lookup_join(edges, out_weights, ["src"], "inner").select(
        "src", "dst", (F.col("weight") / F.col("outflow")).alias("share")
    )
    dangling = nodes.select(F.col("node").alias("src")).join(
        out_weights, "src", "left_anti"
    )
    transitions = normalized_edges.unionByName(
        dangling.withColumns({"dst": base_node, "share": F.lit(uniform)})
    )
    base_edges = (
        transitions.groupBy("dst")
        .agg(F.sum("share").alias("share"))
        .withColumn("src", base_node)
    )
    base_self_loop = create_single_row_df(nodes.sparkSession, src="", dst="", share=0.0)
    transitions = materialize(
        transitions.unionByName(base_edges).unionByName(base_self_loop)
    )

    teleport = F.when(F.col("node") == base_node, (1 - damping) * uniform).otherwise(
        0.0
    )
    next_score = (damping * F.sum(F.col("score") * F.col("share")) + teleport).alias(
        "score"
    )
    scores = create_single_row_df(nodes.sparkSession, node="", score=uniform)
    for step in range(1, iterations + 1):
        scores = _send_messages(transitions, scores).groupBy("node").agg(next_score)
        if step % _STEPS_PER_ITERATION == 0 or step == iterations:
            scores = materialize(scores)
    base_score = scores.filter(F.col("node") == base_node).first()["score"]
    inflow = F.coalesce("score", F.lit(0.0))
    return nodes.join(scores, "node", "left").withColumn("score", inflow + base_score)


def propagate_labels(edges: DataFrame, self_weight: int) -> DataFrame:
    """Assign a community `label` to each `node` of a bipartite graph with integer edge `weight`s.

    Each `src` node starts with its own label. The two sides then alternately adopt the label with
    the highest weight among their neighbours, with ties going to the smallest, until convergence
    (Raghavan, Albert and Kumara, 2007). Every node also votes for its own name with `self_weight`.
    No update decreases the intra-community weight, so the labels cannot oscillate.
    """

    def update_labels(directed_edges: DataFrame, sender_labels: DataFrame) -> DataFrame:
        self_vote = F.when(F.col("label") == F.col("node"), self_weight).otherwise(0)
        negated_weight = (-F.sum("weight") - self_vote).alias("against")
        votes = (
            _send_messages(directed_edges, sender_labels)
            .groupBy("node", "label")
            .agg(negated_weight)
        )
        self_candidate = F.expr(
            f"named_struct('against', {-self_weight}L, 'label', node)"
        )
        best = F.least(F.min(F.struct("against", "label")), self_candidate)
        return votes.groupBy("node").agg(best["label"].alias("label"))

    forward, checksum = materialize(edges), None
    labels = forward.select(
        F.col("src").alias("node"), F.col("src").alias("label")
    ).distinct()
    while True:
        previous_checksum = checksum
        updated = update_labels(_reverse_edges(forward), update_labels(forward, labels))
        labels, checksum = materialize_with_metric(
            updated, F.bit_xor(F.xxhash64("node", "label"))
        )
        if checksum == previous_checksum:
            return labels.unionByName(update_labels(forward, labels))
