"""Approximate nearest neighbours by cosine similarity, refined until convergence.

Vectors are sorted by random-hyperplane LSH signature, which places similar ones close together
(Charikar, 2002), and tiles of that order provide the initial neighbour lists. NN-Descent then
repeatedly compares each node's neighbours with each other (Dong, Charikar and Li, 2011). Tiles and
neighbourhoods have a fixed size and a key derived from the data, so duplicate vectors cause no
skew and the result does not depend on Spark configuration.

Overlapping neighbourhoods are compared in one group, so a vector is shuffled once per group. Each
list is shuffled as a single row, and once few lists still change, the rest are no longer shuffled.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.operators.joins import lookup_join, matching
from cartpulse.operators.ordered import with_global_row_number, top_k
from cartpulse.operators.sizing import estimate_task_count
from cartpulse.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_with_cleanup,
)

# These control the initial lists, so they only affect the number of refinement iterations.
_ORDERINGS = 3
_TILE_SIZE = 1024
_SIGNATURE_BITS = 30

# Keep more than k neighbours, since true neighbours are found through lower-ranked candidates.
_SPARE_NEIGHBOURS = 22

# These control shuffle volume and do not affect the result.
_NEIGHBOURHOODS_PER_GROUP = 8192
_NEIGHBOURHOODS_PER_BATCH = 1024
_MERGE_BATCH_SIZE = 256
_INCREMENTAL_UPDATE_THRESHOLD = 0.25

# One row per node, most similar neighbour first. `is_new` flags entries from the last iteration.
_NEIGHBOUR_LISTS_SCHEMA = (
    "code INT, dst ARRAY<INT>, similarity ARRAY<FLOAT>, is_new ARRAY<BOOLEAN>"
)
_PAIR_COLUMNS = ["src", "dst", "similarity", "is_new"]


def l2_normalize(vector_col: str) -> Column:
    """Scale a vector to unit length, leaving the zero vector unchanged."""
    squared_norm = F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x * x)
    norms = F.array_repeat(
        F.sqrt(F.greatest(squared_norm, F.lit(1e-300))), F.size(vector_col)
    )
    return F.zip_with(vector_col, norms, lambda x, norm: (x / norm).cast("float"))


def _lsh_signatures(vector_col: str) -> Column:
    """Compute one LSH signature per ordering, with one sign bit per random hyperplane."""

    @F.pandas_udf("ARRAY<BIGINT>")
    def compute_signatures(vectors: pd.Series) -> pd.Series:
        matrix = np.stack(vectors)
        shape = matrix.shape[1], _ORDERINGS, _SIGNATURE_BITS
        bits = (
            np.tensordot(matrix, np.random.default_rng(0).normal(size=shape), axes=1)
            > 0
        )
        return pd.Series(list(bits @ (1 << np.arange(_SIGNATURE_BITS))))

    return compute_signatures(vector_col)


def _top_pairs(pairs: pa.Table, list_size: int) -> pa.Table:
    """Return the top `list_size` distinct pairs per `src`, sorted by descending similarity.

    A pair is flagged as new only if all of its duplicates are.
    """
    grouped = pairs.group_by(["src", "dst"], use_threads=False)
    deduped = grouped.aggregate([("similarity", "max"), ("is_new", "all")])
    deduped = deduped.select(
        ["src", "dst", "similarity_max", "is_new_all"]
    ).rename_columns(_PAIR_COLUMNS)
    order = [("src", "ascending"), ("similarity", "descending"), ("dst", "ascending")]
    ranked = deduped.sort_by(order)
    src = ranked["src"].to_numpy()
    return ranked.filter(np.arange(len(src)) - np.searchsorted(src, src) < list_size)


def _top_neighbour_lists(pairs: pa.Table, list_size: int) -> pa.Table:
    """Collect the result of `_top_pairs` into rows matching `_NEIGHBOUR_LISTS_SCHEMA`."""
    top = _top_pairs(pairs, list_size)
    codes, starts = np.unique(top["src"].to_numpy(), return_index=True)
    offsets = np.append(starts, len(top)).astype(np.int32)
    arrays = [
        pa.ListArray.from_arrays(offsets, top[name].combine_chunks())
        for name in _PAIR_COLUMNS[1:]
    ]
    return pa.table([codes, *arrays], ["code", *_PAIR_COLUMNS[1:]])


def _explode_pairs(knn_lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per pair, with its 1-based `position`."""
    entries = F.posexplode(F.arrays_zip(*_PAIR_COLUMNS[1:])).alias("place", "entry")
    exploded = knn_lists.select(F.col("code").alias("src"), entries)
    return exploded.select("src", "entry.*", (F.col("place") + 1).alias("position"))


def _explode_members(neighbourhoods: DataFrame) -> DataFrame:
    return neighbourhoods.select(
        "group", F.explode(F.concat("old", "new")).alias("code")
    )


def _compare_members(
    neighbourhoods: pa.RecordBatch, members: pa.Table, list_size: int
) -> pa.Table:
    """Return the top pairs within a batch of neighbourhoods. `members` must be sorted by code."""
    vectors = (
        members["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
    )
    codes = members["code"].to_numpy()
    thresholds = members["bar"].to_numpy()
    candidates = []
    for old, new in zip(neighbourhoods["old"], neighbourhoods["new"]):
        neighbourhood = np.concatenate([old.values.to_numpy(), new.values.to_numpy()])
        order = np.argsort(neighbourhood)
        indices = np.searchsorted(codes, neighbourhood[order])
        is_new = order >= len(old)
        member_vectors = vectors[indices].astype(float)
        similarity = (member_vectors @ member_vectors.T).astype(np.float32)
        np.fill_diagonal(similarity, -np.inf)
        is_candidate = (similarity > thresholds[indices, None]) & (
            is_new[:, None] | is_new
        )
        oversized_rows = np.flatnonzero(is_candidate.sum(axis=1) > list_size)
        excess_cols = np.argsort(-similarity[oversized_rows], kind="stable")[
            :, list_size:
        ]
        is_candidate[oversized_rows[:, None], excess_cols] = False
        i, j = np.nonzero(is_candidate)
        candidates.append((codes[indices[i]], codes[indices[j]], similarity[i, j]))
    src, dst, similarity = map(np.concatenate, zip(*candidates))
    return _top_pairs(
        pa.table([src, dst, similarity, np.ones(len(src), bool)], _PAIR_COLUMNS),
        list_size,
    )


def _propose_neighbours(
    neighbourhoods: DataFrame, vectors: DataFrame, list_size: int
) -> DataFrame:
    """Compare the `old` and `new` members of each neighbourhood, skipping old-old pairs.

    Each `group` of neighbourhoods receives a member's row of `vectors` once, and returns one list
    per member of up to `list_size` candidates whose similarity exceeds its threshold, `bar`.
    """

    def compare_group(group: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("code")
        pairs = [
            _compare_members(batch, members, list_size)
            for batch in group.to_batches(_NEIGHBOURHOODS_PER_BATCH)
        ]
        return _top_neighbour_lists(pa.concat_tables(pairs), list_size)

    partitioned = neighbourhoods.repartition("group")
    group_vectors = (
        _explode_members(partitioned)
        .distinct()
        .toDF("needed_by", "code")
        .join(vectors, "code")
    )
    return (
        partitioned.groupBy("group")
        .cogroup(group_vectors.groupBy("needed_by"))
        .applyInArrow(compare_group, _NEIGHBOUR_LISTS_SCHEMA)
    )


def _merge_lists(knn_lists: DataFrame, list_size: int) -> DataFrame:
    """Merge each node's neighbour lists into one, keeping the top `list_size` entries."""

    def merge_batch(batch: pa.Table) -> pa.Table:
        arrays = [batch[name].combine_chunks() for name in _PAIR_COLUMNS[1:]]
        src = batch["code"].take(arrays[0].value_parent_indices())
        return _top_neighbour_lists(
            pa.table([src, *(array.flatten() for array in arrays)], _PAIR_COLUMNS),
            list_size,
        )

    groups = knn_lists.withColumn(
        "group", bucket_index("code", _MERGE_BATCH_SIZE)
    ).groupBy("group")
    return groups.applyInArrow(merge_batch, _NEIGHBOUR_LISTS_SCHEMA)


def _initial_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Build one neighbourhood per LSH tile, each in its own group with all members marked new."""
    signatures = F.posexplode(_lsh_signatures("vector")).alias("ordering", "signature")
    ordered = with_global_row_number(
        nodes.select("code", signatures), "ordering", "signature", "code"
    )
    tiles = ordered.groupBy(
        (bucket_index("position", _TILE_SIZE) + F.col("ordering")).alias("group")
    )
    empty_array = F.array().cast("ARRAY<INT>")
    return materialize(
        tiles.agg(empty_array.alias("old"), F.collect_list("code").alias("new"))
    )


def _assign_groups(nodes: DataFrame, num_nodes: int) -> DataFrame:
    """Assign each node a `group` so that neighbourhoods in the same group overlap heavily.

    Groups are k-means clusters of the vectors. Clusters over twice the mean size are split by hash.
    """
    num_clusters = min(
        estimate_task_count(nodes, _NEIGHBOURHOODS_PER_GROUP), num_nodes // _TILE_SIZE
    )
    if num_clusters < 2:
        return nodes.select("code", F.lit(0).cast("long").alias("group"))
    features = array_to_vector(F.transform("vector", lambda x: F.nanvl(x, F.lit(0.0))))
    points = nodes.select("code", features.alias("features"))
    model = KMeans(
        k=num_clusters, initMode="random", maxIter=8, seed=0, predictionCol="cell"
    ).fit(points)
    clustered = materialize(model.transform(points).select("code", "cell"))
    splits = clustered.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * num_nodes / num_clusters)).alias("parts")
    )
    group = F.col("cell") + num_clusters * F.pmod(F.xxhash64("code"), "parts")
    return materialize(
        lookup_join(clustered, splits, ["cell"]).select("code", group.alias("group"))
    )


def _build_neighbourhoods(
    outgoing: DataFrame, incoming: DataFrame, list_size: int
) -> DataFrame:
    """Combine each node's neighbours and top reverse neighbours, skipping nodes with none new."""
    top_incoming = top_k(
        incoming.drop("position"), ["dst"], [F.desc("similarity"), "src"], list_size
    )
    reverse_lists = top_incoming.groupBy(F.col("dst").alias("code")).agg(
        F.collect_list("src").alias("listing"),
        F.collect_list(F.when(F.col("is_new"), F.col("src"))).alias("newly_listing"),
    )
    empty_array = F.array().cast("ARRAY<INT>")
    all_members = F.array_union("dst", F.coalesce("listing", empty_array))
    new_members = F.array_union(
        _new_neighbours(), F.coalesce("newly_listing", empty_array)
    )
    active = (
        outgoing.join(reverse_lists, "code", "left")
        .withColumn("new", new_members)
        .where(F.size("new") > 0)
    )
    return active.select("code", F.array_except(all_members, "new").alias("old"), "new")


def _new_neighbours() -> Column:
    return F.filter("dst", lambda _, i: F.get("is_new", i))


def _clear_new_flags(knn_lists: DataFrame) -> DataFrame:
    return knn_lists.withColumn("is_new", F.array_repeat(F.lit(False), F.size("dst")))


def _refine_lists(
    knn_lists: DataFrame,
    nodes: DataFrame,
    groups: DataFrame,
    list_size: int,
    changed: DataFrame | None,
) -> DataFrame:
    """Run one NN-Descent iteration and return the updated neighbour lists.

    If `changed` holds the lists updated by the previous iteration, only the affected neighbourhoods
    are shuffled, and only the lists that change in this iteration are returned.
    """
    outgoing, incoming, vectors = (
        knn_lists,
        _explode_pairs(knn_lists),
        nodes.select("code", "vector"),
    )
    thresholds = knn_lists.select(
        "code", F.get("similarity", list_size - 1).alias("bar")
    ).fillna(-2.0, "bar")
    if changed is not None:
        endpoints = F.explode(F.array_append(_new_neighbours(), F.col("code")))
        affected = changed.select(endpoints.alias("code"))
        outgoing = matching(outgoing, affected)
        incoming = matching(incoming, affected.toDF("dst"))
    neighbourhoods = materialize(
        _build_neighbourhoods(outgoing, incoming, list_size)
        .join(groups, "code")
        .drop("code")
    )
    if changed is not None:
        members = _explode_members(neighbourhoods).select("code")
        knn_lists, vectors, thresholds = (
            matching(df, members) for df in (knn_lists, vectors, thresholds)
        )
    candidates = _propose_neighbours(
        neighbourhoods, vectors.join(thresholds, "code"), list_size
    )
    merged = _merge_lists(_clear_new_flags(knn_lists).union(candidates), list_size)
    return merged if changed is None else merged.where(F.array_contains("is_new", True))


def _upsert_lists(knn_lists: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` by `code` and clear the `is_new` flags of all other lists."""
    return _clear_new_flags(
        knn_lists.join(updates.select("code"), "code", "left_anti")
    ).union(updates)


def _refine_until_converged(nodes: DataFrame, list_size: int) -> DataFrame:
    update_metric = F.sum(F.size(_new_neighbours()))
    initial_vectors = nodes.select("code", "vector", F.lit(-2.0).alias("bar"))
    initial_lists = _merge_lists(
        _propose_neighbours(_initial_neighbourhoods(nodes), initial_vectors, list_size),
        list_size,
    )
    knn_lists, num_updates = materialize_with_metric(initial_lists, update_metric)
    if not num_updates:
        return knn_lists
    num_nodes = nodes.count()
    groups = _assign_groups(nodes, num_nodes)
    while num_updates > num_nodes * _INCREMENTAL_UPDATE_THRESHOLD:
        knn_lists, num_updates = materialize_with_metric(
            _refine_lists(knn_lists, nodes, groups, list_size, None), update_metric
        )

    # Switch to incremental updates: leave the base lists in place and store changes separately.
    base, delta = knn_lists, knn_lists.limit(0)
    changed = materialize(knn_lists.where(F.array_contains("is_new", True)))
    while num_updates:
        changed = materialize(
            _refine_lists(knn_lists, nodes, groups, list_size, changed)
        )
        if num_updates := changed.count():
            delta = materialize(_upsert_lists(delta, changed))
            knn_lists = _upsert_lists(base, delta)
    return knn_lists


def nearest_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each string `node` by its unit `vector`.

    Returns `src`, `dst`, their `similarity` and the pair's rank within `src` as `position`.
    """

    def search() -> DataFrame:
        code = F.col("position").cast("int").alias("code")
        nodes = with_global_row_number(vectors, "node").select(code, "node", "vector")
        nearest = _explode_pairs(
            _refine_until_converged(nodes, k + _SPARE_NEIGHBOURS)
        ).where(F.col("position") <= k)
        for endpoint in ("src", "dst"):
            names = nodes.select(F.col("code").alias(endpoint), "node")
            nearest = (
                lookup_join(nearest, names, [endpoint])
                .withColumn(endpoint, F.col("node"))
                .drop("node")
            )
        return nearest.select(
            "src", "dst", F.col("similarity").cast("double"), "position"
        )

    return materialize_with_cleanup(search)
