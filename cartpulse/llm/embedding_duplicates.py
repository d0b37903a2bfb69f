"""Exact near-duplicate detection for embeddings using cover trees.

The top levels of each label's tree are built in Spark. At each level, a cell's vectors are assigned
to their nearest pivot, and cell pairs whose covering radii rule out a match are pruned. Leaf cells
are split into bounded-size tiles, each with its own cover tree. One dual-tree traversal per
remaining tile pair counts links and reduces them to a spanning forest without materializing them.

Like any exact method, this approaches quadratic time on uniformly spread high-dimensional vectors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.cover_tree import (
    DualTraversal,
    build_tree,
    cosine_to_distance,
    search_radius,
    normalize_vectors,
)
from cartpulse.llm.frames import materialize_steps, assign_component_ids, map_groups
from cartpulse.operators.joins import lookup_join
from cartpulse.sources.scratch import materialize, materialize_with_metric

TILE_SIZE = 2048
FAN_OUT = 256

_POINT_COLUMNS = ["point", "vec_id", "copies", "embedding"]
_PAIR_COLUMNS = ["one", "other"]


def _vector_type(df: DataFrame) -> str:
    """Return the embedding type, preserving single precision because it halves shuffle size."""
    return (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )


def _point_schema(points: DataFrame) -> str:
    return f"point long, vec_id long, copies long, embedding {_vector_type(points)}"


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _assign_nearest_pivots(shard: pa.Table) -> list:
    pivots = shard.filter(shard["point"].is_null())
    points = shard.filter(shard["point"].is_valid())
    if not len(points):
        return [[]] * (len(_POINT_COLUMNS) + 2)
    distances = cosine_to_distance(
        normalize_vectors(_to_embedding_matrix(points))
        @ normalize_vectors(_to_embedding_matrix(pivots)).T
    )
    nearest = pivots["pivot"].take(distances.argmin(axis=1))
    return [*points.select(_POINT_COLUMNS).columns, nearest, distances.min(axis=1)]


def _find_close_cell_pairs(children: pa.Table, radius: float) -> list:
    left, right = (
        children.filter(pc.equal(children["parent"], children[side]))
        for side in _PAIR_COLUMNS
    )
    distances = cosine_to_distance(
        normalize_vectors(_to_embedding_matrix(left))
        @ normalize_vectors(_to_embedding_matrix(right)).T
    )
    radius_sums = np.add.outer(left["cover"].to_numpy(), right["cover"].to_numpy())
    left_indices, right_indices = np.nonzero(distances - radius_sums <= radius)
    return [left["cell"].take(left_indices), right["cell"].take(right_indices)]


def _count_shards(points: DataFrame, tile_size: int) -> DataFrame:
    return points.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("shards"))


def _assign_shards(points: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each cell's points into shards of about `tile_size` rows."""
    with_shard_counts = lookup_join(
        points, _count_shards(points, tile_size), ["cell"], "inner"
    )
    return with_shard_counts.withColumn(
        "shard", F.pmod(F.xxhash64("point", "cell"), "shards")
    )


def _descend(
    points: DataFrame,
    cell_pairs: DataFrame,
    radius: float,
    tile_size: int,
    fan_out: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the next tree level: points with their new `cell`, and the candidate cell pairs."""
    sharded = materialize(_assign_shards(points, tile_size))
    pivot = F.min_by(
        F.struct(F.col("point").alias("pivot"), "embedding"), F.hash("point", "cell")
    )
    pivot_groups = sharded.filter(F.col("shard") < fan_out).groupBy(
        "cell", "shards", "shard"
    )
    pivots = materialize(
        pivot_groups.agg(pivot.alias("drawn")).select("cell", "shards", "drawn.*")
    )
    replicated_pivots = pivots.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    shards = sharded.unionByName(replicated_pivots, allowMissingColumns=True)
    schema = f"{_point_schema(points)}, cell long, gap double"
    assigned = materialize(
        map_groups(shards, ["cell", "shard"], _assign_nearest_pivots, schema)
    )

    cover_radii = assigned.groupBy("cell").agg(F.max("gap").alias("cover"))
    cells = cover_radii.join(
        pivots.selectExpr("cell AS parent", "pivot AS cell", "embedding"), "cell"
    )
    parents = cell_pairs.withColumn(
        "parent", F.explode(F.array_distinct(F.array(*_PAIR_COLUMNS)))
    )
    children = lookup_join(parents, cells, ["parent"], "inner")
    prune = partial(_find_close_cell_pairs, radius=radius)
    candidate_pairs = map_groups(children, _PAIR_COLUMNS, prune, "one long, other long")
    return assigned.drop("gap"), materialize(candidate_pairs)


def _build_tile_tree(tile: pa.Table) -> list:
    tile = tile.sort_by("point")
    order, levels = build_tree(_to_embedding_matrix(tile))
    ordered = tile.select([*_POINT_COLUMNS, "cell", "shard"]).take(order)
    return [*ordered.columns, np.arange(len(tile)), levels]


def _traverse_trees(trees: pa.Table, min_cosine: float) -> list:
    trees = trees.sort_by([(name, "ascending") for name in ("cell", "shard", "place")])
    levels = trees["level"].to_numpy()
    copy_counts = trees["copies"].to_numpy()
    traversal = DualTraversal(
        _to_embedding_matrix(trees), levels, copy_counts, min_cosine
    )
    linked = np.flatnonzero(traversal.links)
    id_columns = trees.select(["point", "vec_id"]).take(linked).columns
    return [
        *id_columns,
        trees["vec_id"].take(traversal.labels[linked]),
        traversal.links[linked],
    ]


def _find_tile_links(
    points: DataFrame, cell_pairs: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return a spanning edge (`src`, `dst`) and a `links` count per traversal and linked point."""
    schema = f"{_point_schema(points)}, cell long, shard long, place int, level int"
    trees = map_groups(
        _assign_shards(points, tile_size), ["cell", "shard"], _build_tile_tree, schema
    )
    neighbors = lookup_join(
        cell_pairs, _count_shards(points, tile_size).toDF("other", "shards"), ["other"]
    )
    tile_pairs = F.transform(
        F.sequence(F.lit(0), F.col("shards") - 1),
        lambda shard: F.sort_array(
            F.array(F.array("cell", "shard"), F.array("other", shard))
        ),
    )
    paired = lookup_join(
        trees, neighbors.withColumnRenamed("one", "cell"), ["cell"], "inner"
    )
    return map_groups(
        paired.select(*trees.columns, F.explode(tile_pairs).alias("tiles")),
        ["tiles"],
        partial(_traverse_trees, min_cosine=min_cosine),
        "point long, src long, dst long, links long",
    )


def _find_links(
    distinct_points: DataFrame, min_cosine: float, tile_size: int, fan_out: int
) -> DataFrame:
    """Split one root cell per label and dimension into roughly tile-sized cells and find links."""
    with_size = distinct_points.withColumn("size", F.size("embedding"))
    roots, max_cell_size = materialize_with_metric(
        with_size.groupBy("label", "size").agg(
            F.min("point").alias("cell"), F.count("*").alias("n")
        ),
        F.max("n"),
    )
    points = lookup_join(with_size, roots, ["label", "size"], "inner").select(
        *_POINT_COLUMNS, "cell"
    )
    cell_pairs = roots.select("cell", "cell").toDF(*_PAIR_COLUMNS)
    capacity = tile_size
    while capacity < (max_cell_size or 0):
        points, cell_pairs = _descend(
            points, cell_pairs, search_radius(min_cosine), tile_size, fan_out
        )
        capacity *= fan_out
    return _find_tile_links(points, cell_pairs, min_cosine, tile_size)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    tile_size: int = TILE_SIZE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Link (vec_id, embedding, label) rows with equal labels and cosine similarity >= `min_cosine`.

    Returns each row's `vec_id`, `n_links` (links to other rows), `component_id` (the minimum id in
    its connected component) and `kept` (whether `vec_id` equals `component_id`). Similarity is
    computed in double precision. Identical vectors are deduplicated before comparison, and results
    are joined back on a 128-bit fingerprint. `tile_size` and `fan_out` only limit per-task memory.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different dimensions never link. Duplicate rows link to each
    other, rows with the same id share a component, and empty input returns an empty result.
    """
    if tile_size < 1 or fan_out < 2:
        raise ValueError("tiles need room for one vector, and cells for two pivots")
    embedding = F.col("embedding").cast(_vector_type(vectors.select("embedding")))
    df = vectors.select(F.col("vec_id").cast("long"), "label", embedding)
    digest = F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias(
        "digest"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_normalizable = is_finite & F.exists("embedding", lambda value: value != 0)
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid = (has_keys & is_normalizable).eqNullSafe(True)

    def build_components() -> DataFrame:
        distinct_vectors = (
            df.filter(is_valid)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        points = materialize(
            distinct_vectors.withColumn("point", F.monotonically_increasing_id())
        )
        links = materialize(_find_links(points, min_cosine, tile_size, fan_out))
        link_counts = links.groupBy("point").agg((F.sum("links") - 1).alias("n_links"))
        representatives = points.select(
            "point", "label", digest, F.col("vec_id").alias("first_copy")
        )
        members = df.filter(is_valid).select("vec_id", "label", digest)
        linked = lookup_join(
            members, representatives.join(link_counts, "point"), ["label", "digest"]
        )
        linked = materialize(linked.select("vec_id", "n_links", "first_copy"))
        edges = (
            links.select("src", "dst")
            .union(linked.drop("n_links"))
            .filter("src != dst")
        )
        all_rows = linked.drop("first_copy").union(
            df.filter(~is_valid).select("vec_id", F.lit(0))
        )
        with_components = lookup_join(
            all_rows, assign_component_ids(edges, "vec_id"), ["vec_id"]
        )
        component_id = F.coalesce("component_id", "vec_id")
        return with_components.withColumns(
            {
                "component_id": component_id,
                "kept": F.col("vec_id").eqNullSafe(component_id),
            }
        )

    return materialize_steps(vectors, build_components)
