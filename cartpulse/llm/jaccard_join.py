"""An exact self-join of documents on the Jaccard similarity of their shingles.

Signature trees find all links between distinct sets. A single tree over the whole corpus would
have every bit set near its root, so Spark first applies blocking, without losing any links:

1. Identical sets are linked and deduplicated to one representative.
2. Sets with too many exclusive shingles to match any other set are pruned.
3. With shingles ordered from rare to common, similar sets share a prefix shingle (Bayardo, Ma and
   Srikant, 2007). A set is assigned to a block for each of its prefix shingles, keyed by the first
   set that contains that shingle.

Large blocks are split into tiles. Each tile is self-joined first, which connects any large cluster
of near-duplicates, and only sets that remain disconnected are compared across tiles.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.llm.arrays import sizes_to_offsets, concat_ranges
from cartpulse.llm.frames import (
    materialize_steps,
    assign_component_ids,
    map_groups,
    map_texts,
    build_id_filter,
    select_texts,
)
from cartpulse.llm.signature_tree import merge_similar_groups, find_similar_pairs
from cartpulse.llm.texts import shingles, to_sorted_sets, split_words
from cartpulse.operators.joins import lookup_join
from cartpulse.sources.scratch import materialize, materialize_with_metric

TILE_SHINGLES = 2**19

# Each set counts as at least this many shingles, which also bounds the number of sets per tile.
_MIN_LOAD = 256

# Bit flags for block members. Two members that share a flag need not be compared.
_GUEST, _CONNECTED = 1, 2
_TRAIT_SETS = 4


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id` and the sorted 64-bit fingerprints of its distinct `shingles`."""

    def hash_shingles(batch: pa.RecordBatch) -> list:
        words = split_words(pc.ascii_lower(batch["text"]))
        # Zero-pad short texts to one full shingle.
        counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        hashes = np.zeros(counts.sum(), np.uint64)
        hashes[concat_ranges(sizes_to_offsets(counts)[:-1], words.counts)] = (
            words.hashes()
        )
        return [batch["doc_id"], to_sorted_sets(*shingles(hashes, counts, width))]

    return map_texts(texts, hash_shingles, "doc_id long, shingles array<long>")


def _aggregate_postings(postings: DataFrame, id_col: str) -> DataFrame:
    """Return each shingle's minimum `id_col` as `first` and its posting count as `n`."""
    return postings.groupBy("shingle").agg(
        F.min(id_col).alias("first"), F.count("*").alias("n")
    )


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Return a lower bound on the number of each document's shingles that appear in no other row.

    Counting only non-negative fingerprints halves the shuffle and is nearly always enough to rule
    out a match. When it is not, the document simply remains a candidate.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle")).filter(
        "shingle >= 0"
    )
    exclusive = _aggregate_postings(postings, "doc_id").filter("n = 1")
    return exclusive.groupBy("first").count().toDF("doc_id", "private")


def _find_candidate_ids(
    profiles: DataFrame, exclusive_counts: DataFrame, percent: int
) -> DataFrame:
    """Return the representative ids of sets that may be similar to a different set."""
    id_stats = profiles.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("first_copy")).alias("stands"),
        F.max("n_shingles").alias("size"),
        F.count("*").alias("rows"),
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    representatives = id_stats.filter("stands").join(exclusive_counts, "doc_id", "left")
    # Counts are aggregated per id, so they cannot be used to prune an id with multiple rows.
    is_candidate = (F.col("rows") > 1) | (100 * max_overlap >= percent * F.col("size"))
    return representatives.filter(is_candidate).select("doc_id")


def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to blocks by prefix filtering, with a `guest` flag per assignment.

    `guest` means the set's suffix, starting at that block's shingle, is too short to match a set of
    the same size, so it can only be the larger set of a pair.
    """
    postings = sets.select("member", F.explode("shingles").alias("shingle"))
    shingle_stats = _aggregate_postings(postings, "member").withColumnRenamed(
        "first", "block"
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter("n > 1"), ["shingle"], "inner"
    )
    frequency_window = Window.partitionBy("member").orderBy(
        F.desc("n"), F.desc("block")
    )
    ranks = shared_postings.groupBy("member", "n", "block").count()
    ranks = ranks.withColumn("left", F.sum("count").over(frequency_window))
    suffix_sizes = ranks.groupBy("member", "block").agg(F.max("left").alias("left"))
    suffix_size, size = F.col("left"), F.col("size")
    members = suffix_sizes.join(sets.drop("shingles"), "member").filter(
        100 * suffix_size >= percent * size
    )
    return members.withColumn(
        "guest", 100 * suffix_size < percent * (2 * size - suffix_size)
    ).drop("left")


def _tile_count(tile_shingles: int) -> Column:
    load = F.sum(F.greatest("size", F.lit(_MIN_LOAD)))
    return F.least(F.ceil(load / tile_shingles), F.count("*")).alias("tiles")


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each member into up to two tiles of its block, so that the tiles overlap."""
    tile_ids = [F.pmod(F.xxhash64("member", F.lit(salt)), "tiles") for salt in range(2)]
    cells = F.array_distinct(F.array(*tile_ids)).alias("cells")
    return members.select("member", "block", F.col("doc_id").alias("group"), cells)


def _assign_tile_pairs(
    members: DataFrame, is_connected: Column, tile_shingles: int
) -> DataFrame:
    """Assign members to the tile pairs that may contain a new link. Requires a `group` column."""
    flags = F.col("guest").cast("int") * _GUEST + is_connected.cast("int") * _CONNECTED
    members = materialize(members.withColumn("traits", flags))
    tile_counts = members.groupBy("block", "traits").agg(_tile_count(tile_shingles))
    other_tile_counts = tile_counts.toDF("block", "other_traits", "other_tiles")
    flag_pairs = tile_counts.join(other_tile_counts, "block").filter(
        "traits & other_traits = 0"
    )

    tile_id = F.pmod(F.xxhash64("member"), "tiles") * _TRAIT_SETS + F.col("traits")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("other_tiles") - 1),
        lambda other_tile: F.sort_array(
            F.array(tile_id, other_tile * _TRAIT_SETS + F.col("other_traits"))
        ),
    )
    paired = lookup_join(
        members.drop("tiles"), flag_pairs, ["block", "traits"], "inner"
    )
    return paired.select("member", "block", "group", cells.alias("cells"))


def _unpack_cell_sets(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # The minimum fingerprint is a MinHash, so sorting by it puts similar sets under the same nodes.
    sets = cell["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    order = np.lexsort((sizes, pc.list_element(sets, 0).to_numpy()))
    return (
        sets.take(order).flatten().to_numpy(),
        sizes[order],
        cell["group"].to_numpy()[order],
    )


def _attach_shingles(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    with_sets = assignments.join(sets.select("member", "shingles"), "member")
    return with_sets.select(
        "block", F.explode("cells").alias("cell"), "group", "shingles"
    )


def _find_spanning_links(
    assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return spanning links that connect all similar sets within each cell."""

    def join_cell(cell: pa.Table) -> list:
        tokens, sizes, groups = _unpack_cell_sets(cell)
        merged_groups = merge_similar_groups(tokens, sizes, groups, percent)
        return [groups[groups != merged_groups], merged_groups[groups != merged_groups]]

    return map_groups(
        _attach_shingles(assignments, sets),
        ["block", "cell"],
        join_cell,
        "src long, dst long",
    )


class _BlockedCorpus(NamedTuple):
    """Blocking output: row profiles, exact-duplicate links, candidate sets and block members."""

    profiles: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame


def _build_blocks(
    docs: DataFrame, percent: int, width: int, tile_shingles: int
) -> tuple[_BlockedCorpus, int]:
    """Return the blocked corpus and the maximum number of tiles in any block."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = select_texts(docs)
    size = F.size("shingles").cast("long")
    all_sets = build_shingle_sets(texts, width)
    digest = F.array(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles")).alias(
        "digest"
    )
    profiles = materialize(all_sets.select("doc_id", size.alias("n_shingles"), digest))
    linkable = profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("first_copy")
    )
    linkable = materialize(
        lookup_join(linkable, representatives, ["digest"]).drop("digest")
    )
    duplicate_links = linkable.filter("doc_id != first_copy").select(
        "first_copy", "doc_id"
    )

    candidate_ids = materialize(
        _find_candidate_ids(linkable, _count_exclusive_shingles(all_sets), percent)
    )
    sets = build_shingle_sets(texts.join(candidate_ids, "doc_id", "left_semi"), width)
    sets = materialize(
        sets.withColumns({"size": size, "member": F.monotonically_increasing_id()})
    )
    members = materialize(_assign_blocks(sets, percent))
    blocks = members.groupBy("block").agg(
        _tile_count(tile_shingles), F.count("*").alias("n")
    )
    members, max_tiles = materialize_with_metric(
        lookup_join(members, blocks.filter("n > 1").drop("n"), ["block"], "inner"),
        F.max("tiles"),
    )
    return _BlockedCorpus(profiles, duplicate_links, sets, members), max_tiles or 0


def _find_cross_tile_links(
    blocks: _BlockedCorpus, known_links: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Find links in multi-tile blocks between sets not already connected by `known_links`."""
    members = lookup_join(
        blocks.members.filter("tiles > 1"),
        assign_component_ids(known_links, "doc_id"),
        ["doc_id"],
    )
    members = members.withColumn("group", F.coalesce("component_id", "doc_id"))
    sizes = members.groupBy("block", "group").count()
    largest_groups = sizes.groupBy("block").agg(
        F.max(F.struct("count", "group"))["group"].alias("main")
    )
    in_largest_group = F.col("group") == F.col("main")
    assignments = _assign_tile_pairs(
        lookup_join(members, largest_groups, ["block"]), in_largest_group, tile_shingles
    )
    return _find_spanning_links(assignments, blocks.sets, percent)


def jaccard_components(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have at least `percent` Jaccard similarity.

    Text is split on ASCII whitespace and ASCII-lowercased; a text with fewer than `width` words is
    one shingle. Returns each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its
    connected component). The threshold is inclusive. Shingles are compared by 64-bit fingerprint.
    `tile_shingles` only limits per-task memory.

    Rows with null or blank text have no links. Rows with a null id have no links and a null
    component. Rows with the same id are matched on their own texts and share a component. Long
    texts are not truncated, and empty input returns an empty result.
    """

    def build_components() -> DataFrame:
        blocks, max_tiles = _build_blocks(docs, percent, width, tile_shingles)
        links = _find_spanning_links(
            _assign_overlapping_tiles(blocks.members), blocks.sets, percent
        )
        if max_tiles > 1:
            links = materialize(links)
            links = links.union(
                _find_cross_tile_links(blocks, links, percent, tile_shingles)
            )
        components = assign_component_ids(links.union(blocks.copies), "doc_id")
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        with_components = lookup_join(blocks.profiles, components, ["doc_id"])
        return with_components.select("doc_id", "n_shingles", component_id)

    return materialize_steps(docs, build_components)


def jaccard_links(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    tile_shingles: int = TILE_SHINGLES // 4,
) -> DataFrame:
    """Return the links behind `jaccard_components`: `doc_id`, a greater `other_id`, `similarity`.

    Identical sets are represented by their minimum id, and the duplicates link only to that id. All
    links between distinct sets are returned, so unlike `jaccard_components`, the output grows
    quadratically with component size.
    """

    def join_cell(cell: pa.Table) -> list:
        tokens, sizes, ids = _unpack_cell_sets(cell)
        matches = np.fromiter(
            find_similar_pairs(tokens, sizes, ids, percent), (np.int64, 3)
        )
        pairs, overlaps = matches[:, :2], matches[:, 2]
        return [
            *np.sort(ids[pairs]).T.copy(),
            overlaps / (sizes[pairs].sum(axis=1) - overlaps),
        ]

    def build_links() -> DataFrame:
        blocks, _ = _build_blocks(docs, percent, width, tile_shingles)
        members = blocks.members.withColumn("group", F.col("doc_id"))
        cells = _attach_shingles(
            _assign_tile_pairs(members, F.lit(False), tile_shingles), blocks.sets
        )
        schema = "doc_id long, other_id long, similarity double"
        links = map_groups(cells, ["block", "cell"], join_cell, schema)
        return links.union(blocks.copies.select("*", F.lit(1.0))).distinct()

    return materialize_steps(docs, build_links)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Deduplicate to one row per component of `jaccard_components`, preserving all columns.

    Keeps the row with the minimum id, breaking ties by minimum text. Rows with a null id belong to
    no component and are kept. Only rows that might be dropped go through a join.
    """
    components = jaccard_components(docs, percent, width).filter("doc_id IS NOT NULL")
    id_counts = components.groupBy(
        "doc_id", F.expr("doc_id = component_id").alias("leads")
    ).count()
    affected, (num_affected, num_repeated_representatives) = materialize_with_metric(
        id_counts.filter("NOT leads OR count > 1"),
        F.array(F.count("*"), F.count_if("leads")),
    )
    is_candidate = build_id_filter(affected, num_affected)
    same_id = docs["doc_id"] == affected["doc_id"]
    unaffected = docs.filter(~is_candidate).union(
        docs.filter(is_candidate).join(affected, same_id, "left_anti")
    )
    if not num_repeated_representatives:
        return unaffected
    first_row = F.min_by(F.struct("*"), F.struct(F.col("text").isNull(), "text")).alias(
        "row"
    )
    deduplicated = (
        docs.join(affected.filter("leads"), same_id, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unaffected.union(deduplicated.select("row.*"))
