"""Detect short benchmark items in long documents using MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between an item and a much larger document. As
in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size. For each partition,
document signatures are computed over windows of that size. This gives a lower bound on a contained
item's similarity to those windows, which determines the partition's signature length.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.functions import evaluate_once
from cartpulse.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from cartpulse.llm.frames import (
    MAX_FILTER_BITS,
    ROW_KEY,
    are_bits_set,
    build_bitmap,
    materialize_steps,
    select_keyed_texts,
    map_texts,
    row_key_columns,
)
from cartpulse.llm.texts import split_normalized_words, shingles, to_sorted_sets
from cartpulse.operators.joins import lookup_join
from cartpulse.sources.scratch import materialize

# A Bloom filter of at most 32 MB drops nearly all non-matching signature values before the shuffle.
# A benchmark too large for it raises the false positive rate but does not change the result.
_FILTER_BITS_PER_KEY = 128
_FILTER_PROBES = 4

_ITEMS_PER_BATCH = 256


class SizePartition(NamedTuple):
    """A partition of `items` benchmark items with shingle counts in `(window / 2, window]`."""

    window: int
    hashes: int
    items: int


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_normalized_words(texts)
    return shingles(words.hashes(), words.counts, width)


def _minhash_signatures(
    hashes: np.ndarray, sizes: np.ndarray, partitions: Sequence[SizePartition]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every window's text index and minimum hash, for each partition and hash function.

    Window sizes are powers of two, so each partition's minima are reduced from the previous ones.
    """
    layouts, previous_window = [], 1
    for partition in partitions:
        ratio = partition.window // previous_window
        previous_window = partition.window
        offsets = sizes_to_offsets(sizes)
        sizes = -(-sizes // ratio)
        text_indices = sizes_to_segment_ids(sizes)
        layouts.append(
            (text_indices, offsets[text_indices] + ratio * concat_ranges(0, sizes))
        )
    seeds = np.arange(
        1, 1 + max(partition.hashes for partition in partitions), dtype=np.uint64
    )
    for hash_index, multiplier in enumerate(mix64(seeds) | 1):
        min_hashes = hashes * multiplier
        for partition, (text_indices, starts) in zip(partitions, layouts):
            min_hashes = np.minimum.reduceat(min_hashes, starts)
            if hash_index < partition.hashes:
                yield text_indices, min_hashes + partition.window


def _bloom_bit_index(keys: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    return ((mix64(keys + probe) if probe else keys) & (num_bits - 1)).view(np.int64)


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    texts_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items_df = map_texts(
        texts_df,
        lambda batch: [
            *batch.columns,
            to_sorted_sets(*_hash_shingles(batch["text"], width)),
        ],
        "item_id long, text string, wanted array<long>",
    )
    non_empty_df = items_df.withColumn("size", F.size("wanted")).filter("size > 0")
    window_size = F.expr("if(size = 1, 1, shiftleft(1L, length(bin(size - 1))))")
    surrogate_key = F.monotonically_increasing_id()
    return materialize(
        non_empty_df.withColumns({"window": window_size, "item": surrogate_key})
    )


def _plan_size_partitions(
    items_df: DataFrame, percent: int, miss_rate: float
) -> list[SizePartition]:
    """Choose each partition's hash count to meet `miss_rate`, regardless of shingle positions.

    A hash matches when a shared shingle has the minimum hash in both the item and its window.
    """
    match_prob = F.ceil(F.col("size") * percent / 100) / (
        F.col("size") + F.col("window") - 1
    )
    partition_stats = (
        items_df.groupBy("window").agg(F.min(match_prob), F.count("*")).collect()
    )
    return sorted(
        SizePartition(
            window,
            1 if match_prob == 1 else math.ceil(math.log(miss_rate, 1 - match_prob)),
            count,
        )
        for window, match_prob, count in partition_stats
    )


def _build_item_keys(
    items_df: DataFrame, partitions: Sequence[SizePartition], num_bits: int
) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> list:
        surrogate_keys, keys = [], []
        for partition in partitions:
            items = batch.filter(batch["window"].to_numpy() == partition.window)
            hashes = items["wanted"].flatten().to_numpy().view(np.uint64)
            for _, min_hashes in _minhash_signatures(
                hashes, items["size"].to_numpy(), [partition]
            ):
                surrogate_keys.append(items["item"].to_numpy())
                keys.append(min_hashes)
        keys = np.concatenate(keys)
        probes = [
            _bloom_bit_index(keys, probe, num_bits) for probe in range(_FILTER_PROBES)
        ]
        bit_indices = to_list_array(
            np.column_stack(probes).ravel(), np.full(len(keys), _FILTER_PROBES)
        )
        return [np.concatenate(surrogate_keys), keys.view(np.int64), bit_indices]

    return materialize(
        map_texts(items_df, compute_signatures, "item long, key long, bits array<long>")
    )


def _prefilter_documents(
    texts_df: DataFrame,
    width: int,
    partitions: Sequence[SizePartition],
    bitmap: np.ndarray,
) -> DataFrame:
    """Return documents that pass the Bloom filter, with the passing `keys` and all `shingles`."""

    def prefilter_batch(batch: pa.RecordBatch) -> list:
        hashes, sizes = _hash_shingles(batch["text"], width)
        hits = []
        for text_indices, keys in _minhash_signatures(hashes, sizes, partitions):
            for probe in range(_FILTER_PROBES):
                bit_indices = _bloom_bit_index(keys, probe, 64 * len(bitmap))
                hit_indices = np.flatnonzero(are_bits_set(bitmap, bit_indices))
                text_indices = text_indices[hit_indices]
                keys = keys[hit_indices]
                if not len(keys):
                    break
            hits.append((text_indices, keys))
        text_indices, keys = map(np.concatenate, zip(*hits))
        rows, key_counts = np.unique(text_indices, return_counts=True)
        return [
            *batch.select(["doc_id", *ROW_KEY]).take(rows).columns,
            to_sorted_sets(keys[np.argsort(text_indices)], key_counts),
            to_sorted_sets(
                hashes[concat_ranges(sizes_to_offsets(sizes)[rows], sizes[rows])],
                sizes[rows],
            ),
        ]

    schema = (
        "doc_id long, row_id long, row_hash int, keys array<long>, shingles array<long>"
    )
    return materialize(map_texts(texts_df, prefilter_batch, schema).distinct())


def _count_overlaps(
    candidates_df: DataFrame, items_df: DataFrame, prefiltered_df: DataFrame
) -> DataFrame:
    """Count how many of the item's `size` shingles are `found` in the document, per candidate pair.

    A document may contain an entire benchmark, so it is joined once per batch of consecutive items
    instead of once per item, and its shingles are pruned to those that occur in the batch.
    """
    batch_id = F.expr(f"item div {_ITEMS_PER_BATCH}")
    batch_items = F.collect_list(F.struct("item_id", "size", "wanted")).alias("items")
    batches_df = (
        lookup_join(candidates_df, items_df, ["item"], "inner")
        .groupBy(*ROW_KEY, batch_id)
        .agg(batch_items)
    )
    overlap = evaluate_once(F.array_intersect("shingles", F.flatten("items.wanted")))
    pruned_df = lookup_join(batches_df, prefiltered_df, ROW_KEY, "inner").withColumn(
        "present", overlap
    )
    pairs_df = pruned_df.select("doc_id", *ROW_KEY, "present", F.inline("items"))
    return pairs_df.withColumn(
        "found", F.size(F.array_intersect("present", "wanted")).cast("long")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, percent: int, width: int, miss_rate: float
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    items_df = _prepare_benchmark_items(benchmark, width)
    partitions = _plan_size_partitions(items_df, percent, miss_rate) or [
        SizePartition(1, 1, 0)
    ]
    key_count = sum(partition.hashes * partition.items for partition in partitions)
    num_bits = min(_FILTER_BITS_PER_KEY << key_count.bit_length(), MAX_FILTER_BITS)
    item_keys_df = _build_item_keys(items_df, partitions, num_bits)
    bitmap = build_bitmap(item_keys_df, F.explode("bits"), num_bits)
    prefiltered_df = _prefilter_documents(
        select_keyed_texts(docs), width, partitions, bitmap
    )

    doc_keys_df = prefiltered_df.select(*ROW_KEY, F.explode("keys").alias("key"))
    candidates_df = (
        doc_keys_df.join(item_keys_df, "key").select(*ROW_KEY, "item").distinct()
    )
    overlaps_df = _count_overlaps(candidates_df, items_df, prefiltered_df)
    matches_df = overlaps_df.filter(
        100 * F.col("found") >= percent * F.col("size").cast("long")
    )
    return matches_df.withColumn("containment", F.col("found") / F.col("size"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find `(doc_id, item_id)` pairs whose document has at least `percent`% of the item's shingles.

    Shingles are `width` words long, ignoring case and punctuation. Each reported `containment` is
    exact, and the false negative probability for a qualifying pair is at most `miss_rate`.

    Items and texts that are null or shorter than `width` words never match. Long texts are searched
    in full. Null IDs are preserved, duplicate rows are reported once, and the result is empty if
    either input is empty.
    """
    get_matches = partial(_find_matches, docs, benchmark, percent, width, miss_rate)
    return materialize_steps(
        docs, lambda: get_matches().select("doc_id", "item_id", "containment")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop rows whose own text is flagged by `find_contamination`, preserving all columns."""
    get_matches = partial(_find_matches, docs, benchmark, percent, width, miss_rate)
    contaminated_df = materialize_steps(
        docs, lambda: get_matches().select(*ROW_KEY).distinct()
    )
    join_keys = row_key_columns(docs)
    return docs.join(
        contaminated_df,
        [join_keys[name] == contaminated_df[name] for name in ROW_KEY],
        "left_anti",
    )
