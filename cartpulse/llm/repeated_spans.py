"""Remove repeated passages with relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference and is partitioned into blocks by content. A window's anchor
is its minimizer: the short word n-gram with the smallest hash. Consecutive windows that share an
anchor form a segment, and the anchor is the segment's partition key. Identical windows have the
same anchor, so parsing each segment against its own block finds the same repeats as parsing whole
documents against every block, at linear cost.

Hashes are only used for partitioning. Factors are matched on the actual words.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from cartpulse.llm.frames import (
    ROW_KEY,
    materialize_steps,
    select_keyed_texts,
    map_groups,
    map_slices,
    map_texts,
)
from cartpulse.llm.texts import Words, hash_ngrams, split_words
from cartpulse.operators.joins import lookup_join
from cartpulse.sources.scratch import materialize, materialize_with_metric

BLOCK_WORDS = 150_000

# Long words get extra weight when sizing blocks, since a line without spaces is a single word.
_WORD_BYTES = 16

# To limit skew, anchors with more segments than this are partitioned by window hash instead.
HOT_ANCHOR_THRESHOLD = 1000

_MAX_CACHE_BYTES = 2**25

_SPANS_SCHEMA = "row_id long, row_hash int, start int, length int"


def _span_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, lengths
) -> list:
    """Build the `_SPANS_SCHEMA` columns for word ranges in a batch."""
    row_indices = words.text_of(starts)
    return [
        *batch.select(ROW_KEY).take(row_indices).columns,
        starts - words.offsets[row_indices],
        lengths,
    ]


def _flatten_spans(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, ...]:
    """Flatten per-text span lists into one array per field, with starts relative to the batch."""
    starts, *other_fields = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten()
    )
    row_indices = sizes_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    return starts + words.offsets[row_indices], *other_fields


def _split_segments(batch: pa.RecordBatch, window: int) -> list:
    words = split_words(batch["text"])
    anchor_width = window // 3 + 1
    ngram_hashes = hash_ngrams(words.hashes(), anchor_width)
    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchors = (
        sliding_reduce(sort_keys, window - anchor_width + 1, np.minimum)[window_starts]
        & 0xFFFFFFFF
    )
    run_starts, run_lengths = find_runs(anchors)
    starts = window_starts[run_starts]
    lengths = run_lengths + window - 1
    mean_bytes = (words.ends[starts + lengths - 1] - words.starts[starts]) // lengths
    spans = _span_columns(batch, words, starts, lengths)
    return [
        *spans,
        ngram_hashes[anchors[run_starts]].view(np.int64),
        mean_bytes // _WORD_BYTES + 1,
    ]


def _attach_segment_words(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[list]:
    """Attach each segment's text, first splitting hot-anchor segments into single windows.

    A task emits the same text at most twice between cache resets. Further copies are known
    duplicates and are emitted directly as factors.
    """
    emit_counts, cache_bytes = Counter(), 0
    for batch in batches:
        words = split_words(batch["text"])
        starts, lengths, anchors, is_hot = _flatten_spans(batch["segments"], words)
        if is_hot.any():
            hot_starts = concat_ranges(starts[is_hot], lengths[is_hot] - window + 1)
            window_hashes = hash_ngrams(words.hashes(), window)[hot_starts].view(
                np.int64
            )
            starts = np.concatenate([starts[~is_hot], hot_starts])
            lengths = np.concatenate(
                [lengths[~is_hot], np.full(len(hot_starts), window)]
            )
            anchors = np.concatenate([anchors[~is_hot], window_hashes])

        segment_texts = []
        has_text = np.zeros(len(starts), bool)
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[starts + lengths - 1].tolist()
        )
        for index, (begin, end) in enumerate(byte_ranges):
            if emit_counts[segment_text := words.data[begin:end]] < 2:
                emit_counts[segment_text] += 1
                segment_texts.append(segment_text)
                has_text[index] = True
        spans = _span_columns(batch, words, starts[has_text], lengths[has_text])
        yield [*spans, anchors[has_text], segment_texts]

        duplicate_starts = np.sort(
            concat_ranges(starts[~has_text], lengths[~has_text] - window + 1)
        )
        run_starts, run_lengths = find_runs(
            duplicate_starts - np.arange(len(duplicate_starts))
        )
        spans = _span_columns(
            batch, words, duplicate_starts[run_starts], run_lengths + window - 1
        )
        yield [*spans, pa.nulls(len(run_starts)), pa.nulls(len(run_starts))]
        cache_bytes += sum(map(sys.getsizeof, segment_texts))
        if cache_bytes > _MAX_CACHE_BYTES:
            emit_counts, cache_bytes = Counter(), 0


def _match_lengths(words: Words, window: int) -> np.ndarray:
    """For each window start, return the length in words of the longest other match in the block.

    Uses a suffix array, where a suffix's longest match is always one of its two neighbours.
    """
    encoded = words.strings().dictionary_encode()
    counts = words.counts
    width = counts.max() + 1
    offsets = sizes_to_offsets(counts + 1)
    # End each segment with a unique sentinel so that matches cannot cross segment boundaries.
    symbols = -1 - np.arange(offsets[-1] + width, dtype=np.int32)
    symbols[concat_ranges(offsets[:-1], counts)] = encoded.indices.to_numpy()
    suffixes = sliding_window_view(symbols, width)[
        concat_ranges(offsets[:-1], counts - window + 1)
    ]
    order = np.argsort(suffixes.view(f"S{4 * width}").ravel())
    suffixes = suffixes[order]
    common_prefix_lengths = np.pad((suffixes[1:] != suffixes[:-1]).argmax(axis=1), 1)
    lengths = np.empty(len(order), np.int64)
    lengths[order] = np.maximum(common_prefix_lengths[:-1], common_prefix_lengths[1:])
    return lengths


def find_long_factors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment, start and length of each factor of at least `window` words in a block.

    Segments are parsed greedily, taking the longest match at each step. A repeat may straddle the
    end of a factor, so parsing resumes at the first window that crosses the boundary, not after it.
    """
    lengths = _match_lengths(words, window)
    offsets = sizes_to_offsets(words.counts - window + 1)
    match_starts = np.append(np.flatnonzero(lengths >= window), len(lengths))
    positions = offsets[:-1]
    limits = offsets[1:]
    factor_starts = []
    while len(positions):
        positions = match_starts[np.searchsorted(match_starts, positions)]
        positions, limits = positions[positions < limits], limits[positions < limits]
        factor_starts.append(positions)
        positions = positions + lengths[positions] - window + 1
    factor_starts = np.concatenate(factor_starts)
    segment_ids = np.searchsorted(offsets, factor_starts, "right") - 1
    return segment_ids, factor_starts - offsets[segment_ids], lengths[factor_starts]


def _parse_block(block: pa.Table, window: int) -> list:
    column_names = [*ROW_KEY, "start", "length"]
    factors = [block.filter(block["quote"].is_null()).select(column_names)]
    unparsed = block.filter(block["quote"].is_valid())
    if len(unparsed):
        words = split_words(unparsed["quote"].combine_chunks())
        segment_ids, starts, lengths = find_long_factors(words, window)
        *key_columns, segment_starts, _ = (
            unparsed.select(column_names).take(segment_ids).columns
        )
        columns = [*key_columns, segment_starts.to_numpy() + starts, lengths]
        factors.append(pa.table(columns, schema=factors[0].schema))
    return pa.concat_tables(factors).columns


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = split_words(batch["text"])
    starts, lengths = _flatten_spans(batch["factors"], words)
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(words.starts) + 1)
        for bounds in (starts, starts + lengths)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = np.diff(sizes_to_offsets(is_removed)[words.offsets])
    kept_words = to_list_array(
        words.strings().filter(~is_removed), words.counts - n_removed
    )

    run_starts, run_lengths = find_runs(
        np.where(is_removed, sizes_to_segment_ids(words.counts), -1)
    )
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    row_indices = words.text_of(run_starts)
    spans = pa.StructArray.from_arrays(
        [run_starts - words.offsets[row_indices], run_lengths], ["start", "length"]
    )
    spans_per_row = to_list_array(spans, np.bincount(row_indices, minlength=len(batch)))
    return [
        batch["doc_id"],
        words.counts,
        n_removed,
        spans_per_row,
        pc.binary_join(kept_words, " "),
    ]


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    block_words: int = BLOCK_WORDS,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Returns each row's `doc_id`,
    `n_words`, `n_removed`, the removed `spans` (start and length in words) and `kept_text` (the
    remaining words joined by single spaces). `block_words` and `crowded_anchor` only bound memory
    use per task.

    All occurrences are removed, including those within one text or in duplicate rows, so no
    tie-breaking is needed. Rows with null or duplicate ids are processed normally. Null or empty
    texts have no words, texts shorter than the window are kept, and long texts are parsed in full.
    Empty input produces empty output.
    """
    texts = select_keyed_texts(docs)

    def find_factors() -> DataFrame:
        schema = f"{_SPANS_SCHEMA}, anchor long, word_weight long"
        segments = materialize(
            map_texts(texts, partial(_split_segments, window=window), schema)
        )
        repeated_anchors = segments.groupBy("anchor").count().filter(F.col("count") > 1)
        segment = F.struct("start", "length", "anchor", F.col("count") > crowded_anchor)
        max_words = F.col("word_weight") * F.when(
            F.col("count") > crowded_anchor, (F.col("length") - window + 1) * window
        ).otherwise(F.col("length"))
        candidates, total_words = materialize_with_metric(
            lookup_join(segments, repeated_anchors, ["anchor"], "inner")
            .groupBy(*ROW_KEY)
            .agg(
                F.collect_set(segment).alias("segments"),
                F.sum(max_words).alias("words"),
            ),
            F.sum("words"),
        )
        segment_texts = map_slices(
            texts.join(candidates, ROW_KEY),
            partial(_attach_segment_words, window=window),
            f"{_SPANS_SCHEMA}, anchor long, quote binary",
        )
        partition_key = F.coalesce("anchor", F.xxhash64(*ROW_KEY, "start"))
        blocks = segment_texts.withColumn(
            "block", F.pmod(partition_key, (total_words or 0) // block_words + 1)
        )
        factors = map_groups(
            blocks.drop("anchor"),
            ["block"],
            partial(_parse_block, window=window),
            _SPANS_SCHEMA,
        )
        factor_set = F.collect_set(F.struct("start", "length")).alias("factors")
        return factors.groupBy(*ROW_KEY).agg(factor_set)

    return map_texts(
        texts.join(materialize_steps(docs, find_factors), ROW_KEY, "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start long, length long>>, kept_text string",
    )
