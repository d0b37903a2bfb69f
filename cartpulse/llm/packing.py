"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k + 1) of the capacity and no longer than 1/k belongs to size class k, and a
sequence of that class holds exactly k pieces. Placement is independent of other classes and
workers, so each task packs its own partition without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.arrays import to_list_array
from cartpulse.llm.frames import map_slices, select_texts
from cartpulse.llm.vocabularies import ID_BYTES, CachingEncoder, read_vocabulary

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, size_class int"
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def build_split_plans(capacity: int, tolerance: float) -> list[tuple[int, ...]]:
    """Return a split plan, a tuple of piece lengths, for each length below the capacity.

    A piece of class k occupies 1/k of a sequence regardless of its length, which can waste half of
    that slot. A plan splits off slot-filling pieces, using the fewest that keep padding within
    `tolerance` of the capacity. Ties are broken by maximizing the length of the shortest piece.
    """
    slot_sizes = sorted(
        {capacity // size_class for size_class in range(1, capacity + 1)}
    )

    def plan_cost(plan: tuple[int, ...]) -> tuple:
        padding = sum(capacity / (capacity // length) - length for length in plan)
        return max(padding - tolerance * capacity, 0), len(plan), -min(plan)

    plans = [()]
    for length in range(1, capacity):
        candidates = [
            (size, *plans[length - size]) for size in slot_sizes if size < length
        ]
        plans.append(min([(length,), *candidates], key=plan_cost))
    return plans


def _pack_first_fit(pieces: Iterable[_Piece], capacity: int) -> list[list[_Piece]]:
    """Pack a task's few remaining pieces using first-fit decreasing."""
    sorted_pieces = sorted(pieces, key=lambda piece: -piece.length)
    free_space = np.full(len(sorted_pieces), capacity)
    sequences = defaultdict(list)
    for piece in sorted_pieces:
        bin_index = np.argmax(free_space >= piece.length)
        free_space[bin_index] -= piece.length
        sequences[bin_index].append(piece)
    return list(sequences.values())


def _encode_documents(encoder: CachingEncoder, texts: pa.Array) -> list[bytes]:
    pre_tokens, offsets = encoder.vocabulary.pre_tokens(texts)
    dict_encoded = pre_tokens.dictionary_encode()
    token_ids = encoder.ids(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(to_list_array(token_ids, np.diff(offsets)), b"").to_pylist()


def _place_pieces(
    pieces: list[_Piece], sequence_id: int, size_class: int | None
) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield *piece, sequence_id, offset, size_class
        offset += piece.length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Tokenize each text, append `end_id` and pack it into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` within the document's `doc_tokens` tokens, its
    `length`, its `ids` as little-endian unsigned 32-bit integers, and its `offset` in the sequence
    `sequence_id`. `size_class` is the number of pieces per sequence in that class. It is null for
    sequences repacked from partially filled ones at the end of a task. Padding per document stays
    within `tolerance` of the capacity; with a tolerance of 1, only documents longer than the
    capacity are split.

    All rows are packed, including those with null or duplicate ids. A null or empty text encodes to
    just `end_id`, a long text fills whole sequences first, and empty input returns an empty result.
    Partitions are sorted by id and text so that task retries are deterministic.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    plans = build_split_plans(capacity, tolerance)
    end_token = end_id.to_bytes(ID_BYTES, "little")

    def split_document(doc_id: int | None, token_ids: bytes) -> Iterator[_Piece]:
        start, num_tokens = 0, len(token_ids) // ID_BYTES
        for length in (capacity,) * (num_tokens // capacity) + plans[
            num_tokens % capacity
        ]:
            piece_tokens = token_ids[start * ID_BYTES : (start + length) * ID_BYTES]
            yield _Piece(doc_id, start, length, piece_tokens, num_tokens)
            start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        encoder = CachingEncoder(vocabulary)
        open_bins = defaultdict(list)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            rows = []
            encoded = _encode_documents(encoder, batch["text"])
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
                for piece in split_document(doc_id, token_ids + end_token):
                    size_class = capacity // piece.length
                    open_bins[size_class].append(piece)
                    if len(open_bins[size_class]) == size_class:
                        rows += _place_pieces(
                            open_bins.pop(size_class), next(sequence_ids), size_class
                        )
            if rows:
                yield zip(*rows)
        for pieces in _pack_first_fit(
            (item for open_bin in open_bins.values() for item in open_bin), capacity
        ):
            yield zip(*_place_pieces(pieces, next(sequence_ids), None))

    return map_slices(
        select_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and the `piece_lengths` for attention masks.

    Sequences are padded to the capacity, unless their length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    pad_token = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded_ids = F.rpad(token_ids, (padded_length * ID_BYTES).cast("int"), pad_token)
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
