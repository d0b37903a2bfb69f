"""Tests for token counting and packing against the tokenizer libraries run on full texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cartpulse.llm.packing import assemble_sequences, build_split_plans, pack_documents
from cartpulse.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
    packed_pieces,
    resolve_tokenizer_path,
)
from cartpulse.llm.token_counts import count_tokens, find_single_token_strings
from cartpulse.llm.vocabularies import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, sample_dir
from tests.support import assert_rows_equal, collect_rows


def load_reference_encoder(name):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        )
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_edge_case_rows():
    rng = random.Random(0)
    parts = [*" " * 6, *"\n\r\ta'.1é▁  <", "the", "'s", "<|endoftext|>", "<s>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)
    ]
    return list(
        enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words("long", 200_000)), *random_texts]
        )
    )


def load_sample_texts():
    table = pq.read_table(f"{sample_dir()}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def validate_sequence_lengths(pieces, capacity):
    """Check each sequence's contiguity, capacity and size class, and return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        if sequence[0].size_class:
            assert (
                {capacity // piece.length for piece in sequence}
                == {len(sequence)}
                == {sequence[0].size_class}
            )
    return [
        sequence[-1].offset + sequence[-1].length for sequence in sequences.values()
    ]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "word_bpe_49k.json"]
)
def test_token_counts_match_reference_on_edge_cases(spark, name):
    encode = load_reference_encoder(name)
    rows = [*make_edge_case_rows(), (None, "no id"), (4, "one"), (4, "other")]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert_rows_equal(
        collect_rows(
            count_tokens(documents(spark, rows), resolve_tokenizer_path(name))
        ),
        expected,
    )
    assert read_vocabulary(resolve_tokenizer_path(name)).cuts_at_spaces == (
        name != "word_bpe_49k.json"
    )


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    single_token_strings = set(
        find_single_token_strings(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    assert " the" in single_token_strings
    assert (
        set(read_vocabulary(resolve_tokenizer_path(PACKING_TOKENIZER)).strings())
        > single_token_strings
    )


def test_token_counts_match_reference_on_sample(spark):
    encode = load_reference_encoder(COUNTING_TOKENIZER)
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in load_sample_texts().items()
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert_rows_equal(
        collect_rows(document_token_counts(spark, sample_dir())), expected
    )


def test_documents_round_trip_through_packing_and_padding(spark):
    encode = load_reference_encoder(PACKING_TOKENIZER)
    rows = [*make_edge_case_rows(), (None, "no id")]
    packed = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 96, end_id=7
    )
    pieces = packed.collect()
    validate_sequence_lengths(pieces, 96)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 96, pad_id=9).collect()
    }

    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {doc_id: [*encode(text), 7] for doc_id, text in rows}
    for sequence in sequences.values():
        num_tokens = sum(sequence.piece_lengths)
        padding = np.frombuffer(sequence.ids, "<u4")[num_tokens:].tolist()
        assert padding == (
            [] if num_tokens.bit_count() == 1 else [9] * (96 - num_tokens)
        )


def test_packing_preserves_duplicate_rows(spark):
    docs = documents(spark, [(1, "the same")] * 3)
    pieces = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    assert collect_rows(pieces, "doc_id", "start", "length") == [(1, 0, 3)] * 3


def test_split_plans_use_few_pieces_and_split_only_to_reduce_padding():
    assert all(len(plan) == 1 for plan in build_split_plans(1024, 1)[1:])
    for length, plan in enumerate(build_split_plans(1024, 0.01)):
        assert sum(plan) == length and len(plan) <= 4
        assert (
            sum(1024 / (1024 // piece_length) for piece_length in plan) - length
            <= 10.24
        )


def test_sample_is_fully_packed_with_low_padding_overhead(spark):
    encode = load_reference_encoder(PACKING_TOKENIZER)
    pieces = packed_pieces(spark, sample_dir()).collect()
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text in load_sample_texts().items()
    }
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    lengths = validate_sequence_lengths(pieces, 1024)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.985 * 1024 * len(lengths)
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).isEmpty()
    assert assemble_sequences(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    ).isEmpty()
