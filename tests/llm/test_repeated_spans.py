"""Tests for repeated span removal against a brute-force n-gram count."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from cartpulse.llm.frames import map_groups
from cartpulse.llm.queries import repeated_passage_report
from cartpulse.llm.repeated_spans import find_long_factors, remove_repeated_spans
from cartpulse.llm.texts import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_defined,
    documents,
    generate_words,
    sample_dir,
)
from tests.support import assert_rows_equal, collect_rows


def reference_repeated_spans(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0d]+", text or "")) for doc_id, text in rows
    ]

    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(ngram for _, words in tokenized for ngram in get_ngrams(words))
    for doc_id, words in tokenized:
        repeat_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text


def assert_matches_reference(spark, rows, window=35, **kwargs):
    result = remove_repeated_spans(documents(spark, rows), window, **kwargs)
    assert_rows_equal(
        collect_rows(result.drop("spans")), reference_repeated_spans(rows, window)
    )


@pytest.mark.parametrize(
    "window, letters, crowded", [(3, "abcdefghijklmnop", 1000), (12, "ab", 9)]
)
def test_removes_dense_random_repeats_across_blocks(spark, window, letters, crowded):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices(letters, k=rng.randrange(60)))) for n in range(70)]
    assert_matches_reference(
        spark, rows, window, block_words=400, crowded_anchor=crowded
    )


def test_handles_edge_cases_long_texts_and_frequent_passages(spark):
    passage = generate_words("passage", 60)
    line = generate_words("line", 20)
    long_doc = generate_words("long", 200_000)
    rows = [
        (n, " ".join(generate_words(n, 30) + line + generate_words(-n, 30) + passage))
        for n in range(1, 150)
    ]
    rows += [
        (1000, " ".join(long_doc)),
        (1001, "\n".join(long_doc[-35:])),
        (1002, " ".join(long_doc[:34])),
    ]
    rows += [
        (1003, "again " * 35),
        (1004, "more " * 36),
        (1005, " ".join(generate_words("own", 40) * 2)),
    ]
    rows += [(1006, " ".join(generate_words("twice", 40)))] * 2 + [
        (1006, " ".join(generate_words("third", 40)))
    ]
    rows += [(None, " ".join(passage)), (None, " ".join(generate_words("unnamed", 60)))]
    assert_matches_reference(
        spark, rows + list(enumerate(EDGE_CASE_TEXTS, 2000)), crowded_anchor=50
    )


def test_finds_repeat_across_factor_boundary():
    segments = split_words(pa.array(["a b c d e", "a b c d", "c d e"]))
    factors = sorted(
        zip(*(column.tolist() for column in find_long_factors(segments, 3)))
    )
    assert factors == [(0, 0, 4), (0, 2, 3), (1, 0, 4), (2, 0, 3)]


def test_spans_are_maximal_and_respect_document_boundaries(spark):
    docs = documents(
        spark, [(1, "a b c d x e f g"), (2, "a b c"), (3, "b c d e f g"), (4, "y")], 1
    )
    assert collect_rows(
        remove_repeated_spans(docs, 3), "doc_id", "spans.start", "spans.length"
    ) == [
        (1, (0, 5), (4, 3)),
        (2, (0,), (3,)),
        (3, (0,), (6,)),
        (4, (), ()),
    ]


def test_empty_input(spark):
    assert_matches_reference(spark, [])


def test_sample_report_matches_sql_definition(spark):
    result = repeated_passage_report(spark, sample_dir())
    assert_defined(result, "repeated_passage_report", sample_dir())


def test_block_size_is_bounded_for_very_long_words(spark, monkeypatch):
    def map_groups_spy(excerpts, keys, *args):
        sizes = (
            excerpts.selectExpr(*keys, "length(quote) AS size")
            .groupBy(*keys)
            .sum("size")
        )
        block_bytes.extend(size or 0 for _, size in sizes.collect())
        return map_groups(excerpts, keys, *args)

    # In a writing system without spaces, a whole line counts as one word. These lines are synthetic.
    texts = [
        "\n".join(f"{n}.{line}{'字' * 300}" for line in range(40)) for n in range(30)
    ]
    docs = documents(spark, list(enumerate(texts * 2)))
    block_bytes = []
    monkeypatch.setattr("cartpulse.llm.repeated_spans.map_groups", map_groups_spy)
    cleaned = remove_repeated_spans(docs, block_words=10_000)
    assert [row.n_removed for row in cleaned.collect()] == [40] * 60
    assert max(block_bytes) < 1_000_000 < sum(block_bytes)
