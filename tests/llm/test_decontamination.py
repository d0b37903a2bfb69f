"""Tests for benchmark decontamination against a brute-force shingle containment reference."""

import random
import re

import pytest

from cartpulse.llm.decontamination import drop_contaminated, find_contamination
from cartpulse.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_defined,
    documents,
    generate_words,
    sample_dir,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )


def reference_contamination(rows, items, percent):
    def iter_shingle_sets(records):
        for key, text in set(records):
            words = re.findall(r"[^\W_]+", (text or "").lower())
            yield key, {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingled_items = list(iter_shingle_sets(items))
    for doc_id, doc_shingles in iter_shingle_sets(rows):
        for item_id, item_shingles in shingled_items:
            if item_shingles and 100 * len(
                item_shingles & doc_shingles
            ) >= percent * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize("percent", [50, 80])
def test_detects_complete_truncated_and_split_items_of_varying_length(spark, percent):
    rng = random.Random(percent)
    items = [
        generate_words(n, size)
        for n, size in enumerate([5, 6, 8, 9, 14, 20, 21, 36, 37, 70, 600] * 3)
    ]
    rows = []
    for n in range(400):
        item = rng.choice(items)
        split_index = rng.choice([0, rng.randrange(len(item))])
        end = len(item) - rng.randrange(5)
        filler = [generate_words((n, part), rng.randrange(400)) for part in range(3)]
        rows.append(
            (
                n,
                " ".join(
                    filler[0]
                    + item[:split_index]
                    + filler[1]
                    + item[split_index:end]
                    + filler[2]
                ),
            )
        )
    items = list(enumerate(map(" ".join, items)))
    expected = list(reference_contamination(rows, items, percent))
    assert 150 < len(expected) < 350
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), percent
    )
    assert_rows_equal(collect_rows(result), expected)


def test_handles_document_containing_most_of_a_large_benchmark(spark):
    items = [
        (n, " ".join(generate_words("opening", 12) + generate_words(n, 20)))
        for n in range(1500)
    ]
    rows = [(1, " ".join(text for n, text in items if n % 5)), (2, items[0][1])]
    expected = list(reference_contamination(rows, items, 80))
    assert len(expected) == 1201
    assert_rows_equal(
        collect_rows(
            find_contamination(documents(spark, rows), benchmark(spark, items))
        ),
        expected,
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = "Quelle est la capitale de l'État du Texas, et pourquoi donc ce choix?"
    clean_text = "a b c d e f"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, "a b c"),
        *enumerate(EDGE_CASE_TEXTS[:5], 3),
    ]
    long_text = " ".join(generate_words("long", 300_000))
    contaminated_rows = [
        (1, f"«{item.upper()}»"),
        (2, f"{long_text} {item}"),
        (None, item),
        (3, item),
        (3, item),
    ]
    contaminated_rows.append((4, item.removesuffix(" ce choix?")))
    clean_rows = [
        (None, clean_text),
        (3, clean_text),
        (5, item.removesuffix(" donc ce choix?")),
    ]
    clean_rows += enumerate(EDGE_CASE_TEXTS, 10)
    docs = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, items)
    assert_rows_equal(
        collect_rows(find_contamination(docs, benchmark_df)),
        reference_contamination(contaminated_rows, items, 80),
    )
    assert_rows_equal(
        collect_rows(drop_contaminated(docs, benchmark_df)),
        collect_rows(documents(spark, clean_rows)),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "one two three four five")]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    result = drop_contaminated(documents(spark, rows), benchmark(spark, []))
    assert collect_rows(result, "doc_id", "text") == rows


def test_matches_sql_definition_on_sample_data(spark):
    assert_defined(
        benchmark_leaks(spark, sample_dir()), "benchmark_leaks", sample_dir()
    )
