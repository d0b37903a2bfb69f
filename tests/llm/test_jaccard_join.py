"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from cartpulse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from cartpulse.llm.queries import similar_document_groups
from cartpulse.llm.signature_tree import build_tree, merge_similar_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_defined,
    documents,
    reference_connected_components,
    generate_words,
    sample_dir,
)
from tests.support import assert_rows_equal, collect_rows


def find_similar_pairs(keyed_sets, percent):
    for (left_id, left), (right_id, right) in combinations(keyed_sets, 2):
        if left and 100 * len(left & right) >= percent * (
            len(left) + len(right) - len(left & right)
        ):
            yield left_id, right_id


def reference_jaccard_duplicates(rows, percent, width):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[i : i + width]) for i in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    component_ids = reference_connected_components(
        dict(sets_with_id), find_similar_pairs(sets_with_id, percent)
    )
    return [
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def assert_matches_reference(spark, rows, percent=80, width=5, **kwargs):
    result = jaccard_components(documents(spark, rows), percent, width, **kwargs)
    assert_rows_equal(
        collect_rows(result), reference_jaccard_duplicates(rows, percent, width)
    )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return words


@pytest.mark.parametrize("families, percent", [(2, 80), (60, 70)])
def test_signature_tree_finds_all_clusters_with_and_without_bit_collisions(
    families, percent
):
    rng = random.Random(families)
    base_sets = [rng.sample(range(5000), rng.randint(8, 40)) for _ in range(families)]
    token_sets = [
        {token for token in rng.choice(base_sets) if rng.random() > 0.25}
        | {rng.randrange(50)}
        for _ in range(300)
    ]
    tokens = np.array([token for token_set in token_sets for token in token_set])
    sizes = np.array(list(map(len, token_sets)))
    expected = reference_connected_components(
        range(300), find_similar_pairs(enumerate(token_sets), percent)
    )
    assert 1 < len(set(expected.values())) < 300
    assert merge_similar_groups(
        tokens, sizes, np.arange(300), percent
    ).tolist() == list(expected.values())
    assert build_tree(tokens, sizes)[0].hidden.any() == (families > 2)


def test_unrelated_subtrees_are_pruned_at_their_roots():
    tokens = np.concatenate([np.arange(20)] * 4 + [np.arange(18, 38)] * 4)
    _, subtrees, _ = build_tree(tokens, np.full(8, 20))
    assert subtrees.most_overlap(np.array([0, 0]), np.array([0, 1])).tolist() == [20, 2]


def test_finds_near_duplicates_around_threshold_across_small_tiles(spark):
    rng = random.Random(1)
    base_docs = [generate_words("hot", 40)] * 3 + [
        generate_words(n, rng.randint(10, 60)) for n in range(4)
    ]
    rows = [
        (n, " ".join(apply_random_edits(rng.choice(base_docs), rng.randint(2, 6), rng)))
        for n in range(400)
    ]
    assert_matches_reference(spark, rows, width=1, tile_shingles=256 * 20)


def test_jaccard_links_returns_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(2)
    base_words = generate_words("base", 40)
    word_sets = {
        n: set(apply_random_edits(base_words, rng.randint(1, 5), rng)) | {f"own{n}"}
        for n in range(60)
    }
    rows = [
        (n, " ".join(words))
        for n, words in [*word_sets.items(), (70, word_sets[5]), (71, word_sets[5])]
    ]
    expected = [
        (
            left_id,
            right_id,
            len(word_sets[left_id] & word_sets[right_id])
            / len(word_sets[left_id] | word_sets[right_id]),
        )
        for left_id, right_id in find_similar_pairs(word_sets.items(), 80)
    ]
    links = jaccard_links(documents(spark, rows), width=1, tile_shingles=256 * 10)
    assert len(expected) > 100
    assert_rows_equal(collect_rows(links), [*expected, (5, 70, 1.0), (5, 71, 1.0)])


def test_handles_edge_cases_exact_threshold_transitive_matches_and_long_texts(spark):
    threshold_words = generate_words("tie", 14)
    chain_words = generate_words("chain", 150)
    long_doc_words = generate_words("long", 100_000)
    rows = [
        (1, " ".join(threshold_words)),
        (2, " ".join(threshold_words[:12])),
        (3, " ".join(threshold_words[3:])),
    ]
    rows += [
        (10 + step, " ".join(chain_words[step * 9 : step * 9 + 100]))
        for step in range(5)
    ]
    rows += [
        (20, " ".join(long_doc_words)),
        (21, " ".join(long_doc_words[9000:])),
        (22, " ".join(long_doc_words[:50_000])),
    ]
    rows += [
        (30, "Short ONE"),
        (31, "short\tone"),
        (32, "É"),
        (33, "é"),
        (None, "short one"),
    ]
    rows += [
        (40, " ".join(generate_words(40, 900))),
        (40, " ".join(chain_words[:99])),
        (41, "b"),
        (41, "b"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS * 2, 100)
    assert_matches_reference(spark, rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words("kept", 80))
    rows = [(5, text), (3, f"{text} more"), (3, f"{text} more"), (7, None), (8, None)]
    docs = documents(spark, [*rows, (9, "b"), (9, "a"), (9, None), (None, text)])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(None, text), (3, f"{text} more"), (7, None), (8, None), (9, "a")]
    assert collect_rows(deduped, "doc_id", "text", "count") == [
        (*row, "own") for row in expected
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_sql_definition_on_sample_data(spark):
    result = similar_document_groups(spark, sample_dir())
    assert_defined(result, "similar_document_groups", sample_dir())
