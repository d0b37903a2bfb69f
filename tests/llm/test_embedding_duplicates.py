"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from cartpulse.llm.cover_tree import DualTraversal, build_tree, normalize_vectors
from cartpulse.llm.embedding_duplicates import find_embedding_duplicates
from cartpulse.llm.queries import similar_embedding_groups
from tests.llm.support import (
    assert_defined,
    reference_connected_components,
    sample_dir,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

NAN, INF = float("nan"), float("inf")


def generate_clustered_vectors(count, dimensions, seed=0):
    """Generate clustered vectors with varying noise scales, about a third of them in one cluster."""
    rng = np.random.default_rng(seed)
    centres = normalize_vectors(rng.normal(size=(20, dimensions)))
    noise_scale = rng.choice([1e-4, 0.03, 0.15, 0.2, 2], (count, 1)) / np.sqrt(
        dimensions
    )
    cluster_ids = np.maximum(rng.integers(-10, 20, count), 0)
    return centres[cluster_ids] + noise_scale * rng.normal(size=(count, dimensions))


def cosine_similarity_matrix(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def collect_duplicates(spark, rows, element_type="double", **kwargs):
    vectors = create_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    return collect_rows(
        find_embedding_duplicates(
            with_conflicting_columns(vectors.repartition(3)), **kwargs
        )
    )


def test_cover_tree_satisfies_nesting_and_covering_invariants():
    vectors = generate_clustered_vectors(500, 8)
    order, levels = build_tree(vectors)
    unit_vectors = normalize_vectors(vectors)[order]
    assert sorted(order) == list(range(500)) and np.flatnonzero(
        levels == 0
    ).tolist() == [0]
    for level in range(levels.max()):
        centres = np.maximum.accumulate(np.where(levels <= level, np.arange(500), 0))
        assert (
            np.linalg.norm(unit_vectors - unit_vectors[centres], axis=1).max()
            <= 2 / 2**level + 1e-9
        )


@pytest.mark.parametrize(
    "dimensions, min_cosine", [(3, 0.98), (64, 0.98), (5, 0.3), (4, 0.99999)]
)
def test_traversal_finds_all_similar_pairs_and_prunes_comparisons(
    dimensions, min_cosine
):
    vectors = generate_clustered_vectors(1500, dimensions)
    weights = np.arange(1500) % 3 + 1
    order, levels = build_tree(vectors)
    traversal = DualTraversal(vectors[order], levels, weights, min_cosine)
    adjacency = cosine_similarity_matrix(vectors[order]) >= min_cosine
    assert (traversal.links == adjacency @ weights).all()
    assert traversal.labels.tolist() == list(
        reference_connected_components(range(1500), np.argwhere(adjacency)).values()
    )
    assert traversal.measured < adjacency.size / 2


def test_handles_skewed_label_with_multilevel_partitioning(spark):
    vectors = generate_clustered_vectors(700, 6)
    vectors[600:] = vectors[0]
    labels = np.maximum(np.arange(700) % 7 - 4, 0)
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & np.equal.outer(
        labels, labels
    )
    component_ids = reference_connected_components(range(700), np.argwhere(adjacency))
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(700)
    ]
    rows = zip(range(700), vectors.tolist(), labels.tolist())
    assert_rows_equal(
        collect_duplicates(spark, rows, tile_size=40, fan_out=4), expected
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 100)]
    rows += [(120, [1.0, 0.0], None), (121, [1.0, 0.0], None), (122, [1.0, 0.0], 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    for vec_id, vector, expected_values in [
        (1, [1.0, 0.0], (3, 1, True)),
        (2, [1e300, 0.0], (3, 1, False)),
        (3, [1e-300, -0.0], (3, 1, False)),
        (3, [1e-300, 0.0], (3, 1, False)),
        (None, [1.0, 0.0], (0, None, True)),
        (5, [1.0, 0.0, 0.0, 0.0], (1, 5, True)),
        (6, [49.0, 9.0, 3.0, 3.0], (1, 5, False)),
        (7, [49.0, -9.0, -3.0, -3.000001], (0, 7, True)),
    ]:
        rows.append((vec_id, vector, 1))
        expected.append((vec_id, *expected_values))
    assert_rows_equal(collect_duplicates(spark, rows), expected)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # The third vector's similarity to the first is below 0.98 by less than float32 can resolve.
    just_over_three = float(np.nextafter(np.float32(3), np.float32(4)))
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [49.0, 9.0, 3.0, 3.0],
        [49.0, -9.0, -3.0, -just_over_three],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    assert collect_duplicates(spark, rows, "float") == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_handles_empty_input(spark):
    assert collect_duplicates(spark, []) == []


def test_matches_sql_definition_on_sample_data(spark):
    result = similar_embedding_groups(spark, sample_dir())
    assert_defined(result, "similar_embedding_groups", sample_dir())
