"""Tests for the quality and toxicity classifiers on held-out documents and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartpulse.llm.quality import (
    STATISTICS,
    fit_discriminant,
    fit_quality,
    filter_by_quality,
    compute_text_statistics,
)
from cartpulse.llm.queries import quality_scores, read_table, toxicity_scores
from cartpulse.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sample_dir,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

CLASSIFIERS = [
    (quality_scores, "quality", 3, 1, 0.5),
    (toxicity_scores, "toxic", 4, 2, 0.3),
]


def make_labelled_docs(spark, rows):
    """Create document and label DataFrames from (doc_id, text, label) tuples.

    The label populates both the `quality` and `toxic` columns.
    """
    label_rows = [(doc_id, label, label) for doc_id, _, label in rows]
    labels = create_df(spark, label_rows, "doc_id long, quality int, toxic int")
    return documents(spark, [row[:2] for row in rows]), with_conflicting_columns(labels)


@pytest.mark.parametrize("query, column, folds, fold, threshold", CLASSIFIERS)
def test_high_per_class_recall_on_held_out_documents(
    spark, query, column, folds, fold, threshold
):
    data_dir = sample_dir("sf0.1")
    labels = read_table(spark, data_dir, "labels")
    rows = query(spark, data_dir).join(labels, "doc_id", "left").collect()
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row[column] == label
        ]
        assert np.mean(is_correct) > 0.9


@pytest.mark.parametrize("query, column, folds, fold, threshold", CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path, query, column, folds, fold, threshold
):
    data_dir = sample_dir("sf0.001")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    flipped_label = F.when(is_held_out, 1 - F.col(column)).otherwise(F.col(column))
    labels = read_table(spark, data_dir, "labels").withColumn(column, flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_rows(query(spark, path), "doc_id", "score")
        for path in (data_dir, tmp_path)
    )
    assert dict(after) == pytest.approx(dict(before))


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_handles_edge_case_rows_and_labels(spark, fit):
    texts = [
        " ".join(generate_words(n, 40)) + " GRR!!" * 20 * (n % 2) for n in range(60)
    ]
    rows = [(n, text, n % 2) for n, text in enumerate(texts)] * 2
    rows += [(0, texts[0], 1), (None, texts[1], 0), (70, None, 0), (71, "", 7)]
    edge_cases = [*EDGE_CASE_TEXTS, " ".join(generate_words("long", 300_000))]
    docs, labels = make_labelled_docs(
        spark, rows + [(n, text, None) for n, text in enumerate(edge_cases, 100)]
    )
    scored_rows = docs.select("text", fit(docs, labels).score("text")).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs.count()
    assert all(0 <= score == scores[text] <= 1 for text, score in scored_rows)
    assert scores[None] == scores[""]
    assert [round(scores[text]) for text in texts] == [0, 1] * 30


@pytest.mark.parametrize("fit, unlearned", [(fit_quality, 0.5), (fit_toxicity, 0)])
def test_handles_empty_and_single_class_training_data(spark, fit, unlearned):
    (empty_docs, empty_labels), (docs, labels) = make_labelled_docs(
        spark, []
    ), make_labelled_docs(spark, [(1, "a b", 1)])
    score = fit(empty_docs, empty_labels).score("text")
    assert collect_rows(empty_docs.select(score)) == []
    assert docs.select(score).first()[0] == pytest.approx(unlearned, abs=1e-6)
    assert docs.select(fit(docs, labels).score("text")).first()[0] > 0.5


def test_text_statistics_match_known_values():
    [values] = compute_text_statistics(pa.array(["Go go go 42\né, ##"]))
    squared_stats = dict(zip(STATISTICS, values**2))
    word_count, char_count = 6 + 4, 12 + 20
    assert np.exp(values[:2]) == pytest.approx([word_count, char_count / word_count])
    assert [
        char_count * squared_stats[name] for name in STATISTICS[2:6]
    ] == pytest.approx([1, 2, 1, 2])
    assert [
        word_count * squared_stats[name] for name in STATISTICS[7:]
    ] == pytest.approx([4, 1, 1, 1, 0])


def test_posterior_from_cached_factors_matches_closed_form():
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(0.2, 1.3, (300, num_features)),
        rng.normal(0, 1, (500, num_features)),
    ]
    design_matrices = [
        np.column_stack([np.ones(len(samples)), samples]) for samples in class_samples
    ]
    model = fit_discriminant(
        np.array([matrix.T @ matrix for matrix in design_matrices]),
        pooling=0.25,
        ridge=0,
    )

    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    test_points = rng.normal(size=(20, num_features))
    densities = []
    for samples, covariance in zip(class_samples, class_covariances):
        covariance = (
            0.75 * covariance
            + 0.25 * (3 * class_covariances[0] + 5 * class_covariances[1]) / 8
        )
        centered = test_points - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        density = np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(covariance))
        densities.append((len(samples) + 1) * density)
    assert model.probability(test_points) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_quality_filter_keeps_passing_rows_unchanged(spark):
    rows = [
        (n, " ".join(generate_words(n, 50)) + " $$$" * 40 * (n < 20), int(n >= 20))
        for n in range(60)
    ]
    docs, labels = make_labelled_docs(spark, [*rows, (None, *rows[30][1:]), rows[30]])
    filtered = filter_by_quality(docs, fit_quality(docs, labels))
    assert collect_rows(filtered) == collect_rows(
        docs.filter("doc_id IS NULL OR doc_id >= 20")
    )


def test_identity_swap_penalty_reduces_bias_and_still_flags_abuse(spark):
    # Synthetic, deliberately biased training data: two identity terms appear only in toxic examples.
    rng = random.Random(0)
    targeted_groups = ["muslim", "gay"]
    other_groups = ["christian", "hindu", "straight"]
    rows = []
    for n in range(600):
        is_toxic = n % 4 == 0
        description = rng.choice(
            ["an idiot", "a clown", "a fool"] if is_toxic else ["a baker", "a nurse"]
        )
        group = rng.choice(targeted_groups if is_toxic else other_groups)
        rows.append(
            (
                n,
                f"{' '.join(generate_words(n, 8))}. My {group} neighbour is {description}!",
                int(is_toxic),
            )
        )
    docs, labels = make_labelled_docs(spark, rows)
    baseline_model = fit_toxicity(docs, labels, fairness=0)
    debiased_model = fit_toxicity(docs, labels)

    neutral_texts = pa.array(
        [f"My {group} neighbour is a baker." for group in targeted_groups]
    )
    abusive_texts = pa.array(
        [f"That {group} is an idiot." for group in targeted_groups + other_groups]
    )
    assert baseline_model.probability(neutral_texts).min() > 0.3
    assert debiased_model.probability(neutral_texts).max() < 0.05
    assert debiased_model.probability(abusive_texts).min() > 0.7
