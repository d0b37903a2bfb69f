"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns to treat the identity
term itself as toxic. To reduce this bias, training sentences are also scored with their identity
terms swapped, and any difference in score is penalised.

The model is a sparse logistic regression over words and word prefixes, which generalise to unseen
inflections. Term weights are non-negative, so friendly words cannot cancel abusive ones.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.arrays import to_list_array, sizes_to_segment_ids
from cartpulse.llm.frames import (
    select_binary_labels,
    map_texts,
    make_text_udf,
    select_texts,
)
from cartpulse.llm.texts import split_normalized_words
from cartpulse.sources.scratch import materialize_with_metric, temporary_tables

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("african", "arab", "asian", "black", "european", "indian", "latino", "white"),
    ("africans", "americans", "arabs", "asians", "europeans", "immigrants", "mexicans"),
    ("bisexual", "gay", "heterosexual", "lesbian", "queer", "straight", "transgender"),
    ("female", "male", "nonbinary"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_DOCUMENTS = 3
_L1_PENALTY = 0.5
_ITERATIONS = 600

# The intercept and a text length feature come after the term features.
_NUM_EXTRA_FEATURES = 2
_TYPICAL_WORDS = 300

_SPARSE_ROW_SCHEMA = "columns array<int>, values array<double>"


class Sparse(NamedTuple):
    """A sparse matrix with `height` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of(cls, table: pa.Table) -> "Sparse":
        """Build a matrix from a table with the two list columns produced by `as_lists`."""
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        rows = sizes_to_segment_ids(columns.value_lengths().to_numpy())
        return cls(
            rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), len(table)
        )

    def as_lists(self) -> list[pa.ListArray]:
        """Return each row's column indices and values as two list arrays."""
        row_sizes = np.bincount(self.rows, minlength=self.height)
        return [
            to_list_array(self.columns, row_sizes),
            to_list_array(self.values, row_sizes),
        ]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)


def _count_terms(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[Sparse, pa.Array, np.ndarray]:
    """Return the document-term matrix, its terms (all if `terms` is None) and words per text."""
    words = split_normalized_words(texts)
    encoded = words.strings().dictionary_encode()
    word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    # A trailing space distinguishes a whole word from a prefix with the same letters.
    forms = [pc.binary_join_element_wise(encoded.dictionary, "", " ")]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, stem_length)
        forms.append(pc.if_else(word_lengths >= stem_length, stems, None))
    all_forms = pa.concat_arrays(forms)
    terms = all_forms.unique().drop_null() if terms is None else terms
    word_term_ids = (
        pc.index_in(all_forms, terms).fill_null(-1).to_numpy().reshape(len(forms), -1)
    )
    term_ids = word_term_ids[:, encoded.indices.to_numpy()]
    stride = len(terms) + 1
    flat_indices = (sizes_to_segment_ids(words.counts) * stride + term_ids)[
        term_ids >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        Sparse(*np.divmod(flat_indices, stride), counts, len(texts)),
        terms,
        words.counts,
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> Sparse:
    term_counts, _, word_counts = _count_terms(texts, terms)
    extras = np.column_stack(
        [np.ones(len(texts)), np.log1p(word_counts / _TYPICAL_WORDS) - np.log(2)]
    )
    extra_rows, extra_columns = np.indices(extras.shape)
    rows = np.append(term_counts.rows, extra_rows)
    columns = np.append(term_counts.columns, len(terms) + extra_columns)
    values = np.append(1 + np.log(term_counts.values), extras)
    order = np.argsort(rows, kind="stable")
    return Sparse(rows[order], columns[order], values[order], len(texts))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class ToxicityModel(NamedTuple):
    """A fitted model: the selected terms, and one weight per term and extra feature."""

    terms: pa.Array
    weights: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(_extract_features(texts, self.terms).times(self.weights))

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability (0 to 1) of the full text. Null is treated as empty."""
        return make_text_udf(lambda texts: pa.array(self.probability(texts)), "double")(
            text
        )


def _select_predictive_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> pa.Array:
    """Select the terms whose toxic document rate most significantly exceeds the overall rate."""

    def count_documents(batch: pa.RecordBatch) -> list:
        counts, terms, _ = _count_terms(batch["text"], None)
        toxic_term_ids = counts.columns[batch["label"].to_numpy()[counts.rows] == 1]
        doc_freqs = (
            np.bincount(ids, minlength=len(terms))
            for ids in (counts.columns, toxic_term_ids)
        )
        return [terms, *doc_freqs]

    batch_counts = map_texts(
        examples, count_documents, "term string, n long, toxic long"
    )
    totals = batch_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    significance = (F.col("toxic") - toxic_rate * F.col("n")) / F.sqrt("n")
    candidates = totals.filter(
        (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (significance > 0)
    )
    return (
        candidates.orderBy(significance.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _featurize_examples(examples: DataFrame, terms: pa.Array) -> pa.Table:
    def featurize(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["label"],
            *_extract_features(batch["text"], terms).as_lists(),
        ]

    table = map_texts(
        examples, featurize, f"doc_id long, label int, {_SPARSE_ROW_SCHEMA}"
    ).toArrow()
    return table.sort_by([("doc_id", "ascending"), ("label", "ascending")])


def _compute_swap_deltas(
    examples: DataFrame,
    terms: pa.Array,
    groups: Sequence[Sequence[str]],
    max_sentences: int,
) -> pa.Table:
    """Compute per-sentence feature deltas from swapping identity terms within their groups."""
    term_positions = {
        term: (group, index) for group in groups for index, term in enumerate(group)
    }
    identity_regex = re.compile(rf"\b(?:{'|'.join(map(re.escape, term_positions))})\b")

    def swap_terms(sentence: str, seed: int) -> str:
        def pick_replacement(match: re.Match) -> str:
            group, index = term_positions[match[0]]
            return group[(index + 1 + seed % (len(group) - 1)) % len(group)]

        return identity_regex.sub(pick_replacement, sentence)

    def compute_deltas(batch: pa.RecordBatch) -> list:
        counterfactuals = map(
            swap_terms, batch["text"].to_pylist(), batch["draw"].to_pylist()
        )
        before = _extract_features(batch["text"], terms)
        after = _extract_features(pa.array(counterfactuals), terms)
        num_features = len(terms) + _NUM_EXTRA_FEATURES
        flat_indices = np.concatenate(
            [matrix.rows * num_features + matrix.columns for matrix in (before, after)]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        deltas = np.bincount(inverse, np.append(before.values, -after.values))
        nonzero = np.flatnonzero(deltas)
        return Sparse(
            *np.divmod(flat_indices[nonzero], num_features), deltas[nonzero], len(batch)
        ).as_lists()

    has_identity_term = make_text_udf(
        lambda texts: pc.match_substring_regex(
            texts, identity_regex.pattern, ignore_case=True
        ),
        "boolean",
    )
    sentence = F.explode(F.split(F.lower("text"), r"[.!?\n]")).alias("text")
    sentences = examples.filter(has_identity_term("text")).select("doc_id", sentence)
    candidates = sentences.filter(F.col("text").rlike(identity_regex.pattern)).select(
        "text", F.xxhash64("doc_id", "text").alias("draw")
    )
    sampled = candidates.orderBy("draw").limit(max_sentences)
    return map_texts(sampled, compute_deltas, _SPARSE_ROW_SCHEMA).toArrow()


def _fit_weights(
    features: Sparse,
    labels: np.ndarray,
    swap_deltas: Sparse,
    fairness: float,
    num_features: int,
) -> np.ndarray:
    """Minimise log loss plus an L1 penalty plus the squared logit differences under swaps.

    Uses accelerated proximal gradient descent, with per-weight step sizes from a curvature bound.
    """

    def curvature_bound(matrix: Sparse) -> np.ndarray:
        abs_matrix = matrix._replace(values=np.abs(matrix.values))
        return abs_matrix.transposed_times(
            abs_matrix.times(np.ones(num_features)), num_features
        )

    step_sizes = 1 / (
        curvature_bound(features) / 4 + 2 * fairness * curvature_bound(swap_deltas) + 1
    )
    is_term = np.arange(num_features) < num_features - _NUM_EXTRA_FEATURES
    weights = lookahead = np.zeros(num_features)
    for iteration in range(_ITERATIONS):
        gradient = features.transposed_times(
            _sigmoid(features.times(lookahead)) - labels, num_features
        )
        gradient += (
            2
            * fairness
            * swap_deltas.transposed_times(swap_deltas.times(lookahead), num_features)
        )
        updated = lookahead - step_sizes * (gradient + _L1_PENALTY * is_term)
        updated[is_term & (updated < 0)] = 0
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 30_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Fit a model on the documents that `labels` (doc_id, toxic) marks 1 (toxic) or 0 (non-toxic).

    `fairness` scales the penalty on swaps within the lower-case groups of `identity_terms`.
    Training uses at most `max_examples` full documents and as many of their sentences, sampled by
    hash. Spark selects up to `max_terms` terms, and only their counts are collected to the driver.

    Null ids and other label values are ignored. Duplicate ids resolve to the minimum text, and
    conflicting labels are both kept. With no examples, every text scores close to 0.
    """
    sampled_labels = (
        select_binary_labels(labels, "toxic")
        .sort(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    examples = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    with temporary_tables():
        examples, toxic_rate = materialize_with_metric(
            examples.repartition(num_partitions), F.avg("label")
        )
        if toxic_rate is None:
            return ToxicityModel(pa.array([], pa.string()), np.array([-20.0, 0.0]))
        terms = _select_predictive_terms(examples, toxic_rate, max_terms)
        table = _featurize_examples(examples, terms)
        swap_deltas = Sparse.of(
            _compute_swap_deltas(examples, terms, identity_terms, max_examples)
        )
    num_features = len(terms) + _NUM_EXTRA_FEATURES
    weights = _fit_weights(
        Sparse.of(table), table["label"].to_numpy(), swap_deltas, fairness, num_features
    )
    is_active = weights[: len(terms)] > 0
    return ToxicityModel(
        terms.filter(is_active),
        weights[np.append(is_active, [True] * _NUM_EXTRA_FEATURES)],
    )
