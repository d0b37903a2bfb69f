"""Queries that run the LLM operators on a data directory's tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.decontamination import find_contamination
from cartpulse.llm.embedding_duplicates import find_embedding_duplicates
from cartpulse.llm.frames import select_texts
from cartpulse.llm.jaccard_join import jaccard_components
from cartpulse.llm.packing import pack_documents
from cartpulse.llm.quality import QualityModel, fit_quality
from cartpulse.llm.repeated_spans import remove_repeated_spans
from cartpulse.llm.secret_scan import INFERRED_KIND, RULES, find_secrets, learn_formats
from cartpulse.llm.token_counts import count_tokens
from cartpulse.llm.toxicity import fit_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# (number of folds, held-out fold) for each classifier.
QUALITY_FOLDS = 3, 1
TOXICITY_FOLDS = 4, 2

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word repeats and return each document's word counts and cleaned-text digest."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity >= 0.98."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = select_texts(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*QUALITY_FOLDS))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(spark, data_dir)
    return _predict_held_out(
        docs, _is_held_out(*QUALITY_FOLDS), model.score("text"), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(*TOXICITY_FOLDS)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _predict_held_out(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to documents containing at least 80% of its five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by rule, a digest of rule spans, and all spans as text.

    A rule's span covers the full match, so an assignment's span starts at its keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_full_match(span: Column) -> Column:
        rank = F.array_position(F.lit([*RULES, INFERRED_KIND]), span.kind)
        fields = {
            "start": span.match_start,
            "rank": rank,
            "kind": span.kind,
            "end": span.end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        parts = F.transform(
            matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, learn_formats(docs)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        F.sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
