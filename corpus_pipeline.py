"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark. All stages except the last preserve their input columns. Each result is
materialized to shared storage, so losing an executor recomputes at most part of one stage.

Long texts are evaluated without truncation, and every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.decontamination import drop_contaminated
from cartpulse.llm.jaccard_join import drop_near_duplicates
from cartpulse.llm.packing import pack_documents
from cartpulse.llm.quality import filter_by_quality
from cartpulse.llm.queries import (
    PACKING_TOKENIZER,
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
    resolve_tokenizer_path,
)
from cartpulse.llm.secret_scan import learn_formats, redaction
from cartpulse.sources.scratch import materialize, materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold.

    Each row is scored on its text alone, with null treated as empty. If there are no labels, all
    rows are kept.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, and one row per duplicate id.

    Null and blank texts never count as near-duplicates. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. Rows with null text or no secrets are unchanged."""
    redacted_text = redaction("text", learn_formats(docs))
    updates = {"text": redacted_text, "n_chars": F.length(redacted_text)}
    return docs.withColumns(
        {
            name: F.coalesce(expr, name)
            for name, expr in updates.items()
            if name in docs.columns
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, treating null text as empty.

    Returns one row per segment, with its token ids and their CRC32 checksum.
    """
    segments = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        *(checksum if name == "ids" else name for name in segments.columns), "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, retaining only the final stage's output."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *cleaning_stages, (_, final_stage) = STAGES
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(run_stages)
