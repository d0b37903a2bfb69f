"""Tests for the corpus pipeline stages on targeted cases and edge-case rows."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartpulse.sources.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.support import EDGE_CASE_TEXTS, documents, sample_dir
from tests.support import collect_rows


def read_sample_table(name):
    return pq.read_table(f"{sample_dir()}/{name}.parquet").to_pandas()


def load_clean_texts():
    """Return sample texts that no stage should filter out or modify."""
    high_quality = read_sample_table("documents").merge(
        read_sample_table("labels").query("quality == 1")
    )
    benchmark_items = read_sample_table("benchmark").text
    candidates = (
        text for text in high_quality.text if len(text) > 3000 and "=" not in text
    )
    uncontaminated = (
        text for text in candidates if not any(item in text for item in benchmark_items)
    )
    return list({text[:9]: text for text in uncontaminated}.values())


def test_each_stage_affects_only_its_target_rows(spark):
    texts = load_clean_texts()
    benchmark_item = read_sample_table("benchmark").text[0]
    # The spam text and the password are synthetic test data.
    rows = [
        (1, texts[0]),
        (2, "BUY!! NOW!! " * 200),
        (3, f"{texts[0]} again"),
        (4, texts[0]),
    ]
    rows += [
        (5, f"{texts[1]}\n{benchmark_item}"),
        (6, f"{texts[2]} password=not4real"),
        (7, texts[3]),
    ]
    docs, ids_by_stage = (
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long")),
        [],
    )
    for _, stage in STAGES[:-1]:
        result = materialize(stage(spark, docs, sample_dir()))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append([doc_id for doc_id, in collect_rows(docs, "doc_id")])
    assert ids_by_stage == [[1, 3, 4, 5, 6, 7], [1, 5, 6, 7], [1, 6, 7], [1, 6, 7]]
    expected = [texts[0], f"{texts[2]} password=[REDACTED]", texts[3]]
    assert collect_rows(docs, "text", "n_chars") == sorted(
        (text, len(text)) for text in expected
    )
    _, pack = STAGES[-1]
    assert set(collect_rows(pack(spark, docs, sample_dir()), "doc_id")) == {
        (1,),
        (6,),
        (7,),
    }


def test_all_stages_handle_edge_cases_and_empty_input(spark):
    texts = load_clean_texts()
    rows = [(None, texts[0]), (1, texts[1]), (1, texts[1]), (2, "\n".join(texts[2:]))]
    edge_case_docs = documents(
        spark, [*rows, (None, None), *enumerate(EDGE_CASE_TEXTS, 10)]
    )
    for name, stage in STAGES:
        ids = {
            row.doc_id
            for row in materialize(stage(spark, edge_case_docs, sample_dir())).collect()
        }
        assert {None, 1, 2} <= ids, name
        assert materialize(
            stage(spark, edge_case_docs.limit(0), sample_dir())
        ).isEmpty(), name


def test_full_pipeline_packs_all_tokens_of_retained_documents(spark):
    pieces = run(spark, sample_dir())
    packed = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length")).collect()
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in packed)
    labels = read_sample_table("labels")
    retention_by_quality = (
        labels.doc_id.isin([row.doc_id for row in packed])
        .groupby(labels.quality)
        .mean()
    )
    assert retention_by_quality[0] < 0.05 and retention_by_quality[1] > 0.75
