"""DataFrame helpers shared by the LLM operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartpulse.functions import ColumnOrName
from cartpulse.llm.texts import iter_slices
from cartpulse.operators.graphs import connected_components
from cartpulse.operators.joins import lookup_join
from cartpulse.session import using_settings
from cartpulse.sources.files import estimate_size_bytes
from cartpulse.sources.scratch import materialize_with_cleanup

ROW_KEY = ["row_id", "row_hash"]

# Cap filters sent to every task at 32 MB. Past the cap, more ids only add false positives.
MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_ID = 32

# Spark's minimum file split size per task.
_MIN_SPLIT_BYTES = 4 * 2**20


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, repartitioning inputs too small to be split across all cores."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(docs) < parallelism * _MIN_SPLIT_BYTES
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.repartition(parallelism) if is_small else texts


def row_key_columns(docs: DataFrame) -> dict[str, Column]:
    """Return the `ROW_KEY` columns, which distinguish documents even with null or duplicate ids."""
    doc_id = docs["doc_id"].cast("long")
    text = docs["text"].cast("string")
    return dict(zip(ROW_KEY, [F.coalesce(doc_id, F.xxhash64(text)), F.hash(text)]))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and add the `ROW_KEY` columns."""
    texts = select_texts(docs)
    return texts.withColumns(row_key_columns(texts))


def select_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return distinct (`doc_id`, `label`) pairs with a non-null id and a `label_col` of 0 or 1."""
    pairs = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    return pairs.where("doc_id IS NOT NULL AND label IN (0, 1)").distinct()


def _make_table_factory(schema: str) -> Callable[[Sequence], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(list(columns), schema=arrow_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func`, which yields column lists, to each partition, sliced by `text` size."""
    to_table = _make_table_factory(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply a stateless function to each slice using `map_slices`."""
    return map_slices(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group to a list of columns with `func`. The keys must bound the group size."""
    to_table = _make_table_factory(schema)
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF from a function that maps a slice of texts to one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, result_type)


def build_bitmap(df: DataFrame, bit_index: Column, num_bits: int) -> np.ndarray:
    """Build a bitmap of `num_bits` bits, stored as 64-bit words, with each row's `bit_index` set."""
    by_word = df.select(bit_index.alias("bit")).groupBy(
        F.expr("bit div 64").alias("word")
    )
    words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("value")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["value"].to_numpy()
    return bitmap


def are_bits_set(bitmap: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    """Return whether each of `bit_indices` is set in a bitmap from `build_bitmap`."""
    return (bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def build_id_filter(ids: DataFrame, num_ids: int) -> Column:
    """Build a Bloom filter predicate for `doc_id` in `ids`.

    False positives are rare, and there are no false negatives.
    """
    num_bits = min(_FILTER_BITS_PER_ID << (num_ids + 1).bit_length(), MAX_FILTER_BITS)
    bit_index = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(num_bits))
    bitmap = build_bitmap(ids, bit_index, num_bits)

    def probe(bit_indices: pa.Array) -> pa.Array:
        return pa.array(are_bits_set(bitmap, bit_indices.to_numpy()))

    return F.arrow_udf(probe, "boolean")(bit_index)


def materialize_steps(
    source: DataFrame, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a multi-step result, deleting shuffle files after each materialized step."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with using_settings(source.sparkSession, cleanup_conf):
        return materialize_with_cleanup(run_steps)


def assign_component_ids(links: DataFrame, id_col: str) -> DataFrame:
    """Return each linked id as `id_col`, with its component's minimum id as `component_id`."""
    labels = connected_components(links)
    min_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, min_ids, ["label"]).select(
        F.col("node").alias(id_col), "component_id"
    )
