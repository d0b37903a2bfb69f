"""Test data builders and reference implementations for the corpus operators."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.definitions import build_definition_query
from tests.support import assert_rows_equal, create_df, collect_rows

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    _route anchor block component_id count digest ids item_id label length member n_words row
    row_hash row_id score shingles size spans start
""".split()

# Edge cases for text splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\n ",
    "one",
    " leading and trailing ",
    "two  spaces   three \n line\r\nend  ",
    "it's  <|endoftext|> we're<|endoftext|> <s> done </s>",
    "no  break  x  wide 　 \u0085next\x1c \x1f \x00 nul",
    "▁ mark▁ ▁▁x Á ﬁ Ａ",
    "手机 5G 😀 é ñ ß 12345 3.14",
    "x" * 5000,
]


def documents(spark, rows: Iterable[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    docs = create_df(spark, list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS` that is not already present."""
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_words(seed: object, count: int) -> list[str]:
    """Generate `count` synthetic words deterministically from `seed`."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest id in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sample_dir(scale: str = "sf0.01") -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def assert_defined(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result's columns and rows match the named SQL definition run in DuckDB."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    expected = connection.execute(build_definition_query(name))
    assert result.columns == [column[0] for column in expected.description]
    assert_rows_equal(collect_rows(result), expected.fetchall())
