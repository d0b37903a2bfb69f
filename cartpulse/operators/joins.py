"""Joins that let Spark split skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LISTED_KEYS = 1024


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with possibly skewed keys to a dimension with few rows per key.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from
    a shuffle and no later step depends on the join's partitioning. Neither holds next to an
    aggregation on the same key. Adding the key's hash to the join keys forces dedicated shuffles.
    No join hint is set, so a side is broadcast only if Spark finds it small enough.
    """
    join_keys = list(on)
    if any(facts.schema[key].dataType != dimension.schema[key].dataType for key in on):
        # Cast to a common type, since equal values of different types can hash differently.
        common_schema = facts.select(*on).union(dimension.select(*on)).schema
        join_keys = [F.col(field.name).cast(field.dataType) for field in common_schema]
    left, right = (
        df.withColumn("_route", F.hash(*join_keys)) for df in (facts, dimension)
    )
    return left.join(right, [*on, "_route"], how).drop("_route")


def matching(rows: DataFrame, keys: DataFrame, **derived: Column) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`.

    `derived` provides expressions for key columns that are missing from `rows`.
    """
    keyed = rows.withColumns(derived) if derived else rows
    return lookup_join(keyed, keys.distinct(), keys.columns, "left_semi").select(
        *rows.columns
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like `matching` for a single string key column, with predicate pushdown to the Parquet scan.

    Up to `MOST_LISTED_KEYS` keys are inlined in an IN filter, so scans of files sorted by that column
    skip pages that cannot match. Larger key sets use a min/max range filter and a semi-join.
    """
    [column] = keys.columns
    hex_keys = keys.dropna().distinct().select(F.hex(column)).take(MOST_LISTED_KEYS + 1)
    if len(hex_keys) > MOST_LISTED_KEYS:
        min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
        return matching(df.filter(F.col(column).between(min_key, max_key)), keys)
    # Parsing one SQL string is far cheaper than a JVM call per key, and hex needs no escaping.
    literals = ", ".join(f"string(X'{hex_key}')" for (hex_key,) in hex_keys)
    return df.filter(f"`{column}` IN ({literals})" if hex_keys else "false")
