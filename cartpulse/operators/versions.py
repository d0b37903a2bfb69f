"""Deduplication by key.

Spark plans "first row per key" as a limit in every task before the shuffle, so a hot key shuffles
one row per task. Unlike an aggregate over a struct, this also allows column pruning.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Iterable[Column]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.select("*", rank.alias("_rank")).filter("_rank = 1").drop("_rank")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by the `order` columns. Nulls sort lowest."""
    return _first_per_key(rows, keys, map(F.desc, order))


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by the `order` columns. Nulls sort lowest."""
    return _first_per_key(rows, keys, map(F.asc, order))


def deduplicate_by_seq(feed: DataFrame, *columns: str) -> DataFrame:
    """Select `seq` and `columns` from a feed, dropping duplicates caused by redelivery."""
    return feed.select("seq", *columns).distinct()
