"""Compaction for result tables that have accumulated many small upserts."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartpulse.sources import files
from cartpulse.sources.warehouse import COMPACTED_SUFFIX, VERIFIED_MARKER, KeyedTable


class CompactionError(RuntimeError):
    """Raised when the compacted copy fails verification. The original table remains active."""


def _fingerprint(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of all values."""
    row_hash = F.xxhash64(*sorted(rows.columns))
    return rows.agg(F.count("*"), F.sum(row_hash.cast("DECIMAL(38,0)"))).first()


def compact(table: KeyedTable) -> None:
    """Rewrite a table into fewer files, deduplicated by key, and switch readers to the copy.

    The copy is written alongside the table and verified against it. Readers switch only once its
    marker file exists, so an earlier interruption leaves them on the intact original. Tombstones
    are retained so that a late-arriving older version cannot restore a deleted row.

    Stop the table's writer first. The superseded directory is left in place for in-flight readers
    and can be removed once they finish.
    """
    compacted = replace(table, home=f"{table.home}{COMPACTED_SUFFIX}{time.time_ns()}")
    compacted.upsert(table.winners(table.versions()))
    if _fingerprint(compacted.versions()) != _fingerprint(
        table.winners(table.versions())
    ):
        raise CompactionError(
            f"{compacted.home} differs from {table.path}; is a job writing to it?"
        )
    files.touch(table.spark, f"{compacted.home}/{VERIFIED_MARKER}")
