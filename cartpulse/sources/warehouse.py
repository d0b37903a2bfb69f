"""Merge-on-read result tables with upsert support, stored as plain Parquet.

Upserts are append-only, and readers resolve the current version of each key. Write cost therefore
depends only on the rows written, and retrying a failed write is idempotent for readers. Each table
supports one writer at a time.

In some tables a new version can move a key to another partition. Their upserts look up the key and
write a tombstone for the old partition, so reading one partition never scans another.
"""

import datetime
import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.times import in_date_range
from cartpulse.operators.joins import filter_by_keys
from cartpulse.operators.versions import latest
from cartpulse.sources import files
from cartpulse.sources.scratch import (
    cached,
    materialize_with_metric,
    new_folder,
    temporary_tables,
)

# Columns for tables whose rows are recomputed and may be soft-deleted; see `KeyedTable.sync`.
REVISION_COLUMNS = "revision BIGINT, deleted BOOLEAN"

COMPACTED_SUFFIX = ".compacted-"
VERIFIED_MARKER = "_VERIFIED"

Scope = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """The definition of a result table.

    `keep` deduplicates rows with the same `keys`, ordering by the `version` columns. If the schema
    has a `deleted` column, keys whose current version has that flag set are hidden from reads.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    version: tuple[str, ...] = ("revision",)
    partition_by: tuple[str, ...] = ()
    keep: Callable[..., DataFrame] = latest

    @property
    def rows_can_move(self) -> bool:
        """Whether versions of the same key can be in different partitions."""
        return bool(self.partition_by) and self.partition_by[0] not in self.keys


@dataclass(frozen=True)
class KeyedTable:
    """A table bound to a storage path. "Partitions" are values of its first partition column."""

    spark: SparkSession
    home: str
    table: Table

    @property
    def path(self) -> str:
        """The active folder: the latest verified compacted copy, or else the original."""
        markers = files.glob(
            self.spark, f"{self.home}{COMPACTED_SUFFIX}*/{VERIFIED_MARKER}"
        )
        return markers[-1].rpartition("/")[0] if markers else self.home

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        folders = files.glob(self.spark, f"{self.path}/{self.table.partition_by[0]}=*")
        return [folder.rpartition("=")[2] for folder in folders]

    @property
    def _departures(self) -> str:
        return f"{self.path}.departures"

    def _stored(self, path: str, partitions: Collection | None) -> DataFrame:
        if partitions is None:
            return files.read_folder(self.spark, path, self.table.schema)
        partition_filter = {self.table.partition_by[0]: partitions}
        return files.read_partitions(
            self.spark, path, self.table.schema, partition_filter
        )

    def versions(self, partitions: Collection | None = None) -> DataFrame:
        """Read every row in `partitions` (default: all), including superseded versions."""
        return self._stored(self.path, partitions)

    def holding(
        self, keys: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Read every stored version matching `keys` in `partitions` (default: all).

        `keys` must have a single string column. Files are sorted by key, so a small lookup reads
        one page per key from each file, regardless of file size.
        """
        versions_df = self.versions(partitions)
        return (
            filter_by_keys(versions_df, keys)
            if files.exists(self.spark, self.path)
            else versions_df
        )

    def winners(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate `versions_df` to the current version of each key, including tombstones."""
        return self.table.keep(versions_df, self.table.keys, self.table.version)

    def read(
        self, partitions: Collection | None = None, scope: Scope | None = None
    ) -> DataFrame:
        """Read the current rows in `partitions` (default: all). `scope` filters them by key."""
        versions_df = self.versions(partitions)
        keys = self.table.keys
        if "deleted" not in versions_df.columns:
            versions_df = versions_df.withColumn("deleted", F.lit(False))
        if partitions is not None and self.table.rows_can_move:
            tombstones_df = self._stored(self._departures, partitions).withColumn(
                "deleted", F.lit(True)
            )
            versions_df = versions_df.unionByName(tombstones_df)
            keys = (*keys, self.table.partition_by[0])
        current_df = self.table.keep(
            scope(versions_df) if scope else versions_df, keys, self.table.version
        )
        return current_df.filter(~F.col("deleted")).drop("deleted")

    def _append(self, df: DataFrame, path: str) -> int:
        df = files.conform_to_schema(df, self.table.schema)
        return files.append_rows(df, path, self.table.partition_by, self.table.keys)

    def _upsert_moving(self, df: DataFrame) -> int:
        """Write tombstones for keys that change partition, then append new and superseding rows."""
        [key], partition_col = self.table.keys, self.table.partition_by[0]
        version = F.struct(*self.table.version)
        supersedes = operator.gt if self.table.keep is latest else operator.lt
        current_df = self.winners(self.holding(df.select(key))).select(
            key, version.alias("old"), F.col(partition_col).alias("old_partition")
        )
        should_upsert = F.col("old").isNull() | supersedes(version, F.col("old"))
        partition_changed = F.col(partition_col) != F.col("old_partition")
        changes_df, moved_count = materialize_with_metric(
            df.join(current_df, key, "left").filter(should_upsert),
            F.count_if(partition_changed),
        )
        if moved_count:
            old_partition = F.col("old_partition").alias(partition_col)
            self._append(
                changes_df.filter(partition_changed).select(
                    key, *self.table.version, old_partition
                ),
                self._departures,
            )
        return self._append(changes_df, self.path)

    def upsert(self, df: DataFrame) -> int:
        """Upsert `df` by key and return the number of rows written."""
        if not self.table.rows_can_move:
            return self._append(df, self.path)
        df = self.winners(files.conform_to_schema(df, self.table.schema))
        if not self.partitions():
            return self._append(df, self.path)
        with cached(df), temporary_tables():
            return self._upsert_moving(df)

    def sync(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        scope: Scope | None = None,
    ) -> int:
        """Update a subset of a table with revision columns to match `df` exactly.

        `partitions` and `scope` select the subset, as in `read`. Only changes are written: inserts,
        updates and a tombstone for each row missing from `df`. Returns the number of rows written.
        """
        keys = list(self.table.keys)
        values = F.struct(*[name for name in df.columns if name not in keys])
        versions_df = self.versions(partitions)
        current_df = self.winners(scope(versions_df) if scope else versions_df).select(
            *keys, "revision", F.when(~F.col("deleted"), values).alias("old")
        )
        joined_df = df.select(*keys, values.alias("new")).join(current_df, keys, "full")
        changes_df = joined_df.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
            *keys,
            "new.*",
            F.coalesce(F.col("revision") + 1, F.lit(0)).alias("revision"),
            F.col("new").isNull().alias("deleted"),
        )
        return self.upsert(changes_df)

    def rebuild(
        self, df: DataFrame, days: files.DayRange = files.ALL_DAYS
    ) -> DataFrame:
        """Overwrite `days` (default: all) with `df`, one row per key, and read the range back."""
        path = self.path
        partition_by = self.table.partition_by
        df = files.conform_to_schema(df, self.table.schema)
        files.replace_partitions(
            df, path, *partition_by, days=days, sort_by=self.table.keys
        )
        files.move_partitions_to_backup(
            self.spark, self._departures, partition_by, days
        )
        return self.versions().filter(in_date_range(partition_by[0], *days))


class Warehouse:
    """The root folder for a deployment's results. Defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_folder(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        """Return a new versioned path for an output that each run writes in full, such as a model.

        Versions are named by UTC timestamp, so the latest sorts last and none is overwritten.
        """
        return self.path(
            f"{name}/{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}"
        )

    def open(self, table: Table) -> KeyedTable:
        """Return a handle to a table in this warehouse. The table need not exist yet."""
        return KeyedTable(self.spark, self.path(table.name), table)
