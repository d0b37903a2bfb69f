"""Parquet-backed state for streaming jobs that need exact results with arbitrarily late data.

Spark's state store either grows without bound or drops data behind the watermark. A journal instead
stores rows in Parquet, partitioned by event time, and each batch reads back only the time ranges it
affects. A replayed batch is appended twice, so readers must deduplicate by position, as they
already do for redeliveries. Nothing here depends on processing time.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName
from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.times import DAY_MS, MINUTE_MS
from cartpulse.operators.versions import earliest
from cartpulse.session import meanwhile
from cartpulse.sources import files
from cartpulse.sources.scratch import cached

SLOT_MS = 5 * MINUTE_MS

# Limits the files a batch writes beyond one per day, and the predicates in a time filter.
_MAX_TIME_RANGES = 16

# Compact every two minutes of five-second batches, unless the appends are already large enough.
MERGED_APPENDS = 24
_SMALL_APPEND_BYTES = 32 * 2**20

# Maps each time slot in a DataFrame to its (min key, max key).
Footprint = dict[int, tuple]


def time_slot(epoch_ms: ColumnOrName) -> Column:
    """Return the index of a timestamp's five-minute slot, counted from the epoch."""
    return bucket_index(epoch_ms, SLOT_MS)


def slots_to_time_ranges(
    slots: Collection[int], reach_ms: int = 0
) -> list[tuple[int, int]]:
    """Group slots into a few `[start, end)` ranges, split at the widest gaps, padded by `reach_ms`."""
    sorted_slots = sorted(slots)
    gaps = [
        (b - a, index)
        for index, (a, b) in enumerate(pairwise(sorted_slots), 1)
        if b - a > 1
    ]
    splits = sorted(
        {
            0,
            len(sorted_slots),
            *(index for _, index in nlargest(_MAX_TIME_RANGES - 1, gaps)),
        }
    )
    return [
        (
            sorted_slots[start] * SLOT_MS - reach_ms,
            (sorted_slots[end - 1] + 1) * SLOT_MS + reach_ms,
        )
        for start, end in pairwise(splits)
    ]


def overlaps(start_col: str, end_col: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a Parquet pushdown predicate for `[start_col, end_col]` overlapping any of `ranges`."""
    predicates = (
        f"({end_col} >= {start} AND {start_col} < {end})" for start, end in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")


@dataclass
class _RecentAppends:
    """This run's appends since the last compaction, stored in unique `recent=<name>` folders."""

    name: str = field(default_factory=lambda: uuid.uuid4().hex)
    slots: set[int] = field(default_factory=set)
    count: int = 0


@dataclass
class Journal:
    """A log of rows with event time `ts`, partitioned by day and by the time ranges of each batch.

    A live batch and its late rows therefore get narrow partitions, while a backlog produces a few
    large files. Files are sorted by `key`.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str = "ts"
    _recent: _RecentAppends = field(default_factory=_RecentAppends, init=False)

    def _footprint(self, df: DataFrame) -> Footprint:
        bounds_df = df.groupBy(time_slot("ts")).agg(
            F.struct(F.min(self.key), F.max(self.key))
        )
        return dict(bounds_df.collect())

    def _write(
        self, df: DataFrame, slots: Collection[int], **extra_partition_cols: Column
    ) -> None:
        cases = (
            f"WHEN ts < {end} THEN '{start}_{end}'"
            for start, end in slots_to_time_ranges(slots)
        )
        span = F.expr(f"CASE {' '.join(cases)} END")
        partition_cols = {
            "day": bucket_index("ts", DAY_MS),
            **extra_partition_cols,
            "span": span,
        }
        output_df = files.conform_to_schema(df, self.schema).withColumns(partition_cols)
        files.append_rows(output_df, self.path, list(partition_cols), [self.key])

    def _add(self, df: DataFrame, slots: Collection[int]) -> None:
        if slots:
            self._write(df, slots, recent=F.lit(self._recent.name))
            self._recent.slots.update(slots)
            self._recent.count += 1

    def append(
        self, df: DataFrame, slots: Collection[int] | None = None
    ) -> Collection[int]:
        """Append `df` and return its time slots. Evaluates `df` twice unless `slots` is given."""
        if slots is None:
            slots = self._footprint(df)
        self._add(df, slots)
        return slots

    def merge_recent(self) -> None:
        """Compact this run's recent small appends once enough have accumulated.

        Call this between batches, when nothing is reading them. The originals are deleted only
        after the compacted copy is complete, so an interruption leaves duplicates, as a replay
        does. Files from other runs are not modified.
        """
        if self._recent.count < MERGED_APPENDS:
            return
        recent, self._recent = self._recent, _RecentAppends()
        folders = files.glob(self.spark, f"{self.path}/day=*/recent={recent.name}")
        df = files.read_folders(
            self.spark, folders, self.schema, recursiveFileLookup=True
        )
        if files.estimate_size_bytes(df) < recent.count * _SMALL_APPEND_BYTES:
            self._write(df, recent.slots)
            for folder in folders:
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
                file_system.delete(hadoop_path, True)

    def read(self, slots: Collection[int], reach_ms: int = 0) -> DataFrame:
        """Read the rows in the time ranges that cover `slots`, padded by `reach_ms`."""
        time_ranges = slots_to_time_ranges(slots, reach_ms)

        def overlaps_ranges(span_start: int, span_end: int) -> bool:
            return any(
                span_start < end and start < span_end for start, end in time_ranges
            )

        def list_partitions(pattern: str) -> dict[str, list[int]]:
            paths = files.glob(self.spark, f"{self.path}/{pattern}")
            return {
                path: list(map(int, path.rpartition("=")[2].split("_")))
                for path in paths
            }

        stored_days = (day for (day,) in list_partitions("day=*").values())
        days = [
            str(day)
            for day in stored_days
            if overlaps_ranges(day * DAY_MS, (day + 1) * DAY_MS)
        ]
        day_glob = f"day={{{','.join(days)}}}"
        spans = list_partitions(f"{day_glob}/span=*") | list_partitions(
            f"{day_glob}/recent=*/span=*"
        )
        folders = [folder for folder, span in spans.items() if overlaps_ranges(*span)]
        stored_df = files.read_folders(self.spark, folders, self.schema)
        return stored_df.filter(overlaps("ts", "ts", time_ranges))

    def _has_key_of(self, slot_bounds: Footprint, reach_ms: int) -> Column:
        """Build a predicate for rows within `reach_ms` of a time range and in its key bounds."""
        predicate = F.lit(False)
        for start, end in slots_to_time_ranges(slot_bounds):
            key_bounds = (
                bounds
                for slot, bounds in slot_bounds.items()
                if start <= slot * SLOT_MS < end
            )
            if keys := [
                key for bounds in key_bounds for key in bounds if key is not None
            ]:
                in_time_range = overlaps(
                    "ts", "ts", [(start - reach_ms, end + reach_ms)]
                )
                predicate |= in_time_range & F.col(self.key).between(
                    min(keys), max(keys)
                )
        return predicate

    @contextmanager
    def recording(
        self, batch_df: DataFrame, reach_ms: int = 0, earlier_only: bool = False
    ) -> Iterator[DataFrame]:
        """Append a cached batch in the background and yield it with the history within `reach_ms`.

        If the journal's key is not `ts`, history is also limited to the batch's key range. When
        keys increase over time, as positions and most order ids do, Parquet then skips older files.
        `earlier_only` excludes the batch itself, for callers that use it to filter the history.
        """
        slot_bounds = self._footprint(batch_df)
        history_df = self.read(slot_bounds, reach_ms)
        if self.key != "ts":
            history_df = history_df.filter(self._has_key_of(slot_bounds, reach_ms))
        with meanwhile(partial(self._add, batch_df, slot_bounds)):
            yield (
                history_df
                if earlier_only
                else history_df.union(files.conform_to_schema(batch_df, self.schema))
            )

    @contextmanager
    def first_deliveries(
        self, batch_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> Iterator[DataFrame]:
        """Record a batch's keys and yield its rows, deduplicated within and across batches.

        A duplicate has the same event time as its original, so checking the keys stored for that
        time detects it however late it arrives. The journal's schema must consist of `keys`, `ts`
        and `batch_id`.
        """
        with cached(batch_df), self.recording(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        ) as history_df:
            seen_keys_df = (
                history_df.filter(F.col("batch_id") < batch_id).select(*keys).distinct()
            )
            yield earliest(batch_df, keys, ["ts"]).join(
                seen_keys_df, list(keys), "left_anti"
            )
