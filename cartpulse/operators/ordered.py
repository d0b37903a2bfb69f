"""Skew-resistant running totals, lag/lead, as-of joins and ranking.

A window partitioned by key sorts all of that key's rows in one task. These operators instead split
each key's rows into consecutive slices. Windows run within each slice, and the carry-over from
other slices comes from a second window over one summary row per slice.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName
from cartpulse.functions.numbers import bucket_index
from cartpulse.functions.times import MINUTE_MS
from cartpulse.operators.versions import latest
from cartpulse.sources.scratch import materialize


class Scan(NamedTuple):
    """An aggregate over preceding or following rows, with a function to merge partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: ColumnOrName, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Aggregate `value` over the key's preceding rows, or following rows if `looks_ahead`."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: ColumnOrName) -> Scan:
    """Sum over preceding rows, or 0 for the first row."""
    return Scan(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def max_before(value: ColumnOrName) -> Scan:
    """Maximum over preceding rows. Acts as `lag` for a struct starting with the sort columns."""
    return Scan(value, F.max, F.greatest)


def min_after(value: ColumnOrName) -> Scan:
    """Minimum over following rows. Acts as `lead` for a struct starting with the sort columns."""
    return Scan(value, F.min, F.least, looks_ahead=True)


def max_after(value: ColumnOrName) -> Scan:
    """Maximum over following rows."""
    return Scan(value, F.max, F.greatest, looks_ahead=True)


def time_slice_id(timestamp_ms: ColumnOrName) -> Column:
    """Return the five-minute slice id, which splits a month of a key's rows over 8,000 ways."""
    return bucket_index(timestamp_ms, 5 * MINUTE_MS)


def with_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed over each key's rows sorted by `order`.

    `slice_id` must be non-decreasing in `order`. Rows with a null key get no carry-over from
    other slices.
    """
    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn("_slice", slice_id)
    summaries = sliced.groupBy(*slice_keys).agg(
        *[scan.aggregate(scan.value).alias(name) for name, scan in scans.items()]
    )
    carry_over = summaries.withColumns(
        {name: scan.over(name, keys, ["_slice"]) for name, scan in scans.items()}
    )
    scan_cols = {
        name: scan.merge(F.col(name), scan.over(scan.value, slice_keys, order))
        for name, scan in scans.items()
    }
    return (
        sliced.join(carry_over, slice_keys, "left")
        .withColumns(scan_cols)
        .drop("_slice")
    )


def with_range_partitions(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Range-partition by `order`, adding the partition id `range` and row offset `place`."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this id are the row offset within the partition.
    row_offset = F.monotonically_increasing_id() % 2**33
    partitioned = ordered.withColumns(
        {"range": F.spark_partition_id(), "place": row_offset}
    )
    # Spark resamples the range boundaries on every evaluation, so materialize to keep them stable.
    return materialize(partitioned)


def with_previous(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add `previous`: a struct of `ts`, `seq` and `columns` of the key's preceding row, if any."""
    previous = max_before(F.struct("ts", "seq", *columns))
    return with_scans(df, [key], ["ts", "seq"], time_slice_id("ts"), previous=previous)


def as_of_join(
    probes: DataFrame, versions: DataFrame, key: str, at: str, name: str
) -> DataFrame:
    """Join each probe row to the version of its key in effect at the timestamp column `at`.

    The match is the row of `versions` with the latest `ts` at or before `at`, with ties broken by
    highest `seq`. It is added as a struct column `name`, null if there is no match. Both inputs are
    unioned into one timeline instead of range-joined, so the cost is linear.
    """
    payload = [
        column for column in versions.columns if column not in (key, "ts", "seq")
    ]
    changes = latest(versions, [key, "ts"], ["seq"]).select(
        key, F.col("ts").alias("_at"), F.struct("ts", "seq", *payload).alias("_version")
    )
    timeline = probes.withColumn("_at", F.col(at)).unionByName(
        changes, allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_probe", F.col("_version").isNull())
    scans = {name: max_before("_version")}
    merged = with_scans(
        timeline, [key], ["_at", "_is_probe"], time_slice_id("_at"), **scans
    )
    return merged.filter("_is_probe").select(*probes.columns, name)


def pair_with_next_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    lookahead: int,
    piece_rows: int = 100_000,
) -> DataFrame:
    """Pair each row's `value_col` (`src`) with those of its key's next `lookahead` rows (`dst`).

    Produces at most `lookahead` pairs per row. Rows are split into chunks of `piece_rows`, each
    overlapping the start of the next, so no task has to sort an entire hot key.
    """
    primary_chunk = bucket_index("position", piece_rows)
    position = F.col("position")
    chunk_ids = F.explode(
        F.sequence(bucket_index(position - lookahead, piece_rows), primary_chunk)
    )
    chunked = with_global_row_number(df, *keys, *order).withColumn("piece", chunk_ids)
    window = Window.partitionBy("piece", *keys).orderBy(position)
    leads = F.array(
        *[F.lead(value_col, offset).over(window) for offset in range(1, lookahead + 1)]
    )
    with_leads = chunked.withColumns({"src": F.col(value_col), "ahead": leads}).filter(
        F.col("piece") == primary_chunk
    )
    return with_leads.select("src", F.explode("ahead").alias("dst")).filter(
        F.col("dst").isNotNull()
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows per key in `order`, with their 1-based `position`.

    For a small `k` Spark applies the limit in every task before the shuffle, so a hot key shuffles
    only `k` rows per task. Use `first_k_per_key` if `k` may be large.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def get_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest `k` for which Spark applies a window group limit before the shuffle."""
    return (
        int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
        - 1
    )


def first_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Like `top_k` in ascending order, but also scales to `k` above the group limit threshold."""
    if k <= get_group_limit_threshold(df):
        return top_k(df, keys, order, k)
    partitioned = with_range_partitions(df, *keys, *order)
    ranked = with_scans(
        partitioned, keys, order, F.col("range"), position=sum_before(F.lit(1))
    )
    first_k = ranked.filter(F.col("position") < k)
    return first_k.select(*df.columns, (F.col("position") + 1).alias("position"))


def with_global_row_number(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add a global 1-based `position` in `order`, collecting only partition sizes to the driver."""
    partitioned = with_range_partitions(df, *order)
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset_array = F.expr(f"array({', '.join(map(str, offsets))})")
    position = offset_array[F.col("range")] + F.col("place")
    return partitioned.select(*df.columns, position.alias("position"))
