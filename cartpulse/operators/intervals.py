"""Sliding windows and range joins in linear time.

Each input row represents the interval `[start, start + length)` on an integer axis, such as the
windows that contain an action or the times at which an order can match a line. The axis is split
into blocks of the same length. An interval *opens* in one block and extends to its end, then covers
the next block from its start until it *closes*. All computation is local to a block, so each row is
duplicated into two blocks rather than into every window, no row pairs are generated, and a hot key
is spread over as many tasks as it has blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.numbers import bucket_index
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.ordered import max_after, max_before, with_scans

Length = Column | int

_SLICES_PER_BLOCK = 256


def split_at_block_boundary(df: DataFrame, start: Column, length: Length) -> DataFrame:
    """Emit each row twice: for the `block` where it `opens` and for the one where it `closes`."""
    exploded = df.withColumn("_closing", F.explode(F.array(F.lit(False), F.lit(True))))
    is_closing = F.col("_closing")
    return exploded.withColumns(
        {
            "block": bucket_index(start, length) + is_closing.cast("int"),
            "opens": F.when(~is_closing, start),
            "closes": F.when(is_closing, start + length),
        }
    ).drop("_closing")


def union_intervals(
    df: DataFrame, keys: Sequence[str], start: Column, length: Length
) -> DataFrame:
    """Union each key's intervals. A `block` is covered before `closes` and from `opens` onward."""
    bounds = F.min("opens").alias("opens"), F.max("closes").alias("closes")
    return (
        split_at_block_boundary(df, start, length).groupBy(*keys, "block").agg(*bounds)
    )


def to_count_deltas(segments: DataFrame, length: Length) -> DataFrame:
    """Convert `split_at_block_boundary` or `union_intervals` rows to count deltas (`at`, `step`)."""
    is_carried_over = F.col("closes").isNotNull()
    deltas = [
        (F.when(is_carried_over, F.col("block") * length), 1),
        (F.when(is_carried_over, F.least("closes", "opens")), -1),
        (F.col("opens"), 1),
    ]
    structs = [
        F.struct(position.alias("at"), F.lit(delta).alias("step"))
        for position, delta in deltas
    ]
    return segments.select("*", F.inline(F.array(*structs))).filter(
        F.col("at").isNotNull()
    )


def _accumulate_runs(
    deltas: DataFrame, keys: Sequence[str], length: Length
) -> DataFrame:
    """Compute a running sum of deltas per block. Only the last delta at a point starts a run."""
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        "block",
        F.col("at").alias("run_start"),
        F.coalesce(
            F.lead("at").over(block_window), (F.col("block") + 1) * length
        ).alias("run_end"),
        F.sum("step").over(running_window).alias("level"),
    )
    return runs.filter((F.col("level") > 0) & (F.col("run_end") > F.col("run_start")))


def sliding_count(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    length: Length,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return runs `[run_start, run_end)` with a constant count (`level`) of overlapping intervals.

    Blocks are hashed into `num_partitions` partitions. By default, Spark chooses the number.
    """
    # Pre-aggregation limits a block to three deltas per point, regardless of key skew.
    counts = df.groupBy(*keys, start.alias("_start")).agg(F.count("*").alias("_count"))
    segments = split_at_block_boundary(counts, F.col("_start"), length)
    block_keys = [*keys, "block"]
    partitioned = (
        segments.repartition(num_partitions, *block_keys)
        if num_partitions
        else segments.repartition(*block_keys)
    )
    deltas = to_count_deltas(partitioned, length).withColumn(
        "step", F.col("step") * F.col("_count")
    )
    return _accumulate_runs(deltas, keys, length)


def sliding_count_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, start: Column, length: Length
) -> DataFrame:
    """Like `sliding_count`, but `level` is the exact distinct count of `value_col`."""
    deltas = to_count_deltas(
        union_intervals(df, [*keys, value_col], start, length), length
    )
    # Pre-aggregation limits a block to `length` rows, regardless of key skew.
    net_deltas = deltas.groupBy(*keys, "block", "at").agg(F.sum("step").alias("step"))
    return _accumulate_runs(net_deltas, keys, length)


def with_covered(
    probes: DataFrame,
    position: Column,
    intervals: DataFrame,
    keys: Sequence[str],
    length: int,
) -> DataFrame:
    """Add `covered`: whether `position` lies in the `union_intervals` result for the probe's key."""
    joined = lookup_join(
        probes.withColumn("block", bucket_index(position, length)),
        intervals,
        [*keys, "block"],
    )
    is_covered = F.coalesce(
        (position >= F.col("opens")) | (position < F.col("closes")), F.lit(False)
    )
    return joined.select(*probes.columns, is_covered.alias("covered"))


def max_within_tolerance(
    probes: DataFrame,
    candidates: DataFrame,
    key: str,
    position_col: str,
    value_col: str,
    tolerance: int,
) -> DataFrame:
    """For each probe, find its key's maximum `value_col` within `tolerance` on `position_col`.

    Unmatched probes are dropped. Both sides are unioned and ordered per block, and the result is the
    maximum candidate that opens before the probe or closes after it. Blocks are scanned in slices.
    """
    length = 2 * tolerance + 1
    segments = split_at_block_boundary(
        candidates.select(key, position_col, value_col),
        F.col(position_col) - tolerance,
        length,
    ).select(
        key,
        "block",
        F.coalesce("opens", F.col("closes") - 1).alias(position_col),
        F.when(F.col("opens").isNull(), 1).otherwise(-1).alias("_side"),
        value_col,
    )
    bucketed_probes = probes.withColumns(
        {"block": bucket_index(position_col, length), "_side": F.lit(0)}
    )
    scanned = with_scans(
        bucketed_probes.unionByName(segments, allowMissingColumns=True).filter(
            F.col(key).isNotNull()
        ),
        [key, "block"],
        [position_col, "_side"],
        bucket_index(position_col, length // _SLICES_PER_BLOCK + 1),
        _opened=max_before(F.when(F.col("_side") < 0, F.col(value_col))),
        _closing=max_after(F.when(F.col("_side") > 0, F.col(value_col))),
    )
    max_value = F.greatest("_opened", "_closing")
    matched = scanned.filter((F.col("_side") == 0) & max_value.isNotNull())
    return matched.select(*probes.columns, max_value.alias(value_col))


def merge_spans(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Group each key's spans `[start_ts, end_ts]` that are at most `max_gap` apart.

    Adds a `span_group` number. One task handles all of a key's spans, so pre-aggregate by time bucket.
    """
    key_window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("_apart", F.col("start_ts") - previous_max_end > max_gap)
    return flagged.withColumn("span_group", F.count_if("_apart").over(key_window)).drop(
        "_apart"
    )
