"""Two-stage aggregation of mergeable summaries for groups that span many tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With a million input tasks, each stage merges at most about this many summaries per key.
_SALT_BUCKETS = 1024


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    summary: Column,
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Return each key's row count as `rows` and its merged `summary`.

    A plain aggregation would send all partial summaries of a key to one task. Merging them per salt
    bucket first leaves the final stage with only one summary per bucket.
    """
    salted = df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS).groupBy(
        *keys, "_lane"
    )
    partials = salted.agg(F.count("*").alias("rows"), summary.alias("summary"))
    return partials.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), merge(F.col("summary")).alias("summary")
    )
