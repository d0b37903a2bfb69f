"""Task sizing for stages with high row fan-out."""

import math

from pyspark.sql import DataFrame


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Count `df` and return the task count for about `rows_per_task` each, at least one per core.

    Spark sizes tasks by compressed input bytes, regardless of how much output they produce.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / rows_per_task))
