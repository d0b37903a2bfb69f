"""Replay a stored table in batches as input to an incremental job."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.sources import files

# Keeps the staged files of a large feed small enough for a batch to span several tasks.
_MAX_ROWS_PER_FILE = 100_000

# A row-level filter and projection that works on both batch and streaming DataFrames.
FeedTransform = Callable[[DataFrame], DataFrame]


def split_into_loads(feed_df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split a feed into at most `num_loads` consecutive loads of similar size, in arrival order."""
    quantiles = [index / num_loads for index in range(1, num_loads)]
    splits = (
        sorted({int(value) for value in feed_df.approxQuantile("seq", quantiles, 0.01)})
        if quantiles
        else []
    )
    if not splits:
        return [feed_df]
    seq = F.col("seq")
    middle_ranges = [(seq > low) & (seq <= high) for low, high in pairwise(splits)]
    return [
        feed_df.filter(predicate)
        for predicate in [seq <= splits[0], *middle_ranges, seq > splits[-1]]
    ]


def _stage_batch_files(feed_df: DataFrame, num_batches: int, staging_dir: str) -> None:
    """Write a feed as at least `num_batches` files that a stream reads in the feed's order."""
    rows_per_file = min(math.ceil(feed_df.count() / num_batches), _MAX_ROWS_PER_FILE)
    feed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        staging_dir, mode="append"
    )
    files.set_increasing_mtimes(
        feed_df.sparkSession, files.glob(feed_df.sparkSession, f"{staging_dir}/part-*")
    )


def stream_in_batches(
    spark: SparkSession,
    path: str,
    schema: str,
    transform: FeedTransform,
    num_batches: int,
    staging_dir: str,
) -> DataFrame:
    """Stream a stored feed, with `transform` applied, in about `num_batches` micro-batches or more.

    A folder is read in place. The file source never splits a file across batches, so a single-file
    feed is first transformed and split into smaller files under `staging_dir`, which a restarted
    job reuses.
    """
    if files.is_file(spark, path):
        transformed_df = transform(spark.read.schema(schema).parquet(path))
        if not files.exists(spark, f"{staging_dir}/_SUCCESS"):
            _stage_batch_files(transformed_df, num_batches, staging_dir)
        return _stream_rate_limited(
            spark, staging_dir, transformed_df.schema.toDDL(), num_batches
        )
    return transform(_stream_rate_limited(spark, path, schema, num_batches))


def _stream_rate_limited(
    spark: SparkSession, folder: str, schema: str, num_batches: int
) -> DataFrame:
    size_bytes = files.estimate_size_bytes(spark.read.schema(schema).parquet(folder))
    return files.stream_folder(
        spark, folder, schema, bytes_per_batch=math.ceil(size_bytes / num_batches)
    )
