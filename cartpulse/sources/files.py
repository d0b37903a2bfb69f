"""File and Parquet I/O utilities for any Hadoop-compatible file system."""

import datetime
import time
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BATCH_BYTES_PER_CORE = 256 * 2**20

# Max rows per Parquet page, the smallest unit a scan can skip or read. Parquet defaults to 20,000.
PAGE_ROWS = 1000

SUPERSEDED_SUFFIX = ".superseded"

# Inclusive (start, end) date range. None leaves that side unbounded.
DayRange = tuple[datetime.date | None, datetime.date | None]
ALL_DAYS = None, None


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_into(
    spark: SparkSession, paths: Iterable[str], folder: str, levels: int
) -> None:
    """Move files or folders into `folder`, preserving their last `levels` path components."""
    for path in paths:
        file_system, target = resolve_hadoop_path(
            spark, "/".join([folder, *path.split("/")[-levels:]])
        )
        file_system.mkdirs(target.getParent())
        if file_system.exists(target) or not file_system.rename(
            resolve_hadoop_path(spark, path)[1], target
        ):
            raise OSError(f"cannot move {path} to {target.toString()}")


def set_increasing_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times so that a file stream reads `paths` in order."""
    now_ms = time.time_ns() // 1_000_000
    for age_ms, path in enumerate(reversed(paths)):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.setTimes(hadoop_path, now_ms - age_ms, -1)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match `schema`, filling missing columns with null."""
    return df.to(StructType.fromDDL(schema))


def create_single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))").limit(
        0
    )


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet output folder, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return _create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str, **options
) -> DataFrame:
    """Read zero or more Parquet folders into one DataFrame."""
    if not folders:
        return _create_empty_df(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def partition_values(column: Column | str) -> Column:
    """Return an aggregate of the distinct partition values, formatted as in folder names.

    Strings also preserve dates like 0001-01-01, which do not survive a round trip through Python.
    """
    return F.collect_set(column).cast("ARRAY<STRING>")


def read_partitions(
    spark: SparkSession, path: str, schema: str, wanted: Mapping[str, Iterable]
) -> DataFrame:
    """Read selected partitions of a Parquet folder without listing files in the others.

    `wanted` maps each leading partition column to the values to read.
    """
    level_globs = [
        f"{column}={{{','.join(map(str, values))}}}"
        for column, values in wanted.items()
    ]
    return read_folders(
        spark, glob(spark, "/".join([path, *level_globs])), schema, basePath=path
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `path`.

    Micro-batches are limited to `files_per_batch` files if set. Otherwise they have a byte limit
    based on cluster capacity, which `bytes_per_batch` can lower.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = reader.option(
            "maxBytesPerTrigger", min(bytes_per_batch or max_bytes, max_bytes)
        )
    if is_file(spark, path):
        # The file source rejects a single-file path but accepts a glob that matches only that file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.parquet(path)


def _sorted_writer(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrameWriter:
    writer = df.sortWithinPartitions(*dict.fromkeys([*partition_by, *sort_by])).write
    return writer.partitionBy(*partition_by).option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )


def append_rows(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> int:
    """Append `df` to a Parquet folder and return the number of rows written.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Files are
    sorted so that filters on the sort columns can skip row groups and pages.
    """
    observation = Observation()
    balanced_df = df.hint("rebalance", *partition_by).observe(
        observation, F.count("*").alias("rows")
    )
    _sorted_writer(balanced_df, partition_by, sort_by).parquet(path, mode="append")
    return observation.get["rows"]


def _list_partition_folders(
    spark: SparkSession, path: str, partition_by: Sequence[str], days: DayRange
) -> list[str]:
    def in_range(folder: str) -> bool:
        day = folder.rpartition("=")[2]
        return str(days[0] or day) <= day <= str(days[1] or day)

    pattern = "/".join([path, *(f"{column}=*" for column in partition_by)])
    return list(filter(in_range, glob(spark, pattern)))


def move_partitions_to_backup(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    days: DayRange = ALL_DAYS,
) -> None:
    """Move the partitions in `days` to a sibling backup folder so a rerun can be rolled back."""
    backup_dir = f"{path}{SUPERSEDED_SUFFIX}/{time.time_ns()}"
    move_into(
        spark,
        _list_partition_folders(spark, path, partition_by, days),
        backup_dir,
        len(partition_by),
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    *partition_by: str,
    file_format: str = "parquet",
    days: DayRange = ALL_DAYS,
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite the partitions in `days` with `df`, clearing those for which it has no rows.

    Partitions outside the range are unchanged. The date must be the last partition column. Old
    partitions are moved to a backup only after the new ones are fully staged.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    writer = _sorted_writer(df.hint("rebalance", *partition_by), partition_by, sort_by)
    if not exists(spark, path):
        writer.save(path, file_format)
        return
    staging_dir = f"{path}.staging-{time.time_ns()}"
    writer.save(staging_dir, file_format)
    move_partitions_to_backup(spark, path, partition_by, days)
    staged_partitions = _list_partition_folders(
        spark, staging_dir, partition_by, ALL_DAYS
    )
    move_into(spark, staged_partitions, path, len(partition_by))
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    file_system.delete(hadoop_path, True)


def overwrite_partitioned_table(
    df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire table with `df` and read it back."""
    replace_partitions(df, path, partition_by, sort_by=sort_by)
    return read_folder(df.sparkSession, path, df.schema.toNullable().toDDL()).select(
        *df.columns
    )


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a folder that must not exist yet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
