"""Temporary storage in the cluster's shared folder, for results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartpulse.sources.files import resolve_hadoop_path, write_new_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_tables: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cartpulse-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{shared_folder(spark)}/cartpulse/{prefix}-{uuid.uuid4().hex}"


def _write_temp_table(rows: DataFrame, scoped_tables: list | None) -> DataFrame:
    path = new_folder(rows.sparkSession, "temporary")
    materialized_df = write_new_table(rows, path)
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    if scoped_tables is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_tables.append((file_system, hadoop_path))
    return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size, so
    it broadcasts the table only if it is small. The table is deleted when the enclosing
    `temporary_tables` block exits, or on application exit if there is no such block.
    """
    return _write_temp_table(rows, _scoped_temp_tables.get())


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return the result with an aggregate computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate tables it created."""
    outer_scope_tables = _scoped_temp_tables.get()
    with temporary_tables():
        return _write_temp_table(build_df(), outer_scope_tables)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables that `materialize` creates inside the block and delete them on exit."""
    scoped_tables = []
    token = _scoped_temp_tables.set(scoped_tables)
    try:
        yield
    finally:
        _scoped_temp_tables.reset(token)
        for file_system, hadoop_path in scoped_tables:
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse inside the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
