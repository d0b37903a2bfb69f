"""Shared micro-batch handling for topic consumers: validate, quarantine, process, record metrics."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.plans.ingest.messages import validate_messages, quarantine_messages
from cartpulse.session import run_concurrently
from cartpulse.sources.files import create_single_row_df
from cartpulse.sources.scratch import cached
from cartpulse.sources.warehouse import Table
from cartpulse.streaming.job import Job

logger = logging.getLogger(__name__)


class BatchResult(NamedTuple):
    """Per-batch counts of rows written and of messages that passed the job's filter, if any."""

    stored: int = 0
    passed: int | None = None


def get_progress_table(job: str) -> Table:
    """Return the definition of the table that holds a job's per-batch metrics."""
    schema = (
        "job STRING, batch_id BIGINT, rows_read BIGINT, rows_rejected BIGINT, "
        "rows_filtered BIGINT, rows_stored BIGINT, started_ms BIGINT, duration_ms BIGINT"
    )
    return Table(
        f"progress/{job}", schema, keys=("job", "batch_id"), version=("started_ms",)
    )


def _repartition_to_cores(messages: DataFrame) -> DataFrame:
    """Repartition a batch that has too few partitions, since parsing costs more than a shuffle."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(cores)
        if 2 * messages.rdd.getNumPartitions() < cores
        else messages
    )


def _validate_batch(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Validate a batch of messages, keeping the raw payload only for rejected rows."""
    validated = validate_messages(_repartition_to_cores(messages), topics)
    return validated.withColumn("payload", F.when(F.col("rejected"), F.col("payload")))


def start_consumer(
    job: Job,
    topics: Sequence[str],
    process_batch: Callable[[DataFrame, int], BatchResult],
) -> StreamingQuery:
    """Start a job that consumes the given topics.

    `process_batch` receives each batch's validated messages and batch ID. Messages are parsed once,
    and rejected ones are written to the job's quarantine with the rejection reason.
    """
    warehouse = job.deployment.warehouse

    def handle_batch(messages: DataFrame, batch_id: int) -> None:
        start_time = time.time()
        with cached(_validate_batch(messages, topics)) as validated:
            rows_read, rows_rejected = validated.agg(
                F.count("*"), F.count_if("rejected")
            ).first()
            quarantine_task = partial(
                quarantine_messages, warehouse, job.name, validated.filter("rejected")
            )
            extra_tasks = [quarantine_task] if rows_rejected else []
            main_task = (
                partial(process_batch, validated, batch_id)
                if rows_read > rows_rejected
                else BatchResult
            )
            result = run_concurrently(main_task, *extra_tasks)
        metrics = {
            "job": job.name,
            "batch_id": batch_id,
            "rows_read": rows_read,
            "rows_rejected": rows_rejected,
            "rows_filtered": (
                0
                if result.passed is None
                else rows_read - rows_rejected - result.passed
            ),
            "rows_stored": result.stored,
            "started_ms": int(start_time * 1000),
            "duration_ms": int((time.time() - start_time) * 1000),
        }
        logger.info("batch done: %s", metrics)
        warehouse.open(get_progress_table(job.name)).upsert(
            create_single_row_df(warehouse.spark, **metrics)
        )

    return job.start_batches(job.messages(topics), handle_batch)
