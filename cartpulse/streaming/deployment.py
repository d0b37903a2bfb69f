"""Deployment configuration and orchestration helpers for streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartpulse.sources.warehouse import Warehouse

BATCH_SECONDS = 5


@dataclass(frozen=True)
class Deployment:
    """Storage locations and trigger settings for one or more streaming jobs.

    Attributes:
        source: Input location: a landing folder, a topic location or a data folder.
        output: Root of the output warehouse.
        checkpoint: Checkpoint root, with one subfolder per job. Must stay paired with `output`.
        continuous: Run until stopped, rather than process the available input and stop.
        batch_seconds: Trigger interval of a continuous job.
        files_per_batch: Maximum input files per batch, to process a backlog incrementally.
        replay_batches: Approximate number of batches in which to replay a stored feed.
    """

    spark: SparkSession
    source: str
    output: str
    checkpoint: str
    continuous: bool = False
    batch_seconds: int = BATCH_SECONDS
    files_per_batch: int | None = None
    replay_batches: int | None = None

    @classmethod
    def draining(
        cls,
        spark: SparkSession,
        source: str,
        output: str | None,
        replay_batches: int | None = None,
    ) -> "Deployment":
        """Create an `availableNow` deployment that stores its checkpoints under its output."""
        warehouse = Warehouse(spark, output)
        checkpoint = warehouse.path("checkpoints")
        return cls(
            spark, source, warehouse.root, checkpoint, replay_batches=replay_batches
        )

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds the output tables."""
        return Warehouse(self.spark, self.output)


def as_queries(queries: StreamingQuery | list[StreamingQuery]) -> list[StreamingQuery]:
    """Normalize a job's query or queries to a list."""
    return queries if isinstance(queries, list) else [queries]


def _stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        _stop_all(queries)


def start_stages(
    deployment: Deployment,
    *stages: Sequence[Callable[[], StreamingQuery | list[StreamingQuery]]]
) -> list[StreamingQuery]:
    """Start stages of jobs in order, waiting for each stage unless the deployment is continuous.

    If a job fails to start, those already running are stopped.
    """
    queries = []
    with ExitStack() as on_failure:
        on_failure.callback(_stop_all, queries)
        for stage in stages:
            for start_job in stage:
                queries.extend(as_queries(start_job()))
            if not deployment.continuous:
                await_all(queries)
        on_failure.pop_all()
    return queries
