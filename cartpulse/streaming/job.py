"""Sources, checkpointing and query startup for a single streaming job in a deployment."""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartpulse.schemas import TABLES
from cartpulse.session import using_settings
from cartpulse.sources.files import stream_folder
from cartpulse.sources.journal import Journal
from cartpulse.sources.records import table_path
from cartpulse.sources.replay import FeedTransform, stream_in_batches
from cartpulse.sources.scratch import temporary_tables
from cartpulse.sources.topics import of_topics, subscribe
from cartpulse.streaming.deployment import Deployment

_STATE_SETTINGS = {
    # RocksDB keeps state on disk and checkpoints only changes, so state can exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output depends on a watermark, so no-data micro-batches would emit nothing.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _query_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended query settings, excluding any already set on the session."""
    context = spark.sparkContext
    settings = dict(_STATE_SETTINGS)
    if context.master.startswith("local"):
        # The default 200 shuffle partitions would create too many state stores for one machine.
        settings["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Job:
    """A named streaming job. All of its recovery state is stored under the `state` folder."""

    deployment: Deployment
    name: str
    _journals: list[Journal] = field(default_factory=list, init=False, compare=False)

    @property
    def state(self) -> str:
        """The job's checkpoint location, under the deployment's checkpoint root."""
        return f"{self.deployment.checkpoint}/{self.name}"

    @property
    def unique_name(self) -> str:
        """The job name plus a hash of its checkpoint path, to distinguish it across deployments."""
        return f"{self.name}-{zlib.crc32(self.state.encode()):08x}"

    def _stream(self, path: str, table: str, transform: FeedTransform) -> DataFrame:
        deployment = self.deployment
        spark = self.deployment.spark
        schema = TABLES[table]
        if not deployment.replay_batches:
            return transform(
                stream_folder(spark, path, schema, deployment.files_per_batch)
            )
        staging_path = f"{self.state}/replayed/{table}"
        return stream_in_batches(
            spark, path, schema, transform, deployment.replay_batches, staging_path
        )

    def landed(self, table: str) -> DataFrame:
        """Stream the source landing folder using the declared schema of `table`."""
        return self._stream(self.deployment.source, table, _identity)

    def feed(self, table: str, transform: FeedTransform = _identity) -> DataFrame:
        """Stream one table from the source data folder and apply `transform` to it."""
        return self._stream(table_path(self.deployment.source, table), table, transform)

    def messages(self, topics: Sequence[str]) -> DataFrame:
        """Stream the given topics from the source topic location."""
        deployment = self.deployment
        if deployment.replay_batches:
            topic_filter = partial(of_topics, topics=topics)
            return self._stream(deployment.source, "topic_messages", topic_filter)
        return subscribe(
            deployment.spark, deployment.source, topics, deployment.files_per_batch
        )

    def journal(self, name: str, schema: str, key: str = "ts") -> Journal:
        """Open a journal and register it for small-file compaction after each batch."""
        journal = Journal(
            self.deployment.spark, f"{self.state}/journals/{name}", schema, key
        )
        self._journals.append(journal)
        return journal

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the job's query with the deployment's trigger, resuming from its checkpoint."""
        deployment = self.deployment
        if deployment.continuous:
            writer = writer.trigger(
                processingTime=f"{deployment.batch_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        with using_settings(deployment.spark, _query_settings(deployment.spark)):
            return writer.start(
                queryName=self.unique_name, checkpointLocation=self.state
            )

    def start_batches(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each batch's new or changed rows and batch ID.

        The last batch is replayed after a failure, so `handler` must be idempotent.
        """

        def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution, so enable it for the handler's joins.
            aqe_context = using_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            )
            with aqe_context, temporary_tables():
                handler(batch, batch_id)
                for journal in self._journals:
                    journal.merge_recent()

        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(handle_with_cleanup)
        )
