"""Configure and start streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlane.sources.files import Folder

# These jobs use no watermark because late messages must never be dropped. State therefore grows
# with key cardinality and is stored on disk. Values already set on the session take precedence.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, the default checkpoint manager spawns several processes per file rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# This AQE rule would drop the observed metrics of a batch whose messages are all filtered out.
_PRESERVE_METRICS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    ),
}

_QUERY_START_LOCK = Lock()

BatchWriter = Callable[[DataFrame, str], None]
"""Callback that takes a micro-batch and its load ID, which is stable across batch retries."""


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger configuration for running a streaming job.

    Progress and state are saved under `checkpoint`, which must be on shared storage; a restarted
    job resumes from it. If `every` is a trigger interval such as "10 seconds", the job runs until
    stopped. If it is unset, the job processes all available data and terminates.
    """

    checkpoint: str
    every: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        is_local = Folder(spark, self.checkpoint).path.startswith("file:")
        settings = (
            _ROCKSDB_STATE_CONF
            | _PRESERVE_METRICS_CONF
            | (_LOCAL_CHECKPOINT_CONF if is_local else {})
        )
        with _apply_default_conf(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, stream: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start a query that passes each batch's new rows or updated aggregates to `write_batch`."""
        query_id: Future[str] = Future()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, f"{query_id.result()}-{batch_id}")

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        query = self.start(stream.sparkSession, writer)
        query_id.set_result(query.id)
        return query


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` unset on the session. A query copies them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
