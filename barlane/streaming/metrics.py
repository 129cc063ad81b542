"""Record streaming progress metrics in a table for capacity planning and alerting."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce
from queue import SimpleQueue
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from barlane.functions.sql import with_columns, literal, to_aliased_columns
from barlane.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema_of
from barlane.sources.tables import Table
from barlane.workspace import materialize

PROGRESS_SCHEMA = schema_of(
    query_id=STRING,
    batch_id=BIGINT,
    started_at=TIMESTAMP,
    input_rows=BIGINT,
    rows_per_second=DOUBLE,
    batch_millis=BIGINT,
    write_millis=BIGINT,
    backlog_rows=BIGINT,
)


class _ProgressBuffer(StreamingQueryListener):
    """Buffer progress events until consumed, since a query retains only its most recent ones."""

    def __init__(self) -> None:
        self._waiting: SimpleQueue[str] = SimpleQueue()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._waiting.put(event.progress.json)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._waiting.put(json.dumps({"runId": str(event.runId)}))

    def of(self, query: StreamingQuery) -> Iterator[list[dict[str, Any]]]:
        """Yield lists of buffered progress events for completed batches until `query` terminates."""
        terminated = False
        while not terminated:
            raw_events = [
                self._waiting.get() for _ in range(max(self._waiting.qsize(), 1))
            ]
            query_events = [
                event
                for event in map(json.loads, raw_events)
                if event["runId"] == query.runId
            ]
            terminated = any("batchId" not in event for event in query_events)
            # Skip idle triggers, which Spark reports under the ID of the next batch.
            if batches := [
                event
                for event in query_events
                if "addBatch" in event.get("durationMs", ())
            ]:
                yield batches


def record_progress(
    start: Callable[[], StreamingQuery],
    metrics: Table,
    *,
    count_messages: Callable[[], int] | None = None,
) -> None:
    """Start a query and append one row per batch to `metrics`, blocking until it terminates.

    For a broker source, the backlog is derived from the reported end offsets. For other sources,
    pass `count_messages`, which returns the total number of messages the job has to read. If the
    query fails, its completed batches are recorded before the error is raised.
    """
    listener = _ProgressBuffer()
    streams = metrics.spark.streams
    streams.addListener(listener)
    try:
        query = start()
        existing_metrics = metrics.read().filter(f"query_id = {literal(query.id)}")
        (rows_read,) = existing_metrics.selectExpr("nvl(sum(input_rows), 0)").first()
        for batches in listener.of(query):
            total_messages, rows = count_messages() if count_messages else None, []
            for batch in batches:
                rows_read += batch["numInputRows"]
                backlog = (
                    offset_lag(batch)
                    if total_messages is None
                    else total_messages - rows_read
                )
                rows.append(_to_progress_row(batch, backlog))
            metrics.append(
                metrics.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1)
            )
        query.awaitTermination()
    finally:
        streams.removeListener(listener)


def offset_lag(progress: dict[str, Any]) -> int | None:
    """Return a batch's total lag behind the broker's latest offsets, or None if not reported."""
    partition_lags = [
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in progress["sources"]
        if isinstance(source.get("latestOffset"), dict)
        for topic, partitions in source["latestOffset"].items()
        if isinstance(partitions, dict)
        for partition, latest_offset in partitions.items()
    ]
    return sum(partition_lags) if partition_lags else None


def count_outcomes(table: Table, rejects: Table) -> DataFrame:
    """Return the `total_rows` ingested so far per `outcome` (accepted, or the reject reason)."""
    outcomes = table.read().selectExpr("'accepted' AS outcome")
    outcomes = outcomes.union(rejects.read().selectExpr("reason"))
    return materialize(
        outcomes.groupBy("outcome").agg(*to_aliased_columns(total_rows="count(*)"))
    )


def added_rows_per_run(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Compute `added_rows` per 1-based `run` from `count_outcomes` snapshots taken after each."""
    run_totals = (
        totals.selectExpr(f"{run} AS run", "*")
        for run, totals in enumerate(snapshots, start=1)
    )
    delta_expr = (
        "total_rows - lag(total_rows, 1, 0) OVER (PARTITION BY outcome ORDER BY run)"
    )
    return with_columns(reduce(DataFrame.union, run_totals), added_rows=delta_expr)


def _to_progress_row(progress: dict[str, Any], backlog: int | None) -> tuple:
    return (
        progress["id"],
        progress["batchId"],
        datetime.fromisoformat(progress["timestamp"]),
        progress["numInputRows"],
        float(progress["processedRowsPerSecond"]),
        progress["durationMs"]["triggerExecution"],
        progress["durationMs"]["addBatch"],
        backlog,
    )
