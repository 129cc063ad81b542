"""Plans that ingest topic messages into tables."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from barlane.functions.sql import to_aliased_columns
from barlane.jobs import ingest
from barlane.jobs.ingest import Loader
from barlane.jobs.publish import publish_stored_history
from barlane.operators.history import latest_feed_bars
from barlane.operators.offsets import ranges_between
from barlane.plans.context import (
    AUDITOR_GROUP,
    LAST_PUBLISH_DATE,
    LOADER_GROUP,
    MAIN_TOPIC,
    PlanOutputs,
    read_repartitioned_messages,
)
from barlane.schemas import BAR_KEY, COMMIT_SCHEMA, REJECT_SCHEMA
from barlane.sources.datasets import read_table, stored_log
from barlane.sources.tables import Table, WarehouseTable
from barlane.streaming import ingest as streaming
from barlane.streaming.metrics import PROGRESS_SCHEMA, record_progress

_OTHER_TOPICS = re.compile(rf"(?s)(?!{MAIN_TOPIC}(?!.)).*")


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the main topic's raw messages by day and return the archive."""
    outputs = PlanOutputs(spark, "read_topic_stream")
    log = stored_log(spark, data_dir)
    archive_path = outputs.path("archive")
    streaming.archive_topics(
        log, [MAIN_TOPIC], archive_path, outputs.run()
    ).awaitTermination()
    return spark.read.schema(streaming.ARCHIVE_SCHEMA).parquet(archive_path)


def read_topic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages consumed by the loader group but not yet by the auditor group."""
    commits = read_table(spark, data_dir, "offset_commits")
    offset_ranges = ranges_between(commits, behind=AUDITOR_GROUP, ahead=LOADER_GROUP)
    return stored_log(spark, data_dir).read(None, offset_ranges)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored bars, then the overlapping feed bars, to a new table and return it."""
    table = PlanOutputs(spark, "append_table").table("bars")
    table.append(read_table(spark, data_dir, "daily_bars"))
    table.append(latest_feed_bars(read_table(spark, data_dir, "feed_history")))
    return table.read()


def ingest_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into new bar and rejects tables; return both, one row per message."""
    outputs = PlanOutputs(spark, "ingest_tolerant")
    bars = outputs.table("bars")
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    log = stored_log(spark, data_dir)
    streaming.ingest_tolerant(
        log, None, bars, outputs.run(), rejects
    ).awaitTermination()
    return _union_bars_and_rejects(bars, rejects)


def ingest_tolerant_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the loader group's backlog, commit its offsets, and return the bars and rejects."""
    outputs = PlanOutputs(spark, "ingest_tolerant_batch")
    bars = outputs.table("bars")
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    ingest.ingest_backlog(
        stored_log(spark, data_dir),
        None,
        LOADER_GROUP,
        Loader(bars, rejects),
        outputs.table("positions", COMMIT_SCHEMA),
        earlier_commits=read_table(spark, data_dir, "offset_commits"),
    )
    return _union_bars_and_rejects(bars, rejects)


def ingest_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main topic and all others into a populated bar table with two concurrent queries.

    Returns the table's row count (`bar_rows`) per symbol and date.
    """
    outputs = PlanOutputs(spark, "ingest_shared_table")
    table = outputs.table("bars", rows=read_table(spark, data_dir, "daily_bars"))
    log = stored_log(spark, data_dir)
    queries = [
        streaming.ingest_tolerant(
            log, [MAIN_TOPIC], table, outputs.run("main_progress")
        ),
        streaming.ingest_tolerant(
            log, _OTHER_TOPICS, table, outputs.run("others_progress")
        ),
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return table.read().groupBy(*BAR_KEY).agg(*to_aliased_columns(bar_rows="count(*)"))


def ingest_live_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion as a service until it catches up and return the connector-backed table.

    This mirrors the deployed job: a recurring trigger, with options passed through to the source
    and sink. The stored log stands in for a `KafkaLog`, and ORC for a warehouse connector.
    """
    outputs = PlanOutputs(spark, "ingest_live_broker")
    log = replace(
        stored_log(spark, data_dir), stream_options={"maxBytesPerTrigger": str(2 << 30)}
    )
    warehouse = WarehouseTable(
        spark, "orc", {"path": outputs.path("bars"), "compression": "lz4"}
    )
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    run_config = outputs.run(every="100 milliseconds")
    query = streaming.ingest_tolerant(log, None, warehouse, run_config, rejects)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return warehouse.read()


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tolerant ingestion and return throughput and backlog metrics for each micro-batch."""
    outputs = PlanOutputs(spark, "stream_progress_metrics")
    log = stored_log(spark, data_dir)
    metrics = outputs.table("metrics", PROGRESS_SCHEMA)
    start_query = partial(
        streaming.ingest_tolerant, log, None, outputs.table("bars"), outputs.run()
    )
    record_progress(start_query, metrics, count_messages=cache(log.read().count))
    return metrics.read()


def publish_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish for two dates a week apart, stream the topic into a new bar table and return it."""
    outputs = PlanOutputs(spark, "publish_and_ingest")
    log = outputs.log()
    history = read_table(spark, data_dir, "feed_history")
    universe = read_table(spark, data_dir, "symbol_universe")
    for as_of in (LAST_PUBLISH_DATE - timedelta(weeks=1), LAST_PUBLISH_DATE):
        publish_stored_history(history, universe, log, MAIN_TOPIC, as_of=as_of)
    bars = outputs.table("bars")
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    streaming.ingest_tolerant(
        log, [MAIN_TOPIC], bars, outputs.run(), rejects
    ).awaitTermination()
    return bars.read()


def ingest_new_bars_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only bars with new (symbol, date) keys to a copy of the bar table and return them."""
    stored_bars = read_table(spark, data_dir, "daily_bars")
    table = PlanOutputs(spark, "ingest_new_bars_only").table("bars", rows=stored_bars)
    return ingest.ingest_new_bars(read_repartitioned_messages(spark, data_dir), table)


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages, repair and retry the rejects, and return the recovered bars."""
    outputs = PlanOutputs(spark, "replay_rejects")
    bars = outputs.table("bars")
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    ingest.ingest_batch(stored_log(spark, data_dir), None, Loader(bars, rejects))
    return ingest.replay_rejects(
        rejects, bars, outputs.table("still_rejected", REJECT_SCHEMA)
    )


def _union_bars_and_rejects(bars: Table, rejects: Table) -> DataFrame:
    rejected_messages = rejects.read().selectExpr("msg_value", "reason")
    return bars.read().unionByName(rejected_messages, allowMissingColumns=True)
