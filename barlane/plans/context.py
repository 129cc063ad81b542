"""Shared plan context: input readers, output locations and as-of dates."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlane.operators.bars import clean_bars
from barlane.operators.partitioning import has_low_parallelism, repartition_evenly
from barlane.schemas import BAR_SCHEMA
from barlane.sources.datasets import read_table, stored_log
from barlane.sources.live_tables import TableLayout, LiveTable
from barlane.sources.tables import Partitioning, Table
from barlane.sources.topics import FolderLog
from barlane.streaming.runner import Run
from barlane.workspace import make_unique_path

MAIN_TOPIC = "bars"
REPLAY_TOPIC = "bars_replay"
LOADER_GROUP = "loader"
AUDITOR_GROUP = "auditor"

LAST_LOAD_DATE = date(2024, 9, 30)
LAST_PUBLISH_DATE = date(2024, 10, 31)
SNAPSHOT_AT = datetime(2024, 10, 16, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 8, 1, tzinfo=UTC)


class PlanOutputs:
    """A unique output directory for the tables, topics and checkpoints of one plan run."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.folder = make_unique_path(spark, label)

    def path(self, name: str) -> str:
        """Return a path inside the output directory."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType = BAR_SCHEMA,
        partitioning: Partitioning | None = None,
        *,
        rows: DataFrame | None = None,
    ) -> Table:
        """Create a table, optionally populated with `rows`."""
        table = Table(self.spark, self.path(name), schema, partitioning)
        if rows is not None:
            table.append(rows)
        return table

    def live_table(self, name: str, layout: TableLayout) -> LiveTable:
        """Create a table to be updated by a streaming job."""
        return LiveTable(self.spark, self.path(name), layout)

    def log(self) -> FolderLog:
        """Create a message log to publish to."""
        return FolderLog(self.spark, self.path("log")).create()

    def run(self, name: str = "progress", every: str | None = None) -> Run:
        """Create a runner for one streaming job, checkpointed under `name`."""
        return Run(self.path(name), every)


def read_repartitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored messages, partitioned across the available cores."""
    return stored_log(spark, data_dir).read(parallel=True)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored messages from the earliest offsets, partitioned across the available cores."""
    return stored_log(spark, data_dir).stream(parallel=True)


def read_repartitioned_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded feed replies, repartitioning if the scan has low parallelism."""
    replies = read_table(spark, data_dir, "feed_replies")
    return (
        repartition_evenly(replies, "reply_id")
        if has_low_parallelism(replies)
        else replies
    )


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bar table, keeping one valid bar per symbol and date."""
    return clean_bars(read_table(spark, data_dir, "daily_bars"))
