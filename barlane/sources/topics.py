"""Message logs backed by Kafka topics or by a directory of Parquet files."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from barlane.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_aliased_columns,
    is_in,
)
from barlane.operators.offsets import OffsetRanges, end_offsets, filter_offset_ranges
from barlane.operators.partitioning import has_low_parallelism, repartition_messages
from barlane.schemas import MESSAGE_SCHEMA, OFFSET_RANGE_SCHEMA
from barlane.sources.files import Folder, escape_glob
from barlane.workspace import materialize, stage

Topics = Sequence[str] | re.Pattern[str] | None
"""A subscription: topic names, a regex matching full topic names, or None for all topics."""

_BATCH_BYTES_PER_CORE = 256 << 20
_BATCH_MESSAGES_PER_CORE = 1_000_000
# By default Spark skips files over a week older than the newest one, such as restored files.
_READ_ALL_FILES_OPTIONS = {"maxFileAge": "365000d", "recursiveFileLookup": "true"}
_END_OFFSETS_FILE = "_end_offsets.json"
# The Kafka connector's sentinel values for a partition's earliest and latest offsets.
_EARLIEST, _LATEST = -2, -1


class Start(StrEnum):
    """Where a stream starts when it has no checkpointed offsets."""

    EARLIEST = "earliest"
    LATEST = "latest"


class MessageLog(Protocol):
    """A set of topics whose messages follow `MESSAGE_SCHEMA`.

    Readers that parse the messages should set `parallel`, since a topic often has fewer
    partitions than the cluster has cores.
    """

    def read(
        self,
        topics: Topics = None,
        ranges: OffsetRanges | None = None,
        *,
        parallel: bool = False,
    ) -> DataFrame:
        """Read the currently available messages, optionally limited to `ranges`."""

    def stream(
        self,
        topics: Topics = None,
        *,
        start: Start = Start.EARLIEST,
        checkpoint: str | None = None,
        parallel: bool = False,
    ) -> DataFrame:
        """Read the messages as a stream, for a job whose checkpoint location is `checkpoint`."""

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append rows of `msg_key` and `msg_value`, blocking until all are stored."""


@dataclass(frozen=True)
class FolderLog:
    """Messages stored as Parquet files under `path`, as an archive or a stand-in for a broker.

    Each topic supports one publisher at a time, and no external files may be added after its first
    publish. `stream_options` are passed to Spark's file source. Unless they set a batch limit, a
    batch reads 256 MB of files per core, so that a large backlog is checkpointed incrementally.
    """

    spark: SparkSession
    path: str
    partitions: int = 3
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> FolderLog:
        """Create the directory if needed, so that readers can start before any publisher."""
        Folder(self.spark, self.path).make()
        return self

    def read(
        self,
        topics: Topics = None,
        ranges: OffsetRanges | None = None,
        *,
        parallel: bool = False,
    ) -> DataFrame:
        """Read the stored messages, pushing topic and offset filters down to the Parquet scan."""
        source_df = self._stored()
        messages = _filter_topics(source_df, topics)
        if ranges is not None:
            messages = filter_offset_ranges(messages, ranges)
        return (
            repartition_messages(messages)
            if parallel and has_low_parallelism(source_df)
            else messages
        )

    def stream(
        self,
        topics: Topics = None,
        *,
        start: Start = Start.EARLIEST,
        checkpoint: str | None = None,
        parallel: bool = False,
    ) -> DataFrame:
        """Stream messages from existing files and from files that arrive later."""
        log_dir = Folder(self.spark, self.path)
        parent, name = escape_glob(log_dir.path).rsplit("/", 1)
        # The file source accepts a directory or a glob, but not a plain path to a single file.
        source_path = f"{parent}/{{{name}}}" if log_dir.is_file() else log_dir.path
        reader = self.spark.readStream.options(**self._bounded_stream_options())
        source_df = reader.schema(MESSAGE_SCHEMA).parquet(source_path)
        messages = _filter_topics(source_df.selectExpr(*MESSAGE_SCHEMA.names), topics)
        if (ranges := self._first_start(topics, Start(start), checkpoint)) is not None:
            messages = filter_offset_ranges(messages, ranges)
        return (
            repartition_messages(messages)
            if parallel and has_low_parallelism(self._stored())
            else messages
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append messages without a shuffle. Equal keys go to one partition and keep their order.

        Each task assigns offsets starting from the cumulative count of the preceding tasks. The
        files are committed as one directory, along with the end offsets for the next publish.
        """
        log_dir = Folder(self.spark, self.path)
        prefix = _topic_folder_prefix(topic)
        published_dirs = sorted(log_dir.find(f"{prefix}-*"))
        offsets = self._end_offsets(log_dir, topic, published_dirs)
        partition_expr = f"pmod(xxhash64(nvl(msg_key, msg_value)), {self.partitions}) AS msg_partition"
        row_id_expr = "monotonically_increasing_id() AS place"
        indexed_df = materialize(
            messages.selectExpr("msg_key", "msg_value", partition_expr, row_id_expr)
            .sortWithinPartitions("msg_partition", "place")
            .selectExpr("* EXCEPT (place)", "spark_partition_id() AS task", row_id_expr)
        )
        task_stats = indexed_df.groupBy("msg_partition", "task")
        task_stats = task_stats.agg(
            *to_aliased_columns(size="count(*)", last_place="max(place)")
        )
        task_window = "OVER (PARTITION BY msg_partition ORDER BY task)"
        base_offset = f"array({comma_separated(f'{offset}L' for offset in offsets)})[int(msg_partition)]"
        end_offset = f"{base_offset} + sum(size) {task_window}"
        task_stats = stage(
            with_columns(
                task_stats, end_offset=end_offset, next=f"lead(task) {task_window}"
            )
        )
        output_df = indexed_df.join(task_stats, ["msg_partition", "task"]).selectExpr(
            f"{literal(topic)} AS topic",
            "msg_partition",
            "end_offset - 1 - (last_place - place) AS msg_offset",
            "current_timestamp() AS msg_ts",
            "msg_key",
            "msg_value",
        )
        for last_task in task_stats.filter("next IS NULL").collect():
            offsets[last_task.msg_partition] = last_task.end_offset
        with log_dir.scratch() as staging_dir:
            output_df.write.parquet(f"{log_dir.path}/{staging_dir}sent")
            log_dir.write_text(
                f"{staging_dir}sent/{_END_OFFSETS_FILE}", json.dumps(offsets)
            )
            sequence_number = (
                int(published_dirs[-1].rpartition("-")[2]) + 1 if published_dirs else 0
            )
            log_dir.move(
                f"{staging_dir}sent", f"{log_dir.path}/{prefix}-{sequence_number:012}"
            )

    def _end_offsets(
        self, log_dir: Folder, topic: str, published_dirs: list[str]
    ) -> list[int]:
        """Return each partition's end offset. Only externally written topics need a one-time scan."""
        offsets: dict[int, int] = {}
        if published_dirs:
            offsets = dict(
                enumerate(
                    json.loads(
                        log_dir.read_text(f"{published_dirs[-1]}/{_END_OFFSETS_FILE}")
                    )
                )
            )
        elif set(log_dir.find("[!_.]*")) - set(log_dir.find("sent-*")):
            offsets = dict(end_offsets(self.read([topic])).drop("topic").collect())
        return [
            offsets.get(partition_id, 0)
            for partition_id in range(max(self.partitions, len(offsets)))
        ]

    def _bounded_stream_options(self) -> dict[str, str]:
        options = _READ_ALL_FILES_OPTIONS | dict(self.stream_options)
        if {"maxFilesPerTrigger", "maxBytesPerTrigger"} & set(options):
            return options
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return {"maxBytesPerTrigger": str(batch_bytes), **options}

    def _stored(self) -> DataFrame:
        source_df = (
            self.spark.read.options(**_READ_ALL_FILES_OPTIONS)
            .schema(MESSAGE_SCHEMA)
            .parquet(self.path)
        )
        return source_df.selectExpr(*MESSAGE_SCHEMA.names)

    def _first_start(
        self, topics: Topics, start: Start, checkpoint: str | None
    ) -> OffsetRanges | None:
        """Return the starting offsets fixed by the job's first run, or None for the earliest."""
        if checkpoint is None:
            if start is Start.LATEST:
                raise ValueError("starting at the latest offsets needs a checkpoint")
            return None
        offsets_dir = Folder(self.spark, f"{checkpoint}/start_offsets")
        if not offsets_dir.find("*.parquet"):
            if (
                start is Start.EARLIEST
                or Folder(self.spark, f"{checkpoint}/metadata").exists()
            ):
                return None
            start_offsets = end_offsets(self.read(topics)).selectExpr(
                "topic",
                "msg_partition",
                "end_offset AS from_offset",
                "bigint(NULL) AS to_offset",
            )
            # One row per topic partition. Use a single file so that the write is atomic.
            start_offsets.repartition(1).write.mode("append").parquet(offsets_dir.path)
        return OffsetRanges(
            self.spark.read.schema(OFFSET_RANGE_SCHEMA).parquet(offsets_dir.path)
        )


@dataclass(frozen=True)
class KafkaLog:
    """Topics on a broker, accessed through Spark's Kafka connector.

    `client` holds Kafka client settings such as `security.protocol` or `sasl.jaas.config`.
    `stream_options` holds connector options such as `maxOffsetsPerTrigger`, which defaults to one
    million per core. The connector needs offsets for all partitions or none, so reading ranges
    together with all other partitions requires the topics' `partition_counts`.
    """

    spark: SparkSession
    servers: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    stream_options: Mapping[str, str] = field(default_factory=dict)
    partition_counts: Mapping[str, int] = field(default_factory=dict)
    format: str = "kafka"

    def read(
        self,
        topics: Topics = None,
        ranges: OffsetRanges | None = None,
        *,
        parallel: bool = False,
    ) -> DataFrame:
        """Read the currently available messages, fetching only the offsets in `ranges` if given."""
        options = self._reader_options(topics, parallel)
        if ranges is not None:
            topic_bounds = self._bounds(topics, ranges)
            if not topic_bounds:
                return self.spark.createDataFrame([], MESSAGE_SCHEMA)
            options = {
                key: value for key, value in options.items() if "subscribe" not in key
            }
            options["assign"] = json.dumps(
                {topic: list(topic_bounds[topic]) for topic in topic_bounds}
            )
            for index, option in enumerate(("startingOffsets", "endingOffsets")):
                options[option] = json.dumps(
                    {
                        topic: {
                            partition_id: bounds[index]
                            for partition_id, bounds in partitions.items()
                        }
                        for topic, partitions in topic_bounds.items()
                    }
                )
        return _from_connector(
            self.spark.read.format(self.format).options(**options).load()
        )

    def stream(
        self,
        topics: Topics = None,
        *,
        start: Start = Start.EARLIEST,
        checkpoint: str | None = None,
        parallel: bool = False,
    ) -> DataFrame:
        """Read the messages as a stream. The connector checkpoints its own starting offsets."""
        max_offsets = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {
            **self._reader_options(topics, parallel),
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.stream_options,
            "startingOffsets": Start(start).value,
        }
        return _from_connector(
            self.spark.readStream.format(self.format).options(**options).load()
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Send the messages. Each task waits for the broker to acknowledge its records."""
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        writer = records.write.format(self.format).mode("append")
        writer.options(**self._client_options(), topic=topic).save()

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def _reader_options(self, topics: Topics, parallel: bool) -> dict[str, str]:
        options = self._client_options()
        if topics is None or isinstance(topics, re.Pattern):
            options["subscribePattern"] = topics.pattern if topics else ".*"
        else:
            options["subscribe"] = ",".join(_topic_names(topics))
        if parallel:
            options["minPartitions"] = str(self.spark.sparkContext.defaultParallelism)
        return options

    def _bounds(
        self, topics: Topics, ranges: OffsetRanges
    ) -> dict[str, dict[int, tuple]]:
        """Return the start and end offsets to read, keyed by topic and partition."""
        topic_bounds: dict[str, dict[int, tuple]] = {}
        if ranges.others:
            if not (
                isinstance(topics, Sequence)
                and set(topics) <= set(self.partition_counts)
            ):
                raise ValueError(
                    "a backlog is read from named topics with known partition counts"
                )
            for topic in topics:
                partition_ids = range(self.partition_counts[topic])
                topic_bounds[topic] = dict.fromkeys(partition_ids, (_EARLIEST, _LATEST))
        bounds = _filter_topics(ranges.bounds, topics).select(
            *OFFSET_RANGE_SCHEMA.names
        )
        for topic, partition_id, start, end in bounds.collect():
            partitions, start = topic_bounds.setdefault(topic, {}), max(start or 0, 0)
            partitions[partition_id] = start or _EARLIEST, (
                _LATEST if end is None else end
            )
            if end is not None and end <= start:
                del partitions[partition_id]
        return {
            topic: partitions
            for topic, partitions in topic_bounds.items()
            if partitions
        }


def _topic_folder_prefix(topic: str) -> str:
    """Return the prefix of a topic's published directories, hashed so that any name is path-safe."""
    return f"sent-{hashlib.sha256(topic.encode()).hexdigest()[:16]}"


def _topic_names(topics: Sequence[str]) -> Sequence[str]:
    if isinstance(topics, str):
        raise TypeError("topics must be a list of names, not one name")
    return topics


def _filter_topics(df: DataFrame, topics: Topics) -> DataFrame:
    if isinstance(topics, re.Pattern):
        return df.filter("topic RLIKE " + literal(rf"\A(?:{topics.pattern})\z"))
    return df if topics is None else df.filter(is_in("topic", _topic_names(topics)))


def _from_connector(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "topic",
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_ts",
        "key AS msg_key",
        "value AS msg_value",
    )
