"""Streaming jobs for topic ingestion, raw message archiving and routing by symbol universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlane.functions.dates import utc_date
from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.jobs.ingest import Loader
from barlane.operators.bars import accepted_bars
from barlane.operators.validation import Policy
from barlane.schemas import DATE, MESSAGE_SCHEMA, STRING, TRACED_BAR_SCHEMA, schema_of
from barlane.sources.tables import Sink
from barlane.sources.topics import MessageLog, Start, Topics
from barlane.streaming.runner import Run
from barlane.workspace import cached, stage

ARCHIVE_SCHEMA = schema_of(MESSAGE_SCHEMA, msg_day=DATE)
LISTED_BAR_SCHEMA = schema_of(TRACED_BAR_SCHEMA, peer_group=STRING)


def ingest_stream(
    log: MessageLog,
    topics: Topics,
    loader: Loader,
    run: Run,
    *,
    start: Start = Start.EARLIEST,
) -> StreamingQuery:
    """Stream `topics` into the loader's tables using its validation policy.

    The job is stateless and keeps duplicate and late messages. Multiple jobs may share a table.
    After a crash the last batch is loaded again, unless the tables are partitioned `BY_LOAD`,
    which gives exactly-once writes. `start` applies only if there is no checkpointed progress.
    """
    messages = log.stream(topics, start=start, checkpoint=run.checkpoint, parallel=True)
    return run.for_each_batch(loader.classify(messages), loader.store)


def ingest_passthrough(
    log: MessageLog, topics: Topics, table: Sink, run: Run
) -> StreamingQuery:
    """Load bars as is, with missing fields as null; fail on anything the table cannot store."""
    return ingest_stream(log, topics, Loader(table, policy=Policy.PASSTHROUGH), run)


def ingest_validated(
    log: MessageLog, topics: Topics, table: Sink, run: Run
) -> StreamingQuery:
    """Load complete bars, silently drop incomplete messages and fail on malformed ones."""
    return ingest_stream(log, topics, Loader(table, policy=Policy.VALIDATED), run)


def ingest_tolerant(
    log: MessageLog, topics: Topics, table: Sink, run: Run, rejects: Sink | None = None
) -> StreamingQuery:
    """Load complete bars; send other messages to `rejects` with a reason instead of failing."""
    return ingest_stream(log, topics, Loader(table, rejects, Policy.TOLERANT), run)


def archive_topics(
    log: MessageLog, topics: Topics, output_dir: str, run: Run
) -> StreamingQuery:
    """Archive raw messages to `output_dir` exactly once, partitioned by UTC `msg_day`.

    The archive can be read as a `FolderLog` after the broker's retention has expired.
    """
    messages = with_columns(log.stream(topics), msg_day=utc_date("msg_ts"))
    writer = (
        messages.writeStream.format("parquet")
        .partitionBy("msg_day")
        .option("path", output_dir)
    )
    return run.start(messages.sparkSession, writer)


def route_by_universe(
    messages: DataFrame,
    universe: DataFrame,
    listed_sink: Sink,
    unlisted_sink: Sink,
    run: Run,
) -> StreamingQuery:
    """Append bars for symbols in `universe` to `listed_sink`, with their minimum `peer_group`,
    and all others to `unlisted_sink`. The universe is read once, at job startup."""
    peer_groups = stage(
        universe.groupBy("symbol").agg(
            *to_aliased_columns(peer_group="min(peer_group)", is_listed="true")
        )
    )

    def route_batch(bars: DataFrame, load_id: str) -> None:
        with cached(bars.join(peer_groups, "symbol", "left")) as enriched_bars:
            listed_sink.append(enriched_bars.filter("is_listed"), load_id)
            unlisted_sink.append(enriched_bars.filter("is_listed IS NULL"), load_id)

    return run.for_each_batch(accepted_bars(messages), route_batch)
