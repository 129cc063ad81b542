"""The command line: one subcommand per job, and `run` for the ready-made plans."""

from __future__ import annotations

import inspect
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlane.jobs import maintenance
from barlane.jobs.backfill import run_backfill
from barlane.jobs.ingest import Loader, ingest_backlog, ingest_batch
from barlane.jobs.publish import publish_history, publish_stored_history
from barlane.operators.validation import Policy, RecordType
from barlane.plans.index import PLANS
from barlane.schemas import (
    BAR_SCHEMA,
    COMMIT_SCHEMA,
    EQUITY_SERIES,
    LOOKBACK_DAYS,
    REJECT_SCHEMA,
)
from barlane.session import cluster_session, local_session
from barlane.sources.datasets import TABLE_SCHEMAS
from barlane.sources.feed import (
    Fetcher,
    make_live_fetcher,
    make_replay_fetcher,
    make_paged_replay_fetcher,
)
from barlane.sources.files import Folder
from barlane.sources.tables import BY_BAR_MONTH, BY_LOAD, Sink, Table, WarehouseTable
from barlane.sources.topics import FolderLog, KafkaLog, MessageLog, Start
from barlane.streaming.ingest import archive_topics, ingest_stream
from barlane.streaming.metrics import PROGRESS_SCHEMA, record_progress
from barlane.streaming.relay import relay_topics
from barlane.streaming.runner import Run

_BROKER_PREFIX = "kafka://"
_PARTITIONINGS = {"none": None, "month": BY_BAR_MONTH, "load": BY_LOAD}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, plan in PLANS.items():
            print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")
        return
    args.job(local_session(args.local) if args.local else cluster_session(), args)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the universe's recent bars from the feed and publish them."""
    fetcher = _create_live_feed(args) or make_replay_fetcher(
        _read(spark, args.replies, "feed_replies")
    )
    universe = _read_universe(spark, args)
    log = _create_message_log(spark, args)
    report = publish_history(
        universe,
        fetcher,
        log,
        args.topic,
        series=args.series,
        **_get_window_options(args),
    )
    for symbol, detail in report.select("symbol", "detail").dropna().toLocalIterator():
        print(f"could not fetch {symbol!r}: {detail}", file=sys.stderr)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the universe's recent bars from stored feed history."""
    history = _read(spark, args.history, "feed_history")
    universe = _read_universe(spark, args)
    log = _create_message_log(spark, args)
    publish_stored_history(
        history,
        universe,
        log,
        args.topic,
        series=args.series,
        **_get_window_options(args),
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream topics into a table."""
    log = _create_message_log(spark, args)
    run = Run(args.checkpoint, args.every)
    start = partial(
        ingest_stream,
        log,
        args.topics,
        _create_loader(spark, args),
        run,
        start=args.start,
    )
    if args.metrics:
        record_progress(start, Table(spark, args.metrics, PROGRESS_SCHEMA))
    else:
        start().awaitTermination()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load topics into a table in one bounded run: whole, or a reader group's backlog."""
    log = _create_message_log(spark, args)
    loader = _create_loader(spark, args)
    if args.positions:
        positions = Table(spark, args.positions, COMMIT_SCHEMA)
        ingest_backlog(log, args.topics, args.group, loader, positions)
    else:
        ingest_batch(log, args.topics, loader)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Stream the raw messages of topics into a folder, by day."""
    run = Run(args.checkpoint, args.every)
    archive_topics(
        _create_message_log(spark, args), args.topics, args.folder, run
    ).awaitTermination()


def _relay(spark: SparkSession, args: Namespace) -> None:
    """Stream topics into a clean topic keyed by symbol and date, and a dead-letter topic."""
    log = _create_message_log(spark, args)
    run = Run(args.checkpoint, args.every)
    relay_topics(log, args.topics, log, args.clean, args.dead, run).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Fetch the trading days that a bar table lacks from the feed and append them."""
    fetcher = _create_live_feed(args) or make_paged_replay_fetcher(
        _read(spark, args.replies, "backfill_replies")
    )
    calendar = _read(spark, args.calendar, "trading_calendar")
    table = _open_bar_table(spark, args.table)
    as_of = args.as_of or date.today()
    days = run_backfill(_read_universe(spark, args), calendar, fetcher, table, as_of)
    days.groupBy("outcome").count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Remove the exact copies from a bar table."""
    table = _open_bar_table(spark, args.table)
    maintenance.compact_bars(table.read(args.months), table, args.months)


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace the universe's recent rows in a bar table by what the feed now holds."""
    history = _read(spark, args.history, "feed_history")
    universe = _read_universe(spark, args)
    table = _open_bar_table(spark, args.table)
    maintenance.reload_window(table, history, universe, **_get_window_options(args))


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move the rows older than the lookback from a bar table to an archive."""
    table = _open_bar_table(spark, args.table)
    archive = Table(spark, args.archive, BAR_SCHEMA, BY_BAR_MONTH)
    maintenance.expire_old_bars(
        table, archive, as_of=args.as_of, days_kept=args.lookback_days
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan over a folder of stored tables."""
    result = PLANS[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[kind]).parquet(path)


def _read_universe(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.symbols:
        return spark.createDataFrame(
            [(symbol,) for symbol in args.symbols], "symbol string"
        )
    return _read(spark, args.universe, "symbol_universe")


def _create_live_feed(args: Namespace) -> Fetcher | None:
    return (
        make_live_fetcher(pkgutil.resolve_name(args.client), args.concurrency)
        if args.client
        else None
    )


def _get_window_options(args: Namespace) -> dict:
    return {"as_of": args.as_of, "lookback_days": args.lookback_days}


def _open_bar_table(spark: SparkSession, path: str) -> Table:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is no table in {path}")
    return Table(spark, path, BAR_SCHEMA, BY_BAR_MONTH)


def _create_message_log(spark: SparkSession, args: Namespace) -> MessageLog:
    if args.log.startswith(_BROKER_PREFIX):
        servers = args.log.removeprefix(_BROKER_PREFIX)
        counts = (
            dict(zip(args.topics, args.partitions, strict=True))
            if args.partitions
            else {}
        )
        return KafkaLog(
            spark, servers, args.client_settings, args.stream_settings, counts
        )
    return FolderLog(spark, args.log, stream_options=args.stream_settings)


def _create_loader(spark: SparkSession, args: Namespace) -> Loader:
    schema = StructType.fromDDL(args.schema) if args.schema else BAR_SCHEMA
    division = _PARTITIONINGS[args.divide_by]
    table: Sink
    if args.connector:
        table = WarehouseTable(
            spark, args.connector, args.connector_settings, schema, args.name
        )
    else:
        table = Table(spark, args.table, schema, division, name=args.name)
    rejects = None
    if args.rejects:
        by_load_too = BY_LOAD if division is BY_LOAD else None
        rejects = Table(spark, args.rejects, REJECT_SCHEMA, by_load_too)
    required = schema.names if args.required is None else args.required
    return Loader(table, rejects, args.policy, RecordType(schema, required))


def _settings(path: str) -> dict[str, str]:
    """The key=value lines of a file, which keeps passwords off the command line."""
    lines = (line.strip() for line in Path(path).read_text("utf-8").splitlines())
    pairs = (line.split("=", 1) for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, value in pairs}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="barlane", description="Publish and ingest daily price bars."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        subparser.set_defaults(job=job)
        for add_group in groups:
            add_group(subparser)
        return subparser

    command(
        _fetch, _feed_arguments, _log_arguments, _publisher_arguments, _window_arguments
    )

    publish = command(_publish, _log_arguments, _publisher_arguments, _window_arguments)
    publish.add_argument("--history", required=True)

    ingest = command(
        _ingest, _subscription_arguments, _loader_arguments, _run_arguments
    )
    ingest.add_argument(
        "--start", type=Start, choices=list(Start), default=Start.EARLIEST
    )
    ingest.add_argument("--metrics", help="table for the progress of each batch")

    load = command(_load, _subscription_arguments, _loader_arguments)
    load.add_argument(
        "--positions", help="table of saved positions; read only what lies beyond"
    )
    load.add_argument("--group", default="loader")
    load.add_argument(
        "--partitions", type=int, nargs="+", help="of each topic on a broker"
    )

    archive = command(_archive, _subscription_arguments, _run_arguments)
    archive.add_argument("--folder", required=True)

    relay = command(_relay, _subscription_arguments, _run_arguments)
    relay.add_argument("--clean", required=True, help="topic for the bars")
    relay.add_argument("--dead", required=True, help="topic for all other messages")

    backfill = command(_backfill, _table_argument, _universe_arguments, _feed_arguments)
    backfill.add_argument("--calendar", required=True, help="table of the trading days")
    backfill.add_argument("--as-of", type=date.fromisoformat, help="default: today")

    compact = command(_compact, _table_argument)
    compact.add_argument("--months", nargs="+", metavar="YYYY-MM", help="default: all")

    reload = command(_reload, _table_argument, _universe_arguments, _window_arguments)
    reload.add_argument("--history", required=True)

    expire = command(_expire, _table_argument, _window_arguments)
    expire.add_argument("--archive", required=True)

    run = command(_run)
    run.add_argument("plan", choices=list(PLANS), metavar="PLAN")
    run.add_argument("--data-dir", required=True)
    run.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )

    commands.add_parser("plans", help="List the ready-made plans.").set_defaults(
        job=None
    )
    return parser


def _feed_arguments(parser: ArgumentParser) -> None:
    feed = parser.add_mutually_exclusive_group(required=True)
    feed.add_argument("--client", metavar="MODULE:FUNCTION", help="calls the live feed")
    feed.add_argument("--replies", help="table of recorded replies")
    parser.add_argument(
        "--concurrency", type=int, default=8, help="most calls at a time"
    )


def _log_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help=f"a folder, or {_BROKER_PREFIX}HOST:PORT"
    )
    parser.add_argument("--client-settings", type=_settings, default={}, metavar="FILE")
    parser.add_argument("--stream-settings", type=_settings, default={}, metavar="FILE")
    parser.set_defaults(partitions=None)


def _subscription_arguments(parser: ArgumentParser) -> None:
    _log_arguments(parser)
    parser.add_argument("--topics", nargs="+", required=True)


def _universe_arguments(parser: ArgumentParser) -> None:
    universe = parser.add_mutually_exclusive_group(required=True)
    universe.add_argument("--universe", help="table of the listed symbols")
    universe.add_argument("--symbols", nargs="+", help="the listed symbols themselves")


def _publisher_arguments(parser: ArgumentParser) -> None:
    _universe_arguments(parser)
    parser.add_argument("--topic", required=True)
    parser.add_argument("--series", default=EQUITY_SERIES)


def _window_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)


def _table_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="folder of a bar table divided by month"
    )


def _loader_arguments(parser: ArgumentParser) -> None:
    sink = parser.add_mutually_exclusive_group(required=True)
    sink.add_argument("--table", help="folder of a Parquet table")
    sink.add_argument(
        "--connector", metavar="FORMAT", help="any Spark data source instead"
    )
    parser.add_argument(
        "--connector-settings", type=_settings, default={}, metavar="FILE"
    )
    parser.add_argument("--name", help="the table's name in the catalog")
    parser.add_argument("--divide-by", choices=list(_PARTITIONINGS), default="none")
    parser.add_argument("--rejects", help="table for the messages that are not loaded")
    parser.add_argument(
        "--policy", type=Policy, choices=list(Policy), default=Policy.TOLERANT
    )
    parser.add_argument("--schema", metavar="DDL", help="default: the seven bar fields")
    parser.add_argument(
        "--required", nargs="*", metavar="KEY", help="default: every field"
    )


def _run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoint", required=True, help="where progress is saved")
    parser.add_argument(
        "--every", help='such as "10 seconds"; default: end when caught up'
    )
