"""Plans that fetch exchange feed data and publish it to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlane.analytics import feed
from barlane.functions import json_tokens as tokens
from barlane.functions.dates import get_lookback_range
from barlane.functions.sql import with_columns, literal
from barlane.jobs import publish
from barlane.jobs.fetch import FETCH_ERROR_SCHEMA, FETCHED_BAR_SCHEMA, store_replies
from barlane.operators import codec, history
from barlane.operators.replies import parse_bar_values
from barlane.plans.context import (
    LAST_PUBLISH_DATE,
    MAIN_TOPIC,
    PlanOutputs,
    read_repartitioned_messages,
    read_repartitioned_replies,
)
from barlane.schemas import BAR_SCHEMA, PRICE_SCHEMA, STRING, schema_of
from barlane.sources.datasets import read_table
from barlane.sources.feed import make_replay_fetcher
from barlane.sources.topics import MessageLog

_FEED_BAR_SCHEMA = schema_of(schema_of(symbol=STRING, date=STRING), PRICE_SCHEMA)


def filter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed history to equity-series rows for symbols in the universe."""
    feed_history = read_table(spark, data_dir, "feed_history")
    filtered = history.filter_universe(
        feed_history, read_table(spark, data_dir, "symbol_universe")
    )
    return filtered.selectExpr(*feed_history.columns)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed history to the 65-day lookback window ending at the last publisher run."""
    feed_history = read_table(spark, data_dir, "feed_history")
    return history.filter_lookback(feed_history, get_lookback_range(LAST_PUBLISH_DATE))


def project_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename feed history columns to match the seven message fields."""
    return history.project_bars(read_table(spark, data_dir, "feed_history"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each history row as a message and return its `payload` with the decoded values."""
    encoded = codec.encode_messages(project_bars(spark, data_dir))
    return codec.decode_trusted_messages(encoded.drop("msg_key"), _FEED_BAR_SCHEMA)


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history rows selected for publishing per symbol, with exclusion reasons."""
    return history.selection_funnel(
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
        get_lookback_range(LAST_PUBLISH_DATE),
    )


def fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recorded feed responses to history and error tables and return their union."""
    outputs = PlanOutputs(spark, "fetch_history")
    bars = outputs.table("history", FETCHED_BAR_SCHEMA)
    errors = outputs.table("errors", FETCH_ERROR_SCHEMA)
    store_replies(read_repartitioned_replies(spark, data_dir), bars, errors)
    return bars.read().unionByName(errors.read(), allowMissingColumns=True)


def troubled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed requests that failed at least once and whether their last attempt failed."""
    return feed.find_requests_with_failures(read_repartitioned_replies(spark, data_dir))


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the universe's last 65 days of bars from recorded feed responses.

    Returns the messages read back from the topic, plus one `error` row per failed symbol.
    """
    log = PlanOutputs(spark, "publish_history").log()
    report = _publish_recorded(spark, data_dir, log)
    failures = report.filter("error IS NOT NULL").select("symbol", "error")
    bar_tokens = codec.decode_messages(
        log.read([MAIN_TOPIC], parallel=True)
    ).selectExpr(
        *(
            f"{tokens.lookup_token(literal(name))} AS {name}"
            for name in BAR_SCHEMA.names
        )
    )
    parsed_bars = with_columns(
        parse_bar_values(bar_tokens), symbol=tokens.extract_text("symbol")
    )
    return parsed_bars.unionByName(failures, allowMissingColumns=True)


def publish_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish from recorded feed responses and return each symbol's count and failure reason."""
    log = PlanOutputs(spark, "publish_run_report").log()
    return _publish_recorded(spark, data_dir, log).drop("error")


def publish_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the universe's last 65 days from stored history and return the decoded messages."""
    log = PlanOutputs(spark, "publish_stored_history").log()
    publish.publish_stored_history(
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
        log,
        MAIN_TOPIC,
        as_of=LAST_PUBLISH_DATE,
    )
    messages = log.read([MAIN_TOPIC]).selectExpr("msg_value")
    return codec.decode_trusted_messages(messages, _FEED_BAR_SCHEMA)


def publish_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return only the recent bars that are unpublished or whose prices changed."""
    return publish.publish_changes(
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
        read_repartitioned_messages(spark, data_dir),
        PlanOutputs(spark, "publish_changes_only").log(),
        MAIN_TOPIC,
        as_of=LAST_PUBLISH_DATE,
    )


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all bars to three partitions, keyed by symbol, and return the decoded messages."""
    log = PlanOutputs(spark, "write_topic").log()
    bars = read_table(spark, data_dir, "daily_bars")
    log.publish(MAIN_TOPIC, codec.encode_messages(bars, key="symbol"))
    messages = log.read([MAIN_TOPIC], parallel=True).selectExpr(
        "msg_partition", "msg_key", "msg_value"
    )
    return codec.decode_trusted_messages(messages, BAR_SCHEMA).selectExpr(
        "msg_partition", "msg_key", "payload", *BAR_SCHEMA.names
    )


def _publish_recorded(spark: SparkSession, data_dir: str, log: MessageLog) -> DataFrame:
    universe = read_table(spark, data_dir, "symbol_universe")
    fetcher = make_replay_fetcher(read_table(spark, data_dir, "feed_replies"))
    return publish.publish_history(
        universe, fetcher, log, MAIN_TOPIC, as_of=LAST_PUBLISH_DATE
    )
