"""Streaming plans that maintain derived tables, each running until the stored log is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlane.functions.sql import with_columns
from barlane.operators.codec import decode_trusted_messages
from barlane.plans.context import (
    MAIN_TOPIC,
    REPLAY_TOPIC,
    PlanOutputs,
    read_message_stream,
)
from barlane.schemas import BAR_FIELDS, BAR_SCHEMA, TRACED_BAR_SCHEMA
from barlane.sources.datasets import read_table, stored_log
from barlane.sources.tables import BY_LOAD
from barlane.streaming import bars, ingest, monitoring, relay, replays, sessions

_CLEAN_TOPIC = "bars_clean"
_DEAD_TOPIC = "bars_dead"


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bar stream, append it to a table and return the table."""
    outputs = PlanOutputs(spark, "stream_dedup_bars")
    table = outputs.table("bars", BAR_SCHEMA, BY_LOAD)
    bars.deduplicate_bars(
        read_message_stream(spark, data_dir), table, outputs.run()
    ).awaitTermination()
    return table.read()


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a quotes table and return each symbol's latest bar and previous close."""
    outputs = PlanOutputs(spark, "stream_latest_bar")
    table = outputs.live_table("quotes", bars.quote_board_layout())
    bars.quote_board(
        read_message_stream(spark, data_dir), table, outputs.run()
    ).awaitTermination()
    return table.read().selectExpr(
        *BAR_FIELDS,
        "msg_ts",
        "previous.date AS prev_date",
        "previous.close AS prev_close",
    )


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return weekly bars, applying corrections and ignoring duplicates."""
    outputs = PlanOutputs(spark, "stream_weekly_bars")
    table = outputs.live_table("weekly_bars", bars.WEEKLY_BARS)
    bars.weekly_bars(
        read_message_stream(spark, data_dir), table, outputs.run()
    ).awaitTermination()
    return table.read()


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return hourly message and byte counts per topic and outcome."""
    outputs = PlanOutputs(spark, "stream_hourly_outcomes")
    table = outputs.live_table("counts", monitoring.HOURLY_OUTCOME_LAYOUT)
    query = monitoring.start_hourly_outcomes_query(
        read_message_stream(spark, data_dir), table, outputs.run()
    )
    query.awaitTermination()
    return table.read()


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return one alert per three-hour window with a reject rate above 20%."""
    outputs = PlanOutputs(spark, "stream_reject_alerts")
    table = outputs.live_table("alerts", monitoring.REJECT_ALERT_LAYOUT)
    query = monitoring.start_reject_alerts_query(
        read_message_stream(spark, data_dir), table, outputs.run()
    )
    query.awaitTermination()
    return table.read()


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an alert for each message whose close conflicts with the bar table."""
    outputs = PlanOutputs(spark, "stream_restatement_alerts")
    table = outputs.table("alerts", monitoring.RESTATEMENT_SCHEMA, BY_LOAD)
    stored_bars = read_table(spark, data_dir, "daily_bars")
    messages = read_message_stream(spark, data_dir)
    monitoring.start_restatement_alerts_query(
        messages, stored_bars, table, outputs.run()
    ).awaitTermination()
    return table.read()


def stream_route_by_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route bars to listed and unlisted symbol tables and return their union with `route`."""
    outputs = PlanOutputs(spark, "stream_route_by_universe")
    listed = outputs.table("listed", ingest.LISTED_BAR_SCHEMA, BY_LOAD)
    unlisted = outputs.table("unlisted", TRACED_BAR_SCHEMA, BY_LOAD)
    universe = read_table(spark, data_dir, "symbol_universe")
    messages = read_message_stream(spark, data_dir)
    ingest.route_by_universe(
        messages, universe, listed, unlisted, outputs.run()
    ).awaitTermination()
    return with_columns(unlisted.read(), route="'unlisted'").unionByName(
        with_columns(listed.read(), route="'listed'"), allowMissingColumns=True
    )


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return publish sessions per key, using a five-minute inactivity gap."""
    outputs = PlanOutputs(spark, "stream_publish_sessions")
    table = outputs.live_table("sessions", sessions.SESSION_LAYOUT)
    query = sessions.publish_sessions(
        stored_log(spark, data_dir).stream(), table, outputs.run()
    )
    query.awaitTermination()
    return table.read()


def stream_match_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the replay topic against the main topic and return each replay with its originals."""
    outputs = PlanOutputs(spark, "stream_match_replays")
    digests = outputs.table(
        "sightings", replays.MESSAGE_DIGEST_SCHEMA, replays.MESSAGE_DAY_PARTITIONING
    )
    matches = outputs.live_table("matches", replays.MATCH_LAYOUT)
    log = stored_log(spark, data_dir)
    originals = log.stream([MAIN_TOPIC])
    replayed = log.stream([REPLAY_TOPIC])
    replays.match_replays(
        originals, replayed, digests, matches, outputs.run()
    ).awaitTermination()
    return matches.read().drop("digest")


def stream_relay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay messages to a clean topic keyed by bar and a dead-letter topic; return their union."""
    outputs = PlanOutputs(spark, "stream_relay_topic")
    source = stored_log(spark, data_dir)
    target = outputs.log()
    query = relay.relay_topics(
        source, None, target, _CLEAN_TOPIC, _DEAD_TOPIC, outputs.run()
    )
    query.awaitTermination()
    metadata_columns = "topic", "msg_partition", "msg_key"
    clean_bars = decode_trusted_messages(
        target.read([_CLEAN_TOPIC]), BAR_SCHEMA
    ).select(*metadata_columns, *BAR_FIELDS)
    dead_letters = target.read([_DEAD_TOPIC]).selectExpr(
        *metadata_columns, "msg_value AS dead_value"
    )
    return clean_bars.unionByName(dead_letters, allowMissingColumns=True)
