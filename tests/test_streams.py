"""Tests that streaming job output is independent of arrival order, batching and crashes.

Messages are shuffled and split into three batches. Each job stops after the first, crashes between
writing the second and committing its checkpoint, and restarts once the third is available.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlane.functions.sql import with_columns
from barlane.operators.bars import clean_bars
from barlane.plans.statements import add_shared_ctes
from barlane.schemas import BAR_FIELDS, TRACED_BAR_SCHEMA
from barlane.sources.datasets import read_table, stored_log
from barlane.sources.live_tables import LiveTable
from barlane.sources.tables import BY_LOAD, Table
from barlane.streaming import bars, ingest, monitoring, replays, sessions
from tests.building import (
    fail_once_after,
    append_messages,
    message,
    make_messages,
    payload,
)
from tests.comparing import (
    STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)


@pytest.fixture
def live(spark, outputs):
    """Return a factory for tables that compact on the third batch, so reads mix compacted and new rows."""
    return lambda layout: LiveTable(spark, outputs.path("live"), layout, fold_every=2)


@pytest.fixture
def in_waves(spark, outputs, hostile_dir):
    def run_job(start_query, failing_table):
        messages = collect_rows(stored_log(spark, hostile_dir).read())
        Random(3).shuffle(messages)
        log = outputs.log()
        append_messages(log, messages[:700])
        start_query(log, outputs.run()).awaitTermination()
        append_messages(log, messages[700:1_200])
        fail_once_after(failing_table, "_add_partitions")
        with pytest.raises(StreamingQueryException, match="forced"):
            start_query(log, outputs.run()).awaitTermination()
        append_messages(log, messages[1_200:])
        start_query(log, outputs.run()).awaitTermination()

    return run_job


def test_upsert(spark, live, in_waves, hostile_dir):
    stored_df = bars.with_default_message_metadata(
        clean_bars(read_table(spark, hostile_dir, "daily_bars"))
    )
    table = live(bars.CURRENT_BARS)
    table.append(stored_df)
    in_waves(lambda log, run: bars.upsert_bars(log.stream(), table, run), table)
    expected_sql = """
        SELECT symbol, date, open, high, low, close, vwap, msg_ts FROM keyed_bars WHERE recency = 1
        UNION ALL BY NAME SELECT * FROM clean_bars ANTI JOIN keyed_bars USING (symbol, date)"""
    assert_matches_sql(
        table.read().select(*BAR_FIELDS, "msg_ts"),
        hostile_dir,
        add_shared_ctes(expected_sql),
    )


def test_quote_board(live, in_waves, hostile_dir):
    board = live(bars.quote_board_layout())
    in_waves(lambda log, run: bars.quote_board(log.stream(), board, run), board)
    quotes_df = board.read().selectExpr(
        *BAR_FIELDS,
        "msg_ts",
        "previous.date AS prev_date",
        "previous.close AS prev_close",
    )
    assert_matches_sql(quotes_df, hostile_dir, STATEMENTS["stream_latest_bar"])


def test_weekly_bars(live, in_waves, hostile_dir):
    table = live(bars.WEEKLY_BARS)
    in_waves(lambda log, run: bars.weekly_bars(log.stream(), table, run), table)
    assert_matches_sql(table.read(), hostile_dir, STATEMENTS["stream_weekly_bars"])


def test_hourly_outcomes(live, in_waves, hostile_dir):
    table = live(monitoring.HOURLY_OUTCOME_LAYOUT)
    in_waves(
        lambda log, run: monitoring.start_hourly_outcomes_query(
            log.stream(), table, run
        ),
        table,
    )
    assert_matches_sql(table.read(), hostile_dir, STATEMENTS["stream_hourly_outcomes"])


def test_reject_alerts(live, in_waves, hostile_dir):
    table = live(monitoring.REJECT_ALERT_LAYOUT)
    in_waves(
        lambda log, run: monitoring.start_reject_alerts_query(log.stream(), table, run),
        table,
    )
    assert_matches_sql(table.read(), hostile_dir, STATEMENTS["stream_reject_alerts"])


def test_restatement_alerts(spark, outputs, in_waves, hostile_dir):
    stored_df = read_table(spark, hostile_dir, "daily_bars")
    table = outputs.table("alerts", monitoring.RESTATEMENT_SCHEMA, BY_LOAD)

    def start_query(log, run):
        return monitoring.start_restatement_alerts_query(
            log.stream(), stored_df, table, run
        )

    in_waves(start_query, table)
    assert_matches_sql(
        table.read(), hostile_dir, STATEMENTS["stream_restatement_alerts"]
    )


def test_routing(spark, outputs, in_waves, hostile_dir):
    universe_df = read_table(spark, hostile_dir, "symbol_universe")
    listed = outputs.table("listed", ingest.LISTED_BAR_SCHEMA, BY_LOAD)
    unlisted = outputs.table("unlisted", TRACED_BAR_SCHEMA, BY_LOAD)

    def start_query(log, run):
        return ingest.route_by_universe(
            log.stream(), universe_df, listed, unlisted, run
        )

    in_waves(start_query, listed)
    routed_df = with_columns(unlisted.read(), route="'unlisted'").unionByName(
        with_columns(listed.read(), route="'listed'"), allowMissingColumns=True
    )
    assert_matches_sql(routed_df, hostile_dir, STATEMENTS["stream_route_by_universe"])


def test_sessions(live, in_waves, hostile_dir):
    table = live(sessions.SESSION_LAYOUT)
    in_waves(
        lambda log, run: sessions.publish_sessions(log.stream(), table, run), table
    )
    assert_matches_sql(table.read(), hostile_dir, STATEMENTS["stream_publish_sessions"])


def test_replay_matching(outputs, live, in_waves, hostile_dir):
    digests = outputs.table(
        "sightings", replays.MESSAGE_DIGEST_SCHEMA, replays.MESSAGE_DAY_PARTITIONING
    )
    matches = live(replays.MATCH_LAYOUT)

    def start_query(log, run):
        streams = log.stream(["bars"]), log.stream(["bars_replay"])
        return replays.match_replays(*streams, digests, matches, run)

    in_waves(start_query, matches)
    result_df = matches.read().drop("digest")
    assert_matches_sql(result_df, hostile_dir, STATEMENTS["stream_match_replays"])


def test_late_message_merges_sessions_across_midnight(outputs, live):
    log = outputs.log()
    table = live(sessions.SESSION_LAYOUT)
    midnight, session_sizes = 12 * 3600, []
    for time_deltas in ([-200, 400, 700.000001], [100]):
        append_messages(
            log,
            [
                message(0, None, key=b"K", seconds=midnight + delta)
                for delta in time_deltas
            ],
        )
        sessions.publish_sessions(log.stream(), table, outputs.run()).awaitTermination()
        session_sizes.append(
            [row.messages for row in table.read().sort("first_ts").collect()]
        )
    assert session_sizes == [[1, 1, 1], [3, 1]]


def test_late_original_matches_next_day_replay(outputs, live):
    log = outputs.log()
    digests = outputs.table(
        "sightings", replays.MESSAGE_DIGEST_SCHEMA, replays.MESSAGE_DAY_PARTITIONING
    )
    matches = live(replays.MATCH_LAYOUT)
    time_deltas = [-0.000001, 0, 86_400, 86_400.000001]
    replayed = [
        message(offset, b"x", topic="again", seconds=delta)
        for offset, delta in enumerate(time_deltas)
    ]
    for batch in (replayed, [message(0, b"x")]):
        append_messages(log, batch)
        streams = log.stream(["bars"]), log.stream(["again"])
        replays.match_replays(
            *streams, digests, matches, outputs.run()
        ).awaitTermination()
    assert_same_rows(
        matches.read().select("msg_offset", "originals"), enumerate([0, 1, 1, 0])
    )


def test_alert_clears_when_window_reject_rate_drops(outputs, live):
    log = outputs.log()
    table = live(monitoring.REJECT_ALERT_LAYOUT)
    alert_counts = []
    for payloads in ([None] * 5 + [payload()] * 15, [payload()] * 5):
        append_messages(log, make_messages(payloads))
        monitoring.start_reject_alerts_query(
            log.stream(), table, outputs.run()
        ).awaitTermination()
        alert_counts.append(table.read().count())
    assert alert_counts == [3, 0]


def replay_matching(messages, table, run):
    path = f"{table.path}_sightings"
    schema = replays.MESSAGE_DIGEST_SCHEMA
    digests = Table(table.spark, path, schema, replays.MESSAGE_DAY_PARTITIONING)
    return replays.match_replays(
        messages.filter("topic = ''"), messages, digests, table, run
    )


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (bars.upsert_bars, bars.CURRENT_BARS),
        (bars.quote_board, bars.quote_board_layout()),
        (bars.weekly_bars, bars.WEEKLY_BARS),
        (sessions.publish_sessions, sessions.SESSION_LAYOUT),
        (replay_matching, replays.MATCH_LAYOUT),
    ],
)
def test_single_message_batch_writes_one_row_to_large_table(outputs, live, job, layout):
    log = outputs.log()
    table = live(layout)
    written_row_counts = []
    for offsets in (range(500), [500]):
        append_messages(
            log, [message(n, payload(symbol=f'"S{n}"'), key=b"%d" % n) for n in offsets]
        )
        job(log.stream(), table, outputs.run()).awaitTermination()
        files = Path(table.path.removeprefix("file:")).rglob("*.parquet")
        written_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in files)
        )
    assert (written_row_counts, table.read().count()) == ([500, 501], 501)
