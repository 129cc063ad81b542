"""Tests that compare reports on small synthetic datasets with hand-computed results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from barlane.analytics import (
    actions,
    backtests,
    feed,
    market,
    prices,
    quality,
    topics,
    traffic,
)
from barlane.jobs.maintenance import backfill_from_history
from barlane.operators.bars import clean_bars
from barlane.sources.datasets import TABLE_SCHEMAS
from tests.building import (
    NOON,
    append_messages,
    make_flat_bar,
    make_df,
    message,
    make_messages,
    payload,
)
from tests.comparing import assert_same_rows


def day(day_offset):
    return date(2024, 1, 1) + timedelta(day_offset)


def series(symbol, *closes):
    return [
        make_flat_bar(symbol, day(day_offset), close)
        for day_offset, close in enumerate(closes)
    ]


def make_offset_commit(
    commit_seq, next_offset, *, seconds=0, group="loader", partition=0
):
    return (
        commit_seq,
        group,
        "bars",
        partition,
        next_offset,
        NOON + timedelta(seconds=seconds),
    )


@pytest.fixture
def table(spark):
    return lambda name, rows: make_df(spark, rows, TABLE_SCHEMAS[name])


@pytest.fixture
def bars(table):
    return lambda *rows: clean_bars(table("daily_bars", rows))


def test_find_requests_with_failures(table):
    valid_body = '{"data": []}'
    attempts = [
        ("MENDED", 429, ""),
        ("MENDED", 200, valid_body),
        ("FINE", 200, valid_body),
    ]
    attempts += [
        ("BROKE", 200, valid_body),
        ("BROKE", None, None),
        ("BROKE", 200, None),
    ]
    rows = [
        (n, symbol, "EQ", "a", "b", NOON, *response)
        for n, (symbol, *response) in enumerate(attempts)
    ]
    assert_same_rows(
        feed.find_requests_with_failures(table("feed_replies", rows)),
        [
            ("MENDED", "EQ", "a", "b", 2, 1, None),
            ("BROKE", "EQ", "a", "b", 3, 2, "bad_body"),
        ],
    )


def test_compute_commit_latency(table):
    messages_df = table("topic_messages", make_messages([None] * 4))
    commits = [
        make_offset_commit(1, 2, seconds=10),
        make_offset_commit(1, 2, seconds=10),
        make_offset_commit(2, 1, seconds=20),
    ]
    commits += [
        make_offset_commit(3, 3, seconds=40),
        make_offset_commit(4, 9, seconds=1, group="auditor"),
    ]
    latency_df = topics.compute_commit_latency(
        messages_df, table("offset_commits", commits), "loader", 2
    )
    assert_same_rows(latency_df, [("bars", 0, 3, 20e6, 40_000_000)])


def test_find_key_violations(table):
    messages = [
        *(
            message(0, payload(), key=b"AAA", partition=partition)
            for partition in (0, 1)
        ),
        message(0, payload(), key=b"AAA", topic="other"),
        *make_messages([payload(), payload(symbol="null"), b"{"], 1, key=b"BBB"),
        message(4, payload(open="null"), key=b"CCC"),
        message(5, payload()),
    ]
    assert_same_rows(
        topics.find_key_violations(table("topic_messages", messages)),
        [("bars", b"AAA", 2, 2, 0), ("bars", b"BBB", 3, 1, 2)],
    )


def test_backfill_from_history(table, outputs):
    target_table = outputs.table("bars", rows=table("daily_bars", series("A", None)))
    feed_prices = [
        ("A", 0, 1.0),
        ("A", 1, 2.0),
        ("A", 1, 3.0),
        ("A", 2, None),
        ("A", 3, 4.0),
    ]
    feed_prices += [("A", 4, 5.0), ("UNLISTED", 1, 6.0)]
    rows = [
        (n, symbol, "EQ", str(day(day_offset)), *[price] * 5)
        for n, (symbol, day_offset, price) in enumerate(feed_prices)
    ]
    backfilled_df = backfill_from_history(
        target_table, table("feed_history", rows), ["A"], day(3)
    )
    assert_same_rows(
        backfilled_df,
        [make_flat_bar("A", day(1), 3.0), make_flat_bar("A", day(3), 4.0)],
    )


def test_find_misspelt_symbols(table):
    symbols = [
        "ABC",
        "ABC",
        " abc ",
        "xy",
        "XY",
        "É",
        "É",
        "E\u0301",
        "E",
        "A BC",
        None,
    ]
    assert_same_rows(
        quality.find_misspelt_symbols(
            table("daily_bars", [(symbol,) for symbol in symbols])
        ),
        [(" abc ", 1, "ABC"), ("xy", 1, "XY"), ("E\u0301", 1, "É")],
    )


def test_detect_suspected_splits(table, bars):
    history_df = bars(
        *series("TOLD", 10, 10, 10, 5, None, 5, 5),
        *series("UNTOLD", 10, 10, 10, 34, 34, 34),
        *series("TOO_FAR", 10, 10, 10, 23.1, 23.1, 23.1),
        *series("MISPRINT", 10, 10, 10, 100, 10, 10),
        *series("TOO_NEW", 10, 10, 10, 5, 5),
    )
    action_rows = [
        (1, "TOLD", "split", day(3), 1, 2),
        (2, "UNTOLD", "split", day(2), 3, 1),
    ]
    assert_same_rows(
        actions.suspected_splits(history_df, table("corporate_actions", action_rows)),
        [("TOLD", day(3), 0.5, True), ("UNTOLD", day(3), 3.0, False)],
    )


def test_adjust_for_splits(table, bars):
    splits = [
        (day(1), 1, 9),
        (day(1), 1, 2),
        (day(2), 1, 5),
        (day(2), 1, 0),
        (None, 1, 7),
    ]
    action_rows = [(n, "A", "split", *split) for n, split in enumerate(splits)]
    history_df = bars(*series("A", 100, 50, 10), *series("B", 7))
    adjusted_df = actions.adjust_for_splits(
        history_df, table("corporate_actions", action_rows)
    )
    assert_same_rows(
        adjusted_df.select("symbol", "close", "factor"),
        [("A", 10.0, 0.1), ("A", 10.0, 0.2), ("A", 10.0, 1.0), ("B", 7.0, 1.0)],
    )


def test_map_to_current_symbols(table, bars):
    renames = [("A", 1, "TYPO"), ("A", 1, "B"), ("B", 2, "C"), ("C", 3, None)]
    action_rows = [
        (n, old, "rename", day(day_offset), None, None, new)
        for n, (old, day_offset, new) in enumerate(renames)
    ]
    history_df = bars(*series("A", 1, 1), *series("B", None, 1))
    renamed_df = actions.map_to_current_symbols(
        history_df, table("corporate_actions", action_rows)
    )
    assert_same_rows(
        renamed_df.select("symbol", "date", "current_symbol"),
        [("A", day(0), "C"), ("A", day(1), "A"), ("B", day(1), "C")],
    )


def test_compute_rolling_indicators(bars):
    later_bars = [make_flat_bar("A", day(day_offset), 10.0) for day_offset in (65, 66)]
    history_df = bars(*series("A", 20, *[10] * 19, None), *series("A", 5), *later_bars)
    assert_same_rows(
        prices.compute_rolling_indicators(history_df).filter(f"date >= '{day(18)}'"),
        [
            ("A", day(18), None, None, None, 20.0, 10.0),
            ("A", day(19), 10.5, None, None, 20.0, 10.0),
            ("A", day(65), 10.0, None, 0.5 / math.sqrt(20), 20.0, 10.0),
            ("A", day(66), 10.0, None, 0.0, 10.0, 10.0),
        ],
    )


def test_compute_market_beta(bars):
    history_df = bars(
        *series("TWIN", 100, 110, 99),
        *series("OTHER_TWIN", 200, 220, 198),
        *series("WILD", 100, 130, 117),
        *series("SHORT", 100, 110, None),
    )
    assert_same_rows(
        market.compute_market_beta(history_df, min_returns=2),
        [("TWIN", 2, 1.0, 0.0), ("OTHER_TWIN", 2, 1.0, 0.0), ("WILD", 2, 2.0, 0.1)],
    )


def test_build_backfill_requests(table):
    calendar_df = table(
        "trading_calendar", [(day(n), n != 30) for n in (0, 30, 65, 66, 70, 71)]
    )
    stored_df = table(
        "daily_bars",
        [make_flat_bar("B", day(0), None), make_flat_bar(None, day(65), 1.0)],
    )
    universe_df = table("symbol_universe", [("A",), ("A",), ("B",), (None,)])
    assert_same_rows(
        quality.build_backfill_requests(
            stored_df, universe_df, calendar_df, day(70)
        ).drop("days"),
        [
            ("A", 1, "01-01-2024", "06-03-2024", 2),
            ("A", 2, "07-03-2024", "11-03-2024", 2),
            ("B", 1, "06-03-2024", "11-03-2024", 3),
        ],
    )


def test_find_first_blocking_messages(table, outputs):
    log, valid_payload = outputs.log(), payload()
    append_messages(
        log,
        make_messages(
            [b"{", valid_payload, b"{}", None, valid_payload, valid_payload, b"5"]
        ),
    )
    append_messages(
        log,
        make_messages([b"{"], partition=1)
        + make_messages([valid_payload, b"{}"], partition=2),
    )
    commits_df = table(
        "offset_commits",
        [make_offset_commit(1, 5), make_offset_commit(2, 1), make_offset_commit(2, 1)],
    )
    assert_same_rows(
        topics.find_first_blocking_messages(log, commits_df, "loader"),
        [
            ("bars", 0, 3, "null_payload", None, 1, 2, 2),
            ("bars", 1, 0, "bad_json", b"{", 0, 0, 1),
        ],
    )


def test_find_redelivered_messages(table, outputs):
    log = outputs.log()
    append_messages(log, make_messages([None] * 30))
    committed_offsets = [4, 1, 1, 5, 3, 10, 9, 20, 19, 99, 29]
    commits = [
        make_offset_commit(*args) for args in enumerate(committed_offsets)
    ] * 2 + [make_offset_commit(20, 0, group="other")]
    redelivered_df = topics.find_redelivered_messages(
        log, table("offset_commits", commits), 4, reads=2
    )
    expected = {1: 1, 2: 1, 3: 2, 4: 1, 9: 1, 19: 1, 29: 1}
    assert_same_rows(redelivered_df.select("msg_offset", "rewinds"), expected.items())


def test_get_bars_as_of(outputs):
    log = outputs.log()
    seconds_from_noon = [0, 0, -5, 0.000001, 0]
    append_messages(
        log,
        [
            message(n, payload(close=str(n)), seconds=seconds)
            for n, seconds in enumerate(seconds_from_noon)
        ],
    )
    assert_same_rows(
        traffic.get_bars_as_of(log, None, NOON).select("close", "msg_ts"), [(1.0, NOON)]
    )


def test_crossover(bars):
    history_df = bars(*series("A", 1, 2, 4, 4, 8, 2, None, 6))
    assert_same_rows(
        backtests.crossover(history_df, fast=1, slow=2).drop("symbol"),
        [
            (day(2), True, 2.0, 2.0, 1),
            (day(3), True, 2.0, 2.0, 1),
            (day(4), False, 2.0, 4.0, 1),
            (day(5), True, 0.5, 1.0, 2),
            (day(7), False, 0.5, 3.0, 2),
        ],
    )
