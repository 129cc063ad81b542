"""Tests for backfilling missing bars from the feed. All responses are synthetic."""

from __future__ import annotations

import json
from datetime import date

from barlane.analytics.quality import build_backfill_requests
from barlane.jobs.backfill import run_backfill
from barlane.plans import upkeep
from barlane.plans.context import LAST_LOAD_DATE
from barlane.schemas import BAR_SCHEMA, FEED_KEYS
from barlane.sources.datasets import TABLE_SCHEMAS, read_table
from barlane.sources.feed import make_live_fetcher, make_paged_replay_fetcher
from tests.building import NOON, make_flat_bar, make_df
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.payloads import outcome

JAN, FEB, MAR, JUN = DAYS = [date(2024, month, 10) for month in (1, 2, 3, 6)]


def make_feed_record(day, price):
    return dict.fromkeys(FEED_KEYS.values(), price) | {FEED_KEYS["date"]: str(day)}


def backfill(spark, symbols, fetcher, table):
    universe_df = make_df(spark, [(symbol,) for symbol in symbols], "symbol string")
    calendar_df = make_df(
        spark, [(day, True) for day in DAYS], TABLE_SCHEMAS["trading_calendar"]
    )
    outcomes_df = run_backfill(universe_df, calendar_df, fetcher, table, JUN)
    return outcomes_df.select("symbol", "date", "request_no", "close", "outcome")


def test_loads_first_valid_bar_per_missing_day_until_first_error(
    spark, outputs, caplog
):
    pages = [
        ("A", JAN, 429, []),
        (
            "A",
            JAN,
            200,
            [
                make_feed_record(JAN, "n/a"),
                make_feed_record(JAN, "1_0"),
                make_feed_record(JUN, 7),
            ],
        ),
        (
            "A",
            FEB,
            200,
            [
                make_feed_record(JAN, 8),
                make_feed_record(FEB, 9),
                {},
                make_feed_record(MAR, 9),
            ],
        ),
        ("A", MAR, 200, [make_feed_record(MAR, 3)]),
        ("A", JUN, 200, []),
        ("B", FEB, 200, [make_feed_record(FEB, 2)]),
        ("B", JUN, 200, [make_feed_record(JUN, -1)]),
    ]
    responses = [
        (
            reply_id,
            symbol,
            "EQ",
            day.replace(day=1),
            NOON,
            status,
            json.dumps({"data": data}),
        )
        for reply_id, (symbol, day, status, data) in enumerate(pages)
    ]
    fetcher = make_paged_replay_fetcher(
        make_df(spark, responses, TABLE_SCHEMAS["backfill_replies"])
    )
    table = outputs.table(
        "bars", rows=make_df(spark, [make_flat_bar("A", FEB, None)], BAR_SCHEMA)
    )
    assert_same_rows(
        backfill(spark, "AB", fetcher, table),
        [
            ("A", JAN, 1, 10.0, "loaded"),
            ("A", MAR, 1, None, "bad_row"),
            ("A", JUN, 2, None, "unavailable"),
            *(("B", day, 1, None, "no_reply") for day in (JAN, FEB, MAR)),
            ("B", JUN, 2, -1.0, "loaded"),
        ],
    )
    assert "could not backfill 'A' from 10-01-2024 on: bad_row" in caplog.messages
    backfill(spark, "AB", fetcher, table)
    assert_same_rows(
        table.read().select("symbol", "date", "close"),
        [("A", JAN, 10.0), ("A", FEB, None), ("A", MAR, 3.0), ("B", JUN, -1.0)],
    )


def test_live_fetcher_does_not_require_pagination(spark, outputs):
    body = json.dumps({"data": [make_feed_record(day, 1) for day in DAYS]})
    outcomes_df = backfill(
        spark, "A", make_live_fetcher(lambda *_: (200, body), 1), outputs.table("bars")
    )
    assert [row.outcome for row in outcomes_df.collect()] == ["loaded"] * 4


def get_expected_response(pages, symbol, start_date, end_date):
    """Compute a request's first valid prices per day and its error code in pure Python."""
    bars = {}
    for month in range(start_date.month, end_date.month + 1):
        page = pages.get((symbol, "EQ", date(2024, month, 1)))
        if page is None or page["http_status"] != 200:
            return bars, "http_error" if page else "no_reply"
        try:
            records = [] + json.loads(page["body"])["data"]
        except (TypeError, ValueError, KeyError):
            return bars, "bad_body"
        for record in records:
            if not (
                isinstance(record, dict) and record.keys() >= set(FEED_KEYS.values())
            ):
                return bars, "bad_row"
            bar = {"symbol": symbol} | {
                name: record[key] for name, key in FEED_KEYS.items()
            }
            _, _, day, *prices = outcome(json.dumps(bar).encode(), validated=True)
            bars.setdefault(day, (*prices, "loaded"))
    return bars, "unavailable"


def test_backfill_plan_matches_python_reference(spark, small_dir):
    responses = run_duckdb_query(
        small_dir, "FROM backfill_replies ORDER BY reply_id"
    ).to_pylist()
    pages = {
        (page["symbol"], page["series"], page["month_start"]): page
        for page in responses
    }
    table_names = "daily_bars", "symbol_universe", "trading_calendar"
    requests_df = build_backfill_requests(
        *(read_table(spark, small_dir, name) for name in table_names), LAST_LOAD_DATE
    )
    expected = []
    for symbol, request_no, *_, days in requests_df.collect():
        bars, error = get_expected_response(pages, symbol, days[0], days[-1])
        expected += [
            (symbol, day, request_no, *bars.get(day, [*[None] * 5, error]))
            for day in days
        ]
    assert_same_rows(upkeep.run_backfill_requests(spark, small_dir), expected)
