"""Tests for publishing feed data to a topic. All feed responses are synthetic."""

from __future__ import annotations

import json
import math
import uuid
from datetime import date

import pandas as pd

from barlane.jobs.publish import (
    publish_changes,
    publish_history,
    publish_stored_history,
)
from barlane.operators.bars import accepted_bars
from barlane.operators.replies import parse_replies
from barlane.plans import publishing
from barlane.plans.context import LAST_PUBLISH_DATE
from barlane.plans.statements import add_shared_ctes
from barlane.schemas import BAR_FIELDS, FEED_KEYS
from barlane.sources.datasets import TABLE_SCHEMAS, read_table
from barlane.sources.feed import make_live_fetcher
from tests.building import make_df
from tests.comparing import (
    STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)

FEED_COLUMNS_SQL = "symbol, ch_timestamp AS date, open, high, low, close, vwap"


def make_feed_record(day, price):
    return dict.fromkeys(FEED_KEYS.values(), price) | {
        FEED_KEYS["date"]: day,
        "CH_SYMBOL": "other",
    }


def assert_payloads_match_rows(df):
    for payload_json, *values in collect_rows(df.select("payload", *BAR_FIELDS)):
        decoded = json.loads(payload_json)
        assert tuple(decoded) == BAR_FIELDS
        symbol, day, *prices = decoded.values()
        assert (symbol, day) == (values[0], values[1] and str(values[1]))
        parsed_prices = [None if price is None else float(price) for price in prices]
        assert repr(parsed_prices) == repr(values[2:])


def test_reports_failed_symbols_and_fetches_each_symbol_once(spark, outputs, tmp_path):
    records_by_symbol = {
        "GOOD": [
            make_feed_record("2024-03-01", 1.5),
            make_feed_record(7, 'n/"a"'),
            make_feed_record(None, [True, "x"]),
        ],
        "CUT": [
            make_feed_record("2024-03-01", 2),
            {"VWAP": 1},
            make_feed_record("2024-02-28", 3),
        ],
    }

    def fake_client(*request):
        (tmp_path / uuid.uuid4().hex).write_text(" ".join(request))
        if request[0] == "BUSY":
            return 429, ""
        return 200, json.dumps({"data": records_by_symbol[request[0]]})

    symbols = ["BUSY", "CUT", "GOOD", "RAISES"]
    universe_df = make_df(
        spark, [(symbol,) for symbol in [*symbols, "GOOD", None]], "symbol string"
    )
    log = outputs.log()
    report_df = publish_history(
        universe_df,
        make_live_fetcher(fake_client, 2),
        log,
        "bars",
        as_of=date(2024, 3, 1),
    )

    expected_errors = {"BUSY": "http_error", "CUT": "bad_row", "RAISES": "http_error"}
    assert_same_rows(
        report_df.select("symbol", "error").dropna(), expected_errors.items()
    )
    published = [
        (key, *json.loads(value).items())
        for *_, key, value in collect_rows(log.read(["bars"]))
    ]
    expected_bars = [
        ("GOOD", "2024-03-01", *[1.5] * 5),
        ("GOOD", 7, *['n/"a"'] * 5),
        ("GOOD", None, *[[True, "x"]] * 5),
        ("CUT", "2024-03-01", *[2] * 5),
    ]
    assert_same_rows(
        published, [(None, *zip(BAR_FIELDS, bar)) for bar in expected_bars]
    )
    calls = sorted(file.read_text() for file in tmp_path.iterdir())
    assert calls == [f"{symbol} EQ 27-12-2023 01-03-2024" for symbol in symbols]


def test_invalid_response_fails_only_its_symbol_and_reports_cause(spark, outputs):
    responses = {
        "NONE": None,
        "TEXT": "ok",
        "STATUS": ("fine", "{}"),
        "BODY": (200, {"data": []}),
        "BUSY": (429, b"slow down"),
        "PAGE": (200, "<html>"),
        "CUT": (
            200,
            json.dumps(
                {"data": [make_feed_record("2024-10-02", 2), {"CH_TIMESTAMP": None}]}
            ),
        ),
        "FRAME": pd.DataFrame(
            [
                make_feed_record(pd.Timestamp("2024-10-01"), 1.5),
                make_feed_record(pd.NaT, 3),
            ]
        ),
    }
    universe_df = make_df(
        spark, [(symbol,) for symbol in [*responses, "RAISES"]], "symbol string"
    )
    log = outputs.log()
    fetcher = make_live_fetcher(lambda symbol, *_: responses[symbol], 2)
    report = {
        row.symbol: row
        for row in publish_history(universe_df, fetcher, log, "bars").collect()
    }
    assert {symbol: (row.sent, row.cause) for symbol, row in report.items()} == {
        **dict.fromkeys(["NONE", "TEXT", "STATUS", "BODY", "RAISES"], (0, "timeout")),
        "BUSY": (0, "refused"),
        "PAGE": (0, "not_json"),
        "CUT": (1, "bad_row"),
        "FRAME": (2, None),
    }
    assert (
        "KeyError('RAISES')" in report["RAISES"].detail
        and "None" in report["NONE"].detail
    )
    assert report["BUSY"].detail == "refused, status 429, slow down"
    assert (report["CUT"].bad_place, report["CUT"].missing_key) == (
        2,
        "CH_OPENING_PRICE",
    )
    assert_same_rows(
        accepted_bars(log.read()).select("symbol", "date", "close"),
        [
            ("FRAME", date(2024, 10, 1), 1.5),
            ("FRAME", None, 3.0),
            ("CUT", date(2024, 10, 2), 2.0),
        ],
    )


def test_run_report_matches_published_messages(spark, hostile_dir):
    report_df = publishing.publish_run_report(spark, hostile_dir)
    error_expr = """CASE WHEN cause IN ('timeout', 'refused') THEN 'http_error'
        WHEN cause IN ('not_json', 'no_data') THEN 'bad_body' ELSE cause END AS error"""
    expected_sql = f"""SELECT symbol, count(rows.symbol) - count(error) AS sent, max(error) AS error
        FROM (SELECT DISTINCT symbol FROM symbol_universe WHERE symbol IS NOT NULL)
        LEFT JOIN ({STATEMENTS["publish_history"]}) AS rows USING (symbol) GROUP BY symbol"""
    assert_matches_sql(
        report_df.selectExpr("symbol", "sent", error_expr), hostile_dir, expected_sql
    )
    assert report_df.where("(cause IS NULL) <> (nullif(detail, '') IS NULL)").isEmpty()


def test_parse_replies_keeps_bars_before_first_invalid_element(spark):
    valid_record = make_feed_record("2024-03-01", math.nan)
    invalid_elements = [None, 5, "", "text", True, [], [valid_record], {}]
    bodies = [
        json.dumps({"data": [valid_record, valid_record, invalid, valid_record]})
        for invalid in invalid_elements
    ]
    bodies += ['{"data": 1, "data": []}']
    bodies += ['{"data": [], "data": 1}', '{"Data": []}', '{"data": "[]"}']
    rows = [(reply_id, 200, body) for reply_id, body in enumerate(bodies)]
    parsed_df = parse_replies(
        make_df(spark, rows, "reply_id int, http_status int, body string")
    )
    assert collect_rows(
        parsed_df.sort("reply_id").selectExpr("size(bars)", "error")
    ) == [
        *[(2, "bad_row")] * len(invalid_elements),
        (0, None),
        *[(0, "bad_body")] * 3,
    ]


def test_publishes_inclusive_lookback_window_for_symbol_list(spark, outputs):
    days = ["2024-02-27", "2024-02-28", "2024-02-30", "2024-03-01", "2024-03-02"]
    rows = [(0, symbol, "BE", day) for day in days for symbol in ("A'${x}", "B")]
    history_df = make_df(spark, rows, TABLE_SCHEMAS["feed_history"])
    log = outputs.log()
    publish_stored_history(
        history_df,
        ["A'${x}"],
        log,
        "bars",
        as_of=date(2024, 3, 1),
        lookback_days=2,
        series="BE",
    )
    published = [
        tuple(json.loads(row.msg_value).values())[:2] for row in log.read().collect()
    ]
    assert sorted(published) == [("A'${x}", "2024-02-28"), ("A'${x}", "2024-03-01")]


def test_publish_changes_is_idempotent(spark, outputs, hostile_dir):
    history_df = read_table(spark, hostile_dir, "feed_history")
    universe_df = read_table(spark, hostile_dir, "symbol_universe")
    log = outputs.log()
    counts = [
        publish_changes(
            history_df, universe_df, log.read(), log, "bars", as_of=LAST_PUBLISH_DATE
        ).count()
        for _ in range(2)
    ]
    assert counts == [log.read().count(), 0] and counts[0] > 0


def test_stored_history_is_published_unchanged(spark, hostile_dir):
    result_df = publishing.publish_stored_history(spark, hostile_dir)
    predicate = (
        "is_listed AND series = 'EQ' AND date BETWEEN '2024-08-27' AND '2024-10-31'"
    )
    expected_sql = add_shared_ctes(
        f"SELECT {FEED_COLUMNS_SQL} FROM feed_rows WHERE {predicate}"
    )
    assert_matches_sql(result_df.drop("payload"), hostile_dir, expected_sql)
    assert_payloads_match_rows(result_df)


def test_encoded_history_round_trips(spark, hostile_dir):
    result_df = publishing.encode_messages(spark, hostile_dir)
    expected_sql = add_shared_ctes(f"SELECT {FEED_COLUMNS_SQL} FROM feed_rows")
    assert_matches_sql(result_df.drop("payload"), hostile_dir, expected_sql)
    assert_payloads_match_rows(result_df)


def test_bar_table_is_published_unchanged_and_keyed_by_symbol(spark, hostile_dir):
    result_df = publishing.write_topic(spark, hostile_dir)
    expected_sql = "SELECT encode(symbol) AS msg_key, * FROM daily_bars"
    assert_matches_sql(
        result_df.drop("payload", "msg_partition"), hostile_dir, expected_sql
    )
    assert_payloads_match_rows(result_df)
