"""Small synthetic tables with many ties, nulls, duplicates and boundary values."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from barlane.schemas import BAR_FIELDS, FEED_KEYS
from barlane.sources.datasets import TABLE_SCHEMAS
from tests.building import make_arrow_table
from tests.payloads import ALL_PAYLOADS

# Two Unicode forms of one letter, and two characters that UTF-8 and UTF-16 order differently.
_NON_ASCII_SYMBOLS = ["\u00c9", "E\u0301", "\uffee", "\U0001f600"]
SYMBOLS = [
    "HOT",
    "FLAT",
    "AAA",
    "aaa",
    " AAA",
    "",
    *_NON_ASCII_SYMBOLS,
    "A&B'\\",
    "THIN",
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
FIRST_OFFSETS = {
    ("bars", 0): 2**32 - 70,
    ("bars", 1): -40,
    ("bars_replay", 0): 0,
    ("Bars'", 7): 65_500,
}
YEAR_DATES = [date(2024, 1, 1) + timedelta(day_offset) for day_offset in range(366)]
OCTOBER_START = datetime(2024, 10, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table to `output_dir` as Parquet."""
    rng = Random(seed)
    bars = list(_generate_bars(rng))
    history = list(_history(rng, bars))
    tables = {
        "daily_bars": list(_stored(rng, bars)),
        "feed_history": history,
        "topic_messages": list(_generate_messages(rng, bars)),
        "offset_commits": list(_generate_commits(rng)),
        "feed_replies": list(_generate_replies(rng, bars)),
        "symbol_universe": list(_generate_universe(rng)),
        "corporate_actions": list(_generate_corporate_actions(rng)),
        "print_reviews": [
            (
                review_id,
                rng.choice(history)[0],
                rng.choice([True, False, None]),
                OCTOBER_START,
            )
            for review_id in range(300)
        ],
        "trading_calendar": [
            (day, day.weekday() < 5 and day.day != 13) for day in YEAR_DATES
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _generate_bars(rng: Random) -> Iterator[tuple]:
    days = YEAR_DATES[165:310]
    trends = [{day: rng.gauss(0, 0.02) for day in days} for _ in range(3)]
    for index, symbol in enumerate(SYMBOLS):
        close, prices = 100.0, None
        for day in days:
            if rng.random() < (0.8 if symbol == "THIN" else 0.2):
                continue
            if symbol != "FLAT" and rng.random() < 0.02:
                close *= rng.choice([2, 3] if close < 100 else [0.5, 0.2, 0.7])
            if prices is None or (symbol != "FLAT" and rng.random() > 0.15):
                close = round(
                    close * (1 + trends[index % 3][day] + rng.gauss(0, 0.01)), 1
                )
                open_price = close + rng.choice([-1, 0, 1])
                prices = (open_price, close + 2, close - 2, close, close + 0.5)
            yield symbol, day, *prices


def _corrupt_bar(rng: Random, bar: tuple) -> tuple:
    values = list(bar)
    index = rng.randrange(len(values))
    values[index] = (
        None
        if index < 2
        else rng.choice([*EDGE_CASE_PRICES, values[index] * 1.25, 150.0])
    )
    return tuple(values)


def _stored(rng: Random, bars: list[tuple]) -> Iterator[tuple]:
    for bar in bars:
        if bar[1] < date(2024, 10, 3) and rng.random() > 0.03:
            yield from [bar] * rng.choice([1, 1, 2, 8 if bar[0] == "HOT" else 1])
        if bar[0] != "FLAT" and rng.random() < 0.15:
            yield from [_corrupt_bar(rng, bar)] * 2
    yield from [
        ("HOT", day, *[5.0] * 5) for day in (date(1970, 1, 1), date(2042, 1, 5))
    ]
    yield from [(None,) * 7] * 2


def _history(rng: Random, bars: list[tuple]) -> Iterator[tuple]:
    seq = count(-20)
    for bar in bars:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            symbol, day, *prices = (
                _corrupt_bar(rng, bar) if rng.random() < 0.15 else bar
            )
            malformed_dates = [
                "2024-09-31",
                "",
                f" {day}",
                f"{day}\n",
                "2024-9-05",
                "0000-09-05",
            ]
            yield (
                next(seq),
                symbol,
                rng.choice(["EQ"] * 15 + ["BE", "eq", None]),
                day and rng.choice([str(day)] * 60 + malformed_dates),
                *prices,
                rng.choice([None, 0, -5, 2**33, 10, 200, 3000]),
                rng.choice(
                    [None, *[datetime(2024, bar[1].month, bar[1].day, tzinfo=UTC)] * 5]
                ),
            )


def _generate_messages(rng: Random, bars: list[tuple]) -> Iterator[tuple]:
    recent_bars = [
        bar for bar in bars if date(2024, 9, 26) <= bar[1] <= date(2024, 10, 8)
    ]
    delay_seconds = [0, 0, 0, 1e-6, 60, 300, 300.000001, 3600]
    for (topic, partition), offset in FIRST_OFFSETS.items():
        for _ in range(400):
            bar = recent_bars[0] if rng.random() < 0.35 else rng.choice(recent_bars)
            bar = _corrupt_bar(rng, bar) if rng.random() < 0.3 else bar
            value = json.dumps(dict(zip(BAR_FIELDS, bar)), default=str).encode()
            sent_at = OCTOBER_START + timedelta(
                days=rng.choice([0, 1, 14, 15]),
                hours=rng.choice([0, 0, 2, 23]),
                seconds=rng.choice(delay_seconds) + rng.choice(delay_seconds),
            )
            offset += rng.choice([1] * 12 + [2, 30])
            key = rng.choice([b"HOT"] * 4 + [None, b"", b"\xff", b"\xfe", b"AAA"])
            value = (
                rng.choice(ALL_PAYLOADS + [None] * 20) if rng.random() < 0.3 else value
            )
            yield topic, partition, offset, sent_at, key, value


def _generate_commits(rng: Random) -> Iterator[tuple]:
    start_offsets = [*FIRST_OFFSETS.items(), (("empty", 0), 0)]
    for commit_id in range(60):
        group = rng.choice(["loader", "auditor", "Loader"])
        (topic, partition), start = rng.choice(
            start_offsets[1:] if group == "auditor" else start_offsets
        )
        if (group, topic) != ("loader", "bars_replay"):
            delta = rng.randrange(-50, 700 if group == "loader" else 200)
            committed_at = OCTOBER_START + timedelta(hours=rng.randrange(500))
            commit = (
                commit_id * 9_000,
                group,
                topic,
                partition,
                start + delta,
                committed_at,
            )
            yield from [commit] * rng.choice([1, 2])


def _generate_replies(rng: Random, bars: list[tuple]) -> Iterator[tuple]:
    def generate_record() -> object:
        record = dict(zip(FEED_KEYS.values(), _corrupt_bar(rng, rng.choice(bars))[1:]))
        mistyped = [
            {**record, "VWAP": "12.5"},
            {**record, "CH_TIMESTAMP": 5, "VWAP": [True, "]"]},
        ]
        return rng.choice(
            [record] * 20 + mistyped * 2 + [{"vwap": 1}, None, 5, [record]]
        )

    bad_bodies = [None, "", "<html>", "[]"]
    bad_bodies += ['{"data":null}', '{"data":{}}', '{"data":[]} x', '{"data":[']
    for reply_id in range(70):
        body = json.dumps(
            {"data": [generate_record() for _ in range(rng.randrange(6))]}, default=str
        )
        yield (
            reply_id,
            rng.choice(SYMBOLS),
            rng.choice(["EQ"] * 5 + ["BE"]),
            rng.choice(["27-08-2024"] * 5 + ["20-08-2024"]),
            "31-10-2024",
            OCTOBER_START,
            rng.choice([200] * 8 + [429, None]),
            rng.choice([body] * 24 + bad_bodies),
        )


def _generate_universe(rng: Random) -> Iterator[tuple]:
    for symbol in [*SYMBOLS[:3], *SYMBOLS[4:], "UNKNOWN", None]:
        for _ in range(rng.choice([1, 2, 3])):
            yield symbol, rng.choice(["metals", "metals", "metals", "Metals", "", None])


def _generate_corporate_actions(rng: Random) -> Iterator[tuple]:
    for action_id in range(150):
        yield (
            action_id,
            rng.choice([*SYMBOLS[:6], None]),
            rng.choice(["rename"] * 6 + ["split", "split", "Split", None]),
            rng.choice([*YEAR_DATES[170:300:4], None]),
            rng.choice([1, 1, 2, 3, 0, None]),
            rng.choice([1, 2, 2, 5, -1, None]),
            rng.choice([*SYMBOLS[:7], None]),
        )
