"""Synthetic edge-case payloads and a pure-Python reference implementation of payload parsing."""

from __future__ import annotations

import json
import math
import re
from datetime import date

from barlane.schemas import BAR_FIELDS, PRICES
from tests.building import payload

# Maps raw JSON values for `open` to the prices parsed by the validating ingest.
PARSEABLE_PRICES = {
    "100.5": 100.5,
    "-1": -1.0,
    "0": 0.0,
    "2.5E+2": 250.0,
    "1e400": math.inf,
    "123456789012345678901234567890": 1.2345678901234568e29,
    "true": 1.0,
    "false": 0.0,
    "NaN": math.nan,
    "Infinity": math.inf,
    "-Infinity": -math.inf,
    '"100.5"': 100.5,
    '" 100.5 "': 100.5,
    '"\\t7\\n"': 7.0,
    '"\\u00a07\\u2003"': 7.0,
    '"\\u0037"': 7.0,
    '"+5."': 5.0,
    '"-.5"': -0.5,
    '"007"': 7.0,
    '"1_000.2_5e0_1"': 10002.5,
    '"-nan"': math.nan,
    '"NAN"': math.nan,
    '"+Inf"': math.inf,
    '"-iNfInItY"': -math.inf,
}
UNPARSEABLE_PRICES = [
    *(
        "null",
        "[1]",
        "{}",
        '{"amount": "1"}',
        '""',
        '" "',
        '"-"',
        '"."',
        '"n/a"',
        '"true"',
    ),
    *(
        '"1,000"',
        '"1.5d"',
        '"1f"',
        '"0x1p3"',
        '"1__0"',
        '"_1"',
        '"1_"',
        '"1_.5"',
        '"1e"',
        '"1 2"',
    ),
    *('"~1"', '"\\"NaN\\""', '"infinit"', '"\\u0661"'),
]
UNPARSEABLE_DATES = [
    *('"2024-02-30"', '"2023-02-29"', '"2024-04-31"'),
    *('"2024-13-01"', '"2024-00-10"', '"0000-01-01"'),
    *(
        '"01-10-2024"',
        '"2024"',
        '""',
        '"2024-10-01 "',
        '"2024-10-01\\n"',
        '"2024-10-01T00:00:00"',
    ),
    *('"+2024-10-01"', "20241001", "true", '["2024-10-01"]'),
]
MALFORMED_JSON_PAYLOADS = [
    *(
        b"",
        b" ",
        b"{",
        b"AAA,2024-10-01,5",
        b"\xef\xbb\xbf{}",
        b"1,2",
        b'1,"":2',
        b'1},{"a":1',
    ),
    *(
        b'"open',
        b"[1,]",
        b"nul",
        b"tru",
        b"nan",
        b"-",
        b'{"a"}',
        b'{"a":"x',
        b'{"a":"\\',
    ),
    payload()[:-1],
    payload()[:-1] + b",}",
    payload() * 2,
    payload().replace(b'"', b"'"),
    *(
        payload() + suffix
        for suffix in (b" x", b",", b"]", b"]}", b"\x00", b"//", b',{"":"end"}]}')
    ),
    payload() + b'],"items":[{}',
    payload() + b'],"items":[{"":"start"},{}',
    *(
        payload(open=text)
        for text in ("+1", "01", "1.", ".5", "-", "1e", "0x10", "1_0", "-NaN")
    ),
    *(
        payload(open=text)
        for text in ("+INF", "-INF", "INF", "+Infinity", "[-INF]", "Inf", "None")
    ),
    *(
        payload(symbol=text)
        for text in ('"A\tA"', '"A\nA"', '"\\x41"', '"\\u12"', "AAA")
    ),
    payload(note='["\\q"]'),
]
PARSEABLE_EDGE_CASE_PAYLOADS = [
    b' \r\n{"vwap":104.75,\t"close":105,"low":99.25,"high":110,"open":100.5,\n'
    b'"date" : "2024-10-01", "symbol"\n:"AAA"}\n',
    b'{"open": "n/a", ' + payload()[1:],
    payload().replace(b'"open"', b'"\\u006fpen"'),
    payload(date='"2024-10-1"'),
    payload(volume="7"),
    payload(meta='{"close": 0, "say": ["\\"}", "-INF", "+I"]}'),
    payload(note='"' + '\\"x' * 20_000 + '"'),
    payload(**{"": "1", "OPEN": "2", "damage": "3", "items": "[]"}),
]
OTHER_PAYLOADS = [
    *(
        payload().replace(b"AAA", invalid_utf8)
        for invalid_utf8 in (b"A\xe9A", b"\xed\xa0\x80")
    ),
    *(
        None,
        b"\xff\xfe",
        b"5",
        b"-Infinity",
        b"NaN",
        b"true",
        b"null",
        b"{}",
        b"[]",
        b'"ping"',
    ),
    b"[" + payload() + b"]",
    payload(vwap=None),
    payload(vwap=None, VWAP="104.75"),
    payload(vwap=None, open='"n/a"'),
    payload(volume="7", open='"n/a"'),
    payload(volume="7", date='"2024"'),
    payload(open='"n/a"', date='"2024"'),
    payload(open='"1,241.45"', date='"06-09-2024"'),
    payload()[:-1] + b', "open": 2}',
    payload()[:-1] + b', "open": null}',
    payload(symbol="null", date="null"),
    *(payload(date=text) for text in ('"2024-02-29"', '"1500-03-01"', '"9999-12-31"')),
    *(payload(symbol=text) for text in ('""', '"~"', '"a\\"b\\\\"', '"A\\nB"')),
    *(payload(symbol=text) for text in ('"\\"a\\"\\""', '"a\\\\\\"b"', '"a\\"')),
    *(payload(symbol=text) for text in ('"É"', '"E\\u0301"', '"\\ud83d\\ude00"')),
    *(payload(symbol=text) for text in ("700009", "true", '["~x", {"~k": "v"}]')),
]
ALL_PAYLOADS = [
    *(payload(open=text) for text in (*PARSEABLE_PRICES, *UNPARSEABLE_PRICES)),
    *(payload(date=text) for text in UNPARSEABLE_DATES),
    *MALFORMED_JSON_PAYLOADS,
    *PARSEABLE_EDGE_CASE_PAYLOADS,
    *OTHER_PAYLOADS,
]


class PayloadRejectedError(Exception):
    """Raised for an invalid payload, with the rejection reason as its message."""


def outcome(value: bytes | None, *, validated: bool) -> tuple:
    """Return the rejection reason and seven nulls, or None and the bar's fields if accepted."""
    try:
        return None, *_parse_payload(value, validated)
    except PayloadRejectedError as error:
        return str(error), *[None] * len(BAR_FIELDS)


def _parse_payload(value: bytes | None, validated: bool) -> tuple:
    if value is None:
        raise PayloadRejectedError("null_payload")
    try:
        parsed = json.loads(value.decode("utf-8"))
    except UnicodeDecodeError:
        raise PayloadRejectedError("bad_utf8") from None
    except ValueError:
        raise PayloadRejectedError("bad_json") from None
    if not isinstance(parsed, dict):
        report_missing_field = validated and isinstance(parsed, (list, str))
        raise PayloadRejectedError(
            "missing_field" if report_missing_field else "not_object"
        )
    if validated and set(BAR_FIELDS) - set(parsed):
        raise PayloadRejectedError("missing_field")
    prices = [_parse_price(parsed.get(name), validated) for name in PRICES]
    if not validated and set(parsed) - set(BAR_FIELDS):
        raise PayloadRejectedError("unknown_field")
    symbol = parsed.get("symbol")
    if symbol is not None and not isinstance(symbol, str):
        raw_number_hooks = dict.fromkeys(
            ("parse_int", "parse_float", "parse_constant"), str.encode
        )
        symbol = _to_compact_json(
            json.loads(value.decode("utf-8"), **raw_number_hooks)["symbol"]
        )
    return symbol, _parse_date(parsed.get("date")), *prices


def _to_compact_json(sent: object) -> str:
    """Serialize to compact JSON. Numbers are passed as raw bytes to preserve their formatting."""
    if isinstance(sent, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(sent[key])}" for key in sent
            )
            + "}"
        )
    if isinstance(sent, list):
        return "[" + ",".join(map(_to_compact_json, sent)) + "]"
    return (
        sent.decode()
        if isinstance(sent, bytes)
        else json.dumps(sent, ensure_ascii=False)
    )


def _parse_price(sent: object, validated: bool) -> float | None:
    if sent is None and not validated:
        return None
    is_string = isinstance(sent, str)
    if is_string and not sent.strip().isascii():
        raise PayloadRejectedError("bad_number")
    if not validated and (isinstance(sent, bool) or (is_string and "_" in sent)):
        raise PayloadRejectedError("bad_number")
    try:
        return float(sent)
    except (TypeError, ValueError):
        raise PayloadRejectedError("bad_number") from None


def _parse_date(sent: object) -> date | None:
    if sent is None:
        return None
    try:
        date_match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", sent, re.ASCII)
        return date(*map(int, date_match.groups()))
    except (AttributeError, TypeError, ValueError):
        raise PayloadRejectedError("bad_date") from None
