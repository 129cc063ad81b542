"""Parsing of the exchange feed's replies into bars and errors."""

from __future__ import annotations

import json
from http import HTTPStatus

from pyspark.sql import DataFrame

from barlane.functions import json_tokens as tokens
from barlane.functions.sql import (
    all_of,
    with_columns,
    first_matching_label,
    identifier,
    comma_separated,
    literal,
    literals,
)
from barlane.schemas import BAR_FIELDS, FEED_KEYS, PRICES

_RAW_REPLY_COLUMNS = ("answered", "http_status", "body")
_MAX_EXCERPT_CHARS = 1000


def parse_replies(replies: DataFrame, *, explained: bool = False) -> DataFrame:
    """Replace each reply's status and body with its `bars` (token maps) and its `error`.

    Possible errors are no_reply, http_error, bad_body and bad_row. Only the bars before the first
    invalid one are kept. If `explained` is true, add an `answer` struct with the `http_status`,
    the failure `cause`, the invalid bar's position (`bad_place`) and `missing_key`, and a
    human-readable `detail`.
    """
    passthrough_columns = [
        identifier(name) for name in replies.columns if name not in _RAW_REPLY_COLUMNS
    ]
    has_required_keys = all_of(
        f"array_contains(map_keys(bar), '{key}')" for key in FEED_KEYS.values()
    )
    data_expr = tokens.lookup_token(
        "'data'", tokens.get_keys("_members"), tokens.get_tokens("_members")
    )
    error_expr = first_matching_label(
        {
            "no_reply": "NOT answered" if "answered" in replies.columns else "false",
            "http_error": f"NOT http_status <=> {HTTPStatus.OK}",
            "bad_body": "_bars IS NULL",
            "bad_row": "_first_bad > 0",
        }
    )
    parsed = replies.selectExpr(
        *passthrough_columns,
        "http_status",
        "body",
        f"if(http_status = {HTTPStatus.OK}, body, NULL) AS _text",
        f"{tokens.top_level_type('_text')} AS _type",
        f"{tokens.parse_document('_text', '_type')} AS _body",
        f"{tokens.is_well_formed('_body', '_type')} AS _is_json",
        f"if(_is_json, {tokens.get_members('_body')}, NULL) AS _members",
        f"{data_expr} AS _data",
        f"{tokens.parse_nested_objects('_data')} AS _bars",
        f"int(array_position(transform(_bars, bar -> {has_required_keys} <=> true), false)) AS _first_bad",
        "nvl(if(_first_bad > 0, slice(_bars, 1, _first_bad - 1), _bars), array()) AS bars",
        f"{error_expr} AS error",
    )
    return parsed.selectExpr(
        *passthrough_columns,
        "bars",
        "error",
        *[f"{_reply_details_expr()} AS answer"] * explained,
    )


def explode_replies(replies: DataFrame) -> DataFrame:
    """Explode each reply into one row per bar, plus a row at `place` 0 if it has an `error`.

    `date` and the prices hold unvalidated tokens for `parse_bar_values` or `to_bar_messages`.
    Each reply is processed within its own row, so no shuffle is needed.
    """
    return explode_bars(parse_replies(replies))


def explode_bars(parsed: DataFrame) -> DataFrame:
    """Explode the output of `parse_replies`, as described in `explode_replies`."""
    exploded = parsed.selectExpr(
        "* EXCEPT (bars)", "posexplode(array_prepend(bars, NULL)) AS (place, bar)"
    )
    members = with_columns(
        exploded.filter("place > 0 OR error IS NOT NULL"),
        keys=tokens.get_keys("bar"),
        tokens=tokens.get_tokens("bar"),
    )
    return members.selectExpr(
        "* EXCEPT (error, bar, keys, tokens)",
        *(
            f"{tokens.lookup_token(literal(key))} AS {name}"
            for name, key in FEED_KEYS.items()
        ),
        "if(place = 0, error, NULL) AS error",
    )


def parse_bar_values(exploded: DataFrame) -> DataFrame:
    """Convert tokens to values. Non-string dates and non-numeric prices become null."""
    price_exprs = {price: tokens.extract_number(price) for price in PRICES}
    return with_columns(exploded, date=tokens.extract_text("date"), **price_exprs)


def to_bar_messages(exploded: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize each bar as a message with a null key, preserving the feed's original values."""
    field_tokens = dict(zip(BAR_FIELDS, BAR_FIELDS)) | {
        "symbol": f"concat('{tokens.TEXT_TAG}', symbol)"
    }
    members = (
        f"concat({literal(json.dumps(name) + ':')}, {tokens.to_json_text(token)})"
        for name, token in field_tokens.items()
    )
    return exploded.filter("error IS NULL").selectExpr(
        "binary(NULL) AS msg_key",
        f"binary(concat('{{', concat_ws(',', {comma_separated(members)}), '}}')) AS msg_value",
        *extra_columns,
    )


def _reply_details_expr() -> str:
    cause = """CASE error WHEN 'http_error' THEN if(http_status IS NULL, 'timeout', 'refused')
        WHEN 'bad_body' THEN if(_is_json, 'no_data', 'not_json') ELSE error END"""
    present_keys = "nvl(map_keys(get(_bars, _first_bad - 1)), array())"
    missing_key = (
        f"get(array_except(array({literals(FEED_KEYS.values())}), {present_keys}), 0)"
    )
    error_detail = f"""if(error = 'bad_row', concat('bar ', _first_bad, ' lacks ', {missing_key}),
        left(body, {_MAX_EXCERPT_CHARS}))"""
    return f"""struct(http_status, {cause} AS cause, nullif(_first_bad, 0) AS bad_place,
        if(error = 'bad_row', {missing_key}, NULL) AS missing_key,
        nvl2(error, concat_ws(', ', {cause}, 'status ' || http_status, {error_detail}), NULL) AS detail)"""
