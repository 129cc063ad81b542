"""Encode and decode JSON messages. Both are narrow transformations and support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barlane.functions import json_tokens as tokens
from barlane.functions.sql import (
    with_columns,
    first_matching_label,
    identifier,
    comma_separated,
    literal,
    literals,
)

# Spark's default formats would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

MESSAGE_TEXT = "string(msg_value)"


def encode_messages(
    df: DataFrame,
    fields: Sequence[str] | None = None,
    *,
    key: str | None = None,
    keep_nulls: bool = True,
) -> DataFrame:
    """Encode each row as a message whose `msg_value` is a UTF-8 JSON object of `fields`, in order.

    With `keep_nulls`, null fields are written explicitly so that they pass the required-key check.
    `msg_key` holds column `key` cast to a string, or null if no `key` is given.
    """
    field_list = comma_separated(identifier(name) for name in fields or df.columns)
    options = _json_options_expr(ignoreNullFields=str(not keep_nulls).lower())
    return df.selectExpr(
        f"binary(string({identifier(key) if key else 'NULL'})) AS msg_key",
        f"binary(to_json(struct({field_list}), {options})) AS msg_value",
    )


def decode_trusted_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Invert `encode_messages`: replace `msg_value` with the `schema` columns and raw `payload`.

    This does no validation, so use it only for trusted sources; otherwise use `decode_messages`.
    """
    record_expr = (
        f"from_json(payload, {literal(schema.toDDL())}, {_json_options_expr()})"
    )
    return (
        with_columns(messages, payload=MESSAGE_TEXT)
        .selectExpr("*", f"inline(array({record_expr}))")
        .selectExpr("* EXCEPT (msg_value, payload)", "payload")
    )


def decode_messages(messages: DataFrame, unless: str = "false") -> DataFrame:
    """Parse `msg_value` as strict UTF-8 JSON, keeping every row and adding four columns.

    - `reason`: null_payload, bad_utf8, bad_json, or null if the message parses.
    - `json_type`: the type of a parsed message's top-level value.
    - `keys`, `tokens`: the members of an object, as described in `barlane.functions.json_tokens`.

    Rows matching the `unless` predicate are not parsed. They get four nulls and pass all downstream
    checks, which gives callers a fast path for plain messages.
    """
    reason_expr = first_matching_label(
        {
            "null_payload": "_is_null",
            "bad_utf8": "_text IS NULL",
            "bad_json": f"NOT {tokens.is_well_formed('_document', '_type')}",
        }
    )
    members_expr = f"if(reason IS NULL AND _type = 'object', {tokens.get_members('_document')}, NULL)"
    parsed = messages.selectExpr(
        "*",
        f"({unless}) <=> true AS _is_skipped",
        "msg_value IS NULL AS _is_null",
        f"if(_is_skipped, NULL, try_validate_utf8({MESSAGE_TEXT})) AS _text",
        f"if(_text IS NULL, NULL, {tokens.top_level_type('_text')}) AS _type",
        f"if(_text IS NULL, NULL, {tokens.parse_document('_text', '_type')}) AS _document",
        f"if(_is_skipped, NULL, {reason_expr}) AS reason",
    )
    return parsed.selectExpr(
        "* EXCEPT (_is_skipped, _is_null, _text, _type, _document)",
        "if(reason IS NULL, _type, NULL) AS json_type",
        f"{tokens.get_keys(members_expr)} AS keys",
        f"{tokens.get_tokens(members_expr)} AS tokens",
    )


def _json_options_expr(**extra_options: str) -> str:
    return f"map({literals(text for pair in (_TIMESTAMP_OPTIONS | extra_options).items() for text in pair)})"
