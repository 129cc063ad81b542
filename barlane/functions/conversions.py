"""Convert JSON tokens to Spark data types. Failed conversions return null."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from barlane.functions.json_tokens import (
    TEXT_TAG,
    is_number,
    number_text,
    to_plain_text,
)
from barlane.functions.sql import literal

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

# Spark's casts are too permissive for ingestion: they accept '1.5d' and '0x1p3' as numbers and
# '2024' or '2024-10-01 junk' as dates. Strings are cast only if they match these patterns.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:[T ]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?"
)
_NUMBER_CLEANUP_PATTERN = rf"[{TEXT_TAG}_{_WHITESPACE_PATTERN}]|[+-](?=[nN])"


def convert(token: str, data_type: DataType, *, lenient: bool) -> str:
    """Build an expression that converts `token` to `data_type`.

    Numbers may be quoted and padded with whitespace. If `lenient`, booleans convert to 1 and 0
    and numeric strings may have single underscores between digits.
    """
    if isinstance(data_type, StringType):
        return to_plain_text(token)
    if isinstance(data_type, NumericType):
        return _to_number(token, data_type, lenient)
    if isinstance(data_type, DateType):
        return _cast_matching_text(token, _DATE_PATTERN, data_type)
    if isinstance(data_type, _TIMESTAMP_TYPES):
        return _cast_matching_text(token, _TIMESTAMP_PATTERN, data_type)
    if isinstance(data_type, BooleanType):
        return f"CASE lower({to_plain_text(token)}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise TypeError(f"messages cannot fill a column of type {data_type.simpleString()}")


def get_conversion_error_reason(data_type: DataType) -> str:
    """Return the rejection reason for a token that cannot be converted to `data_type`."""
    if isinstance(data_type, NumericType):
        return "bad_number"
    return (
        "bad_date"
        if isinstance(data_type, (DateType, *_TIMESTAMP_TYPES))
        else "bad_value"
    )


def _to_number(token: str, data_type: NumericType, lenient: bool) -> str:
    token_pattern = literal(
        rf"(?i)\A{TEXT_TAG}{_WHITESPACE_PATTERN}*{_build_number_pattern(data_type, lenient)}{_WHITESPACE_PATTERN}*\z"
    )
    boolean_fallback = (
        f"CASE {token} WHEN 'true' THEN '1' WHEN 'false' THEN '0' END"
        if lenient
        else "NULL"
    )
    return f"""try_cast(CASE
        WHEN {is_number(token)} THEN {number_text(token)}
        WHEN {token} RLIKE {token_pattern}
        THEN regexp_replace({token}, {literal(_NUMBER_CLEANUP_PATTERN)}, '')
        ELSE {boolean_fallback} END AS {data_type.simpleString()})"""


def _build_number_pattern(data_type: NumericType, lenient: bool) -> str:
    digits = r"\d++(?:_\d++)*+" if lenient else r"\d++"
    decimal = rf"(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:e[+-]?{digits})?"
    if isinstance(data_type, (DoubleType, FloatType)):
        return rf"[+-]?(?:{decimal}|nan|inf|infinity)"
    return rf"[+-]?{decimal if isinstance(data_type, DecimalType) else digits}"


def _cast_matching_text(token: str, pattern: str, data_type: DataType) -> str:
    token_pattern = literal(rf"\A{TEXT_TAG}{pattern}\z")
    cast_expr = f"try_cast(substr({token}, 2) AS {data_type.simpleString()})"
    return f"if({token} RLIKE {token_pattern}, {cast_expr}, NULL)"
