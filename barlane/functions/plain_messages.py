"""Regex fast path for messages that do not need a JSON parser.

Nearly every message is *plain*: it has exactly the schema's fields, in order, each in the canonical
format for its type. A plain message passes all validation, and a single regex match extracts its
values several times faster than parsing. The patterns are conservative: anything they do not match
falls back to the parser.
"""

from __future__ import annotations

import json
import re

from pyspark.sql.types import StructField, StructType, TimestampNTZType

from barlane.functions.sql import identifier, comma_separated, literal
from barlane.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP

# JSON numbers without an exponent. The most common price format comes first for speed.
_UNQUOTED_PATTERNS = {
    DOUBLE: r"[1-9]\d*\.\d+|(?!-0[^.])-?(?!0\d)\d+(?:\.\d+)?",
    BIGINT: r"-?(?!0\d)\d{1,18}",
    INT: r"-?(?!0\d)\d{1,9}",
}
# Strings must be printable ASCII with only quotes escaped. Dates exclude leap days.
_UNESCAPED_CHARS_PATTERN = r"[ !#-\[\]-~]*"
_DATE_PATTERN = r"[12]\d\d\d-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_QUOTED_PATTERNS = {
    STRING: rf'{_UNESCAPED_CHARS_PATTERN}(?:\\"{_UNESCAPED_CHARS_PATTERN})*+',
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}T{_TIME_PATTERN}Z",
    TimestampNTZType(): f"{_DATE_PATTERN}T{_TIME_PATTERN}",
}
_NEVER_MATCH_PATTERN = "(?!)"


def is_plain(text: str, schema: StructType) -> str:
    """Check whether `text` is a plain message; null for null input."""
    return f"{text} RLIKE {literal(_build_message_pattern(schema))}"


def extract_plain_values(text: str, schema: StructType) -> str:
    """Extract the opening brace and each value, one per line; non-plain text yields empty lines."""
    catch_all_pattern = _build_message_pattern(schema) + "|(?s).+"
    replacement = "\n".join(f"${group}" for group in range(1, len(schema) + 2))
    return (
        f"regexp_replace({text}, {literal(catch_all_pattern)}, {literal(replacement)})"
    )


def is_plain_match(values: str) -> str:
    """Check whether `extract_plain_values` matched a plain message."""
    return f"(startswith({values}, '{{') <=> true)"


def split_values(values: str) -> str:
    """Split the output of `extract_plain_values` into an array, with fields starting at index 1."""
    return rf"""split(replace({values}, '\\"', '"'), '\n')"""


def build_plain_record(parts: str, schema: StructType) -> str:
    """Build a plain message's typed struct from the output of `split_values`."""
    field_exprs = (
        f"cast({parts}[{index}] AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
        for index, field in enumerate(schema, start=1)
    )
    return f"struct({comma_separated(field_exprs)})"


def get_json_types(schema: StructType) -> dict[str, str]:
    """Map each field name to its JSON type in a plain message."""
    return {
        field.name: "number" if _is_unquoted(field) else "string" for field in schema
    }


def _build_message_pattern(schema: StructType) -> str:
    """Build a regex that captures the opening brace as a match marker, then every value."""
    member_patterns = (
        f"{re.escape(json.dumps(field.name))}: *{_build_value_pattern(field)}"
        for field in schema
    )
    return r"\A(\{)" + ", *".join(member_patterns) + r"\}\z"


def _build_value_pattern(field: StructField) -> str:
    if _is_unquoted(field):
        return f"({_UNQUOTED_PATTERNS[field.dataType]})"
    return f'"({_QUOTED_PATTERNS.get(field.dataType, _NEVER_MATCH_PATTERN)})"'


def _is_unquoted(field: StructField) -> bool:
    return field.dataType in _UNQUOTED_PATTERNS
