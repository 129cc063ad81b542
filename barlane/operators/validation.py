"""Validation of decoded messages into typed records, and error policies for invalid messages.

Every check keeps all rows and sets `reason` only where it is still null, so a message's first
error is the one reported. Only `apply_error_policy` removes rows or raises.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from barlane.functions import plain_messages as plain
from barlane.functions.conversions import convert, get_conversion_error_reason
from barlane.functions.json_tokens import lookup_token
from barlane.functions.sql import (
    all_of,
    any_of,
    with_columns,
    evaluate_once,
    first_matching_label,
    identifier,
    comma_separated,
    literal,
    literals,
)
from barlane.operators.codec import MESSAGE_TEXT, decode_messages
from barlane.schemas import BAR_FIELDS, BAR_SCHEMA, MESSAGE_ID

# All reasons for rejecting a message, in the order they are checked.
REJECT_REASONS = (
    "null_payload",
    "bad_utf8",
    "bad_json",
    "not_object",
    "missing_field",
    "bad_number",
    "unknown_field",
    "bad_date",
    "bad_value",
)


class Policy(StrEnum):
    """How an ingest job validates messages and handles invalid ones."""

    PASSTHROUGH = "passthrough"
    """Requires no keys; fails on any message that does not fit the table schema."""

    VALIDATED = "validated"
    """Drops incomplete messages and fails on malformed ones."""

    TOLERANT = "tolerant"
    """Drops incomplete messages and skips malformed ones."""

    def action(self, reason: str = "reason") -> str:
        """Return an expression that maps `reason` to an action: load, drop, skip or fail."""
        malformed_action = "skip" if self is Policy.TOLERANT else "fail"
        return f"""CASE WHEN {reason} IS NULL THEN 'load'
            WHEN {reason} = 'missing_field' THEN 'drop' ELSE '{malformed_action}' END"""


@dataclass(frozen=True)
class RecordType:
    """The target schema for messages and the keys that each message must contain."""

    schema: StructType
    required: Sequence[str]

    def __post_init__(self) -> None:
        if undeclared := set(self.required) - set(self.schema.names):
            raise ValueError(
                f"required keys are not in the schema: {sorted(undeclared)}"
            )


BAR_RECORD_TYPE = RecordType(BAR_SCHEMA, BAR_FIELDS)


def require_fields(
    decoded: DataFrame, required: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Tag messages that are missing a required key. A key with a null value counts as present.

    Arrays and strings support membership tests, so they are tagged `missing_field`; other
    non-object top-level values are tagged `not_object`.
    """
    has_required_keys = all_of(
        f"array_contains(keys, {literal(key)})" for key in required
    )
    return _tag_reject_reason(
        decoded,
        not_object="json_type IN ('number', 'boolean', 'null')",
        missing_field=f"json_type <> 'object' OR NOT {has_required_keys}",
    )


def coerce_fields(
    decoded: DataFrame, record_type: RecordType = BAR_RECORD_TYPE
) -> DataFrame:
    """Add the typed struct `record`, coercing numbers leniently and ignoring extra keys.

    A null in a required numeric field is tagged `bad_number`.
    """
    typed = _with_record(decoded, record_type.schema, lenient=True)
    return _tag_reject_reason(
        typed,
        **_conversion_error_conditions(
            record_type.schema, never_null=record_type.required
        ),
    )


def conform_schema(decoded: DataFrame, schema: StructType = BAR_SCHEMA) -> DataFrame:
    """Add the typed struct `record`, using the target table's strict conversion rules.

    Missing keys and null values become null. Keys outside the schema are tagged `unknown_field`.
    """
    error_conditions = _conversion_error_conditions(schema)
    return _tag_reject_reason(
        _with_record(decoded, schema, lenient=False),
        not_object="json_type <> 'object'",
        bad_number=error_conditions.pop("bad_number"),
        unknown_field=f"array_size(array_except(keys, array({literals(schema.names)}))) > 0",
        **error_conditions,
    )


def validate_decoded(
    decoded: DataFrame,
    policy: Policy = Policy.TOLERANT,
    record_type: RecordType = BAR_RECORD_TYPE,
) -> DataFrame:
    """Validate decoded messages according to `policy`."""
    if policy == Policy.PASSTHROUGH:
        return conform_schema(decoded, record_type.schema)
    return coerce_fields(require_fields(decoded, record_type.required), record_type)


def classify_messages(
    messages: DataFrame,
    policy: Policy = Policy.TOLERANT,
    record_type: RecordType = BAR_RECORD_TYPE,
) -> DataFrame:
    """Add each message's reject `reason` and typed `record`, which is valid if `reason` is null."""
    schema = record_type.schema
    is_plain = plain.is_plain_match("_plain")
    matched = with_columns(
        messages, _plain=plain.extract_plain_values(MESSAGE_TEXT, schema)
    )
    validated = validate_decoded(
        decode_messages(matched, unless=is_plain), policy, record_type
    )
    record_expr = f"if({is_plain}, {plain.build_plain_record('_parts', schema)}, record) AS record"
    return with_columns(validated, _parts=plain.split_values("_plain")).selectExpr(
        *map(identifier, messages.columns), evaluate_once("reason", record_expr)
    )


def with_reasons(
    messages: DataFrame,
    policy: Policy = Policy.TOLERANT,
    record_type: RecordType = BAR_RECORD_TYPE,
) -> DataFrame:
    """Add only `reason`. Unlike `classify_messages`, this avoids parsing plain messages."""
    decoded = decode_messages(
        messages, unless=plain.is_plain(MESSAGE_TEXT, record_type.schema)
    )
    return validate_decoded(decoded, policy, record_type).selectExpr(
        *map(identifier, messages.columns), evaluate_once("reason")
    )


def apply_error_policy(
    classified: DataFrame,
    policy: Policy = Policy.TOLERANT,
    *,
    keep_rejects: bool = False,
) -> DataFrame:
    """Keep valid messages, plus dropped and skipped ones if `keep_rejects` is true.

    A message that fails the job raises an error with its reason and position.
    """
    should_keep = "true" if keep_rejects else "reason IS NULL"
    if policy == Policy.TOLERANT:
        return classified.filter(should_keep)
    position = comma_separated(
        ["'/'", *(name for name in MESSAGE_ID if name in classified.columns)]
    )
    error_message = (
        f"concat('cannot load message ', concat_ws({position}), ': ', reason)"
    )
    should_fail = f"{Policy(policy).action()} = 'fail'"
    # Raise inside the filter condition, because a separate column would be pruned by the optimizer.
    return classified.filter(
        f"if({should_fail}, raise_error({error_message}), {should_keep})"
    )


def _with_record(decoded: DataFrame, schema: StructType, *, lenient: bool) -> DataFrame:
    """Add a token column per field and a `record` struct with the converted values.

    Fields of the same type share one `transform`. Per-field conversions would be fused into a
    generated method too large for the JVM to JIT-compile, which is four times slower.
    """
    lookups, conversions, values = [], [], {}
    for type_index, data_type in enumerate(
        dict.fromkeys(column.dataType for column in schema)
    ):
        names = [column.name for column in schema if column.dataType == data_type]
        tokens = [_token_column(schema, name) for name in names]
        lookups += [
            f"{lookup_token(literal(name))} AS {token}"
            for name, token in zip(names, tokens)
        ]
        conversions.append(
            f"""transform(if(keys IS NULL, NULL, array({comma_separated(tokens)})),
                _token -> {convert("_token", data_type, lenient=lenient)}) AS _values_{type_index}"""
        )
        values |= {
            name: f"_values_{type_index}[{index}]" for index, name in enumerate(names)
        }
    record_fields = comma_separated(
        f"{values[name]} AS {identifier(name)}" for name in schema.names
    )
    return (
        decoded.selectExpr("*", *lookups)
        .selectExpr("*", *conversions)
        .selectExpr("*", f"struct({record_fields}) AS record")
    )


def _conversion_error_conditions(
    schema: StructType, never_null: Sequence[str] = ()
) -> dict[str, str]:
    """Return a condition per reject reason that detects failed conversions in `_with_record`."""
    conditions_by_reason: dict[str, list[str]] = {
        "bad_number": [],
        "bad_date": [],
        "bad_value": [],
    }
    for column in schema:
        is_required_number = column.name in never_null and isinstance(
            column.dataType, NumericType
        )
        expects_value = (
            "true"
            if is_required_number
            else f"{_token_column(schema, column.name)} IS NOT NULL"
        )
        is_null = f"record.{identifier(column.name)} IS NULL"
        conditions_by_reason[get_conversion_error_reason(column.dataType)].append(
            f"{is_null} AND {expects_value}"
        )
    return {
        reason: any_of(conditions)
        for reason, conditions in conditions_by_reason.items()
    }


def _token_column(schema: StructType, name: str) -> str:
    return f"_token_{schema.names.index(name)}"


def _tag_reject_reason(df: DataFrame, **faults: str) -> DataFrame:
    needs_validation = "reason IS NULL AND json_type IS NOT NULL"
    return with_columns(
        df, reason=f"if({needs_validation}, {first_matching_label(faults)}, reason)"
    )
