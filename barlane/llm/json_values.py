"""Strict JSON parsing, canonical serialisation and schema validation for tool call arguments."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal

RESULT_KEY = "$result"

_TYPE_CHECKS = {
    "null": lambda value: value is None,
    "boolean": lambda value: isinstance(value, bool),
    "integer": lambda value: type(value) in (int, float) and value == int(value),
    "number": lambda value: type(value) in (int, float),
    "string": lambda value: isinstance(value, str),
    "array": lambda value: isinstance(value, list),
    "object": lambda value: isinstance(value, dict),
}
# Type-specific constraints: keyword -> (JSON type, predicate(value, keyword value)).
_CONSTRAINTS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, keys: value.keys() >= set(keys)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping | bool


def parse(text: str) -> object:
    """Parse JSON, rejecting duplicate keys, non-finite numbers and lone surrogates."""

    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return members

    value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    canonical(value).encode()
    return value


def canonical(value: object) -> str:
    """Serialise `value` as RFC 8785 canonical JSON, except that integers keep full precision."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        _format_number(value)
        if isinstance(value, float)
        else json.dumps(value, ensure_ascii=False)
    )


def iter_references(value: object) -> Iterator[str]:
    """Yield the call id of every `{"$result": id}` reference in `value`."""
    if _is_reference(value):
        yield value[RESULT_KEY]
    elif isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def iter_violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation in `value`.

    A result reference is valid wherever the schema allows a value.
    """
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = schema.get("type", list(_TYPE_CHECKS))
    if not any(
        _TYPE_CHECKS[name](value)
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path} type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield f"{path} const"
    if "anyOf" in schema and all(
        any(iter_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, predicate) in _CONSTRAINTS.items():
        if (
            keyword in schema
            and _TYPE_CHECKS[json_type](value)
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key], properties.get(key, additional_schema), f"{path}.{key}"
            )


def require_supported(schema: Schema) -> None:
    """Raise `ValueError` if `schema` uses a keyword that `iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _CONSTRAINTS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported(subschema)


def _is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )


def _format_number(value: float) -> str:
    """Return the shortest round-trip representation of `value` in ECMAScript number format."""
    if not math.isfinite(value):
        raise ValueError(f"{value} is no JSON number")
    digits = Decimal(repr(value + 0.0)).normalize()
    return f"{digits:f}" if not value or 1e-6 <= abs(value) < 1e21 else f"{digits:e}"
