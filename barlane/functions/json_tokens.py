"""Strict JSON parsing on top of `from_json`.

`from_json` alone ignores trailing text, cannot distinguish `"1.5"` from `1.5` or a missing key
from a null value, resolves duplicate keys to the first occurrence, reformats numbers, and rejects
very long keys and deeply nested values. These expressions work around that without leaving the JVM.

A value is represented as a *token*: null for JSON null, `~` followed by the unescaped content for a
string, and compact JSON text with the original number formatting for anything else. An object is
represented as parallel arrays of keys and tokens in reverse order, so a lookup returns the last
value of a duplicate key.
"""

from __future__ import annotations

from barlane.functions.sql import let, comma_separated, literal, literals, prefix_scan

TEXT_TAG = "~"

# Each match starts where the previous one ended and never backtracks, so the patterns stay aligned
# with string boundaries and run in linear time on any input.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_PATTERN = rf'"{_STRING_BODY}"(?=\s*+:)'
_NUMBER_PATTERN = (
    r"(?:-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|NaN|-?+Infinity)"
)
# Captures the text before the next string value's opening quote, and the rest of that string.
_STRING_VALUE = rf'(?s)\G((?:[^"]++|{_KEY_PATTERN})*+)"({_STRING_BODY}"?)'
# Captures the text before the next number, and the number, which is parsed as an untagged string.
_NUMBER_VALUE = (
    rf'(?s)\G((?:[^"\dNI-]++|"{_STRING_BODY}")*+)({_NUMBER_PATTERN})(?!\s*+:)'
)
# Captures the text before the next string value, then either the string minus its tag or a number.
_TAGGED_VALUE = rf'(?s)\G((?:[^"]++|{_KEY_PATTERN})*+)(?:("){TEXT_TAG}({_STRING_BODY}")|"([^"\\]*+)")'

# The parser's key length limit is not configurable, so keys are truncated to this many characters.
# The remainder is validated as a placeholder value, which the key's real value then overrides.
MAX_KEY_LENGTH = 12_000
_KEY_PREFIX = rf'"(?:[^"\\]|\\u....|\\[^u]){{{MAX_KEY_LENGTH}}}+'
_KEY_SUFFIX = rf'{_STRING_BODY}"(?=\s*+:)'
_UP_TO_LONG_KEY = rf'(?:[^"]++|(?!{_KEY_PREFIX}{_KEY_SUFFIX})"{_STRING_BODY}")*+'
_LONG_KEY = rf"(?s)\G({_UP_TO_LONG_KEY})({_KEY_PREFIX})({_KEY_SUFFIX})"

# The parser cannot return arbitrarily nested values. Anything deeper than this is passed as text.
_MAX_PARSE_DEPTH = 900
_SEGMENT_PATTERN = rf'(?s)[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_BODY}"?)++'

_DOCUMENT_SCHEMA = "items array<map<string,string>>, damage string"
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def top_level_type(text: str) -> str:
    """Infer the JSON type of `text` from its first non-whitespace character."""
    first_char = rf"left(trim(LEADING ' \t\r\n' FROM {text}), 1)"
    return f"""CASE {first_char} WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def parse_document(text: str, json_type: str) -> str:
    """Parse `text`, whose `top_level_type` is `json_type`, for `is_well_formed` and `get_members`.

    The text is wrapped in an array between two sentinels with untagged values. No input can
    forge these, so finding both with one element between them proves the text was a single value.
    A non-object value is wrapped in a single-member object.
    """
    truncated = _regexp_replace(text, _LONG_KEY, '$1$2":"$3,$2"')
    with_short_keys = (
        f"if(octet_length({text}) > {MAX_KEY_LENGTH}, {truncated}, {text})"
    )
    tagged = _regexp_replace(with_short_keys, _STRING_VALUE, f'$1"{TEXT_TAG}$2')
    with_quoted_numbers = _regexp_replace(tagged, _NUMBER_VALUE, '$1"$2"')

    def wrap_with_sentinels(value: str) -> list[str]:
        return [
            literal('"items":[{"":"start"},'),
            f"""if({json_type} = 'object', '', '{{"":')""",
            value,
            f"if({json_type} = 'object', '', '}}')",
            literal(',{"":"end"}]}'),
        ]

    # The parser validates a member that is not in the schema at any depth, then skips it.
    concat_args = comma_separated(
        [
            literal('{"whole":'),
            "_marked",
            "','",
            *wrap_with_sentinels(_limit_nesting_depth("_marked")),
        ]
    )
    deep_document = let(f"concat({concat_args})", _marked=with_quoted_numbers)
    may_exceed_depth = f"""octet_length({text}) > {2 * _MAX_PARSE_DEPTH}
        AND regexp_count({text}, {literal(r"[\[{]")}) > {_MAX_PARSE_DEPTH}"""
    document = f"if({may_exceed_depth}, {deep_document}, concat('{{', {comma_separated(wrap_with_sentinels(with_quoted_numbers))}))"
    return _from_json(document, _DOCUMENT_SCHEMA, **_STRICT_PARSER_OPTIONS)


def is_well_formed(document: str, json_type: str) -> str:
    """Check whether the parsed text was exactly one strict JSON value."""
    return f"""coalesce({document}.damage IS NULL AND array_size({document}.items) = 3
        AND get({document}.items, 0)[''] = 'start' AND get({document}.items, 2)[''] = 'end'
        AND ({json_type} = 'object' OR cardinality({get_members(document)}) = 1), false)"""


def get_members(document: str) -> str:
    """Return a parsed object's key-to-token map, including duplicate keys."""
    return f"get({document}.items, 1)"


def parse_nested_objects(token: str) -> str:
    """Parse an array token into member maps; non-object elements and non-array tokens yield null.

    An array of objects is parsed in one pass, falling back to per-element parsing on failure.
    """
    array = f"if(startswith({token}, '['), {token}, NULL)"
    element = _from_json(
        "if(startswith(element, '{'), element, NULL)", "map<string,string>"
    )
    return f"""coalesce({_from_json(array, "array<map<string,string>>")},
        transform({_from_json(array, "array<string>")}, element -> {element}))"""


def get_keys(member_map: str) -> str:
    """Return an object's keys in reverse order."""
    return f"reverse(map_keys({member_map}))"


def get_tokens(member_map: str) -> str:
    """Return an object's tokens in reverse order."""
    return f"reverse(map_values({member_map}))"


def lookup_token(key: str, keys: str = "keys", tokens: str = "tokens") -> str:
    """Return the last token whose key equals the expression `key`, or null if there is none."""
    return f"get({tokens}, int(array_position({keys}, {key})) - 1)"


def token_type(token: str) -> str:
    """Return the JSON type of a token."""
    return f"""CASE coalesce(left({token}, 1), '') WHEN '' THEN 'null'
        WHEN '{TEXT_TAG}' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def is_text(token: str) -> str:
    """Check whether the token is a JSON string."""
    return f"startswith({token}, '{TEXT_TAG}')"


def is_number(token: str) -> str:
    """Check for a number token. Only numbers start with a minus sign, digit or uppercase letter."""
    return f"({token} >= '-' AND {token} < 'O')"


def extract_text(token: str) -> str:
    """Return the content of a string token, or null for any other token."""
    return f"if({is_text(token)}, substr({token}, 2), NULL)"


def number_text(token: str) -> str:
    """Return a number token as text for casting. JSON's `-0` is an integer, so it loses its sign."""
    return f"if({token} = '-0', '0', {token})"


def extract_number(token: str) -> str:
    """Return a number token as a double, or null for any other token."""
    return f"try_cast({number_text(token)} AS double)"


def to_plain_text(token: str) -> str:
    """Return a string token's content or any other token's JSON text; null for JSON null."""
    untagged = _regexp_replace(token, _TAGGED_VALUE, "$1$2$3$4")
    return f"if({is_text(token)}, substr({token}, 2), {untagged})"


def to_json_text(token: str) -> str:
    """Serialize the token back to JSON."""
    quoted = f"btrim(to_json(array(substr({token}, 2))), '[]')"
    return f"CASE WHEN {is_text(token)} THEN {quoted} ELSE nvl({to_plain_text(token)}, 'null') END"


def _limit_nesting_depth(text: str) -> str:
    """Quote each array or object nested deeper than `_MAX_PARSE_DEPTH` as an untagged string."""
    depth_delta = (
        "CASE WHEN part IN ('[', '{') THEN 1 WHEN part IN (']', '}') THEN -1 ELSE 0 END"
    )
    depth = "depths[nth] + int(steps[nth] < 0)"
    escaped = _regexp_replace("part", r'["\\]', r"\\$0")
    rewritten_part = f"""CASE WHEN {depth} <= {_MAX_PARSE_DEPTH} THEN part
        WHEN {depth} > {_MAX_PARSE_DEPTH + 1} OR steps[nth] = 0 THEN {escaped}
        WHEN steps[nth] > 0 THEN '"' || part ELSE part || '"' END"""
    return let(
        f"concat_ws('', transform(parts, (part, nth) -> {rewritten_part}))",
        parts=f"regexp_extract_all({text}, {literal(_SEGMENT_PATTERN)}, 0)",
        steps=f"transform(parts, part -> {depth_delta})",
        depths=prefix_scan("steps"),
    )


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _from_json(text: str, schema: str, **options: str) -> str:
    option_literals = literals(
        part for pair in (_UNLIMITED_PARSER_OPTIONS | options).items() for part in pair
    )
    return f"from_json({text}, '{schema}', map({option_literals}))"
