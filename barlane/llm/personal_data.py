"""Locating and replacing spans of a text with built-in functions. Positions count code points."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from barlane.functions.sql import let, comma_separated, literal, prefix_scan

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN_SUM = (
    "aggregate(transform(split(reverse(digits), ''), (digit, place) -> "
    "int(digit) * (1 + place % 2)), 0, (total, more) -> total + more % 10 + int(more >= 10))"
)


@dataclass(frozen=True)
class EntityType:
    """A kind of protected entity: the matches of a Java `pattern` that pass `accepts`.

    `accepts` and `entity` are SQL over the match, `found`. Matches with an equal `entity` mention
    the same one. A text without the `clue` is not searched.
    """

    name: str
    pattern: str
    accepts: str = "true"
    entity: str = "lower(found)"
    clue: str = ""

    @classmethod
    def of_names(cls, name: str, names: Iterable[str]) -> EntityType:
        """Entities given by name, such as people or diagnoses: whole words, in any case."""
        longest_first = sorted(filter(None, names), key=len, reverse=True)
        choices = "|".join(map(re.escape, longest_first)) or "(?!)"
        letter = TERM_PATTERN.removesuffix("+")
        return cls(name, f"(?iu)(?<!{letter})(?:{choices})(?!{letter})")


# Possessive loops and starts at the beginning of a run keep each search linear and off the stack.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        accepts=f"forall(split(found, '[.]'), part -> part RLIKE '^{_OCTET_PATTERN}$')",
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        accepts=let(
            f"length(digits) BETWEEN 14 AND 19 AND {_LUHN_SUM} % 10 = 0", digits=_DIGITS
        ),
        entity=_DIGITS,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        accepts=f"length({_DIGITS}) BETWEEN 10 AND 15",
        entity=_DIGITS,
        clue="+",
    ),
)


def span(
    start: str, order: int, end: str, kind: str, entity: str, replacement: str
) -> str:
    """A span as a struct that sorts by its start, and then by the order of its kind."""
    return (
        f"struct({start} AS start, {order} AS precedence, {end} AS `end`, {literal(kind)} AS kind, "
        f"{entity} AS entity, {replacement} AS replacement)"
    )


def find_matches(text: str, pattern: str) -> str:
    """The leftmost matches of `pattern` that do not overlap."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def find_match_ends(text: str, pattern: str, matches: str) -> str:
    """Where each of the `matches` of `pattern` ends, from their lengths and those of the gaps."""
    gaps = f"if(size({matches}) = 0, array(), split({text}, {literal(pattern)}))"
    strides = f"zip_with({gaps}, {matches}, (gap, hit) -> length(gap) + length(hit))"
    return let(prefix_scan("strides"), strides=strides)


def find_entity_spans(text: str, kinds: Sequence[EntityType]) -> str:
    """The sorted spans of all `kinds` in `text`. Those of different kinds may overlap."""
    return f"sort_array(concat({comma_separated(_find_spans_for_type(text, *entry) for entry in enumerate(kinds))}))"


def extract_gaps(text: str, spans: str) -> str:
    """The text before each of the sorted `spans` and after the last; null within an overlap.

    It is cut as UTF-32, where finding a position does not mean reading all before it. The byte
    order mark keeps the decoder from taking a gap's own first character for one.
    """
    gap = "decode(concat(X'0000FEFF', substring(wide, 4 * low + 1, 4 * (high - low))), 'UTF-32')"
    gaps = let(
        f"zip_with(concat(array(0), {prefix_scan('span_ends', 'greatest({}, {})')}), "
        f"concat({spans}.start, array(length({text}))), "
        f"(low, high) -> if(low > high, NULL, {gap}))",
        wide=f"encode({text}, 'UTF-32')",
        span_ends=f"{spans}.`end`",
    )
    return f"if(size({spans}) = 0, array({text}), {gaps})"


def replace_spans(text: str, spans: str) -> str:
    """`text` with the sorted `spans` replaced. Spans that overlap take the first's replacement."""
    pieces = (
        f"zip_with({extract_gaps(text, spans)}, {spans}.replacement, (gap, new) -> "
    )
    return f"if(size({spans}) = 0, {text}, concat_ws('', {pieces}concat(gap, nvl(new, '')))))"


def _find_spans_for_type(text: str, order: int, kind: EntityType) -> str:
    label = literal(f"[{kind.name.upper()}]")
    found = span(
        "ends[nth] - length(found)", order, "ends[nth]", kind.name, kind.entity, label
    )
    hits = f"if(contains({text}, {literal(kind.clue)}), {find_matches(text, kind.pattern)}, array())"
    return let(
        f"array_compact(transform(hits, (found, nth) -> if({kind.accepts}, {found}, NULL)))",
        hits=hits,
        ends=find_match_ends(text, kind.pattern, "hits"),
    )
