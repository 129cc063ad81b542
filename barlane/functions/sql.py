"""Quoting and aliasing helpers for SQL expression strings.

The library builds expressions as Spark SQL strings. A string reaches the JVM in one call,
whereas a tree of `Column` objects takes several calls per node, and streaming jobs incur
that overhead in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str | date]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def identifier(name: str) -> str:
    """Quote a column name so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def all_of(conditions: Iterable[str]) -> str:
    """Combine `conditions` with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine `conditions` with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def is_in(expression: str, values: Iterable[str | date]) -> str:
    """Check whether `expression` is in `values`; false if `values` is empty."""
    in_list = literals(values)
    return f"{expression} IN ({in_list})" if in_list else "false"


def first_matching_label(conditions_by_label: dict[str, str]) -> str:
    """Build a CASE expression that returns the label of the first true condition, or null."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions_by_label.items()
    )
    return f"CASE {branches} END"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. `lower` would also convert characters like the Kelvin sign."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def evaluate_once(*expressions: str) -> str:
    """Wrap aliased expressions in a single select item that is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    could, for example, reparse a message for every field reference. A generator blocks that
    pushdown, while filters on the other selected columns still reach the scan.
    """
    return f"inline(array(struct({comma_separated(expressions)})))"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keywords, for `agg` and `select`."""
    return [
        expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns of `df` using SQL expressions."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def let(body: str, /, **bindings: str) -> str:
    """Bind named values for use in `body`, evaluating each once in the order given.

    An alias is not enough: Catalyst inlines it into filters and into lambdas, where it is
    re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Compute the running totals of the array named `values`, doubling the stride on each pass."""
    combined = combine.format("own", "totals[place - shiftleft(1, pass)]")
    return (
        f"aggregate(sequence(0, int(log2(size({values}) + 1))), {values}, (totals, pass) -> "
        f"transform(totals, (own, place) -> if(place < shiftleft(1, pass), own, {combined})))"
    )
