"""Order-dependent operations on groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from barlane.functions.dates import floor_div
from barlane.functions.sql import (
    with_columns,
    identifier,
    comma_separated,
    to_aliased_columns,
)

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def keep_max_by(df: DataFrame, keys: Sequence[str], *, by: Sequence[str]) -> DataFrame:
    """Keep the row with the largest `by` values per key. Each task shuffles one row per key."""
    return _keep_one_per_key("max", df, keys, by)


def keep_min_by(df: DataFrame, keys: Sequence[str], *, by: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest `by` values per key. Each task shuffles one row per key."""
    return _keep_one_per_key("min", df, keys, by)


def _keep_one_per_key(
    agg_function: str, df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    columns = df.columns
    sort_columns = [*by, *(name for name in columns if name not in (*keys, *by))]
    deduplicated = df.groupBy(*keys).agg(
        *to_aliased_columns(
            _kept=f"{agg_function}(struct({comma_separated(map(identifier, sort_columns))}))"
        )
    )
    return deduplicated.selectExpr(
        *(
            identifier(name) if name in keys else f"_kept.{identifier(name)}"
            for name in columns
        )
    )


class Scan(NamedTuple):
    """A window column for `scan_in_chunks`, created by `previous_value` or `running_*`."""

    function: str
    value: str


def previous_value(value: str) -> Scan:
    """Define a lag of `value` by one row within the group; null for the first row."""
    return Scan("lag", value)


def running_max(value: str) -> Scan:
    """Define a cumulative maximum of `value`, including the current row."""
    return Scan("max", value)


def running_min(value: str) -> Scan:
    """Define a cumulative minimum of `value`, including the current row."""
    return Scan("min", value)


def running_sum(value: str) -> Scan:
    """Define a cumulative sum of `value`, including the current row."""
    return Scan("sum", value)


def scan_in_chunks(
    df: DataFrame, keys: Sequence[str], *, order: str, width: int, **scans: Scan
) -> DataFrame:
    """Add lag and cumulative columns per group without sending a whole group to a single task.

    `order` must be an integer that is unique within a group. Each range of `width` values forms
    a chunk with its own window partition. Each chunk is also aggregated to one row, and a window
    over those rows computes the carry-in from earlier chunks, which is prepended to the chunk as
    an extra row.
    """
    chunked = with_columns(
        df,
        _order=order,
        _chunk=floor_div(order, width),
        **{name: scan.value for name, scan in scans.items()},
    )
    chunk_aggregates = {
        name: (
            f"max_by({name}, _order)"
            if scan.function == "lag"
            else f"{scan.function}({name})"
        )
        for name, scan in scans.items()
    }
    carry_in = with_columns(
        chunked.groupBy(*keys, "_chunk").agg(*to_aliased_columns(**chunk_aggregates)),
        **_window_exprs(
            scans,
            f"PARTITION BY {comma_separated(keys)} ORDER BY _chunk",
            _PRECEDING_FRAME,
        ),
    )
    chunk_window = (
        f"PARTITION BY {comma_separated(keys)}, _chunk ORDER BY _order NULLS FIRST"
    )
    windowed = with_columns(
        chunked.unionByName(carry_in, allowMissingColumns=True),
        **_window_exprs(scans, chunk_window, _CUMULATIVE_FRAME),
    )
    return windowed.filter("_order IS NOT NULL").drop("_order", "_chunk")


def _window_exprs(scans: dict[str, Scan], window: str, frame: str) -> dict[str, str]:
    return {
        name: f"{scan.function}({name}) OVER ({window} {'' if scan.function == 'lag' else frame})"
        for name, scan in scans.items()
    }
