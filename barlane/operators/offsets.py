"""Consumer group offsets and offset ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from barlane.functions.sql import (
    all_of,
    any_of,
    comma_separated,
    literal,
    to_aliased_columns,
)
from barlane.schemas import OFFSET_RANGE_SCHEMA, PARTITION_KEY

# Maximum number of range predicates pushed down per topic, regardless of its partition count.
MAX_BOUNDING_RANGES = 32


class OffsetRanges(NamedTuple):
    """Per-partition offset ranges from `from_offset` (inclusive) to `to_offset` (exclusive).

    A null bound means unbounded. Partitions missing from `bounds` are included in full if
    `others` is true and excluded otherwise.
    """

    bounds: DataFrame
    others: bool = True

    def at_hand(self) -> OffsetRanges:
        """Materialize the ranges on the driver. Like consumer state, this is one row per partition."""
        arrow_table = self.bounds.select(*OFFSET_RANGE_SCHEMA.names).toArrow()
        bounds = self.bounds.sparkSession.createDataFrame(
            arrow_table, OFFSET_RANGE_SCHEMA
        )
        return OffsetRanges(bounds, self.others)


def committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Return the latest `next_offset` committed by `group` per partition, even if it is a rewind."""
    return (
        commits.filter(f"group_name = {literal(group)}")
        .groupBy(*PARTITION_KEY)
        .agg(*to_aliased_columns(next_offset="max_by(next_offset, commit_id)"))
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's `end_offset`: the offset of its last message plus one."""
    return messages.groupBy(*PARTITION_KEY).agg(
        *to_aliased_columns(end_offset="max(msg_offset) + 1")
    )


def backlog_ranges(commits: DataFrame, group: str) -> OffsetRanges:
    """Return the offset ranges that `group` has not consumed yet."""
    bounds = committed_offsets(commits, group).selectExpr(
        *PARTITION_KEY, "next_offset AS from_offset", "bigint(NULL) AS to_offset"
    )
    return OffsetRanges(bounds)


def ranges_between(commits: DataFrame, *, behind: str, ahead: str) -> OffsetRanges:
    """Return the offset ranges consumed by group `ahead` but not yet by group `behind`."""

    def committed_offset_expr(group: str) -> str:
        return f"max_by(next_offset, commit_id) FILTER (WHERE group_name = {literal(group)})"

    bounds = commits.groupBy(*PARTITION_KEY).agg(
        *to_aliased_columns(
            from_offset=committed_offset_expr(behind),
            to_offset=committed_offset_expr(ahead),
        )
    )
    return OffsetRanges(bounds.filter("to_offset IS NOT NULL"), others=False)


def ranges_before(messages: DataFrame, cutoff_ts: str) -> OffsetRanges:
    """Return the ranges as of `cutoff_ts`, each ending before its partition's first later message."""
    end_offset_expr = (
        f"nvl(min(msg_offset) FILTER (WHERE msg_ts > {cutoff_ts}), max(msg_offset) + 1)"
    )
    bounds = messages.groupBy(*PARTITION_KEY).agg(
        *to_aliased_columns(from_offset="bigint(NULL)", to_offset=end_offset_expr)
    )
    return OffsetRanges(bounds, others=False)


def filter_offset_ranges(
    messages: DataFrame,
    ranges: OffsetRanges,
    max_bounding_ranges: int = MAX_BOUNDING_RANGES,
) -> DataFrame:
    """Keep the messages in `ranges`. Bounding ranges prune the scan; a join applies exact bounds."""
    bounds = ranges.at_hand().bounds
    range_rows = bounds.collect()
    pushdown_predicate = build_pushdown_predicate(range_rows, max_bounding_ranges)
    if ranges.others:
        pushdown_predicate += (
            f" OR NOT {any_of(map(_partition_predicate, _group_by_topic(range_rows)))}"
        )
    join_type = "left" if ranges.others else "inner"
    in_range = (
        "nvl(msg_offset >= from_offset, true) AND nvl(msg_offset < to_offset, true)"
    )
    joined = messages.filter(pushdown_predicate).join(
        bounds, list(PARTITION_KEY), join_type
    )
    return joined.filter(in_range).selectExpr(*messages.columns)


def build_pushdown_predicate(
    ranges: Iterable[Row], max_bounding_ranges: int = MAX_BOUNDING_RANGES
) -> str:
    """Build a Parquet pushdown predicate that matches a superset of the messages in `ranges`.

    Ranges with similar start offsets are merged into one bounding range that covers them all.
    """
    return any_of(
        _bounding_range_predicate(batch)
        for topic_ranges in _group_by_topic(ranges)
        for batch in batched(topic_ranges, -(-len(topic_ranges) // max_bounding_ranges))
    )


def _group_by_topic(ranges: Iterable[Row]) -> Iterator[list[Row]]:
    sorted_ranges = sorted(
        ranges, key=lambda row: (row.topic, row.from_offset or 0, row.to_offset or 0)
    )
    return (list(rows) for _, rows in groupby(sorted_ranges, lambda row: row.topic))


def _partition_predicate(ranges: Sequence[Row]) -> str:
    partitions = comma_separated(f"{row.msg_partition}L" for row in ranges)
    return f"topic = {literal(ranges[0].topic)} AND msg_partition IN ({partitions})"


def _bounding_range_predicate(ranges: Sequence[Row]) -> str:
    predicates = [_partition_predicate(ranges)]
    if None not in (starts := [row.from_offset for row in ranges]):
        predicates.append(f"msg_offset >= {min(starts)}L")
    if None not in (ends := [row.to_offset for row in ranges]):
        predicates.append(f"msg_offset < {max(ends)}L")
    return all_of(predicates)
