"""Health metrics for topics and consumer groups.

Topic partitions are skewed (one can hold a third of all messages), so no task processes a whole
partition: rows are either aggregated before the shuffle or split into offset chunks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from barlane.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
)
from barlane.functions.sql import (
    with_columns,
    first_matching_label,
    literal,
    to_aliased_columns,
)
from barlane.operators.offsets import (
    OffsetRanges,
    build_pushdown_predicate,
    backlog_ranges,
)
from barlane.operators.ordering import (
    previous_value,
    running_max,
    running_min,
    running_sum,
    scan_in_chunks,
)
from barlane.operators.validation import Policy, classify_messages, with_reasons
from barlane.schemas import MESSAGE_ORDER, PARTITION_KEY
from barlane.sources.topics import MessageLog
from barlane.workspace import materialize, stage

CHUNK_WIDTH = 1 << 16
_GROUP_PARTITION = ("group_name", *PARTITION_KEY)


def compute_partition_stats(messages: DataFrame) -> DataFrame:
    """Compute each partition's size, offset range and share of its topic's messages."""
    stats = messages.groupBy(*PARTITION_KEY).agg(
        *to_aliased_columns(
            messages="count(*)",
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
            missing_offsets="max(msg_offset) - min(msg_offset) - count(*) + 1",
            keyless="count_if(msg_key IS NULL)",
            tombstones="count_if(msg_value IS NULL)",
            value_bytes="sum(nvl(length(msg_value), 0))",
            first_ts="min(msg_ts)",
            last_ts="max(msg_ts)",
        )
    )
    return with_columns(
        stats, topic_share="messages / sum(messages) OVER (PARTITION BY topic)"
    )


def find_offset_gaps(messages: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Find the offset gaps in each partition, with the timestamps of the adjacent messages."""
    with_previous = scan_in_chunks(
        messages.selectExpr(*MESSAGE_ORDER),
        PARTITION_KEY,
        order="msg_offset",
        width=chunk_width,
        before_offset=previous_value("msg_offset"),
        before_ts=previous_value("msg_ts"),
    )
    return with_previous.filter("msg_offset > before_offset + 1").selectExpr(
        *PARTITION_KEY,
        "before_offset + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - before_offset - 1 AS missing_offsets",
        "before_ts",
        "msg_ts AS after_ts",
    )


def compute_lateness(messages: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Count messages per partition and lateness bucket, relative to the running max timestamp."""
    with_max_ts = scan_in_chunks(
        messages.selectExpr(*MESSAGE_ORDER),
        PARTITION_KEY,
        order="msg_offset",
        width=chunk_width,
        latest=running_max("unix_micros(msg_ts)"),
    )
    bucket_expr = first_matching_label(
        {
            "on_time": "late = 0",
            "minute": f"late <= {60 * MICROS_PER_SECOND}",
            "hour": f"late <= {MICROS_PER_HOUR}",
            "day": f"late <= {MICROS_PER_DAY}",
            "longer": "true",
        }
    )
    return (
        with_max_ts.selectExpr(
            "*", "latest - unix_micros(msg_ts) AS late", f"{bucket_expr} AS band"
        )
        .groupBy(*PARTITION_KEY, "band")
        .agg(*to_aliased_columns(messages="count(*)", max_late_micros="max(late)"))
    )


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest message per partition and key, excluding keys deleted by a tombstone."""
    latest_per_key = (
        messages.filter("msg_key IS NOT NULL")
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(
            *to_aliased_columns(
                latest="max(struct(msg_offset, msg_ts, msg_value))",
                superseded="count(*) - 1",
            )
        )
    )
    return latest_per_key.filter("latest.msg_value IS NOT NULL").selectExpr(
        *PARTITION_KEY, "msg_key", "latest.*", "superseded"
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, chunk_width: int = CHUNK_WIDTH
) -> DataFrame:
    """Compute the lag per consumer group and partition, and flag expired committed offsets.

    Includes partitions that a group has never read. Messages are pre-aggregated by offset
    chunk, and only the chunk containing the committed offset is counted row by row.
    """
    chunked = with_columns(messages, chunk=floor_div("msg_offset", chunk_width))
    committed_offsets = stage(
        with_columns(
            _get_committed_offsets(commits, chunk_width),
            own_chunk=floor_div("next_offset", chunk_width),
        )
    )
    partial_chunk_ranges = committed_offsets.selectExpr(
        *PARTITION_KEY,
        "next_offset AS from_offset",
        f"(own_chunk + 1) * {chunk_width} AS to_offset",
    )
    partial_chunk_messages = chunked.filter(
        build_pushdown_predicate(partial_chunk_ranges.collect())
    )
    summaries = (
        _summarize_full_chunks(chunked, committed_offsets)
        .unionByName(
            _summarize_partial_chunks(partial_chunk_messages, committed_offsets),
            allowMissingColumns=True,
        )
        .unionByName(committed_offsets, allowMissingColumns=True)
    )
    return summaries.groupBy(*_GROUP_PARTITION).agg(
        *to_aliased_columns(
            next_offset="max(next_offset)",
            rewinds="nvl(max(rewinds), 0)",
            end_offset="max(high) + 1",
            pending="nvl(sum(pending), 0)",
            oldest_pending_ts="min(oldest_pending_ts)",
            expired="nvl(max(next_offset) < min(low), false)",
        )
    )


def compute_commit_latency(
    messages: DataFrame, commits: DataFrame, group: str, chunk_width: int = CHUNK_WIDTH
) -> DataFrame:
    """Compute per-partition latency from each message to `group`'s first commit past its offset.

    Commits are interleaved with messages and scanned in descending offset order, so the
    running minimum commit time is when each message was first committed.
    """
    commit_events = (
        commits.filter(f"group_name = {literal(group)}")
        .groupBy(*PARTITION_KEY, *to_aliased_columns(place="1 - 2 * next_offset"))
        .agg(*to_aliased_columns(committed_at="min(committed_at)"))
    )
    message_events = messages.selectExpr(
        *PARTITION_KEY, "-2 * msg_offset AS place", "msg_ts"
    )
    with_first_commit = scan_in_chunks(
        message_events.unionByName(commit_events, allowMissingColumns=True),
        PARTITION_KEY,
        order="place",
        width=chunk_width,
        passed_at=running_min("committed_at"),
    )
    return (
        with_columns(
            with_first_commit, wait="unix_micros(passed_at) - unix_micros(msg_ts)"
        )
        .filter("wait IS NOT NULL")
        .groupBy(*PARTITION_KEY)
        .agg(
            *to_aliased_columns(
                messages="count(*)",
                mean_wait_micros="avg(wait)",
                max_wait_micros="max(wait)",
            )
        )
    )


def find_key_violations(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple `partitions` or have bars for another symbol (`foreign_bars`).

    The former breaks per-symbol ordering; the latter lets log compaction replace one symbol's
    bar with another's.
    """
    is_key_mismatch = "reason IS NULL AND NOT binary(record.symbol) <=> msg_key"
    per_partition = (
        classify_messages(messages.filter("msg_key IS NOT NULL"))
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(
            *to_aliased_columns(
                messages="count(*)", foreign_bars=f"count_if({is_key_mismatch})"
            )
        )
    )
    per_key = per_partition.groupBy("topic", "msg_key").agg(
        *to_aliased_columns(
            messages="sum(messages)",
            partitions="count(*)",
            foreign_bars="sum(foreign_bars)",
        )
    )
    return per_key.filter("partitions > 1 OR foreign_bars > 0")


def find_first_blocking_messages(
    log: MessageLog, commits: DataFrame, group: str
) -> DataFrame:
    """Find the next message in each partition that will fail `group`'s validated ingest.

    The first pass over the backlog finds its offset. The second reads only up to that offset, to
    fetch the message and count the valid bars before it.
    """
    is_blocking = f"{Policy.VALIDATED.action()} = 'fail'"
    backlog = with_reasons(
        log.read(None, backlog_ranges(commits, group), parallel=True)
    )
    backlog_stats = backlog.groupBy(*PARTITION_KEY).agg(
        *to_aliased_columns(
            from_offset="min(msg_offset)",
            to_offset=f"min(msg_offset) FILTER (WHERE {is_blocking}) + 1",
            bars="count_if(reason IS NULL)",
            blockers=f"count_if({is_blocking})",
        )
    )
    blocked_partitions = materialize(backlog_stats.filter("blockers > 0"))
    backlog_prefix = with_reasons(
        log.read(None, OffsetRanges(blocked_partitions, others=False))
    )
    first_blockers = backlog_prefix.groupBy(*PARTITION_KEY).agg(
        *to_aliased_columns(
            blocker=f"min(if({is_blocking}, struct(msg_offset, reason, msg_value), NULL))",
            bars_before="count_if(reason IS NULL)",
        )
    )
    return first_blockers.join(blocked_partitions, list(PARTITION_KEY)).selectExpr(
        *PARTITION_KEY,
        "blocker.*",
        "bars_before",
        "bars - bars_before AS bars_behind",
        "blockers",
    )


def find_redelivered_messages(
    log: MessageLog, commits: DataFrame, chunk_width: int = CHUNK_WIDTH, reads: int = 4
) -> DataFrame:
    """Find each consumer group's redelivered messages and count the `rewinds` that cover them.

    A read accepts only one offset range per partition, so each partition's ranges are merged into
    at most `reads` ranges that skip the largest gaps.
    """
    rewinds = materialize(
        _with_previous_offset(commits, chunk_width)
        .filter("next_offset < earlier_offset")
        .groupBy(
            *_GROUP_PARTITION,
            *to_aliased_columns(from_offset="next_offset", to_offset="earlier_offset"),
        )
        .agg(*to_aliased_columns(rewinds="count(*)"))
    )
    deltas = "stack(2, from_offset, rewinds, to_offset, -rewinds) AS (to_offset, turn)"
    deltas = rewinds.selectExpr(*_GROUP_PARTITION, deltas).groupBy(
        *_GROUP_PARTITION, "to_offset"
    )
    # The rewind count is constant between consecutive range boundaries.
    rewind_intervals = stage(
        scan_in_chunks(
            deltas.agg(*to_aliased_columns(turn="sum(turn)")),
            _GROUP_PARTITION,
            order="to_offset",
            width=chunk_width,
            from_offset=previous_value("to_offset"),
            open_after=running_sum("turn"),
        )
        .selectExpr(
            *_GROUP_PARTITION,
            "from_offset",
            "to_offset",
            "open_after - turn AS rewinds",
        )
        .filter("rewinds > 0")
    )
    merged_ranges = materialize(_merge_offset_ranges(rewind_intervals, reads))
    ranges_per_read = (
        OffsetRanges(merged_ranges.filter(f"read = {n}"), others=False)
        for n in range(reads)
    )
    messages = reduce(
        DataFrame.union, (log.read(None, ranges) for ranges in ranges_per_read)
    )
    first_chunk, last_chunk = (
        floor_div(bound, chunk_width) for bound in ("from_offset", "(to_offset - 1)")
    )
    chunks = rewind_intervals.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS chunk"
    )
    return (
        with_columns(messages, chunk=floor_div("msg_offset", chunk_width))
        .join(chunks, [*PARTITION_KEY, "chunk"])
        .filter("msg_offset >= from_offset AND msg_offset < to_offset")
        .select("group_name", *messages.columns, "rewinds")
    )


def _merge_offset_ranges(ranges: DataFrame, max_ranges: int) -> DataFrame:
    """Merge `ranges` into at most `max_ranges` per partition, with a zero-based `read` index."""
    window_prefix = "PARTITION BY topic, msg_partition ORDER BY"
    preceding_window = (
        f"{window_prefix} from_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_gaps = with_columns(
        ranges, gap=f"from_offset - max(to_offset) OVER ({preceding_window})"
    )
    with_splits = with_columns(
        with_gaps,
        cut=f"gap > 0 AND row_number() OVER ({window_prefix} gap DESC) < {max_ranges}",
    )
    return (
        with_columns(
            with_splits, read=f"count_if(cut) OVER ({window_prefix} from_offset)"
        )
        .groupBy(*PARTITION_KEY, "read")
        .agg(
            *to_aliased_columns(
                from_offset="min(from_offset)", to_offset="max(to_offset)"
            )
        )
    )


def _with_previous_offset(commits: DataFrame, chunk_width: int) -> DataFrame:
    """Deduplicate commits and add the previous commit's offset as `earlier_offset`."""
    return scan_in_chunks(
        commits.selectExpr(*_GROUP_PARTITION, "commit_id", "next_offset").distinct(),
        _GROUP_PARTITION,
        order="commit_id",
        width=chunk_width,
        earlier_offset=previous_value("next_offset"),
    )


def _get_committed_offsets(commits: DataFrame, chunk_width: int) -> DataFrame:
    """Return the latest committed offset and the rewind count per group and partition."""
    with_previous = _with_previous_offset(commits, chunk_width)
    return with_previous.groupBy(*_GROUP_PARTITION).agg(
        *to_aliased_columns(
            next_offset="max_by(next_offset, commit_id)",
            rewinds="count_if(next_offset < earlier_offset)",
        )
    )


def _summarize_full_chunks(
    chunked: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return offset bounds per group and chunk, with message counts for fully pending chunks."""
    chunk_stats = chunked.groupBy(*PARTITION_KEY, "chunk").agg(
        *to_aliased_columns(
            size="count(*)",
            oldest="min(msg_ts)",
            low="min(msg_offset)",
            high="max(msg_offset)",
        )
    )
    # There is one consumer group per application, so this set stays small at any message volume.
    group_names = committed_offsets.selectExpr("collect_set(group_name)").scalar()
    is_fully_pending = "own_chunk IS NULL OR chunk > own_chunk"
    return (
        chunk_stats.withColumn("groups", group_names)
        .selectExpr("* EXCEPT (groups)", "explode(groups) AS group_name")
        .join(committed_offsets, list(_GROUP_PARTITION), "left")
        .selectExpr(
            *_GROUP_PARTITION,
            "low",
            "high",
            f"if({is_fully_pending}, size, 0) AS pending",
            f"if({is_fully_pending}, oldest, NULL) AS oldest_pending_ts",
        )
    )


def _summarize_partial_chunks(
    chunked: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Summarize pending messages in the committed offset's chunk, per group and partition."""
    return (
        chunked.join(
            with_columns(committed_offsets, chunk="own_chunk"),
            [*PARTITION_KEY, "chunk"],
        )
        .filter("msg_offset >= next_offset")
        .groupBy(*_GROUP_PARTITION)
        .agg(*to_aliased_columns(pending="count(*)", oldest_pending_ts="min(msg_ts)"))
    )
