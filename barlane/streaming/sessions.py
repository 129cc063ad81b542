"""Sessionize each key's messages by inactivity gap to reconstruct publisher runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlane.functions.dates import MICROS_PER_SECOND, utc_date, floor_div
from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.schemas import BIGINT, BINARY, STRING, TIMESTAMP, schema_of
from barlane.sources.live_tables import TableLayout, LiveTable, upsert_by_key
from barlane.sources.tables import by_utc_day
from barlane.streaming.runner import Run
from barlane.workspace import cached

# Inactivity gap that separates two publisher runs.
SESSION_GAP_SECONDS = 300

SESSION_SCHEMA = schema_of(
    topic=STRING, msg_key=BINARY, first_ts=TIMESTAMP, last_ts=TIMESTAMP, messages=BIGINT
)
SESSION_END_PARTITIONING = by_utc_day("last_ts")
_SESSION_KEY = ("topic", "msg_key", "last_ts")
SESSION_LAYOUT = TableLayout(
    SESSION_SCHEMA,
    SESSION_END_PARTITIONING,
    upsert_by_key(_SESSION_KEY, "messages = 0"),
)


def publish_sessions(
    messages: DataFrame,
    table: LiveTable,
    run: Run,
    pause_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain the sessions of each topic and key in a `SESSION_LAYOUT` table.

    A late message can merge two sessions of any age. `session_window` could only support that by
    emitting every session in every batch. Instead, each batch reloads only the sessions for its
    own keys, from the day of its earliest message onward, and upserts those that changed.
    """
    table.require(SESSION_END_PARTITIONING)
    gap_micros = pause_seconds * MICROS_PER_SECOND
    start_day_expr = utc_date(
        f"timestamp_micros(unix_micros(min(first_ts)) - {gap_micros})"
    )

    def upsert_sessions(batch: DataFrame, load_id: str) -> None:
        with cached(_preaggregate_spans(batch, gap_micros)) as batch_spans:
            (start_day,) = batch_spans.selectExpr(f"string({start_day_expr})").first()
            if start_day is not None:
                with cached(
                    table.lookup(batch_spans.select("topic", "msg_key"), start_day)
                ) as existing:
                    merged = _merge_spans(existing.unionByName(batch_spans), gap_micros)
                    table.upsert(_diff_sessions(existing, merged), load_id)

    keyed_messages = messages.filter("msg_key IS NOT NULL").selectExpr(
        "topic", "msg_key", "msg_ts"
    )
    return run.for_each_batch(keyed_messages, upsert_sessions)


def _preaggregate_spans(messages: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate to one span per key and `gap_micros` bucket, bounding the shuffle for hot keys."""
    return (
        with_columns(messages, stretch=floor_div("unix_micros(msg_ts)", gap_micros))
        .groupBy("topic", "msg_key", "stretch")
        .agg(
            *to_aliased_columns(
                first_ts="min(msg_ts)", last_ts="max(msg_ts)", messages="count(*)"
            )
        )
        .drop("stretch")
    )


def _merge_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_micros` apart."""
    window_prefix = "PARTITION BY topic, msg_key ORDER BY first_ts ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_expr = f"unix_micros(first_ts) - unix_micros(max(last_ts) OVER ({window_prefix} 1 PRECEDING))"
    with_session_starts = with_columns(
        spans, opened=f"if({gap_expr} <= {gap_micros}, NULL, first_ts)"
    )
    return (
        with_columns(
            with_session_starts,
            first_ts="max(opened) OVER (PARTITION BY topic, msg_key ORDER BY first_ts)",
        )
        .groupBy("topic", "msg_key", "first_ts")
        .agg(*to_aliased_columns(last_ts="max(last_ts)", messages="sum(messages)"))
    )


def _diff_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones (`messages = 0`) for superseded ones."""
    previous_counts = before.selectExpr(*_SESSION_KEY, "messages AS earlier")
    count_aggs = to_aliased_columns(
        messages="nvl(sum(messages), 0)", earlier="nvl(sum(earlier), 0)"
    )
    return (
        after.unionByName(previous_counts, allowMissingColumns=True)
        .groupBy(*_SESSION_KEY)
        .agg(*to_aliased_columns(first_ts="min(first_ts)"), *count_aggs)
        .filter("messages <> earlier")
    )
