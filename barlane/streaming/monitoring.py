"""Streaming counts and alerts for monitoring incoming messages. Late data is always included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlane.functions.prices import HAS_BAR_KEY, is_finite
from barlane.functions.sql import comma_separated, to_aliased_columns
from barlane.operators.bars import keyed_bars
from barlane.operators.validation import REJECT_REASONS, with_reasons
from barlane.schemas import (
    BAR_KEY,
    BIGINT,
    DATE,
    DOUBLE,
    MESSAGE_ID,
    MESSAGE_ID_SCHEMA,
    STRING,
    TIMESTAMP,
    schema_of,
)
from barlane.sources.live_tables import TableLayout, LiveTable, upsert_by_key
from barlane.sources.tables import Sink, by_utc_month
from barlane.streaming.runner import Run
from barlane.workspace import stage

HOURLY_OUTCOME_SCHEMA = schema_of(
    topic=STRING,
    hour_start=TIMESTAMP,
    outcome=STRING,
    messages=BIGINT,
    value_bytes=BIGINT,
)
REJECT_ALERT_SCHEMA = schema_of(
    topic=STRING,
    window_start=TIMESTAMP,
    messages=BIGINT,
    rejected=BIGINT,
    top_reason=STRING,
)
RESTATEMENT_SCHEMA = schema_of(
    MESSAGE_ID_SCHEMA,
    symbol=STRING,
    date=DATE,
    close=DOUBLE,
    stored_min=DOUBLE,
    stored_max=DOUBLE,
)

HOURLY_OUTCOME_LAYOUT = TableLayout(
    HOURLY_OUTCOME_SCHEMA,
    by_utc_month("hour_start"),
    upsert_by_key(["topic", "hour_start", "outcome"]),
)
REJECT_ALERT_LAYOUT = TableLayout(
    REJECT_ALERT_SCHEMA,
    by_utc_month("window_start"),
    upsert_by_key(["topic", "window_start"], removed="top_reason IS NULL"),
)


def start_hourly_outcomes_query(
    messages: DataFrame, table: LiveTable, run: Run
) -> StreamingQuery:
    """Maintain message and byte counts per topic, UTC hour and tolerant ingest outcome."""
    counts = (
        with_reasons(messages)
        .groupBy(
            "topic",
            F.window("msg_ts", "1 hour"),
            *to_aliased_columns(outcome="nvl(reason, 'accepted')"),
        )
        .agg(
            *to_aliased_columns(
                messages="count(*)", value_bytes="sum(nvl(length(msg_value), 0))"
            )
        )
        .selectExpr(
            "topic", "window.start AS hour_start", "outcome", "messages", "value_bytes"
        )
    )
    return run.for_each_batch(counts, table.upsert)


def start_reject_alerts_query(
    messages: DataFrame,
    table: LiveTable,
    run: Run,
    *,
    window_hours: int = 3,
    min_messages: int = 20,
    min_messages_per_reject: int = 5,
) -> StreamingQuery:
    """Alert on each hourly sliding window whose reject rate exceeds 1 / `min_messages_per_reject`.

    An alert is deleted if later messages bring its window back within the threshold.
    """
    window = F.window("msg_ts", f"{window_hours} hours", "1 hour")
    reason_sort_keys = comma_separated(
        f"struct(-count_if(reason = '{reason}') AS rarity, '{reason}' AS top_reason)"
        for reason in REJECT_REASONS
    )
    window_counts = (
        with_reasons(messages)
        .groupBy("topic", window)
        .agg(
            *to_aliased_columns(
                messages="count(*)",
                rejected="count(reason)",
                top=f"least({reason_sort_keys})",
            )
        )
    )
    exceeds_threshold = f"messages >= {min_messages} AND rejected * {min_messages_per_reject} > messages"
    top_reason_expr = f"if({exceeds_threshold}, top.top_reason, NULL) AS top_reason"
    alerts = window_counts.selectExpr(
        "*", "window.start AS window_start", top_reason_expr
    )
    return run.for_each_batch(alerts, table.upsert)


def start_restatement_alerts_query(
    messages: DataFrame, stored_bars: DataFrame, alerts: Sink, run: Run
) -> StreamingQuery:
    """Append an alert for each message whose close differs from every stored close for its bar.

    The stored closes are aggregated once at job startup rather than for every batch.
    """
    has_finite_close = is_finite("close")
    stored_closes = stage(
        stored_bars.filter(f"{HAS_BAR_KEY} AND {has_finite_close}")
        .selectExpr(*BAR_KEY, "close")
        .distinct()
    )
    close_ranges = stage(
        stored_closes.groupBy(*BAR_KEY).agg(
            *to_aliased_columns(stored_min="min(close)", stored_max="max(close)")
        )
    )

    def append_restatements(bars: DataFrame, load_id: str) -> None:
        unmatched_bars = bars.join(stored_closes, [*BAR_KEY, "close"], "left_anti")
        alerts.append(unmatched_bars.join(close_ranges, list(BAR_KEY)), load_id)

    incoming_bars = (
        keyed_bars(messages)
        .filter(has_finite_close)
        .selectExpr(*MESSAGE_ID, *BAR_KEY, "close")
    )
    return run.for_each_batch(incoming_bars, append_restatements)
