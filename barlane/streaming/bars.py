"""Streaming jobs that maintain bar tables from a message stream.

Each job keeps the latest message per key according to a total ordering, so its result is
independent of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlane.functions.dates import month_label, week_start
from barlane.functions.prices import all_positive
from barlane.functions.sql import with_columns, comma_separated, to_aliased_columns
from barlane.operators.bars import accepted_bars, keyed_bars, newest_bars
from barlane.schemas import (
    BAR_FIELDS,
    BAR_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    MESSAGE_ID_SCHEMA,
    MESSAGE_ORDER,
    STRING,
    TIMESTAMP,
    schema_of,
)
from barlane.sources.live_tables import TableLayout, LiveTable, upsert_by_key
from barlane.sources.tables import BY_BAR_MONTH, Partitioning, Sink
from barlane.streaming.runner import Run

CURRENT_BAR_SCHEMA = schema_of(
    BAR_SCHEMA, schema_of(msg_ts=TIMESTAMP), MESSAGE_ID_SCHEMA
)

QUOTE_BOARD_SCHEMA = schema_of(CURRENT_BAR_SCHEMA, previous=CURRENT_BAR_SCHEMA)

WEEKLY_BAR_SCHEMA = schema_of(
    symbol=STRING,
    week_start=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    bars=INT,
)
BY_WEEK_MONTH = Partitioning("week_month", month_label("week_start"))

CURRENT_BARS = TableLayout(CURRENT_BAR_SCHEMA, BY_BAR_MONTH, newest_bars)
WEEKLY_BARS = TableLayout(
    WEEKLY_BAR_SCHEMA, BY_WEEK_MONTH, upsert_by_key(["symbol", "week_start"])
)


def quote_board_layout(shards: int = 4) -> TableLayout:
    """Return the quote board's table layout, hash-partitioned by symbol."""
    by_shard = Partitioning("shard", f"string(pmod(xxhash64(symbol), {shards}))")
    return TableLayout(
        QUOTE_BOARD_SCHEMA,
        by_shard,
        lambda quotes: _build_quotes(_quotes_to_bars(quotes)),
    )


def with_default_message_metadata(bars: DataFrame) -> DataFrame:
    """Convert stored bars to `CURRENT_BAR_SCHEMA` with null metadata, so any message replaces them."""
    return with_columns(bars, **dict.fromkeys(MESSAGE_ORDER, "NULL"))


def upsert_bars(messages: DataFrame, table: LiveTable, run: Run) -> StreamingQuery:
    """Upsert the latest bar per symbol and date into a `CURRENT_BARS` table.

    Each row stores its message metadata, so a late-arriving older message cannot overwrite it.
    """
    table.require(BY_BAR_MONTH)
    return run.for_each_batch(
        keyed_bars(messages),
        lambda bars, load_id: table.upsert(newest_bars(bars), load_id),
    )


def deduplicate_bars(messages: DataFrame, table: Sink, run: Run) -> StreamingQuery:
    """Append each distinct bar once, no matter how late its duplicates arrive.

    Uses a stateful aggregation instead of `dropDuplicates` so that duplicates are combined before
    the shuffle. A bar is new if it was first and last seen in the same batch.
    """
    seen_bars = (
        with_columns(accepted_bars(messages), batch_time="current_timestamp()")
        .groupBy(*BAR_FIELDS)
        .agg(
            *to_aliased_columns(
                first_seen="min(batch_time)", last_seen="max(batch_time)"
            )
        )
    )
    new_bars = seen_bars.filter("first_seen = last_seen").selectExpr(*BAR_FIELDS)
    return run.for_each_batch(new_bars, table.append)


def quote_board(messages: DataFrame, board: LiveTable, run: Run) -> StreamingQuery:
    """Maintain each symbol's latest and `previous` bar in a `quote_board_layout` table.

    Dates are never removed, so these two bars are the only state needed per symbol.
    """
    return run.for_each_batch(
        keyed_bars(messages),
        lambda bars, load_id: board.upsert(_build_quotes(bars), load_id),
    )


def weekly_bars(messages: DataFrame, table: LiveTable, run: Run) -> StreamingQuery:
    """Aggregate daily bars by week and upsert them into a `WEEKLY_BARS` table.

    The state holds the latest message for each day of the week, so redelivery is idempotent
    and a correction fully replaces the earlier prices.
    """
    message_struct = f"struct({comma_separated(MESSAGE_ORDER)}, open, high, low, close)"
    latest_per_day = comma_separated(
        f"max(if(weekday = {day}, message, NULL))" for day in range(7)
    )
    weekly_state = (
        keyed_bars(messages)
        .filter(all_positive())
        .selectExpr(
            "symbol",
            f"{week_start('date')} AS week_start",
            "weekday(date) AS weekday",
            f"{message_struct} AS message",
        )
        .groupBy("symbol", "week_start")
        .agg(*to_aliased_columns(days=f"array_compact(array({latest_per_day}))"))
    )
    bars = weekly_state.selectExpr(
        "symbol",
        "week_start",
        "element_at(days, 1).open AS open",
        "array_max(days.high) AS high",
        "array_min(days.low) AS low",
        "element_at(days, -1).close AS close",
        "array_size(days) AS bars",
    )
    return run.for_each_batch(bars, table.upsert)


def _build_quotes(bars: DataFrame) -> DataFrame:
    columns = CURRENT_BAR_SCHEMA.names
    window_spec = "PARTITION BY symbol ORDER BY date DESC"
    latest_two = with_columns(
        newest_bars(bars), place=f"row_number() OVER ({window_spec})"
    ).filter("place <= 2")
    with_previous = with_columns(
        latest_two,
        previous=f"lead(struct({comma_separated(columns)})) OVER ({window_spec})",
    )
    return with_previous.filter("place = 1").selectExpr(*columns, "previous")


def _quotes_to_bars(quotes: DataFrame) -> DataFrame:
    latest_struct = f"struct({comma_separated(CURRENT_BAR_SCHEMA.names)})"
    return quotes.selectExpr(f"inline(array_compact(array({latest_struct}, previous)))")
