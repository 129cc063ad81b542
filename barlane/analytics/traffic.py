"""Delivery metrics for bar messages: resends, revisions and latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from barlane.functions.dates import DateRange, parse_strict_date, timestamp_literal
from barlane.functions.prices import PRICE_STRUCT
from barlane.functions.sql import with_columns, comma_separated, to_aliased_columns
from barlane.operators.bars import accepted_bars, keyed_bars, newest_bars
from barlane.operators.history import (
    DATE_TEXT_COLUMN,
    Universe,
    filter_lookback,
    filter_universe,
)
from barlane.operators.offsets import ranges_before
from barlane.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    BIGINT,
    DATE,
    INT,
    MESSAGE_ORDER,
    PRICE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema_of,
)
from barlane.sources.topics import MessageLog, Topics
from barlane.workspace import materialize

REVISION_SCHEMA = schema_of(
    schema_of(symbol=STRING, date=DATE, version_no=INT),
    PRICE_SCHEMA,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    messages=BIGINT,
)


def count_resends(messages: DataFrame) -> DataFrame:
    """Count exact duplicates and revisions among each symbol's accepted messages."""
    versions = (
        accepted_bars(messages)
        .groupBy(*BAR_FIELDS)
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    daily_counts = versions.groupBy(*BAR_KEY).agg(
        *to_aliased_columns(
            messages="sum(copies)", versions="count(*)", max_copies="max(copies)"
        )
    )
    return daily_counts.groupBy("symbol").agg(
        *to_aliased_columns(
            messages="sum(messages)",
            bar_days="count(*)",
            versions="sum(versions)",
            repeats="sum(messages - versions)",
            revised_days="count_if(versions > 1)",
            max_copies="max(max_copies)",
        )
    )


def build_revision_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of price versions for each symbol and date.

    Retries can produce any number of messages for one bar, even with the same timestamp, so
    partitioning on any one column would be skewed. Messages are instead range-partitioned into
    equal slices by the full sort key. Runs of identical prices are found within each slice, then
    merged across slice boundaries.
    """
    bar_messages = materialize(
        keyed_bars(messages).selectExpr(
            *BAR_KEY, *MESSAGE_ORDER, f"{PRICE_STRUCT} AS prices"
        )
    )
    # Pin the partition count, or Spark would coalesce slices of duplicates, which compress well.
    partitioned = bar_messages.repartitionByRange(
        max(bar_messages.rdd.getNumPartitions(), 1), *BAR_KEY, *MESSAGE_ORDER
    )
    runs = materialize(
        _find_runs_within_slices(
            with_columns(partitioned, slice="spark_partition_id()")
        )
    )
    runs_with_boundaries = runs.join(
        _compute_slice_boundaries(runs), [*BAR_KEY, "slice"]
    )
    versions = (
        with_columns(runs_with_boundaries, version_no="int(versions_before + run)")
        .groupBy(*BAR_KEY, "version_no")
        .agg(
            *to_aliased_columns(
                prices="min_by(prices, slice)",
                valid_from="min(run_start)",
                valid_to="max_by(nvl(next_run_start, next_slice_start), slice)",
                messages="sum(messages)",
            )
        )
    )
    return versions.selectExpr("*", "prices.*").selectExpr(*REVISION_SCHEMA.names)


def compute_delivery_latency(
    history: DataFrame, universe: Universe, messages: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute the latency from first feed update to first accepted message for the universe's
    bars in `date_range`. `topic_ts` is null for bars that were never delivered."""
    first_in_feed = (
        filter_universe(filter_lookback(history, date_range), universe)
        .selectExpr(
            "symbol", f"{parse_strict_date(DATE_TEXT_COLUMN)} AS date", "updated_at"
        )
        .groupBy(*BAR_KEY)
        .agg(*to_aliased_columns(feed_ts="min(updated_at)"))
    )
    first_in_topic = (
        keyed_bars(messages)
        .filter(date_range.holds("date"))
        .groupBy(*BAR_KEY)
        .agg(*to_aliased_columns(topic_ts="min(msg_ts)"))
    )
    return with_columns(
        first_in_feed.join(first_in_topic, list(BAR_KEY), "left"),
        delay_micros="unix_micros(topic_ts) - unix_micros(feed_ts)",
    )


def _find_runs_within_slices(sliced: DataFrame) -> DataFrame:
    """Return one row per run of identical prices, numbered from 1 within each bar and slice."""
    partition_clause = f"PARTITION BY {comma_separated(BAR_KEY)}, slice"
    window_spec = f"{partition_clause} ORDER BY {comma_separated(MESSAGE_ORDER)}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    run_starts = with_columns(
        sliced,
        place=f"row_number() OVER ({window_spec})",
        is_start=f"NOT prices <=> lag(prices) OVER ({window_spec})",
        places=f"count(*) OVER ({window_spec} {unbounded_frame})",
    ).filter("is_start")
    return run_starts.selectExpr(
        *BAR_KEY,
        "slice",
        "prices",
        f"row_number() OVER ({window_spec}) AS run",
        "msg_ts AS run_start",
        f"lead(msg_ts) OVER ({window_spec}) AS next_run_start",
        f"nvl(lead(place) OVER ({window_spec}), places + 1) - place AS messages",
    )


def _compute_slice_boundaries(runs: DataFrame) -> DataFrame:
    """For each bar and slice, count the versions completed before it and find the next slice's start."""
    window_spec = f"PARTITION BY {comma_separated(BAR_KEY)} ORDER BY slice"
    slices = runs.groupBy(*BAR_KEY, "slice").agg(
        *to_aliased_columns(
            runs="count(*)",
            first_prices="min_by(prices, run)",
            last_prices="max_by(prices, run)",
            slice_start="min(run_start)",
        )
    )
    boundaries = with_columns(
        slices,
        continued=f"int(first_prices <=> lag(last_prices) OVER ({window_spec}))",
        next_slice_start=f"lead(slice_start) OVER ({window_spec})",
    )
    return boundaries.selectExpr(
        *BAR_KEY,
        "slice",
        "next_slice_start",
        f"sum(runs - continued) OVER ({window_spec}) - runs AS versions_before",
    )


def get_bars_as_of(log: MessageLog, topics: Topics, as_of: datetime) -> DataFrame:
    """Return the latest bar per symbol and date in `topics` at `as_of`, with its `msg_ts`.

    A message that follows one timestamped after `as_of` had not arrived yet, regardless of its own
    timestamp. Only messages before that cutoff offset are parsed.
    """
    messages = log.read(
        topics, ranges_before(log.read(topics), timestamp_literal(as_of)), parallel=True
    )
    return newest_bars(keyed_bars(messages)).select(*BAR_FIELDS, "msg_ts")
