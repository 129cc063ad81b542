"""Publish recent bars to a topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barlane.functions.dates import get_lookback_range
from barlane.functions.prices import PRICE_STRUCT
from barlane.functions.sql import all_of
from barlane.operators.bars import keyed_bars, newest_bars
from barlane.operators.codec import encode_messages
from barlane.operators.history import (
    Universe,
    latest_feed_bars,
    filter_lookback,
    filter_universe,
    filter_listed_symbols,
    project_bars,
)
from barlane.operators.replies import to_bar_messages, parse_replies, explode_bars
from barlane.schemas import BAR_FIELDS, BAR_KEY, EQUITY_SERIES, LOOKBACK_DAYS, PRICES
from barlane.sources.feed import Fetcher, build_history_requests
from barlane.sources.topics import MessageLog
from barlane.workspace import materialize


def publish_history(
    universe: DataFrame,
    fetcher: Fetcher,
    log: MessageLog,
    topic: str,
    *,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    series: str = EQUITY_SERIES,
) -> DataFrame:
    """Fetch every listed symbol's recent bars and publish them as keyless messages.

    Returns one row per `symbol` with the number of bars `sent`, plus the `error` and `answer` fields
    from `parse_replies`. A failure for one symbol does not stop the others. Replies are materialized
    before publishing, so reading the report does not trigger another fetch.
    """
    requests = build_history_requests(
        universe, get_lookback_range(as_of, lookback_days), series
    )
    replies = fetcher(requests).drop("series", "from_text", "to_text")
    parsed_replies = materialize(parse_replies(replies, explained=True))
    log.publish(topic, to_bar_messages(explode_bars(parsed_replies)))
    return parsed_replies.selectExpr(
        "symbol", "bigint(size(bars)) AS sent", "error", "answer.*"
    )


def publish_stored_history(
    history: DataFrame,
    universe: Universe,
    log: MessageLog,
    topic: str,
    *,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    series: str = EQUITY_SERIES,
) -> None:
    """Publish the listed symbols' recent history rows, including duplicates and corrections."""
    recent_history = filter_lookback(history, get_lookback_range(as_of, lookback_days))
    log.publish(
        topic,
        encode_messages(
            project_bars(filter_universe(recent_history, universe, series))
        ),
    )


def publish_changes(
    history: DataFrame,
    universe: Universe,
    published_messages: DataFrame,
    log: MessageLog,
    topic: str,
    *,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Publish only the recent bars that differ from their latest version in `published_messages`.

    Returns the published bars, each with `change` set to new or changed.
    """
    window = get_lookback_range(as_of, lookback_days)
    current_bars = filter_listed_symbols(
        latest_feed_bars(filter_lookback(history, window)), universe
    ).filter(all_of(f"{price} IS NOT NULL" for price in PRICES))
    last_published = newest_bars(
        keyed_bars(published_messages).filter(window.holds("date"))
    ).selectExpr(*BAR_KEY, f"{PRICE_STRUCT} AS last_sent")
    changes = materialize(
        current_bars.join(last_published, list(BAR_KEY), "left")
        .filter(f"NOT {PRICE_STRUCT} <=> last_sent")
        .selectExpr(*BAR_FIELDS, "if(last_sent IS NULL, 'new', 'changed') AS change")
    )
    log.publish(topic, encode_messages(changes, BAR_FIELDS))
    return changes
