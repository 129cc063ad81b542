"""Deduplicate stored rows and accepted messages to one bar per symbol and date.

These steps aggregate before the shuffle. Afterwards each symbol has at most one row per calendar
day, however skewed the input, which makes windows partitioned by symbol safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlane.functions.prices import HAS_BAR_KEY, all_positive
from barlane.functions.sql import with_columns
from barlane.operators.ordering import keep_max_by
from barlane.operators.validation import apply_error_policy, classify_messages
from barlane.schemas import BAR_FIELDS, BAR_KEY, MESSAGE_ORDER

# The bar table records no load order, so conflicting rows are ranked by their prices.
PRICE_PRECEDENCE = ("close", "open", "high", "low", "vwap")
IS_VALID_BAR = f"{HAS_BAR_KEY} AND {all_positive()}"
SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY date"


def centred_bar_window(half_width: int) -> str:
    """Return a per-symbol window spec covering a bar and up to `half_width` bars on each side."""
    return f"{SYMBOL_WINDOW} ROWS BETWEEN {half_width} PRECEDING AND {half_width} FOLLOWING"


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the top-ranked row per symbol and date whose prices are all finite and positive."""
    return keep_max_by(
        raw_bars.filter(IS_VALID_BAR).selectExpr(*BAR_FIELDS),
        BAR_KEY,
        by=PRICE_PRECEDENCE,
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `day_return` relative to the symbol's previous bar of any age; null for its first bar."""
    return with_columns(
        bars, day_return=f"close / lag(close) OVER ({SYMBOL_WINDOW}) - 1"
    )


def compute_returns(bars: DataFrame) -> DataFrame:
    """Return `symbol`, `date` and `day_return` for every bar that has a previous bar."""
    return (
        with_returns(bars)
        .filter("day_return IS NOT NULL")
        .selectExpr(*BAR_KEY, "day_return")
    )


def accepted_bars(messages: DataFrame) -> DataFrame:
    """Return the bars accepted by tolerant ingestion, with each message's time and position."""
    accepted = apply_error_policy(classify_messages(messages))
    return accepted.selectExpr(*MESSAGE_ORDER, "record.*")


def keyed_bars(messages: DataFrame) -> DataFrame:
    """Return the accepted bars that have both a symbol and a date."""
    return accepted_bars(messages).filter(HAS_BAR_KEY)


def newest_bars(sent: DataFrame) -> DataFrame:
    """Keep the latest message's bar per symbol and date. Rows without a message rank oldest."""
    return keep_max_by(sent, BAR_KEY, by=MESSAGE_ORDER)
