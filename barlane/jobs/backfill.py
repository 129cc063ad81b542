"""Backfill gaps in the bar table from the exchange feed."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from barlane.analytics.quality import build_backfill_requests
from barlane.functions.sql import with_columns, literal
from barlane.operators.ordering import keep_min_by
from barlane.operators.replies import to_bar_messages, parse_replies, explode_bars
from barlane.operators.validation import apply_error_policy, classify_messages
from barlane.schemas import BAR_KEY, EQUITY_SERIES, PRICES
from barlane.sources.feed import REQUEST_COLUMNS, Fetcher
from barlane.sources.tables import Table
from barlane.workspace import materialize

_LOG = logging.getLogger(__name__)
_REQUEST_KEY = ["symbol", "from_text"]


def run_backfill(
    universe: DataFrame,
    calendar: DataFrame,
    fetcher: Fetcher,
    table: Table,
    as_of: date,
    series: str = EQUITY_SERIES,
) -> DataFrame:
    """Fetch the trading days missing from `table` and append the first valid bar for each.

    A request stops at its first error, which is logged; earlier bars are still loaded. Returns one
    row per symbol and missing date, with its `request_no`, the prices now in the table, and its
    `outcome`: loaded, the request's error, or unavailable. A rerun requests only the remaining gaps.
    """
    planned_requests = build_backfill_requests(table.read(), universe, calendar, as_of)
    requests = materialize(with_columns(planned_requests, series=literal(series)))
    pages = materialize(
        _truncate_at_first_error(fetcher(requests.select(*REQUEST_COLUMNS)))
    )
    missing_dates = requests.selectExpr(
        *_REQUEST_KEY, "request_no", "explode(days) AS date"
    )

    messages = to_bar_messages(explode_bars(pages), "from_text", "page", "place")
    valid_messages = apply_error_policy(classify_messages(messages))
    fetched_bars = valid_messages.select("from_text", "page", "place", "record.*")
    requested_bars = fetched_bars.join(
        missing_dates, [*_REQUEST_KEY, "date"], "left_semi"
    )
    table.append(keep_min_by(requested_bars, BAR_KEY, by=["page", "place"]))

    failures = pages.filter("error IS NOT NULL").select(*_REQUEST_KEY, "error")
    for failure in failures.toLocalIterator():
        _LOG.warning("could not backfill %r from %s on: %s", *failure)
    outcome_expr = "coalesce(loaded, error, 'unavailable') AS outcome"
    return (
        missing_dates.join(
            with_columns(table.read(), loaded="'loaded'"), list(BAR_KEY), "left"
        )
        .join(failures, _REQUEST_KEY, "left")
        .selectExpr(*BAR_KEY, "request_no", *PRICES, outcome_expr)
    )


def _truncate_at_first_error(replies: DataFrame) -> DataFrame:
    """Parse each request's pages and drop those after the first failed page."""
    paged_replies = (
        replies if "page" in replies.columns else with_columns(replies, page="0")
    )
    window_prefix = "PARTITION BY symbol, from_text ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND"
    parsed_pages = with_columns(
        parse_replies(paged_replies),
        failures=f"count(error) OVER ({window_prefix} 1 PRECEDING)",
    )
    return parsed_pages.filter("failures = 0").select(
        *_REQUEST_KEY, "page", "bars", "error"
    )
