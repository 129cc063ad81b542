"""Filters and projections for selecting bars from the exchange feed's stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlane.functions.dates import DateRange, parse_strict_date
from barlane.functions.sql import (
    with_columns,
    first_matching_label,
    literal,
    to_aliased_columns,
    is_in,
)
from barlane.schemas import BAR_KEY, EQUITY_SERIES, FEED_KEYS, PRICES

HISTORY_COLUMNS = {name: key.lower() for name, key in FEED_KEYS.items()}
DATE_TEXT_COLUMN = HISTORY_COLUMNS["date"]

Universe = DataFrame | Sequence[str]
"""The symbols to publish: a table with a `symbol` column, or a list."""


def listed_symbols(universe: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in the universe."""
    return universe.selectExpr("symbol").filter("symbol IS NOT NULL").distinct()


def peer_group_members(universe: DataFrame) -> DataFrame:
    """Return the distinct non-null (`symbol`, `peer_group`) pairs in the universe."""
    return universe.selectExpr("symbol", "peer_group").dropna().distinct()


def filter_listed_symbols(df: DataFrame, universe: Universe) -> DataFrame:
    """Keep the rows whose symbol exactly matches one in the universe."""
    if isinstance(universe, DataFrame):
        return df.join(universe.selectExpr("symbol"), "symbol", "left_semi")
    return df.filter(is_in("symbol", universe))


def filter_universe(
    history: DataFrame, universe: Universe, series: str = EQUITY_SERIES
) -> DataFrame:
    """Keep the history rows for listed symbols in the given series."""
    return filter_listed_symbols(
        history.filter(f"series = {literal(series)}"), universe
    )


def filter_lookback(history: DataFrame, window: DateRange) -> DataFrame:
    """Keep the history rows with a valid date within `window`.

    yyyy-MM-dd strings sort chronologically, so the bounds are compared as strings to allow
    predicate pushdown.
    """
    start_date, end_date = (literal(day.isoformat()) for day in window)
    return history.filter(
        f"{DATE_TEXT_COLUMN} >= {start_date} AND {DATE_TEXT_COLUMN} <= {end_date} AND {parse_strict_date(DATE_TEXT_COLUMN)} IS NOT NULL"
    )


def project_bars(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the seven bar fields and `extra_columns`. The date remains a string."""
    renamed = (f"{column} AS {name}" for name, column in HISTORY_COLUMNS.items())
    return history.selectExpr("symbol", *renamed, *extra_columns)


def latest_feed_bars(
    history: DataFrame, *extra_columns: str, series: str = EQUITY_SERIES
) -> DataFrame:
    """Return the most recently delivered bar for each symbol and date."""
    filtered = history.filter(f"series = {literal(series)} AND symbol IS NOT NULL")
    bars = with_columns(
        project_bars(filtered, "seq", *extra_columns), date=parse_strict_date("date")
    )
    latest_exprs = {name: f"max_by({name}, seq)" for name in (*PRICES, *extra_columns)}
    return (
        bars.filter("date IS NOT NULL")
        .groupBy(*BAR_KEY)
        .agg(*to_aliased_columns(**latest_exprs))
    )


def selection_funnel(
    history: DataFrame,
    universe: DataFrame,
    window: DateRange,
    series: str = EQUITY_SERIES,
) -> DataFrame:
    """Count the history rows per symbol that are selected or excluded by each publisher filter.

    Rows are pre-aggregated, so the join with the universe handles only a few rows per symbol.
    """
    verdict_expr = first_matching_label(
        {
            "other_series": f"NOT series <=> {literal(series)}",
            "bad_date": "day IS NULL",
            "too_old": f"day < {literal(window.first)}",
            "too_new": f"day > {literal(window.last)}",
            "selected": "true",
        }
    )
    counts = (
        history.selectExpr(
            "symbol",
            f"{parse_strict_date(DATE_TEXT_COLUMN)} AS day",
            f"{verdict_expr} AS verdict",
        )
        .groupBy("symbol", "verdict")
        .agg(*to_aliased_columns(feed_rows="count(*)"))
    )
    flagged = counts.join(
        with_columns(listed_symbols(universe), is_listed="true"), "symbol", "left"
    )
    return (
        with_columns(flagged, verdict="if(is_listed, verdict, 'not_in_universe')")
        .groupBy("symbol", "verdict")
        .agg(*to_aliased_columns(feed_rows="sum(feed_rows)"))
    )
