"""Data quality checks for the bar table: validation, reconciliation, completeness and anomalies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barlane.functions.dates import get_lookback_range
from barlane.functions.prices import DEFECT_RULES, PRICE_STRUCT, is_finite
from barlane.functions.sql import (
    any_of,
    with_columns,
    evaluate_once,
    first_matching_label,
    comma_separated,
    literal,
    to_aliased_columns,
)
from barlane.operators.bars import SYMBOL_WINDOW, centred_bar_window
from barlane.operators.calendar import (
    numbered_trading_days,
    trading_days_array,
    trading_days,
)
from barlane.operators.history import (
    Universe,
    latest_feed_bars,
    filter_listed_symbols,
    listed_symbols,
)
from barlane.operators.statistics import array_median
from barlane.schemas import BAR_FIELDS, BAR_KEY, LOOKBACK_DAYS
from barlane.sources.feed import format_request_date

_PADDING_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_HAS_RANGE = f"{is_finite('high')} AND {is_finite('low')}"
RULES = {
    **DEFECT_RULES,
    "high_below_low": f"{_HAS_RANGE} AND high < low",
    "outside_range": f"{_HAS_RANGE} AND low <= high AND "
    + any_of(
        f"{is_finite(price)} AND ({price} < low OR {price} > high)"
        for price in ("open", "close", "vwap")
    ),
    "not_trading_day": "date IS NOT NULL AND is_trading IS NULL",
}


def find_rule_violations(stored_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count violations per symbol and rule in `RULES`, with the first and last violation dates."""
    flagged_bars = stored_bars.join(
        with_columns(trading_days(calendar), is_trading="true"), "date", "left"
    )
    rule_aggregates = comma_separated(
        f"""struct('{rule}' AS rule, count_if({rule}) AS bad_rows, count(*) AS symbol_rows,
            min(if({rule}, date, NULL)) AS first_date, max(if({rule}, date, NULL)) AS last_date)"""
        for rule in RULES
    )
    return (
        with_columns(flagged_bars, **RULES)
        .groupBy("symbol")
        .agg(*to_aliased_columns(tallies=f"array({rule_aggregates})"))
        .selectExpr("symbol", "inline(tallies)")
        .filter("bad_rows > 0")
    )


def reconcile_with_feed(
    stored_bars: DataFrame, history: DataFrame, universe: Universe, cutoff_date: date
) -> DataFrame:
    """Compare listed symbols' bars with the feed and report missing, unexpected or differing bars."""
    cutoff_filter = f"date <= {literal(cutoff_date)}"
    feed_rows = filter_listed_symbols(
        latest_feed_bars(history).filter(cutoff_filter), universe
    ).selectExpr(*BAR_FIELDS, "0 AS copies", "true AS is_fed")
    table_rows = filter_listed_symbols(
        stored_bars.filter(cutoff_filter), universe
    ).selectExpr(*BAR_FIELDS, "1 AS copies", "false AS is_fed")
    versions = (
        table_rows.unionByName(feed_rows)
        .groupBy(*BAR_FIELDS)
        .agg(*to_aliased_columns(copies="sum(copies)", is_fed="bool_or(is_fed)"))
    )
    match_counts = versions.groupBy(*BAR_KEY).agg(
        *to_aliased_columns(
            stored_rows="sum(copies)",
            matching_rows="sum(if(is_fed, copies, 0))",
            is_fed="bool_or(is_fed)",
        )
    )
    status = first_matching_label(
        {
            "missing": "stored_rows = 0",
            "unexpected": "NOT is_fed",
            "different": "matching_rows = 0",
            "mixed": "matching_rows < stored_rows",
        }
    )
    return match_counts.selectExpr(
        *BAR_KEY, f"{status} AS status", "stored_rows", "matching_rows"
    ).filter("status IS NOT NULL")


def compute_freshness(
    stored_bars: DataFrame,
    universe: DataFrame,
    calendar: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report each listed symbol's last loaded trading day and its lag in trading days."""
    in_lookback = get_lookback_range(as_of, lookback_days).holds("date")
    load_stats = (
        stored_bars.selectExpr(*BAR_KEY)
        .distinct()
        .join(numbered_trading_days(calendar, as_of), "date")
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                last_date="max(date)",
                days_behind="min(days_after)",
                window_days=f"count_if({in_lookback})",
            )
        )
    )
    status = first_matching_label(
        {
            "never_loaded": "last_date IS NULL",
            "fresh": "days_behind = 0",
            "stale": "true",
        }
    )
    return with_columns(
        listed_symbols(universe).join(load_stats, "symbol", "left"),
        window_days="int(nvl(window_days, 0))",
        status=status,
    )


def build_backfill_requests(
    stored_bars: DataFrame,
    universe: DataFrame,
    calendar: DataFrame,
    as_of: date,
    max_span_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Batch each symbol's missing days into the fewest feed requests of at most `max_span_days`.

    Each request lists its missing `days`. A symbol's days are collected into a single array, whose
    size is bounded by the calendar.
    """
    loaded_dates = (
        stored_bars.join(trading_days(calendar, as_of), "date", "left_semi")
        .groupBy("symbol")
        .agg(*to_aliased_columns(loaded="collect_set(date)"))
    )
    current_request = "get(requests, 0)"
    earlier_requests = "slice(requests, 2, array_size(requests))"
    merge_lambda = f"""(requests, day) -> if(datediff(day, {current_request}[0]) <= {max_span_days},
        array_prepend({earlier_requests}, array_append({current_request}, day)),
        array_prepend(requests, array(day)))"""
    requests_desc = f"""aggregate(array_except(trading_days, nvl(loaded, array())),
        cast(array() AS array<array<date>>), {merge_lambda})"""
    return (
        listed_symbols(universe)
        .join(loaded_dates, "symbol", "left")
        .withColumn("trading_days", trading_days_array(calendar, as_of))
        .selectExpr("symbol", f"posexplode(reverse({requests_desc})) AS (place, days)")
        .selectExpr(
            "symbol",
            "place + 1 AS request_no",
            f"{format_request_date('array_min(days)')} AS from_text",
            f"{format_request_date('array_max(days)')} AS to_text",
            "size(days) AS missing_days",
            "days",
        )
    )


def find_misspelt_symbols(stored_bars: DataFrame) -> DataFrame:
    """Find stored symbols that differ from a more common one only in padding, case or Unicode form.

    All jobs match symbols exactly, so these rows are left out of results for the `usual_symbol`.
    """
    trimmed_symbol = f"regexp_replace(symbol, {literal(_PADDING_PATTERN)}, '')"
    variants = with_columns(
        stored_bars.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(*to_aliased_columns(stored_rows="count(*)")),
        name=f"collate({trimmed_symbol}, 'UNICODE_CI')",
    )
    canonical_symbols = variants.groupBy("name").agg(
        *to_aliased_columns(usual_symbol="min_by(symbol, struct(-stored_rows, symbol))")
    )
    return (
        variants.join(canonical_symbols, "name")
        .filter("symbol <> usual_symbol")
        .selectExpr("symbol", "stored_rows", "usual_symbol")
    )


def find_stale_price_runs(bars: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find runs of at least `min_bars` consecutive clean bars with all five prices unchanged."""
    change_flags = with_columns(
        bars,
        changed=f"int(NOT {PRICE_STRUCT} <=> lag({PRICE_STRUCT}) OVER ({SYMBOL_WINDOW}))",
    )
    return (
        with_columns(change_flags, run=f"sum(changed) OVER ({SYMBOL_WINDOW})")
        .groupBy("symbol", "run")
        .agg(
            *to_aliased_columns(
                first_date="min(date)",
                last_date="max(date)",
                bars="int(count(*))",
                close="max(close)",
            )
        )
        .filter(f"bars >= {min_bars}")
        .drop("run")
    )


def detect_price_spikes(
    bars: DataFrame, half_window: int = 5, max_ratio: float = 1.25
) -> DataFrame:
    """Find clean bars whose close is beyond a factor of `max_ratio` from the centred rolling median."""
    centred_window = centred_bar_window(half_window)
    return (
        bars.selectExpr(
            *BAR_KEY, "close", f"collect_list(close) OVER ({centred_window}) AS closes"
        )
        .filter(f"array_size(closes) > {half_window}")
        .selectExpr(
            *BAR_KEY,
            "close",
            evaluate_once(f"{array_median('closes')} AS local_median"),
        )
        .selectExpr("*", "close / local_median AS ratio")
        .filter(f"ratio > {max_ratio}D OR ratio < {1 / max_ratio}D")
    )
