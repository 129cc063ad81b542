"""Per-symbol price metrics. `bars` must have one clean bar per symbol and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlane.functions.dates import DateRange, month_start, week_start
from barlane.functions.prices import is_positive
from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.operators.bars import SYMBOL_WINDOW, with_returns
from barlane.operators.calendar import numbered_trading_days
from barlane.operators.history import Universe, latest_feed_bars, filter_listed_symbols
from barlane.schemas import BAR_KEY, LOOKBACK_DAYS


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's return, opening gap, range and premium to VWAP."""
    return with_returns(bars).selectExpr(
        *BAR_KEY,
        "close",
        f"lag(date) OVER ({SYMBOL_WINDOW}) AS prev_date",
        "day_return",
        f"open / lag(close) OVER ({SYMBOL_WINDOW}) - 1 AS open_gap",
        "(high - low) / close AS day_range",
        "close / vwap - 1 AS vwap_premium",
    )


def resample(bars: DataFrame) -> DataFrame:
    """Resample daily bars to weekly and monthly bars, including partial periods."""
    periods_expr = (
        f"stack(2, 'week', {week_start('date')}, 'month', {month_start('date')})"
    )
    return (
        bars.selectExpr("*", f"{periods_expr} AS (period, period_start)")
        .groupBy("symbol", "period", "period_start")
        .agg(
            *to_aliased_columns(
                open="min_by(open, date)",
                high="max(high)",
                low="min(low)",
                close="max_by(close, date)",
                bars="int(count(*))",
            )
        )
    )


def monthly_vwap(history: DataFrame) -> DataFrame:
    """Compute traded quantity, turnover and VWAP per symbol and month."""
    traded_bars = latest_feed_bars(history, "ch_tot_traded_qty").filter(
        f"{is_positive('vwap')} AND ch_tot_traded_qty > 0"
    )
    monthly_totals = (
        with_columns(traded_bars, month_start=month_start("date"))
        .groupBy("symbol", "month_start")
        .agg(
            *to_aliased_columns(
                bars="int(count(*))",
                quantity="sum(ch_tot_traded_qty)",
                turnover="sum(vwap * ch_tot_traded_qty)",
            )
        )
    )
    return with_columns(monthly_totals, vwap="turnover / quantity")


def compute_rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute moving averages, volatility and the trailing 65-day high and low as of each bar."""
    day_window = "PARTITION BY symbol ORDER BY day"
    lookback_window = (
        f"{day_window} RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND CURRENT ROW"
    )

    def rolling_agg(window_size: int, agg_expr: str, min_bars: int) -> str:
        frame = f"{day_window} ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
        has_min_bars = f"row_number() OVER ({day_window}) >= {min_bars}"
        return f"if({has_min_bars}, {agg_expr} OVER ({frame}), NULL)"

    bars_with_day = with_columns(bars, day="unix_date(date)")
    return with_columns(
        bars_with_day, day_return=f"close / lag(close) OVER ({day_window}) - 1"
    ).selectExpr(
        *BAR_KEY,
        f"{rolling_agg(20, 'avg(close)', 20)} AS sma_20",
        f"{rolling_agg(50, 'avg(close)', 50)} AS sma_50",
        f"{rolling_agg(20, 'stddev_samp(day_return)', 21)} AS volatility_20",
        f"max(high) OVER ({lookback_window}) AS high_65d",
        f"min(low) OVER ({lookback_window}) AS low_65d",
    )


def lookback_summary(
    bars: DataFrame, universe: Universe, date_range: DateRange
) -> DataFrame:
    """Compute each listed symbol's performance and maximum drawdown within `date_range`."""
    lookback_bars = filter_listed_symbols(
        bars.filter(date_range.holds("date")), universe
    )
    return (
        with_columns(
            lookback_bars, drawdown=f"1 - close / max(close) OVER ({SYMBOL_WINDOW})"
        )
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                bars="int(count(*))",
                first_close="min_by(close, date)",
                last_close="max_by(close, date)",
                total_return="max_by(close, date) / min_by(close, date) - 1",
                high="max(high)",
                low="min(low)",
                max_drawdown="max(drawdown)",
                trough_date="min_by(date, struct(-drawdown, date))",
            )
        )
    )


def fill_calendar_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill the close for every trading day between a symbol's first and last bar."""
    numbered_days = numbered_trading_days(calendar).drop("days_after")
    next_day_no = f"lead(day_no, 1) OVER ({SYMBOL_WINDOW})"
    spans = bars.join(numbered_days, "date").selectExpr(
        "symbol",
        "close",
        "date AS source_date",
        "day_no",
        f"{next_day_no} - day_no AS span",
    )
    forward_filled = spans.selectExpr(
        "*", "explode(sequence(0, nvl(span, 1) - 1)) AS days_stale"
    )
    return (
        with_columns(forward_filled, day_no="day_no + days_stale")
        .join(numbered_days, "day_no")
        .selectExpr(*BAR_KEY, "close", "source_date", "days_stale")
    )
