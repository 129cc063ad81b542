"""Trading strategy backtests. `bars` must have one split-adjusted bar per symbol and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlane.functions.sql import with_columns
from barlane.operators.bars import SYMBOL_WINDOW
from barlane.schemas import BAR_KEY

# Moving averages of a flat series can differ by rounding error, which must not trigger a signal.
_TOLERANCE_FACTOR = 1.000000001


def crossover(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Backtest holding a symbol for the bar after its `fast` SMA of closes exceeds its `slow` SMA.

    Returns one row per bar after the first `slow` bars, with the `held` flag and running values of
    strategy `equity`, buy-and-hold `hold_equity` and `trades` opened. Trading costs are ignored.
    """

    def moving_average(window_size: int) -> str:
        return f"avg(close) OVER ({SYMBOL_WINDOW} ROWS {window_size - 1} PRECEDING)"

    signals = with_columns(
        bars,
        place=f"row_number() OVER ({SYMBOL_WINDOW})",
        signal=f"{moving_average(fast)} > {_TOLERANCE_FACTOR}D * {moving_average(slow)}",
        log_growth=f"ln(close) - ln(lag(close) OVER ({SYMBOL_WINDOW}))",
    )
    positions = with_columns(
        signals,
        held=f"lag(signal) OVER ({SYMBOL_WINDOW})",
        held_before=f"place > {slow + 1} AND lag(signal, 2) OVER ({SYMBOL_WINDOW})",
    ).filter(f"place > {slow}")
    return positions.selectExpr(
        *BAR_KEY,
        "held",
        f"exp(sum(if(held, log_growth, 0)) OVER ({SYMBOL_WINDOW})) AS equity",
        f"exp(sum(log_growth) OVER ({SYMBOL_WINDOW})) AS hold_equity",
        f"int(count_if(held AND NOT held_before) OVER ({SYMBOL_WINDOW})) AS trades",
    )
