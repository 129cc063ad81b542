"""Recursive and iterative metrics: exponential smoothing and sigma clipping."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barlane.operators.series import map_histories, register_pickle_by_value
from barlane.schemas import BAR_KEY, DATE, DOUBLE, INT, MIN_RETURNS, STRING, schema_of

register_pickle_by_value(__name__)

_SMOOTHED_SCHEMA = schema_of(
    symbol=STRING, date=DATE, ema_12=DOUBLE, ema_26=DOUBLE, rsi_14=DOUBLE, atr_14=DOUBLE
)
_CLIPPED_SCHEMA = schema_of(
    symbol=STRING,
    rounds=INT,
    kept=INT,
    removed=INT,
    mean_return=DOUBLE,
    volatility=DOUBLE,
)


def smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute EMAs, relative strength index (RSI) and average true range (ATR) per clean bar."""
    prices = bars.selectExpr(*BAR_KEY, "high", "low", "close")
    return map_histories(prices, _smooth_histories, _SMOOTHED_SCHEMA)


def clipped_volatility(
    bars: DataFrame, deviations: float = 3.0, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each symbol's returns.

    Returns more than `deviations` standard deviations from the mean are removed iteratively until
    no outliers remain, so that bad prices and splits do not inflate volatility.
    """
    clip = partial(_clip_histories, deviations=deviations, min_returns=min_returns)
    return map_histories(bars.selectExpr(*BAR_KEY, "close"), clip, _CLIPPED_SCHEMA)


def _smooth_histories(bars: pd.DataFrame) -> pd.DataFrame:
    symbol_codes = bars["symbol"].cat.codes

    def compute_ema(
        values: pd.DataFrame | pd.Series, alpha: float
    ) -> pd.DataFrame | pd.Series:
        smoothed = (
            values.groupby(symbol_codes, sort=False)
            .ewm(alpha=alpha, adjust=False)
            .mean()
        )
        return smoothed.droplevel(0)

    high = bars["high"]
    low = bars["low"]
    close = bars["close"]
    prev_close = close.groupby(symbol_codes).shift()
    change = close - prev_close
    gap = np.fmax((high - prev_close).abs(), (low - prev_close).abs())
    wilder_inputs = {
        "rise": change.clip(lower=0),
        "fall": (-change).clip(lower=0),
        "true_range": np.fmax((high - low).abs(), gap),
    }
    wilder_averages = compute_ema(pd.DataFrame(wilder_inputs), 1 / 14)
    return bars.assign(
        ema_12=compute_ema(close, 2 / 13),
        ema_26=compute_ema(close, 2 / 27),
        rsi_14=100
        * wilder_averages["rise"]
        / (wilder_averages["rise"] + wilder_averages["fall"]),
        atr_14=wilder_averages["true_range"],
    )


def _clip_histories(
    bars: pd.DataFrame, deviations: float, min_returns: int
) -> pd.DataFrame:
    symbols = bars["symbol"].cat.categories
    symbol_codes, close = bars["symbol"].cat.codes.to_numpy(), bars["close"].to_numpy()
    is_same_symbol = symbol_codes[1:] == symbol_codes[:-1]
    symbol_codes, returns = (
        symbol_codes[1:][is_same_symbol],
        (close[1:] / close[:-1] - 1)[is_same_symbol],
    )

    def bincount_by_symbol(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(symbol_codes, weights, minlength=len(symbols))

    total_count = bincount_by_symbol()
    iterations = np.zeros(len(symbols), dtype=np.int32)
    while True:
        inlier_count = bincount_by_symbol()
        mean = bincount_by_symbol(returns) / np.maximum(inlier_count, 1)
        abs_deviation = np.abs(returns - mean[symbol_codes])
        stddev = np.sqrt(
            bincount_by_symbol(abs_deviation**2) / np.maximum(inlier_count - 1, 1)
        )
        is_outlier = abs_deviation > deviations * stddev[symbol_codes]
        if not is_outlier.any():
            break
        iterations += bincount_by_symbol(is_outlier) > 0
        symbol_codes, returns = symbol_codes[~is_outlier], returns[~is_outlier]
    summary = {
        "symbol": symbols,
        "rounds": iterations,
        "kept": inlier_count,
        "removed": total_count - inlier_count,
        "mean_return": mean,
        "volatility": stddev,
    }
    return pd.DataFrame(summary)[total_count >= min_returns]
