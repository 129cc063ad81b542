"""Forecast the price range of each symbol's next bar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barlane.functions.prices import RELATIVE_RANGE
from barlane.functions.sql import with_columns, literal
from barlane.learning.linear import LinearModel, fit_least_squares
from barlane.operators.bars import SYMBOL_WINDOW
from barlane.schemas import BAR_KEY
from barlane.workspace import materialize

# Daily, weekly and monthly lookbacks in bars, as in Corsi's HAR volatility model (2009).
_HORIZONS = {"last_day": 1, "last_week": 5, "last_month": 20}
# Clip ranges to these bounds so that flat bars and bad ticks do not skew the model.
_NARROWEST, _WIDEST = 0.001, 0.3
# Fall back to the trailing monthly mean when there is no training data.
_DEFAULT_MODEL = LinearModel(0.0, {"last_month": 1.0})


def forecast_ranges(bars: DataFrame, train_before: date) -> DataFrame:
    """Forecast the range of each clean bar on or after `train_before` with 20 or more prior bars.

    Returns the `actual` range, the previous bar's range as `baseline`, and the range `predicted`
    from prior bars only. A single model pooled across symbols regresses the log range on its
    trailing means.
    """
    ranges = with_columns(
        bars,
        actual=RELATIVE_RANGE,
        log_range=f"ln(least(greatest({RELATIVE_RANGE}, {_NARROWEST}D), {_WIDEST}D))",
    )
    rolling_mean_exprs = (
        f"avg(log_range) OVER ({SYMBOL_WINDOW} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
        f" AS {name}"
        for name, lookback in _HORIZONS.items()
    )
    features_df = materialize(
        ranges.selectExpr(
            *BAR_KEY,
            "actual",
            "log_range",
            f"lag(actual) OVER ({SYMBOL_WINDOW}) AS baseline",
            f"row_number() OVER ({SYMBOL_WINDOW}) AS place",
            *rolling_mean_exprs,
        ).filter(f"place > {max(_HORIZONS.values())}")
    )
    is_training = f"date < {literal(train_before)}"
    model = fit_least_squares(
        features_df.filter(is_training), list(_HORIZONS), "log_range", _DEFAULT_MODEL
    )
    return features_df.filter(f"NOT {is_training}").selectExpr(
        *BAR_KEY,
        "actual",
        "baseline",
        f"least(exp({model.expression()}), {_WIDEST}D) AS predicted",
    )
