"""Impute a bar's VWAP from its OHLC prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from barlane.functions.dates import timestamp_literal
from barlane.functions.prices import all_positive
from barlane.functions.sql import with_columns, first_matching_label
from barlane.learning.linear import LinearModel, fit_least_squares
from barlane.operators.history import project_bars

# Fall back to the mean of the OHLC prices when there is no training data.
_DEFAULT_MODEL = LinearModel(0.25, {"open_place": 0.25, "close_place": 0.25})


def impute_vwap(history: DataFrame, train_before: datetime) -> DataFrame:
    """Return a VWAP `estimate` and a `fold` label for each feed row with valid OHLC prices.

    Prices are min-max scaled to [0, 1] within the bar's low-high range. This lets one regression
    cover symbols at any price level and keeps a bad tick from outweighing a normal row.
    """
    fold_expr = first_matching_label(
        {
            "missing": "NOT (vwap BETWEEN low AND high) <=> true",
            "train": f"updated_at < {timestamp_literal(train_before)}",
            "test": "true",
        }
    )
    valid_df = project_bars(history, "seq", "updated_at").filter(
        f"{all_positive(['open', 'high', 'low', 'close'])} AND low <= high"
    )
    features_df = with_columns(
        valid_df,
        fold=fold_expr,
        open_place=_position_in_range("open"),
        close_place=_position_in_range("close"),
    )
    train_df = features_df.filter("fold = 'train' AND low < high")
    model = fit_least_squares(
        train_df,
        list(_DEFAULT_MODEL.weights),
        _position_in_range("vwap"),
        _DEFAULT_MODEL,
    )
    estimate_expr = (
        f"least(greatest(low + {model.expression()} * (high - low), low), high)"
    )
    return features_df.selectExpr("seq", "fold", "vwap", f"{estimate_expr} AS estimate")


def _position_in_range(price_col: str) -> str:
    return (
        f"least(greatest(nvl(try_divide({price_col} - low, high - low), 0.5D), 0), 1)"
    )
