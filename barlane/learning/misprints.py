"""Score feed rows for misprint probability, using reviewed rows as training data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from barlane.functions.dates import parse_strict_date, timestamp_literal
from barlane.functions.prices import HAS_BAR_KEY, is_positive
from barlane.functions.sql import (
    any_of,
    with_columns,
    first_matching_label,
    comma_separated,
    to_aliased_columns,
)
from barlane.learning.linear import fit_logistic
from barlane.operators.bars import centred_bar_window
from barlane.operators.history import project_bars
from barlane.operators.statistics import array_median
from barlane.schemas import BAR_KEY, PRICES
from barlane.workspace import materialize

_NEIGHBOUR_DAYS = 5
# The lower bound on the baseline daily range, and the default for rows without neighbours.
_LEAST_SPREAD, _COMMON_SPREAD = 0.005, 0.03

# Each feature measures one type of anomaly and is non-negative and finite for every row.
_FEATURES = {
    "impossible": any_of(
        f"NOT isnan({price}) AND NOT ({is_positive(price)})" for price in PRICES
    ),
    "not_a_number": any_of(f"isnan({price})" for price in PRICES),
    "out_of_range": any_of(
        f"log_{price} NOT BETWEEN log_low AND log_high" for price in PRICES
    ),
    "too_wide": "ln(greatest(1, spread / usual_spread / 2))",
    "off_level": "ln(greatest(1, abs(level - usual_level) / usual_spread / 2))",
    "close_off_vwap": "ln(greatest(1, abs(log_close - log_vwap) / usual_spread))",
}


def score_misprints(
    history: DataFrame, reviews: DataFrame, train_before: datetime
) -> DataFrame:
    """Return each feed row's `label`, `fold` and `score`, the predicted misprint probability.

    Trains a logistic regression on labelled rows updated before `train_before`; the remaining
    labelled rows are held out. Scores rank rows well, but overestimate the probability to the
    extent that misprints are reviewed more often than valid rows (selection bias).
    """
    labels = (
        reviews.filter("is_bad IS NOT NULL")
        .groupBy("seq")
        .agg(*to_aliased_columns(label="max_by(is_bad, review_id)"))
    )
    is_before_cutoff = f"updated_at < {timestamp_literal(train_before)}"
    fold_expr = first_matching_label(
        {"unlabelled": "label IS NULL", "train": is_before_cutoff, "test": "true"}
    )
    dataset = materialize(
        _build_features(history)
        .join(labels, "seq", "left")
        .selectExpr("seq", "label", f"{fold_expr} AS fold", *_FEATURES)
    )
    model = fit_logistic(dataset.filter("fold = 'train'"), list(_FEATURES), "label")
    return dataset.selectExpr(
        "seq", "label", "fold", f"1 / (1 + exp(-{model.expression()})) AS score"
    )


def _build_features(history: DataFrame) -> DataFrame:
    """Compute features for within-row consistency and deviation from the symbol's rolling medians."""
    log_price_columns = comma_separated(f"log_{price}" for price in PRICES)
    bars = with_columns(
        project_bars(history, "seq", "updated_at"), date=parse_strict_date("date")
    ).selectExpr(
        "*",
        *(
            f"if({is_positive(price)}, ln({price}), NULL) AS log_{price}"
            for price in PRICES
        ),
        "coalesce(log_vwap, log_close, log_open, log_high, log_low) AS level",
        f"greatest({log_price_columns}) - least({log_price_columns}) AS spread",
    )
    window_spec = centred_bar_window(_NEIGHBOUR_DAYS)
    baselines = (
        bars.filter(HAS_BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            *to_aliased_columns(
                level="max_by(level, seq)", spread="max_by(spread, seq)"
            )
        )
        .selectExpr(
            *BAR_KEY,
            f"collect_list(level) OVER ({window_spec}) AS levels",
            f"collect_list(spread) OVER ({window_spec}) AS spreads",
        )
        .selectExpr(
            *BAR_KEY,
            f"{array_median('levels')} AS usual_level",
            f"greatest({array_median('spreads')}, {_LEAST_SPREAD}D) AS usual_spread",
        )
    )
    bars_with_baselines = with_columns(
        bars.join(baselines, list(BAR_KEY), "left"),
        usual_spread=f"nvl(usual_spread, {_COMMON_SPREAD}D)",
    )
    feature_exprs = {
        name: f"nvl(double({expression}), 0)" for name, expression in _FEATURES.items()
    }
    return with_columns(bars_with_baselines, **feature_exprs)
