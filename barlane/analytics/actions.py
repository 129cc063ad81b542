"""Corporate actions: split adjustment and symbol rename resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, product

from barlane.functions.sql import all_of, with_columns, evaluate_once, literal
from barlane.operators.bars import SYMBOL_WINDOW
from barlane.operators.graphs import resolve_chains
from barlane.operators.ordering import keep_max_by
from barlane.operators.statistics import array_median
from barlane.schemas import BAR_KEY, PRICES

_ACTION_KEY = ("symbol", "ex_date")


def adjust_for_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Multiply each clean bar's prices by the cumulative `factor` of the symbol's later splits."""
    latest_first_window = Window.partitionBy("symbol").orderBy(desc("ex_date"))
    factor = product(expr("shares_before / shares_after")).over(latest_first_window)
    bars_with_factor = _with_next_action(
        bars, _get_splits(actions).withColumn("factor", factor), "factor"
    )
    return with_columns(bars_with_factor, factor="nvl(factor, 1D)").selectExpr(
        *BAR_KEY, *(f"{price} * factor AS {price}" for price in PRICES), "factor"
    )


def suspected_splits(
    bars: DataFrame, actions: DataFrame, tolerance: float = 0.15
) -> DataFrame:
    """Find clean bars where the close has a sustained shift by a near-integer ratio, as in a split.

    Both the one-bar change and the medians of three closes on either side must match the ratio,
    which rules out a single bad price. `is_announced` is true if a split has an ex-date since the
    previous bar. An unannounced split would distort every earlier adjusted price.
    """

    def collect_closes(frame_start: str, frame_end: str) -> str:
        return f"collect_list(close) OVER ({SYMBOL_WINDOW} ROWS BETWEEN {frame_start} AND {frame_end})"

    close_windows = bars.selectExpr(
        *BAR_KEY,
        f"lag(date) OVER ({SYMBOL_WINDOW}) AS prev_date",
        f"{collect_closes('3 PRECEDING', '1 PRECEDING')} AS before",
        f"{collect_closes('CURRENT ROW', '2 FOLLOWING')} AS after",
    )
    median_ratio = f"{array_median('after')} / {array_median('before')} AS shift"
    price_ratios = close_windows.filter(
        "array_size(before) = 3 AND array_size(after) = 3"
    ).selectExpr(
        *BAR_KEY,
        "prev_date",
        evaluate_once("after[0] / before[2] AS step", median_ratio),
    )
    candidates = with_columns(
        price_ratios,
        factor="if(shift >= 1, floor(shift + 0.5), 1 / floor(1 / shift + 0.5))",
    )
    relative_error = "greatest(abs(step / factor - 1), abs(shift / factor - 1))"
    suspected_splits = candidates.filter(
        f"factor <> 1 AND {relative_error} <= {tolerance}D"
    )
    with_ex_date = _with_next_action(
        suspected_splits, _get_splits(actions), "ex_date", after="prev_date"
    )
    return with_ex_date.selectExpr(
        *BAR_KEY, "factor", "nvl(ex_date <= date, false) AS is_announced"
    )


def map_to_current_symbols(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the `current_symbol` of the company that used each clean bar's symbol on that date."""
    mapped_bars = _with_next_action(bars, resolve_renames(actions), "current_symbol")
    return with_columns(mapped_bars, current_symbol="nvl(current_symbol, symbol)")


def resolve_renames(actions: DataFrame) -> DataFrame:
    """Resolve each rename to its final symbol, with the effective date and number of `hops`."""
    renames = _get_latest_actions(actions, "rename", new_symbol="IS NOT NULL")
    edges = renames.join(
        _get_next_rename_dates(renames), ["new_symbol", "ex_date"]
    ).selectExpr(
        "struct(symbol, ex_date) AS node",
        "nvl2(next_date, struct(new_symbol AS symbol, next_date AS ex_date), NULL) AS successor",
    )
    new_symbols = renames.selectExpr("struct(symbol, ex_date) AS last", "new_symbol")
    return (
        resolve_chains(edges)
        .join(new_symbols, "last")
        .selectExpr(
            "node.*",
            "new_symbol AS current_symbol",
            "last.ex_date AS current_since",
            "steps + 1 AS hops",
        )
    )


def _with_next_action(
    bars: DataFrame, actions: DataFrame, column: str, after: str = "date"
) -> DataFrame:
    """Add `column` from the symbol's first action with an ex-date later than the `after` column."""
    intervals = actions.selectExpr(
        "symbol AS _symbol",
        "lag(ex_date) OVER (PARTITION BY symbol ORDER BY ex_date) AS _start",
        "ex_date AS _end",
        column,
    )
    join_condition = (
        f"symbol = _symbol AND {after} < _end AND nvl({after} >= _start, true)"
    )
    return bars.join(intervals, expr(join_condition), "left").drop(
        "_symbol", "_start", "_end"
    )


def _get_splits(actions: DataFrame) -> DataFrame:
    return _get_latest_actions(
        actions, "split", shares_before="> 0", shares_after="> 0"
    )


def _get_latest_actions(
    actions: DataFrame, action_type: str, **predicates: str
) -> DataFrame:
    """Return the latest `action_type` action that satisfies `predicates` per symbol and ex-date."""
    conditions = {**dict.fromkeys(_ACTION_KEY, "IS NOT NULL"), **predicates}
    valid_actions = actions.filter(f"action_type = {literal(action_type)}").filter(
        all_of(f"{column} {condition}" for column, condition in conditions.items())
    )
    projected = valid_actions.selectExpr(*conditions, "action_id")
    return keep_max_by(projected, _ACTION_KEY, by=["action_id"])


def _get_next_rename_dates(renames: DataFrame) -> DataFrame:
    """Return the next rename date for each new symbol and ex-date, or null if there is none.

    Renames to and from a symbol share one timeline, with at most one of each per day.
    """
    renamed_to = renames.selectExpr(
        "new_symbol", "ex_date", "false AS is_given_up"
    ).distinct()
    renamed_from = renames.selectExpr(
        "symbol AS new_symbol", "ex_date", "true AS is_given_up"
    )
    lookahead_window = """PARTITION BY new_symbol ORDER BY ex_date DESC, is_given_up
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"""
    timeline = with_columns(
        renamed_to.unionByName(renamed_from),
        next_date=f"min(if(is_given_up, ex_date, NULL)) OVER ({lookahead_window})",
    )
    return timeline.filter("NOT is_given_up").drop("is_given_up")
