"""Cross-sectional market analytics. `bars` must have one clean bar per symbol and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.operators.bars import compute_returns, with_returns
from barlane.operators.history import peer_group_members
from barlane.operators.statistics import with_daily_median
from barlane.schemas import MIN_RETURNS
from barlane.workspace import materialize


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local top N per day."""
    movers = with_returns(bars).filter("day_return <> 0")
    rank_window = "PARTITION BY date, side ORDER BY abs(day_return) DESC, symbol"
    return (
        with_columns(movers, side="if(day_return > 0, 'gainer', 'loser')")
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter(f"place <= {top_n}")
        .selectExpr("date", "side", "place", "symbol", "close", "day_return")
    )


def compute_peer_group_index(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute an equal-weighted, base-100 index per peer group, with advance and decline counts."""
    daily_stats = (
        compute_returns(bars)
        .join(peer_group_members(universe), "symbol")
        .groupBy("peer_group", "date")
        .agg(
            *to_aliased_columns(
                members="int(count(*))",
                advancers="int(count_if(day_return > 0))",
                decliners="int(count_if(day_return < 0))",
                mean_return="avg(day_return)",
            )
        )
    )
    cumulative_window = Window.partitionBy("peer_group").orderBy("date")
    return daily_stats.withColumn(
        "index_level", 100 * product(expr("1 + mean_return")).over(cumulative_window)
    )


def compute_market_beta(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute each symbol's alpha and beta by regressing its returns on the daily median return."""
    has_variance = "min(median) < max(median)"
    return (
        with_daily_median(materialize(compute_returns(bars)), "day_return")
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                days="int(count(*))",
                beta=f"if({has_variance}, regr_slope(day_return, median), NULL)",
                alpha=f"if({has_variance}, regr_intercept(day_return, median), NULL)",
            )
        )
        .filter(f"days >= {min_returns}")
    )
