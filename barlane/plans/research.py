"""Plans for price analytics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlane.analytics import (
    actions,
    backtests,
    market,
    peers,
    prices,
    recurrences,
    sketches,
)
from barlane.functions.dates import get_lookback_range
from barlane.learning import classes, misprints, ranges, vwap
from barlane.plans.context import LAST_LOAD_DATE, TRAINING_CUTOFF, read_clean_bars
from barlane.sources.datasets import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return, opening gap, range and deviation from VWAP."""
    return prices.compute_daily_returns(read_clean_bars(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return prices.resample(read_clean_bars(spark, data_dir))


def monthly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly VWAP and turnover for each symbol."""
    return prices.monthly_vwap(read_table(spark, data_dir, "feed_history"))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, volatility and the trailing 65-day high and low for each bar."""
    return prices.compute_rolling_indicators(read_clean_bars(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, relative strength and average true range per bar."""
    return recurrences.smoothed_indicators(read_clean_bars(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility, excluding outliers from misprints and splits."""
    return recurrences.clipped_volatility(read_clean_bars(spark, data_dir))


def lookback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listed symbol's 65-day performance and max drawdown as of the last load."""
    universe = read_table(spark, data_dir, "symbol_universe")
    bars = read_clean_bars(spark, data_dir)
    return prices.lookback_summary(bars, universe, get_lookback_range(LAST_LOAD_DATE))


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps so that each symbol has a close for every trading day in its date range."""
    calendar = read_table(spark, data_dir, "trading_calendar")
    return prices.fill_calendar_gaps(read_clean_bars(spark, data_dir), calendar)


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the clean bars for subsequent stock splits."""
    corporate_actions = read_table(spark, data_dir, "corporate_actions")
    return actions.adjust_for_splits(
        read_clean_bars(spark, data_dir), corporate_actions
    )


def backtest_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving-average crossover strategy against buy-and-hold for each symbol."""
    return backtests.crossover(split_adjusted_bars(spark, data_dir))


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent price shifts that suggest stock splits and flag the announced ones."""
    corporate_actions = read_table(spark, data_dir, "corporate_actions")
    return actions.suspected_splits(read_clean_bars(spark, data_dir), corporate_actions)


def resolve_symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbol rename to the current symbol."""
    return actions.resolve_renames(read_table(spark, data_dir, "corporate_actions"))


def bars_by_current_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each clean bar to its company's current symbol."""
    corporate_actions = read_table(spark, data_dir, "corporate_actions")
    return actions.map_to_current_symbols(
        read_clean_bars(spark, data_dir), corporate_actions
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.top_movers(read_clean_bars(spark, data_dir))


def peer_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each peer group."""
    universe = read_table(spark, data_dir, "symbol_universe")
    return market.compute_peer_group_index(read_clean_bars(spark, data_dir), universe)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the market."""
    return market.compute_market_beta(read_clean_bars(spark, data_dir))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations between symbols in the same peer group."""
    universe = read_table(spark, data_dir, "symbol_universe")
    return peers.peer_correlations(read_clean_bars(spark, data_dir), universe)


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the universe into connected components of strongly correlated peers."""
    universe = read_table(spark, data_dir, "symbol_universe")
    return peers.comovement_clusters(read_clean_bars(spark, data_dir), universe)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles across all symbols for each month."""
    return sketches.estimate_return_quantiles(read_clean_bars(spark, data_dir))


def learn_bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each feed row is a misprint."""
    return misprints.score_misprints(
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "print_reviews"),
        TRAINING_CUTOFF,
    )


def forecast_next_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual price range of each bar after the training cutoff."""
    return ranges.forecast_ranges(
        read_clean_bars(spark, data_dir), TRAINING_CUTOFF.date()
    )


def impute_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict VWAP for each feed row with valid OHLC prices."""
    return vwap.impute_vwap(
        read_table(spark, data_dir, "feed_history"), TRAINING_CUTOFF
    )


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by price behaviour."""
    return classes.cluster_by_behaviour(read_clean_bars(spark, data_dir))
