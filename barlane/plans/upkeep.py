"""Maintenance plans and data quality checks for the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlane.analytics import quality
from barlane.functions.sql import with_columns
from barlane.jobs import maintenance
from barlane.jobs.backfill import run_backfill
from barlane.plans.context import LAST_LOAD_DATE, PlanOutputs, read_clean_bars
from barlane.schemas import BAR_SCHEMA
from barlane.sources.datasets import read_table
from barlane.sources.feed import make_paged_replay_fetcher
from barlane.sources.tables import BY_BAR_MONTH


def curate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one valid row per symbol and date, quarantining invalid rows."""
    outputs = PlanOutputs(spark, "curate_bars")
    curated = outputs.table("curated", maintenance.CURATED_SCHEMA, BY_BAR_MONTH)
    quarantine = outputs.table(
        "quarantine", maintenance.QUARANTINE_SCHEMA, maintenance.BY_REASON
    )
    maintenance.curate_bars(
        read_table(spark, data_dir, "daily_bars"), curated, quarantine
    )
    return curated.read()


def compact_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar table by month, dropping exact duplicates; return it with `bar_month`."""
    table = PlanOutputs(spark, "compact_bar_table").table(
        "bars", BAR_SCHEMA, BY_BAR_MONTH
    )
    maintenance.compact_bars(read_table(spark, data_dir, "daily_bars"), table)
    return table.read_labelled()


def merge_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean bars, upsert the latest feed bars, and return each row with its `action`."""
    clean_bars = with_columns(read_clean_bars(spark, data_dir), action="'kept'")
    outputs = PlanOutputs(spark, "merge_feed_corrections")
    table = outputs.table(
        "bars", maintenance.MERGED_SCHEMA, BY_BAR_MONTH, rows=clean_bars
    )
    maintenance.merge_feed_corrections(
        table,
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
    )
    return table.read()


def reload_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the bar table, reload the universe's last 65 days from the feed and return the copy."""
    stored_bars = read_table(spark, data_dir, "daily_bars")
    table = PlanOutputs(spark, "reload_window").table(
        "bars", BAR_SCHEMA, BY_BAR_MONTH, rows=stored_bars
    )
    maintenance.reload_window(
        table,
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
        as_of=LAST_LOAD_DATE,
    )
    return table.read()


def expire_old_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bars older than 65 days from a copy of the table; return all rows with `store`."""
    outputs = PlanOutputs(spark, "expire_old_bars")
    stored_bars = read_table(spark, data_dir, "daily_bars")
    live = outputs.table("live", BAR_SCHEMA, BY_BAR_MONTH, rows=stored_bars)
    archive = outputs.table("archive", BAR_SCHEMA, BY_BAR_MONTH)
    maintenance.expire_old_bars(live, archive, as_of=LAST_LOAD_DATE)
    return with_columns(live.read(), store="'live'").union(
        with_columns(archive.read(), store="'archive'")
    )


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality violations in the bar table per symbol and rule."""
    return quality.find_rule_violations(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "trading_calendar"),
    )


def reconcile_feed_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the bar table and the feed, up to the last load date."""
    return quality.reconcile_with_feed(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
        LAST_LOAD_DATE,
    )


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed requests needed to backfill each listed symbol's missing trading days."""
    return quality.build_backfill_requests(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "symbol_universe"),
        read_table(spark, data_dir, "trading_calendar"),
        LAST_LOAD_DATE,
    ).drop("days")


def run_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the bar table from the recorded feed; return outcomes per missing day."""
    stored_bars = read_table(spark, data_dir, "daily_bars")
    return run_backfill(
        read_table(spark, data_dir, "symbol_universe"),
        read_table(spark, data_dir, "trading_calendar"),
        make_paged_replay_fetcher(read_table(spark, data_dir, "backfill_replies")),
        PlanOutputs(spark, "run_backfill_requests").table("bars", rows=stored_bars),
        LAST_LOAD_DATE,
    )


def backfill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the bar table from stored feed history and return the inserted bars."""
    stored_bars = read_table(spark, data_dir, "daily_bars")
    return maintenance.backfill_from_history(
        PlanOutputs(spark, "backfill_missing_bars").table("bars", rows=stored_bars),
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
        LAST_LOAD_DATE,
    )


def misspelt_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored symbols that are spelling variants of a more frequent symbol."""
    return quality.find_misspelt_symbols(read_table(spark, data_dir, "daily_bars"))


def universe_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bar table's data freshness for each listed symbol."""
    return quality.compute_freshness(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "symbol_universe"),
        read_table(spark, data_dir, "trading_calendar"),
        LAST_LOAD_DATE,
    )


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of stale prices, where the feed repeated the same bar on subsequent dates."""
    return quality.find_stale_price_runs(read_clean_bars(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect closing prices that are outliers relative to those on nearby dates."""
    return quality.detect_price_spikes(read_clean_bars(spark, data_dir))
