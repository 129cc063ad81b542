"""Bar table maintenance. Each job rewrites only the affected month partitions and is safe to rerun."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barlane.functions.dates import NO_DATE, get_lookback_range
from barlane.functions.prices import DEFECT_RULES, PRICE_STRUCT, all_positive
from barlane.functions.sql import (
    with_columns,
    first_matching_label,
    comma_separated,
    literal,
    to_aliased_columns,
)
from barlane.jobs.ingest import append_missing_bars
from barlane.operators.bars import IS_VALID_BAR, PRICE_PRECEDENCE
from barlane.operators.history import (
    Universe,
    latest_feed_bars,
    filter_lookback,
    filter_listed_symbols,
)
from barlane.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    BAR_SCHEMA,
    BIGINT,
    LOOKBACK_DAYS,
    PRICES,
    STRING,
    schema_of,
)
from barlane.sources.tables import BY_BAR_MONTH, Partitioning, Table
from barlane.workspace import materialize, stage

CURATED_SCHEMA = schema_of(BAR_SCHEMA, source_rows=BIGINT, versions=BIGINT)
QUARANTINE_SCHEMA = schema_of(BAR_SCHEMA, reason=STRING)
MERGED_SCHEMA = schema_of(BAR_SCHEMA, action=STRING)
BY_REASON = Partitioning("reason_group", "reason")


def curate_bars(stored_bars: DataFrame, curated: Table, quarantine: Table) -> None:
    """Rebuild `curated` with one valid row per symbol and date, and `quarantine` with invalid rows.

    Each curated bar records its number of `source_rows` and of distinct `versions` among them.
    """
    versions = (
        stored_bars.filter(IS_VALID_BAR)
        .groupBy(*BAR_FIELDS)
        .agg(*to_aliased_columns(copies="count(*)"))
    )
    deduplicated = versions.groupBy(*BAR_KEY).agg(
        *to_aliased_columns(
            best=f"max(struct({comma_separated(PRICE_PRECEDENCE)}))",
            source_rows="sum(copies)",
            versions="count(*)",
        )
    )
    curated.rewrite(
        deduplicated.selectExpr(*BAR_KEY, "best.*", "source_rows", "versions")
    )
    quarantine.rewrite(
        with_columns(stored_bars, reason=first_matching_label(DEFECT_RULES)).filter(
            "reason IS NOT NULL"
        )
    )


def compact_bars(
    stored_bars: DataFrame, table: Table, months: Iterable[str] | None = None
) -> None:
    """Overwrite `table`, or only the given `months`, with `stored_bars` minus exact duplicates.

    To compact in place, pass `table.read(months)` as `stored_bars`.
    """
    table.require(BY_BAR_MONTH)
    table.rewrite(stored_bars.selectExpr(*BAR_FIELDS).distinct(), months)


def merge_feed_corrections(
    table: Table, history: DataFrame, universe: Universe
) -> None:
    """Upsert the feed's current valid bars into a table with one row per symbol and date.

    `action` records how the latest merge into a month partition affected each row: inserted,
    updated, unchanged or kept.
    """
    table.require(BY_BAR_MONTH)
    source = materialize(
        filter_listed_symbols(
            latest_feed_bars(history).filter(all_positive()), universe
        ).selectExpr(*BAR_KEY, f"{PRICE_STRUCT} AS fed")
    )
    months = table.partitions_of(source)
    target = table.read(months).selectExpr(*BAR_KEY, f"{PRICE_STRUCT} AS stored")
    action_expr = first_matching_label(
        {
            "inserted": "stored IS NULL",
            "kept": "fed IS NULL",
            "unchanged": "fed = stored",
            "updated": "true",
        }
    )
    price_exprs = (f"nvl(fed, stored).{price} AS {price}" for price in PRICES)
    joined = target.join(source, list(BAR_KEY), "full")
    merged = joined.selectExpr(*BAR_KEY, *price_exprs, f"{action_expr} AS action")
    table.rewrite(merged, months)


def reload_window(
    table: Table,
    history: DataFrame,
    universe: Universe,
    *,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Replace each listed symbol's rows in the lookback window with the feed's latest bars.

    Symbols with no feed bars in the window keep their existing rows.
    """
    table.require(BY_BAR_MONTH)
    window = get_lookback_range(as_of, lookback_days)
    feed_bars = materialize(
        filter_listed_symbols(
            latest_feed_bars(filter_lookback(history, window)), universe
        )
    )
    reloaded_symbols = stage(feed_bars.selectExpr("symbol AS reloaded").distinct())
    is_replaced = expr(f"symbol = reloaded AND {window.holds('date')}")
    retained_bars = table.read(window.months()).join(
        reloaded_symbols, is_replaced, "left_anti"
    )
    table.rewrite(retained_bars.unionByName(feed_bars), window.months())


def backfill_from_history(
    table: Table, history: DataFrame, universe: Universe, high_watermark: date
) -> DataFrame:
    """Append and return valid feed bars that failed loads missed, through `high_watermark`."""
    within_watermark = f"date <= {literal(high_watermark)}"
    feed_bars = filter_listed_symbols(
        latest_feed_bars(history).filter(f"{within_watermark} AND {all_positive()}"),
        universe,
    )
    return append_missing_bars(feed_bars, table)


def expire_old_bars(
    table: Table,
    archive: Table,
    *,
    as_of: date | None = None,
    days_kept: int = LOOKBACK_DAYS,
) -> None:
    """Move rows dated more than `days_kept` days before `as_of` from `table` to `archive`.

    The archive is written first. Both writes share a load ID derived from the cutoff date and the
    source files, so if a run crashes between them, the next run detects and completes the move.
    """
    table.require(BY_BAR_MONTH)
    archive.require(BY_BAR_MONTH)
    for pending_load_id in set(archive.rewrite_ids()[-1:]) - set(table.rewrite_ids()):
        if id_match := re.fullmatch(r"before_([\d-]+)_\w+", pending_load_id):
            _archive_rows_before(date.fromisoformat(id_match[1]), table, archive)
    _archive_rows_before(get_lookback_range(as_of, days_kept).first, table, archive)


def _archive_rows_before(cutoff_date: date, table: Table, archive: Table) -> None:
    is_expired = f"date < {literal(cutoff_date)}"
    cutoff_month = cutoff_date.isoformat()[:7]
    candidate_months = [
        month
        for month in table.partitions()
        if month != NO_DATE and month <= cutoff_month
    ]
    if months := table.partitions_of(table.read(candidate_months).filter(is_expired)):
        bars = table.read(months)
        files_hash = hashlib.sha256(repr(table.files(months)).encode()).hexdigest()
        load_id = f"before_{cutoff_date}_{files_hash}"
        archive.rewrite(
            archive.read(months).unionByName(bars.filter(is_expired)), months, load_id
        )
        table.rewrite(bars.filter(f"NOT {is_expired}"), months, load_id)
