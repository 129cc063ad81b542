"""Tests that table maintenance jobs are safe to rerun, including after a crash."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from barlane.functions.sql import with_columns
from barlane.jobs import maintenance
from barlane.operators.bars import clean_bars
from barlane.plans.context import LAST_LOAD_DATE
from barlane.schemas import BAR_FIELDS, BAR_SCHEMA
from barlane.sources.datasets import read_table
from barlane.sources.tables import BY_BAR_MONTH, Table
from tests.building import InjectedFailure, fail_once_after, make_flat_bar, make_df
from tests.comparing import (
    STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)


@pytest.fixture
def stored(spark, hostile_dir):
    return read_table(spark, hostile_dir, "daily_bars")


@pytest.fixture
def feed(spark, hostile_dir):
    return [
        read_table(spark, hostile_dir, name)
        for name in ("feed_history", "symbol_universe")
    ]


@pytest.fixture
def table(outputs, stored):
    return outputs.table("bars", BAR_SCHEMA, BY_BAR_MONTH, rows=stored)


def test_curation_rerun_accounts_for_every_row_once(outputs, stored):
    curated = outputs.table("curated", maintenance.CURATED_SCHEMA, BY_BAR_MONTH)
    quarantine = outputs.table(
        "quarantine", maintenance.QUARANTINE_SCHEMA, maintenance.BY_REASON
    )
    for _ in range(2):
        maintenance.curate_bars(stored, curated, quarantine)
    (valid_count,) = curated.read().selectExpr("sum(source_rows)").first()
    assert valid_count + quarantine.read().count() == stored.count()
    assert quarantine.partitions() == [
        "not_finite",
        "not_positive",
        "null_key",
        "null_price",
    ]


def test_in_place_compaction_rerun_leaves_one_file_per_partition(table, hostile_dir):
    for _ in range(2):
        maintenance.compact_bars(table.read(), table)
    assert_matches_sql(
        table.read_labelled(), hostile_dir, STATEMENTS["compact_bar_table"]
    )
    assert len(table.files(table.partitions())) == len(table.partitions())


def test_merge_rerun_does_not_change_prices_or_add_rows(outputs, stored, feed):
    target_df = with_columns(clean_bars(stored), action="'kept'")
    table = outputs.table(
        "bars", maintenance.MERGED_SCHEMA, BY_BAR_MONTH, rows=target_df
    )
    maintenance.merge_feed_corrections(table, *feed)
    first_run_rows = collect_rows(table.read().select(*BAR_FIELDS))
    maintenance.merge_feed_corrections(table, *feed)
    assert_same_rows(table.read().select(*BAR_FIELDS), first_run_rows)
    assert_same_rows(
        table.read().select("action").distinct(), [("kept",), ("unchanged",)]
    )


def test_reload_is_idempotent_and_preserves_other_partitions(table, feed, hostile_dir):
    june_files = table.files(["2024-06"])
    for _ in range(2):
        maintenance.reload_window(table, *feed, as_of=LAST_LOAD_DATE)
    assert_matches_sql(table.read(), hostile_dir, STATEMENTS["reload_window"])
    assert june_files and table.files(["2024-06"]) == june_files


@pytest.mark.parametrize(
    ("failing", "step"),
    [("archive", "_write_once"), ("archive", "rewrite"), ("live", "_write_once")],
)
def test_expiry_recovers_from_crash_without_loss_or_duplicates(
    outputs, table, hostile_dir, failing, step
):
    tables = {
        "live": table,
        "archive": outputs.table("archive", BAR_SCHEMA, BY_BAR_MONTH),
    }
    fail_once_after(tables[failing], step)
    with pytest.raises(InjectedFailure):
        maintenance.expire_old_bars(
            *tables.values(), as_of=LAST_LOAD_DATE, days_kept=75
        )
    for _ in range(2):
        maintenance.expire_old_bars(*tables.values(), as_of=LAST_LOAD_DATE)
    live_df, archived_df = (
        with_columns(store.read(), store=f"'{name}'") for name, store in tables.items()
    )
    assert_matches_sql(
        live_df.union(archived_df), hostile_dir, STATEMENTS["expire_old_bars"]
    )


@pytest.mark.parametrize("upkeep", ["compact", "reload", "expire"])
def test_appends_are_not_lost_after_maintenance_under_another_table_name(
    spark, outputs, stored, feed, upkeep
):
    def open_table(name=None):
        return Table(spark, outputs.path("bars"), BAR_SCHEMA, BY_BAR_MONTH, name=name)

    writer_table = open_table(f"before_{upkeep}")
    writer_table.append(stored)
    maintenance_table = open_table()
    if upkeep == "compact":
        maintenance.compact_bars(maintenance_table.read(), maintenance_table)
    elif upkeep == "reload":
        maintenance.reload_window(maintenance_table, *feed, as_of=LAST_LOAD_DATE)
    else:
        archive = outputs.table("archive", BAR_SCHEMA, BY_BAR_MONTH)
        maintenance.expire_old_bars(maintenance_table, archive, as_of=LAST_LOAD_DATE)
    new_bars = [make_flat_bar("NEW", date(2024, month, 28), 1.0) for month in (6, 7, 9)]
    expected = collect_rows(maintenance_table.read()) + new_bars
    writer_table.append(make_df(spark, new_bars, BAR_SCHEMA))
    assert maintenance_table.superseded_folders()
    for folder in maintenance_table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(spark.table(writer_table.name).drop("bar_month"), expected)
    for handle in (writer_table, maintenance_table, open_table(f"after_{upkeep}")):
        assert_same_rows(handle.read(), expected)


def test_compaction_rejects_table_not_partitioned_by_month(outputs, stored):
    with pytest.raises(ValueError, match="bar_month"):
        maintenance.compact_bars(stored, outputs.table("bars"))
