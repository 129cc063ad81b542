"""Tests for creating, appending to and rewriting tables."""

from __future__ import annotations

import shutil
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from barlane.functions.sql import with_columns
from barlane.schemas import BAR_SCHEMA, REJECT_SCHEMA
from barlane.sources.live_tables import TableLayout, LiveTable, upsert_by_key
from barlane.sources.tables import BY_BAR_MONTH, BY_LOAD, Table, WarehouseTable
from tests.building import InjectedFailure, fail_once_after, make_flat_bar, make_df
from tests.comparing import assert_same_rows

MAY_BAR = make_flat_bar("AAA", date(2024, 5, 31), 1.0)
JUNE_BAR = make_flat_bar("AAA", date(2024, 6, 1), 2.0)
UPDATED_JUNE_BAR = make_flat_bar("AAA", date(2024, 6, 1), 3.0)
NULL_BAR = make_flat_bar(None, None, None)


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(spark, rows, BAR_SCHEMA)


@pytest.mark.parametrize("partitioning", [None, BY_BAR_MONTH, BY_LOAD])
def test_table_starts_empty_and_retains_all_appended_rows(
    spark, tmp_path, bars, partitioning
):
    path = str(tmp_path / "daily bars%20")
    table = Table(spark, path, BAR_SCHEMA, partitioning)
    assert (table.read().schema, table.read().count()) == (BAR_SCHEMA, 0)
    table.append(bars(MAY_BAR, NULL_BAR))
    Table(spark, path, BAR_SCHEMA, partitioning).append(bars(MAY_BAR, JUNE_BAR))
    assert_same_rows(table.read(), [MAY_BAR, MAY_BAR, JUNE_BAR, NULL_BAR])


def test_rejects_schema_mismatch(outputs):
    outputs.table("bars")
    with pytest.raises(ValueError, match="has columns"):
        outputs.table("bars", REJECT_SCHEMA)


def test_rejects_table_name_registered_at_another_location(spark, outputs):
    name = outputs.table("bars").name
    with pytest.raises(ValueError, match="lies in"):
        Table(spark, outputs.path("other"), name=name)


@pytest.mark.parametrize(
    ("written", "opened"),
    [(None, BY_BAR_MONTH), (BY_BAR_MONTH, None), (BY_LOAD, BY_BAR_MONTH)],
)
def test_rejects_partitioning_mismatch(spark, outputs, bars, written, opened):
    table = outputs.table("bars", BAR_SCHEMA, written, rows=bars(MAY_BAR))
    spark.sql(f"DROP TABLE {table.name}")
    with pytest.raises(ValueError, match="divided differently"):
        outputs.table("bars", BAR_SCHEMA, opened)


@pytest.mark.parametrize("partitioning", [None, BY_BAR_MONTH])
def test_concurrent_appends_lose_no_rows(spark, tmp_path, partitioning):
    table = Table(spark, str(tmp_path), BAR_SCHEMA, partitioning)
    df = with_columns(
        spark.range(0, 2_000, 1, 4), **dict.fromkeys(BAR_SCHEMA.names, "NULL")
    )
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(table.append, [df] * 6))
    assert table.read().count() == 12_000
    assert not list(tmp_path.glob("_incoming/*"))


def test_failed_append_does_not_affect_concurrent_append(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = with_columns(
        spark.range(0, 2, 1, 2), **dict.fromkeys(BAR_SCHEMA.names, "NULL")
    )
    slow_df = df.filter("reflect('java.lang.Thread', 'sleep', id * 4000) IS NOT NULL")
    with ThreadPoolExecutor(1) as pool:
        append_future = pool.submit(table.append, slow_df)
        while not list(tmp_path.rglob("task_*/*.parquet")) and not append_future.done():
            time.sleep(0.05)
        with pytest.raises(SparkRuntimeException):
            table.append(df.filter("raise_error(string(id)) IS NULL"))
        append_future.result()
    assert table.read().count() == 2


def test_rewrite_replaces_only_target_partitions_without_deleting_files(
    spark, tmp_path, bars
):
    table = Table(spark, str(tmp_path), BAR_SCHEMA, BY_BAR_MONTH)
    table.append(bars(MAY_BAR, JUNE_BAR, NULL_BAR))
    original_files = set(tmp_path.rglob("*.parquet"))
    table.rewrite(bars(UPDATED_JUNE_BAR), ["none"])
    assert_same_rows(table.read(), [MAY_BAR, UPDATED_JUNE_BAR])
    assert all(map(Path.exists, original_files))
    superseded_dirs = [
        f"{table.path}/bar_month={month}" for month in ("2024-06", "none")
    ]
    assert table.superseded_folders() == superseded_dirs
    table.append(bars(JUNE_BAR, NULL_BAR))
    assert_same_rows(
        table.read(["2024-06", "none"]), [JUNE_BAR, UPDATED_JUNE_BAR, NULL_BAR]
    )


def test_failed_rewrite_leaves_table_unchanged_and_can_be_retried(outputs, bars):
    table = outputs.table(
        "bars", BAR_SCHEMA, BY_BAR_MONTH, rows=bars(MAY_BAR, JUNE_BAR)
    )
    with pytest.raises(SparkRuntimeException):
        table.rewrite(table.read().filter("raise_error(symbol) IS NULL"), None, "load")
    assert_same_rows(table.read(), [MAY_BAR, JUNE_BAR])
    table.rewrite(bars(UPDATED_JUNE_BAR), None, "load")
    assert_same_rows(table.read(), [UPDATED_JUNE_BAR])


def test_rewrite_is_idempotent_per_load_id(outputs, bars):
    table = outputs.table("bars", BAR_SCHEMA, BY_BAR_MONTH, rows=bars(JUNE_BAR))

    def increment_close():
        table.rewrite(with_columns(table.read(), close="close + 1"), None, "load")

    fail_once_after(table, "_write_once")
    with pytest.raises(InjectedFailure):
        increment_close()
    increment_close()
    increment_close()
    assert table.read().first().close == 3.0


def test_append_is_idempotent_when_partitioned_by_load(outputs, bars):
    table = outputs.table("bars", BAR_SCHEMA, BY_LOAD)
    for load_id in ("a", "a", "b"):
        table.append(bars(MAY_BAR), load_id)
    assert_same_rows(table.read(), [MAY_BAR, MAY_BAR])


def test_compaction_bounds_partition_count_when_streams_share_a_table(
    spark, tmp_path, bars
):
    def open_table(**options):
        return Table(spark, str(tmp_path), BAR_SCHEMA, BY_LOAD, fold_every=3, **options)

    table = open_table()
    reader = open_table(name="folded_bars")
    partition_counts = []
    query_id = uuid.uuid4()
    other_query_id = uuid.uuid4()
    open_table().append(bars(JUNE_BAR), f"{other_query_id}-0")
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        if batch_id == 6:
            fail_once_after(table, "_write_once")
            with pytest.raises(InjectedFailure):
                table.append(bars(MAY_BAR), f"{query_id}-{batch_id}")
        table.append(bars(MAY_BAR), f"{query_id}-{batch_id}")
        partition_counts.append(spark.sql(f"SHOW PARTITIONS {table.name}").count())
    assert partition_counts == [2, 3, 4, 3, 3, 4, 5, 3, 4]
    assert len(table.superseded_folders()) >= 6
    for superseded_dir in table.superseded_folders():
        shutil.rmtree(superseded_dir.removeprefix("file:"))
    for handle in (table, reader):
        assert_same_rows(handle.read(), [JUNE_BAR, *[MAY_BAR] * 8])


def test_live_table_reads_are_snapshots_and_data_persists_across_queries(
    spark, tmp_path, bars
):
    layout = TableLayout(BAR_SCHEMA, BY_BAR_MONTH, upsert_by_key(["symbol", "date"]))
    table = LiveTable(spark, str(tmp_path / "live bars[1]"), layout, fold_every=2)
    first_id = uuid.uuid4()
    second_id = uuid.uuid4()
    snapshots = [table.read()]
    for load_id, bar in [
        (f"{first_id}-7", JUNE_BAR),
        (f"{second_id}-1", UPDATED_JUNE_BAR),
        (f"{second_id}-2", MAY_BAR),
    ]:
        table.upsert(bars(bar), load_id)
        snapshots.append(table.read())
    assert set(table.partitions()) == {"2024-06", f"{second_id}-2"}
    for snapshot_df, expected in zip(
        snapshots, [[], [JUNE_BAR], [UPDATED_JUNE_BAR], [UPDATED_JUNE_BAR, MAY_BAR]]
    ):
        assert_same_rows(snapshot_df, expected)


def test_superseded_folders_excludes_directories_with_new_files(outputs, bars):
    table = outputs.table("bars", BAR_SCHEMA, BY_BAR_MONTH, rows=bars(JUNE_BAR))
    table.rewrite(table.read())
    (superseded_dir,) = table.superseded_folders()
    bars(UPDATED_JUNE_BAR).write.mode("append").parquet(superseded_dir)
    assert table.superseded_folders() == []


def test_reregistered_table_recovers_latest_rewrites(spark, outputs, bars):
    table = outputs.table(
        "bars", BAR_SCHEMA, BY_BAR_MONTH, rows=bars(MAY_BAR, JUNE_BAR, NULL_BAR)
    )
    table.rewrite(bars(JUNE_BAR, JUNE_BAR), ["none"])
    table.rewrite(bars(UPDATED_JUNE_BAR), [])
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(
        outputs.table("bars", BAR_SCHEMA, BY_BAR_MONTH).read(),
        [MAY_BAR, UPDATED_JUNE_BAR],
    )


def test_warehouse_table_applies_options_and_omits_them_from_repr(
    spark, tmp_path, bars
):
    table = WarehouseTable(
        spark, "json", {"path": str(tmp_path), "compression": "gzip"}
    )
    table.append(bars(MAY_BAR))
    assert list(tmp_path.glob("*.json.gz"))
    assert "gzip" not in repr(table)


def test_warehouse_table_can_be_accessed_by_name(spark, bars):
    table = WarehouseTable(spark, "orc", name="named_bars")
    table.append(bars(MAY_BAR))
    table.append(bars(MAY_BAR, JUNE_BAR))
    assert_same_rows(table.read(), [MAY_BAR, MAY_BAR, JUNE_BAR])
