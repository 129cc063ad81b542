"""End-to-end tests that run the jobs through the CLI."""

from __future__ import annotations

import json
import shlex
import sys
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from barlane import cli
from barlane.plans.index import PLANS
from barlane.schemas import BAR_SCHEMA, FEED_KEYS
from barlane.sources.tables import BY_BAR_MONTH, Table
from barlane.sources.topics import FolderLog
from tests.building import BAR, append_messages, make_messages, payload
from tests.comparing import (
    STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
)


@pytest.fixture
def barlane(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    return lambda *args: cli.main(shlex.split(" ".join(args)))


def test_publish_ingest_compact_and_expire(spark, barlane, small_dir, tmp_path):
    feed_args = f"--history {small_dir}/feed_history.parquet"
    feed_args += f" --universe {small_dir}/symbol_universe.parquet"
    log_arg = f"--log {tmp_path}/log"
    table_arg = f"--table {tmp_path}/bars"
    for as_of in ("2024-10-24", "2024-10-31"):
        barlane("publish", feed_args, log_arg, f"--topic bars --as-of {as_of}")
        barlane(
            "ingest",
            log_arg,
            table_arg,
            f"--topics bars --divide-by month --checkpoint {tmp_path}/at",
        )
    live_table = Table(spark, f"{tmp_path}/bars", BAR_SCHEMA, BY_BAR_MONTH)
    assert_matches_sql(live_table.read(), small_dir, STATEMENTS["publish_and_ingest"])

    distinct_bars = collect_rows(live_table.read().distinct())
    barlane("compact", table_arg)
    barlane(
        "expire",
        table_arg,
        f"--archive {tmp_path}/old --as-of 2024-10-31 --lookback-days 30",
    )
    archive_table = Table(spark, f"{tmp_path}/old", BAR_SCHEMA, BY_BAR_MONTH)
    assert_same_rows(
        live_table.read(), [bar for bar in distinct_bars if bar[1].month == 10]
    )
    assert_same_rows(
        archive_table.read(), [bar for bar in distinct_bars if bar[1].month < 10]
    )

    barlane("reload", table_arg, feed_args, "--as-of 2024-10-31")
    assert (
        live_table.read().groupBy("symbol", "date").count().where("count > 1").isEmpty()
    )


def test_fetch_reports_failed_symbols(spark, barlane, hostile_dir, tmp_path, capsys):
    barlane(
        f"fetch --replies {hostile_dir}/feed_replies.parquet --as-of 2024-10-31",
        f"--universe {hostile_dir}/symbol_universe.parquet --log {tmp_path} --topic bars",
    )
    errors = run_duckdb_query(hostile_dir, STATEMENTS["publish_history"])["error"]
    assert FolderLog(spark, str(tmp_path)).read().count() == errors.null_count
    assert (
        capsys.readouterr().err.count("could not fetch")
        == len(errors) - errors.null_count
    )


def test_fetch_given_symbols_with_exchange_client(
    spark, barlane, tmp_path, monkeypatch
):
    def fetch_history(symbol, series, start_date, end_date):
        return pd.DataFrame(
            [dict.fromkeys(FEED_KEYS.values(), 1.5) | {"CH_TIMESTAMP": end_date}]
        )

    monkeypatch.setitem(
        sys.modules, "exchange", SimpleNamespace(history=fetch_history, __spec__=None)
    )
    barlane(
        "fetch --client exchange:history --symbols AAA BBB --as-of 2024-10-31",
        f"--log {tmp_path} --topic bars",
    )
    messages = FolderLog(spark, str(tmp_path)).read().collect()
    assert sorted(tuple(json.loads(row.msg_value).values()) for row in messages) == [
        (symbol, "31-10-2024", *[1.5] * 5) for symbol in ("AAA", "BBB")
    ]


def test_load_custom_schema_through_connector(spark, barlane, tmp_path):
    append_messages(
        FolderLog(spark, f"{tmp_path}/log"),
        make_messages([b'{"id": 1}', b'{"note": "x"}']),
    )
    (tmp_path / "sink.properties").write_text(f"# where to\npath = {tmp_path}/notes\n")
    for _ in range(2):
        barlane(
            f"load --log {tmp_path}/log --topics bars --positions {tmp_path}/positions",
            f"--connector orc --connector-settings {tmp_path}/sink.properties",
            "--schema 'id bigint, note string' --required id --policy validated",
        )
    assert_same_rows(spark.read.orc(f"{tmp_path}/notes"), [(1, None)])


def test_relay_then_load_and_backfill(spark, barlane, small_dir, tmp_path, capsys):
    log_arg = f"--log {tmp_path}/log"
    table_arg = f"--table {tmp_path}/bars"
    append_messages(
        FolderLog(spark, f"{tmp_path}/log"), make_messages([payload(), b"{"])
    )
    barlane(
        "relay",
        log_arg,
        f"--topics bars --clean clean --dead dead --checkpoint {tmp_path}/at",
    )
    barlane(
        "load",
        log_arg,
        table_arg,
        "--topics clean --divide-by month --policy validated",
    )
    bars_table = Table(spark, f"{tmp_path}/bars", BAR_SCHEMA, BY_BAR_MONTH)
    assert_same_rows(bars_table.read(), [BAR])
    barlane(
        f"backfill {table_arg} --as-of 2024-02-15 --universe {small_dir}/symbol_universe.parquet",
        f"--calendar {small_dir}/trading_calendar.parquet",
        f"--replies {small_dir}/backfill_replies.parquet",
    )
    assert (
        f"|loaded|{bars_table.read().count() - 1}|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_missing_input_path_raises_and_is_not_created(barlane, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        barlane(f"load --log {tmp_path}/typo --topics bars --table {tmp_path}/bars")
    with pytest.raises(FileNotFoundError):
        barlane(f"compact --table {tmp_path}/typo")
    assert not (tmp_path / "typo").exists()


def test_plans_are_listed_and_run_by_name(spark, barlane, small_dir, tmp_path, capsys):
    barlane("plans")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    barlane(f"run monthly_vwap --data-dir {small_dir} --output {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), small_dir, STATEMENTS["monthly_vwap"]
    )
