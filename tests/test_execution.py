"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from barlane import workspace
from barlane.functions.sql import with_columns
from barlane.operators.bars import keyed_bars
from barlane.operators.history import filter_listed_symbols
from barlane.operators.partitioning import prepare_for_skew_join
from barlane.plans.index import PLANS
from barlane.sources.datasets import read_table
from tests.building import session_settings

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="simple"):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_messages_are_parsed_once_without_shuffle_or_python_udf(
    spark, small_dir, explain
):
    bars_df = keyed_bars(read_table(spark, small_dir, "topic_messages"))
    plan = explain(bars_df.filter("topic = 'bars' AND open > 0 AND close > low"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(topic,bars)" in plan and "msg_key" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("filter_lookback", "GreaterThanOrEqual(ch_timestamp,2024-08-27)"),
        ("filter_universe", "EqualTo(series,EQ)"),
        ("read_topic_batch", "LessThan(msg_offset,"),
        ("lookback_summary", "GreaterThanOrEqual(date,2024-07-27)"),
        ("top_movers", "row_number(), 10, Partial"),
        ("sample_rejects", "row_number(), 100, Partial"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, small_dir, explain, name, expected):
    assert expected in explain(PLANS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "decode_messages",
        "require_fields",
        "coerce_fields",
        "conform_schema",
        "apply_error_policy",
        "schema_drift_report",
        "resend_report",
        "bar_rule_violations",
        "suspected_splits",
    ],
)
def test_generated_methods_are_below_jit_size_limit(spark, small_dir, explain, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explain(PLANS[name](spark, small_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_uses_skew_join_when_universe_is_too_large_to_broadcast(spark, explain):
    skewed_df = with_columns(
        spark.range(0, 60_000, 1, 8), symbol="string(if(id % 3 = 0, 0, id))"
    )
    universe_df = with_columns(spark.range(1_000), symbol="string(id)")
    counts_df = universe_df.groupBy("symbol").count()
    lookup_dfs = workspace.stage(counts_df), prepare_for_skew_join(counts_df)
    joined_dfs = (
        skewed_df.join(lookup_df, "symbol", "left") for lookup_df in lookup_dfs
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        for joined_df in (filter_listed_symbols(skewed_df, universe_df), *joined_dfs):
            joined_df.toArrow()
            assert "skew=true" in explain(joined_df)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in workspace.stage(spark.range(3)).inputFiles()
    )
    assert workspace.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
