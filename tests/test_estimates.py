"""Tests that sketches and samples stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from barlane.analytics import sketches
from barlane.functions.sql import with_columns
from barlane.operators.codec import encode_messages
from barlane.plans import diagnostics, research
from barlane.plans.statements import add_shared_ctes
from barlane.schemas import BAR_FIELDS, MESSAGE_ORDER, MESSAGE_SCHEMA, PRICES
from barlane.sources.datasets import read_table
from tests.building import make_df, message
from tests.comparing import assert_same_rows, run_duckdb_query, collect_rows


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, statement):
    return collect_rows(run_duckdb_query(data_dir, add_shared_ctes(statement)))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    messages = query_exact_rows(
        data_dir, "SELECT msg_ts::DATE, symbol, date FROM keyed_bars"
    )
    estimates = collect_rows(diagnostics.approx_distinct_bars(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted({row[0] for row in messages})
    for day, count, *estimated_counts in estimates:
        bars = [row[1:] for row in messages if row[0] == day]
        distinct_sets = [
            {bar[0] for bar in bars},
            set(bars),
            {row[1:] for row in messages if row[0] <= day},
        ]
        assert count == len(bars)
        assert estimated_counts == pytest.approx(
            [len(values) for values in distinct_sets], rel=0.05, abs=2
        )


def test_merged_sketches_match_single_run(spark, hostile_dir):
    messages_df = read_table(spark, hostile_dir, "topic_messages")
    partial_dfs = [
        sketches.build_day_summaries(messages_df.filter(f"topic {operator} 'bars'"))
        for operator in ("=", "<>")
    ]
    expected_df = sketches.estimate_distinct_bars(
        sketches.build_day_summaries(messages_df)
    )
    assert_same_rows(
        sketches.estimate_distinct_bars(partial_dfs[0].union(partial_dfs[1])),
        collect_rows(expected_df),
    )


def test_quantiles_are_within_their_rank_error(spark, data_dir):
    select_clause = (
        "SELECT date_trunc('month', date)::DATE, list(day_return ORDER BY day_return)"
    )
    sorted_returns = dict(
        query_exact_rows(data_dir, f"{select_clause} FROM bar_returns GROUP BY ALL")
    )
    estimates = collect_rows(research.approx_return_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        key: len(returns) for key, returns in sorted_returns.items()
    }
    for month, n, *quantiles in estimates:
        for probability, estimate in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = math.floor((probability - 0.002) * n)
            max_rank = math.ceil((probability + 0.002) * n) + 1
            assert (
                sorted_returns[month][max(min_rank, 1) - 1]
                <= estimate
                <= sorted_returns[month][min(max_rank, n) - 1]
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({b"\xff": 20_000, b"": 600, b"\xfe": 299, None: 5_000})
    counts.update(str(i).encode() for i in range(60_000 - 20_899))
    messages = [
        message(offset, None, key=key) for offset, key in enumerate(counts.elements())
    ]
    hot_keys = collect_rows(
        sketches.find_hot_keys(make_df(spark, messages, MESSAGE_SCHEMA).repartition(5))
    )
    assert {key for _, key, _, _ in hot_keys} == {b"\xff", b""}
    for _, key, estimate, total in hot_keys:
        assert total == 60_000 and abs(estimate - counts[key]) <= 300


def test_hot_keys_in_stored_topics_are_within_error_bounds(spark, data_dir):
    key_shares_sql = """SELECT topic, msg_key, count(*) / sum(count(*)) OVER (PARTITION BY topic)
        FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""
    hot_keys = collect_rows(diagnostics.approx_hot_keys(spark, data_dir))
    estimated_shares = {
        (topic, key): estimate / total for topic, key, estimate, total in hot_keys
    }
    for topic, key, share in query_exact_rows(data_dir, key_shares_sql):
        if (topic, key) in estimated_shares:
            assert share >= 0.005 and estimated_shares[topic, key] == pytest.approx(
                share, abs=0.005
            )
        else:
            assert share < 0.01


def test_already_loaded_check_has_no_false_negatives(spark, data_dir):
    expected_sql = """SELECT symbol, date, count(*),
        (symbol, date) IN (SELECT (symbol, date) FROM daily_bars)
        FROM keyed_bars GROUP BY symbol, date"""
    result_df = diagnostics.approx_already_loaded(spark, data_dir)
    maybe_loaded = {row[:3]: row[3] for row in collect_rows(result_df)}
    is_stored = {
        row[:3]: bool(row[3]) for row in query_exact_rows(data_dir, expected_sql)
    }
    assert maybe_loaded.keys() == is_stored.keys()
    mismatches = [bar for bar in maybe_loaded if maybe_loaded[bar] != is_stored[bar]]
    assert not any(is_stored[bar] for bar in mismatches)
    assert len(mismatches) <= max(10, 0.02 * list(is_stored.values()).count(False))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bars_df = with_columns(
        spark.range(200_000),
        symbol="concat('S', id DIV 200)",
        date="date_add(DATE'2024-01-01', int(id % 200))",
        **dict.fromkeys(PRICES, "1D"),
    )
    bloom_filter_df = sketches.build_bloom_filter(bars_df.filter("id % 2 = 0"))
    new_messages_df = encode_messages(bars_df.filter("id % 2 = 1"), BAR_FIELDS)
    probed_df = sketches.probe_bloom_filter(
        with_columns(new_messages_df, **dict.fromkeys(MESSAGE_ORDER, "NULL")),
        bloom_filter_df,
    )
    assert probed_df.filter("maybe_loaded").count() < 1_000
    assert bloom_filter_df.count() * 64 < 2 * 100_000
