"""Tests that operators that split large groups match the equivalent naive computation."""

from __future__ import annotations

import statistics
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest

from barlane.analytics import peers, recurrences, topics, traffic
from barlane.operators.graphs import connected_components, resolve_chains
from barlane.operators.ordering import (
    previous_value,
    running_max,
    running_sum,
    scan_in_chunks,
)
from barlane.operators.statistics import with_daily_median
from barlane.plans.context import read_clean_bars
from barlane.sources.datasets import read_table
from tests.building import DAY, make_df, session_settings
from tests.comparing import STATEMENTS, assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_scan_results_are_independent_of_chunk_width(spark, width):
    rng, rows, expected = Random(width), [], []
    for key in ("a", None):
        positions = sorted(rng.sample(range(-60, 60), 50))
        values = [rng.randrange(-9, 99) for _ in positions]
        rows += [(key, *pair) for pair in zip(positions, values)]
        expected_scans = [None, *values], accumulate(values), accumulate(values, max)
        expected += [(key, *row) for row in zip(positions, values, *expected_scans)]
    result_df = scan_in_chunks(
        make_df(spark, rows, "key string, place bigint, value bigint"),
        ["key"],
        order="place",
        width=width,
        before=previous_value("value"),
        total=running_sum("value"),
        peak=running_max("value"),
    )
    assert_same_rows(result_df, expected)


def test_consumer_lag_with_many_chunks(spark, hostile_dir):
    inputs = (
        read_table(spark, hostile_dir, name)
        for name in ("topic_messages", "offset_commits")
    )
    assert_matches_sql(
        topics.consumer_lag(*inputs, 16), hostile_dir, STATEMENTS["consumer_lag"]
    )


def test_commit_latency_with_many_chunks(spark, hostile_dir):
    inputs = (
        read_table(spark, hostile_dir, name)
        for name in ("topic_messages", "offset_commits")
    )
    latency_df = topics.compute_commit_latency(*inputs, "loader", 16)
    assert_matches_sql(latency_df, hostile_dir, STATEMENTS["consumer_wait_times"])


def test_hot_key_revisions_are_merged_across_partitions(spark, hostile_dir):
    repartitioned_df = read_table(spark, hostile_dir, "topic_messages").repartition(40)
    revisions_df = traffic.build_revision_history(repartitioned_df)
    assert_matches_sql(revisions_df, hostile_dir, STATEMENTS["bar_revision_history"])


@pytest.mark.parametrize("name", ["peer_correlations", "comovement_clusters"])
def test_peer_groups_with_many_tiles(spark, medium_dir, name):
    universe_df = read_table(spark, medium_dir, "symbol_universe")
    result_df = getattr(peers, name)(
        read_clean_bars(spark, medium_dir), universe_df, tile_size=3
    )
    assert_matches_sql(result_df, medium_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", ["smoothed_indicators", "clipped_volatility"])
def test_recurrences_across_multiple_arrow_batches(spark, hostile_dir, name):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result_df = getattr(recurrences, name)(read_clean_bars(spark, hostile_dir))
        assert_matches_sql(result_df, hostile_dir, STATEMENTS[name])


def test_medians_are_exact_for_groups_exceeding_sketch_size(spark):
    rng = Random(5)
    samples = [
        [rng.gauss(0, 1) for _ in range(size)] for size in (1, 2, 3, 4, 99_999, 200_000)
    ]
    samples.append([0.0] * 5_000 + [1.0] * 5_000)
    values_by_day = {
        DAY + timedelta(day_offset): values for day_offset, values in enumerate(samples)
    }
    rows = [(day, value) for day, values in values_by_day.items() for value in values]
    repartitioned_df = make_df(spark, rows, "date date, value double").repartition(9)
    result_df = with_daily_median(repartitioned_df, "value")
    medians = dict(result_df.select("date", "median").distinct().collect())
    assert medians == {
        day: statistics.median(values) for day, values in values_by_day.items()
    }


def test_resolves_chains_of_any_length(spark):
    edges = [(node, node + 1) for node in range(70)] + [
        (70, None),
        (100, 35),
        (200, None),
    ]
    resolved_df = resolve_chains(make_df(spark, edges, "node int, successor int"))
    expected = [(node, 70, 70 - node) for node in range(71)] + [
        (100, 70, 36),
        (200, 200, 0),
    ]
    assert_same_rows(resolved_df, expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = Random(2).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    nodes = [*range(100), *range(200, 303)]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert_same_rows(components_df, [(node, node // 100 * 100) for node in nodes])
