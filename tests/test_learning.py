"""Tests for model performance against baselines on held-out data, data leakage and edge cases."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pytest

from barlane.functions.sql import with_columns
from barlane.learning import classes, misprints, ranges, vwap
from barlane.learning.linear import LinearModel, fit_least_squares, fit_logistic
from barlane.plans import research
from barlane.plans.context import TRAINING_CUTOFF, read_clean_bars
from barlane.plans.statements import add_shared_ctes
from barlane.sources.datasets import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

BEFORE_ALL_DATA = datetime(1960, 1, 1, tzinfo=UTC)
BEFORE_CUTOFF_PREDICATE = "updated_at < TIMESTAMPTZ '2024-08-01 00:00:00+00'"


def test_misprint_scores_meet_auc_threshold(spark, medium_dir):
    test_pdf = (
        research.learn_bad_prints(spark, medium_dir).where("fold = 'test'").toPandas()
    )
    misprint_scores, valid_scores = (
        test_pdf.score[test_pdf.label == label].to_numpy() for label in (True, False)
    )
    assert min(len(misprint_scores), len(valid_scores)) >= 20
    assert (np.sign(misprint_scores[:, None] - valid_scores).mean() + 1) / 2 >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, hostile_dir):
    history_df = read_table(spark, hostile_dir, "feed_history")
    reviews_df = read_table(spark, hostile_dir, "print_reviews")
    scored_df = misprints.score_misprints(history_df, reviews_df, TRAINING_CUTOFF)
    flipped_df = with_columns(
        reviews_df.join(scored_df, "seq"),
        is_bad="if(fold = 'test', NOT is_bad, is_bad)",
    )
    rescored_df = misprints.score_misprints(
        history_df, flipped_df.select(*reviews_df.columns), TRAINING_CUTOFF
    )
    assert_same_rows(
        rescored_df.select("seq", "score"),
        collect_rows(scored_df.select("seq", "score")),
    )
    expected_sql = f"""SELECT seq, label,
        if(label IS NULL, 'unlabelled', if({BEFORE_CUTOFF_PREDICATE}, 'train', 'test')) AS fold
        FROM feed_history LEFT JOIN (SELECT seq, arg_max(is_bad, review_id) AS label
        FROM print_reviews WHERE is_bad IS NOT NULL GROUP BY seq) USING (seq)"""
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"),
        hostile_dir,
        expected_sql,
    )


def test_range_forecasts_outperform_previous_range_baseline(spark, medium_dir):
    error_ratio_expr = (
        "median(abs(predicted - actual)) / median(abs(baseline - actual))"
    )
    forecasts_df = research.forecast_next_range(spark, medium_dir)
    row_count, error_ratio = forecasts_df.selectExpr(
        "count(*)", error_ratio_expr
    ).first()
    assert row_count >= 500 and error_ratio <= 0.95


def test_range_forecasts_have_no_lookahead_bias(spark, hostile_dir):
    bars_df = read_clean_bars(spark, hostile_dir)
    widened_df = with_columns(
        bars_df, high="if(date >= DATE'2024-09-02', high * 1.2, high)"
    )
    original_df, perturbed_df = (
        ranges.forecast_ranges(df, TRAINING_CUTOFF.date())
        for df in (bars_df, widened_df)
    )
    early_forecasts = [
        df.where("date <= DATE'2024-09-02'").drop("actual")
        for df in (original_df, perturbed_df)
    ]
    assert_same_rows(early_forecasts[0], collect_rows(early_forecasts[1]))
    expected_sql = """SELECT symbol, date, abs(high - low) / close AS actual,
        lag(abs(high - low) / close) OVER history AS baseline
        FROM clean_bars WINDOW history AS (PARTITION BY symbol ORDER BY date)
        QUALIFY row_number() OVER history > 20 AND date >= '2024-08-01'"""
    in_range_df = original_df.where("predicted BETWEEN 0 AND 1").drop("predicted")
    assert_matches_sql(in_range_df, hostile_dir, add_shared_ctes(expected_sql))


def test_vwap_imputation_halves_close_price_baseline_error(spark, medium_dir):
    closes_df = read_table(spark, medium_dir, "feed_history").select(
        "seq", "ch_closing_price"
    )
    test_df = (
        research.impute_vwap(spark, medium_dir)
        .where("fold = 'test'")
        .join(closes_df, "seq")
    )
    error_ratio_expr = (
        "median(abs(estimate / vwap - 1)) / median(abs(ch_closing_price / vwap - 1))"
    )
    row_count, error_ratio = test_df.selectExpr("count(*)", error_ratio_expr).first()
    assert row_count >= 200 and error_ratio <= 0.5


def test_every_valid_row_gets_vwap_estimate_between_low_and_high(spark, hostile_dir):
    bounds_df = read_table(spark, hostile_dir, "feed_history").drop("vwap")
    in_range_df = (
        research.impute_vwap(spark, hostile_dir)
        .join(bounds_df, "seq")
        .where("estimate BETWEEN ch_trade_low_price AND ch_trade_high_price")
    )
    expected_sql = f"""SELECT seq,
        if(vwap BETWEEN low AND high, if({BEFORE_CUTOFF_PREDICATE}, 'train', 'test'), 'missing') AS fold, vwap
        FROM feed_rows WHERE low <= high
        AND len([p FOR p IN [open, high, low, close] IF isfinite(p) AND p > 0]) = 4"""
    assert_matches_sql(
        in_range_df.select("seq", "fold", "vwap"),
        hostile_dir,
        add_shared_ctes(expected_sql),
    )


def test_clustering_features_use_exact_medians(spark, hostile_dir):
    result_df = research.cluster_symbols(spark, hostile_dir).where(
        "cluster BETWEEN 0 AND 3"
    )
    expected_sql = """SELECT symbol, median(abs(day_return)) AS typical_move,
        median(abs(high - low) / close) AS typical_range
        FROM clean_bars
        LEFT JOIN (SELECT symbol, date, day_return FROM bar_returns) USING (symbol, date)
        GROUP BY symbol HAVING count(day_return) >= 30"""
    assert_matches_sql(
        result_df.drop("cluster"), hostile_dir, add_shared_ctes(expected_sql)
    )


def test_symbol_clusters_are_compact_and_ordered(spark, medium_dir):
    clusters_pdf = research.cluster_symbols(spark, medium_dir).toPandas()
    points = clusters_pdf[["typical_move", "typical_range"]].to_numpy()
    labels = clusters_pdf.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    total_dispersion = np.linalg.norm(points - points.mean(axis=0), axis=1).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.55 * total_dispersion
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


@pytest.mark.parametrize(("rows", "positive"), [(27, 7), (2, 1), (3, 0)])
def test_inverting_labels_negates_log_odds_on_small_datasets(spark, rows, positive):
    features = [f"f{i}" for i in range(6)]
    train_df = spark.range(rows).selectExpr(
        f"id < {positive} AS bad", *(f"double(id % {n + 1}) AS f{n}" for n in range(6))
    )
    models = [fit_logistic(train_df, features, label) for label in ("bad", "NOT bad")]
    log_odds = np.array(
        train_df.selectExpr(*(model.expression() for model in models)).collect()
    )
    assert (
        np.allclose(log_odds[:, 0], -log_odds[:, 1], atol=0.01)
        and np.abs(log_odds).max() > 0.5
    )


@pytest.mark.parametrize("rows", [1, 2, 5])
def test_least_squares_fits_small_datasets(spark, rows):
    train_df = spark.range(rows).selectExpr(
        "double(id) a", "double(id * id) b", "2D c", "7 - id y"
    )
    model = fit_least_squares(train_df, ["a", "b", "c"], "y", LinearModel(0.0, {}))
    assert train_df.where(f"abs({model.expression()} - y) > 0.01").isEmpty()


def test_models_fall_back_to_defaults_without_training_data(spark, hostile_dir):
    history_df = read_table(spark, hostile_dir, "feed_history")
    reviews_df = read_table(spark, hostile_dir, "print_reviews")
    bars_df = read_clean_bars(spark, hostile_dir)
    results = {
        "score": misprints.score_misprints(history_df, reviews_df, BEFORE_ALL_DATA),
        "predicted": ranges.forecast_ranges(bars_df, BEFORE_ALL_DATA.date()),
        "estimate": vwap.impute_vwap(history_df, BEFORE_ALL_DATA),
    }
    for column, result_df in results.items():
        values = result_df.select(column).toPandas()[column]
        assert len(values) > 0 and np.isfinite(values).all()


@pytest.mark.parametrize(("symbol", "expected"), [("FLAT", [(0,)]), ("UNKNOWN", [])])
def test_clustering_handles_fewer_symbols_than_clusters(
    spark, hostile_dir, symbol, expected
):
    bars_df = read_clean_bars(spark, hostile_dir).where(f"symbol = '{symbol}'")
    assert_same_rows(classes.cluster_by_behaviour(bars_df).select("cluster"), expected)
