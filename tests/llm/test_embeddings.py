"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barlane.llm import plans
from barlane.llm.binary_codes import Quantiser
from barlane.llm.embeddings import CosineSimilarityConfig, group_similar_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_table_rows, add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    noise = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise


def brute_force(rows):
    ids = np.array([n for n, _ in rows])
    unit_vectors = normalize_vectors(np.array([vector for _, vector in rows]))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = ids
    while (
        (new_labels := np.where(adjacency, labels, ids.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    columns = (ids, adjacency.sum(axis=1) - 1, labels, ids == labels)
    return list(zip(*(column.tolist() for column in columns)))


def test_stored_vectors_match_brute_force(spark, medium_dir):
    expected = brute_force(
        read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    )
    assert_same_rows(plans.near_duplicate_vectors(spark, medium_dir), expected)


def test_dense_cluster_spanning_cells_and_tiles_counts_each_edge_once(spark):
    rng = np.random.default_rng(0)
    random_vectors = normalize_vectors(rng.standard_normal((200, 24)))
    cluster = make_vectors_with_similarity(
        rng, random_vectors[[0] * 200], rng.uniform(0.85, 1, (200, 1))
    )
    rows = list(enumerate(np.vstack([cluster, random_vectors, cluster[:30]]).tolist()))
    config = CosineSimilarityConfig(recall=1 - 1e-9, cell_rows=64)
    result = group_similar_vectors(spark.createDataFrame(rows, VECTOR_SCHEMA), config)
    assert_same_rows(result, brute_force(rows))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((2000, 64)))
    perturbed = make_vectors_with_similarity(
        rng, base, np.repeat([[0.900001], [0.899999]], 1000, axis=0)
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(np.vstack([base, perturbed]).tolist())), VECTOR_SCHEMA
    )
    result = (
        group_similar_vectors(vectors_df, CosineSimilarityConfig(cell_rows=128))
        .filter("NOT kept")
        .collect()
    )
    assert len(result) >= 990 and all(row.component_id < 1000 for row in result)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        *[(5, [0.0, 2.0])] * 2,
        (None, [0.1, 2.0]),
        (None, [7.0]),
    ]
    rows += [(6, [1.0] * 20_000), (7, [2.0] * 20_000)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, None, *range(10, 22))]
    expected += [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *[(5, 2, 5, True)] * 2,
        (None, 2, 5, False),
    ]
    expected += [(6, 1, 6, True), (7, 1, 6, False)]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "vector", "label"
    )
    assert_same_rows(group_similar_vectors(vectors_df), expected)


def test_handles_empty_table(spark):
    assert (
        group_similar_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("dimension", [3, 64, 700])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimension):
    base = np.eye(1, dimension)
    pair = np.vstack(
        [base, make_vectors_with_similarity(np.random.default_rng(0), base, 0.9)]
    )
    errors = []
    for seed in range(1000):
        quantiser = Quantiser(dimension, seed)
        codes, factors = quantiser.encode(pair)
        first, second = quantiser.restore(codes, factors)
        errors.append(
            (first[0] @ second[1] - 0.9) / quantiser.deviations(factors, 0.9)[0]
        )
    assert abs(np.mean(errors)) < 0.12 and 0.85 < np.std(errors) < 1.1
    assert min(errors) > -CosineSimilarityConfig().deviations
